"""Reading workbook archives that the tests build part by part."""

from io import BytesIO
from zipfile import ZipFile

from tallyframe.plans import workbooks

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
LINKED = f'{MAIN} xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def links(**targets):
    """A relationships part: id to 'kind target'."""
    rows = (
        f'<Relationship Id="{name}" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/{kind}" Target="{target}"/>'
        for name, (kind, target) in targets.items()
    )
    return f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{"".join(rows)}</Relationships>'


# A made-up workbook: the second sheet part is the first sheet, and targets are relative or absolute.
PARTS = {
    "_rels/.rels": links(a=("officeDocument", "xl/workbook.xml")),
    "xl/workbook.xml": f"""<workbook {LINKED}><sheets><sheet name="Plan1" r:id="s2"/><sheet name="A &amp; B" r:id="s1"/></sheets>
        <pivotCaches><pivotCache cacheId="7" r:id="c"/></pivotCaches></workbook>""",
    "xl/_rels/workbook.xml.rels": links(
        s1=("worksheet", "worksheets/sheet1.xml"),
        s2=("worksheet", "/xl/worksheets/sheet2.xml"),
        t=("sharedStrings", "sharedStrings.xml"),
        c=("pivotCacheDefinition", "pivotCache/def.xml"),
    ),
    "xl/sharedStrings.xml": f"""<sst {MAIN}><si><t>plain</t></si>
        <si><r><t xml:space="preserve">two </t></r><r><rPr><b/></rPr><t>&lt;runs&gt;</t></r><rPh sb="0" eb="1"><t>hint</t></rPh></si></sst>""",
    "xl/worksheets/sheet1.xml": f"""<worksheet {MAIN}><sheetData><row><c><v>1.50</v></c><c><v>2</v></c></row>
        <row r="4"><c r="ZZ4"><v>3</v></c><c r="AAA4"><v>4</v></c></row></sheetData></worksheet>""",
    "xl/worksheets/sheet2.xml": f"""<worksheet {MAIN}><sheetData><row r="2"><c r="B2" t="s"><v>1</v></c><c r="C2" s="1"/>
        <c r="D2" t="inlineStr"><is><t xml:space="preserve"> in line </t></is></c></row></sheetData></worksheet>""",
    "xl/worksheets/_rels/sheet2.xml.rels": links(p=("pivotTable", "../pivotTables/p.xml")),
    "xl/pivotTables/p.xml": f"""<pivotTableDefinition {MAIN} name="Tabela dinâmica1" cacheId="7">
        <location ref="B2:D9" firstHeaderRow="1" firstDataRow="2" firstDataCol="1"/></pivotTableDefinition>""",
    "xl/pivotCache/def.xml": f"""<pivotCacheDefinition {MAIN}><cacheFields>
        <cacheField name="COMBUSTÍVEL"><sharedItems><s v="X"/><m/></sharedItems></cacheField>
        <cacheField name="Jan"><sharedItems/></cacheField></cacheFields></pivotCacheDefinition>""",
    "xl/pivotCache/_rels/def.xml.rels": links(r=("pivotCacheRecords", "records.xml")),
    "xl/pivotCache/records.xml": f"""<pivotCacheRecords {MAIN}><r><x v="0"/><n v="5"/></r><r><s v="Y"/><m/></r></pivotCacheRecords>""",
}


def archive(parts):
    content = BytesIO()
    with ZipFile(content, "w") as out:
        for name, text in parts.items():
            out.writestr(name, text)
    return content.getvalue()


def read(spark, tmp_path, files):
    rows = spark.createDataFrame(files, "workbook_id bigint, path string, content binary")
    rows.write.parquet(f"{tmp_path}/in/workbook_archives.parquet")
    found = workbooks.workbook_files_from_xlsx(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    return sorted((tuple(row) for row in found.collect()), key=repr)


def test_values_of_an_archive(spark, tmp_path):
    whole = archive(PARTS)
    assert read(spark, tmp_path, [(1, "a.xlsx", whole), (1, "a.xlsx", whole)]) == sorted(
        [
            ("pivot", 1, "Plan1", 7, None, None, "Tabela dinâmica1", "B2:D9"),
            ("cell", 1, "Plan1", None, 2, 2, "s", "two <runs>"),
            ("cell", 1, "Plan1", None, 2, 4, "inlineStr", " in line "),
            ("cell", 1, "A & B", None, 1, 1, "n", "1.50"),
            ("cell", 1, "A & B", None, 1, 2, "n", "2"),
            ("cell", 1, "A & B", None, 4, 702, "n", "3"),
            ("cell", 1, "A & B", None, 4, 703, "n", "4"),
            ("field", 1, None, 7, None, 0, None, "COMBUSTÍVEL"),
            ("field", 1, None, 7, None, 1, None, "Jan"),
            ("item", 1, None, 7, 0, 0, "s", "X"),
            ("item", 1, None, 7, 1, 0, "m", None),
            ("record", 1, None, 7, 0, 0, "x", "0"),
            ("record", 1, None, 7, 0, 1, "n", "5"),
            ("record", 1, None, 7, 1, 0, "s", "Y"),
            ("record", 1, None, 7, 1, 1, "m", None),
        ],
        key=repr,
    )
    cells = spark.read.parquet(f"{tmp_path}/out/sheet_cells.parquet")
    assert {r.cell_ref for r in cells.collect()} == {"B2", "D2", "A1", "B1", "ZZ4", "AAA4"}
    # What was read is a data root for the other jobs.
    decoded = workbooks.detail_rows(spark, f"{tmp_path}/out").orderBy("record_idx")
    assert [(r.combustivel, r.m01) for r in decoded.collect()] == [("X", 5.0), ("Y", None)]


def test_damaged_archives_are_listed_with_the_reason(spark, tmp_path):
    whole = archive(PARTS)
    damaged = whole.replace(b"plain", b"plaim")
    odd = [
        (1, "cut", whole[:-40]),
        (2, "checksum", damaged),
        (3, "older format", b"\xd0\xcf\x11\xe0" + bytes(600)),
        (4, "empty", b""),
        (5, "no workbook", archive({"notes.txt": "none"})),
        (6, "malformed", archive(PARTS | {"xl/worksheets/sheet1.xml": "<worksheet>"})),
        (7, "lost part", archive({name: text for name, text in PARTS.items() if name != "xl/pivotCache/records.xml"})),
    ]
    found = read(spark, tmp_path, odd)
    assert found == [("unreadable", n, None, None, None, None, None, None) for n in range(1, 8)]
    reasons = spark.read.parquet(f"{tmp_path}/out/unreadable.parquet").collect()
    assert {r.path for r in reasons} == {path for _, path, _ in odd}
    assert all(r.reason for r in reasons)
