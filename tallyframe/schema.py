"""Fixed schemas and labels of the fuel-sales lake."""

from pyspark.sql import types as T

# The canonical long fact: one row per product, state and month.
CANONICAL_SCHEMA = T.StructType(
    [
        T.StructField("year_month", T.StringType()),
        T.StructField("uf", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)
CANONICAL_COLUMNS = [f.name for f in CANONICAL_SCHEMA.fields]

# The lake partitions the fact by product, then month.
PARTITION_KEYS = ["product", "year_month"]

# Short Portuguese month names, January to December, as pivot-cache fields name them.
SHORT_MONTHS = ["Jan", "Fev", "Mar", "Abr", "Mai", "Jun", "Jul", "Ago", "Set", "Out", "Nov", "Dez"]

# Full Portuguese month names, January to December, as displayed pivot rows name them.
FULL_MONTHS = [
    "Janeiro", "Fevereiro", "Março", "Abril", "Maio", "Junho",
    "Julho", "Agosto", "Setembro", "Outubro", "Novembro", "Dezembro",
]

# Two-digit month numbers, in the same order as the names above.
MONTH_NUMBERS = [f"{m:02d}" for m in range(1, 13)]

# Month value columns of the wide parsed detail, m01 to m12.
DETAIL_MONTH_COLUMNS = [f"m{m}" for m in MONTH_NUMBERS]

# Headers of the parsed stage and the canonical names they take.
PARSED_RENAMES = {
    "combustivel": "product",
    "ano": "year",
    "regiao": "region",
    "estado": "uf",
    "unidade": "unit",
}

# Header of the month column in a displayed pivot, and its canonical name.
DISPLAY_MONTH_HEADER = "Dados"

# Label of the year-total row under the monthly rows of a displayed pivot.
TOTAL_ROW_LABEL = "Total do Ano"

# Markers on displayed-total rows: all states, all products, cubic metres.
ALL_STATES = "TODAS"
ALL_PRODUCTS = "TODOS"
TOTALS_UNIT = "m3"

# Pivot names of the two published sources, and the default sheet.
DEFAULT_PIVOT = "Tabela dinâmica1"
PUBLISHED_PIVOTS = ["Tabela dinâmica1", "Tabela dinâmica3"]
DEFAULT_SHEET = "Plan1"

# Pivot-cache fields that make up one wide detail row, and their parsed-stage names.
DETAIL_TEXT_FIELDS = {"combustivel": "COMBUSTÍVEL", "regiao": "REGIÃO", "estado": "ESTADO", "unidade": "UNIDADE"}
DETAIL_NUMBER_FIELDS = {"ano": "ANO", **{c: m for c, m in zip(DETAIL_MONTH_COLUMNS, SHORT_MONTHS)}, "total": "TOTAL"}

# Column order of the wide parsed detail.
DETAIL_COLUMNS = ["combustivel", "ano", "regiao", "estado", "unidade", *DETAIL_MONTH_COLUMNS, "total"]

PARSED_DETAIL_SCHEMA = T.StructType(
    [T.StructField("source", T.StringType())]
    + [
        T.StructField(c, T.DoubleType() if c in DETAIL_NUMBER_FIELDS else T.StringType())
        for c in DETAIL_COLUMNS
    ]
)

# Default run timestamp and reconciliation precision.
DEFAULT_RUN_TS = "2024-06-30 12:00:00"
DEFAULT_PRECISION = 5
DEFAULT_MAX_PARTITIONS = 2048
