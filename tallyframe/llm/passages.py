"""Removing passages that repeat across documents, by hashes of lines and sentences."""

from __future__ import annotations

import re
from collections.abc import Iterator

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.common import column_function, expand_rows, free_name, staged, table
from tallyframe.llm.decontaminate import normalise

# A unit ends with its line or with a sentence: one mark after a word, then white space.
UNIT_END = re.compile(rb"\n|(?<=[^\s.!?][.!?])[ \t\r]+")

SPANS = "array<struct<start:bigint,end:bigint>>"


def digest_of(words: list[bytes]) -> bytes:
    """Digest of normalised words, so case, punctuation and spacing don't matter."""
    return xxhash.xxh3_128_digest(b" ".join(words))


def units(text: str | None) -> Iterator[tuple[int, int, int, int, bool, bool, bytes]]:
    """(position, start, end, words, unit, line, digest) of each unit and line that has words.

    ``start`` and ``end`` are byte offsets in the UTF-8 text. A line of one unit is both; a
    line of several comes after them and has the position of its first.
    """
    raw = (text or "").encode("utf-8", "surrogatepass")
    plain = normalise(text)
    start = position = 0
    line: list[tuple[int, int, list[bytes]]] = []
    for end, after in (*(m.span() for m in UNIT_END.finditer(raw)), (len(raw), len(raw))):
        if words := plain[start:end].split():
            line.append((start, end, words))
        if line and raw[end : end + 1] in (b"\n", b""):
            for at, (first, last, own) in enumerate(line, position):
                yield at, first, last, len(own), True, len(line) == 1, digest_of(own)
            if len(line) > 1:
                every = [word for _, _, own in line for word in own]
                yield position, line[0][0], line[-1][1], len(every), False, True, digest_of(every)
            position += len(line)
            line = []
        start = after


def repeated_units(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(key, repeats): per document its units and lines that occur earlier, by key and then position.

    Only digests and places are shuffled. Places of a digest are reduced to the first before
    they move, and written before they are joined back: so the places of a very common line are
    shuffled on their own, and adaptive execution can split them over several tasks.
    """
    found = expand_rows(
        docs.select(F.col(key).cast("bigint"), text),
        lambda doc, body: ((doc, *unit) for unit in units(body)),
        "key bigint, position int, start int, end int, words int, unit boolean, line boolean, digest binary",
    )
    place = F.struct("key", "position")
    first = (
        found.groupBy("digest")
        .agg(
            F.min(F.when(F.col("unit"), place)).alias("first_unit"),
            F.min(F.when(F.col("line"), place)).alias("first_line"),
            F.count(F.lit(1)).alias("n"),
        )
        .where("n > 1")
        .drop("n")
    )
    again = {kind: (F.col(kind) & (place > F.col(f"first_{kind}"))).alias(kind) for kind in ("unit", "line")}
    return (
        found.join(staged(first, "first-places"), "digest")
        .select("key", "position", "start", "end", "words", *again.values(), "digest")
        .where("unit OR line")
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(F.struct("position", "start", "end", "words", "unit", "line", "digest"))).alias("repeats"))
    )


def repeated_spans(text: str | None, repeats: list[dict] | None, min_words: int, min_run_words: int) -> list[tuple[int, int]]:
    """Byte ranges of repeated lines, and of repeated units in long enough runs.

    Other rows may share the text's key; their repeats are told by what stands at their place.
    """
    if not repeats:
        return []
    raw, plain = (text or "").encode("utf-8", "surrogatepass"), normalise(text)
    own = [r for r in repeats if digest_of(plain[r["start"] : r["end"]].split()) == r["digest"]]
    lines = [(r["start"], r["end"]) for r in own if r["line"]]
    return joined(raw, lines + runs([r for r in own if r["unit"]], min_words, min_run_words))


def runs(repeats: list[dict], min_words: int, min_run_words: int) -> list[tuple[int, int]]:
    """Byte ranges of the units in runs that have ``min_run_words`` words together.

    A run is made of repeated units with no other unit in between. Those under ``min_words``
    words belong to it but don't count.
    """
    found: list[list[dict]] = []
    for unit in repeats:
        if found and unit["position"] == found[-1][-1]["position"] + 1:
            found[-1].append(unit)
        else:
            found.append([unit])
    long = (run for run in found if sum(u["words"] for u in run if u["words"] >= min_words) >= min_run_words)
    return [(unit["start"], unit["end"]) for run in long for unit in run]


def joined(raw: bytes, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """``spans`` in order, as one where they overlap or have only white space between them."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and not raw[out[-1][1] : start].strip():
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def cut(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the given byte ranges of its UTF-8 form."""
    raw, kept, at = text.encode("utf-8", "surrogatepass"), [], 0
    for start, end in spans:
        kept.append(raw[at:start])
        at = end
    return b"".join([*kept, raw[at:]]).decode("utf-8", "surrogatepass")


def remove_repeats(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    min_words: int = 3,
    min_run_words: int = 12,
    into: str = "repeats",
) -> DataFrame:
    """``docs`` with ``text`` cut, and a struct column ``into``: removed ``spans`` and ``n_removed`` bytes.

    Of equal lines the first stays: the one with the smallest key, then the earliest place. All
    others go, whatever their length. To find passages inside lines, texts are also cut into
    units, at line ends and after sentences. Units that occur earlier go wherever neighbouring
    ones have ``min_run_words`` words together. Spans are byte ranges of the original UTF-8 text.

    Units under ``min_words`` words are too common to tell copies by, so they go along with
    longer neighbours but don't count. Null and empty texts
    have no units and stay as they are, as do rows with a null key. Rows that share a key count
    as one document: what one of them repeats of another is kept only once, but what stands at the
    same place in several of them is taken for one, so equal rows stay equal. An existing column
    ``into`` is replaced.
    """
    repeats = repeated_units(docs.where(F.col(key).isNotNull()), key, text)

    def clean(body: str | None, found: list[dict] | None) -> tuple:
        spans = repeated_spans(body, found, min_words, min_run_words)
        return cut(body, spans) if spans else body, spans, sum(end - start for start, end in spans)

    cleaned = column_function(clean, f"struct<text:string,spans:{SPANS},n_removed:bigint>")
    own, found = free_name(docs, "repeats_key"), free_name(docs, "repeats_found")
    right = repeats.select(F.col("key").alias(own), F.col("repeats").alias(found))
    result = docs.join(right, F.col(key) == F.col(own), "left").withColumn(found, cleaned(text, found))
    removed = F.struct(F.col(found)["spans"].alias("spans"), F.col(found)["n_removed"].alias("n_removed"))
    kept = [c for c in docs.columns if c != into]
    return result.withColumns({text: F.col(found)["text"], into: removed}).select(*kept, into)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that an earlier one has, and where they stood."""
    found = remove_repeats(table(spark, root, "documents").select("doc_id", "text"))
    return found.select("doc_id", "text", "repeats.n_removed", "repeats.spans")


def drop_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut; a document that has nothing else left goes."""
    into = free_name(docs, "repeats")
    found = remove_repeats(docs, into=into)
    cut_off = F.col(into)["n_removed"] > 0
    left = found.where(~cut_off | F.col("text").rlike(r"\S"))
    length = F.when(cut_off, F.length("text")).otherwise(F.col("n_chars"))
    return left.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)).select(docs.columns)
