"""Finds phrases whose words occur together far more often than chance, counted exactly.

Texts become shards of word numbers. Phrases grow by one word at a time, since a frequent phrase has
frequent parts. A phrase is packed into one number: that of the phrase without its last word, and that
of the last word. An invertible permutation scatters these keys evenly. The upper bits of a scattered
key, its quotient, name a run; all others, the remainder, stand sorted in that run with a count. So a
shard's filter is small and loses nothing. Filters are merged run by run, and no run grows large,
however frequent a phrase is, since each shard adds one entry to it.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.llm.common import bucketed, staged, table
from tallyframe.operators.ranks import top_k

# On UTF-8 bytes: what ends a piece of text, or a word.
BREAKS = b".,;:!?\n\x0b\x0c\r"
TOKEN = re.compile(rb"[.,;:!?\x0A-\x0D]|[^\x20\x09.,;:!?\x0A-\x0D]+")

SHARDS = "shard bigint, lang string, n bigint, codes binary, words array<string>, counts binary"
WORD_RUNS = "run bigint, shard bigint, lang string, words array<string>, places binary, counts binary"
FREQUENT_WORDS = "shard bigint, places binary, ids binary, lang string, words array<string>, totals array<bigint>"
RUNS = "run bigint, shard bigint, remainders binary, counts binary"
FREQUENT_PHRASES = "shard bigint, places binary, ids binary, keys array<bigint>, totals array<bigint>"
STATE = "shard bigint, words binary, phrases binary"

ARROW = {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary(), "array<string>": pa.list_(pa.string()), "array<bigint>": pa.list_(pa.int64())}


def pack(values: np.ndarray) -> bytes:
    """Whole numbers from 0 in as few bytes each as the largest needs, first bytes first, so they compress well."""
    values = np.ascontiguousarray(values, np.uint64)
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    return bytes([width]) + values.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpack(packed: bytes) -> np.ndarray:
    width = packed[0]
    values = np.zeros(((len(packed) - 1) // width, 8), np.uint8)
    values[:, :width] = np.frombuffer(packed, np.uint8, offset=1).reshape(width, -1).T
    return values.view(np.uint64).ravel()


@dataclass(frozen=True)
class Keys:
    """Packed keys of ``upper`` + ``lower`` bits, scattered over 2**``runs`` runs."""

    upper: int
    lower: int
    runs: int

    # An odd number has an inverse modulo powers of 2, so multiplying by it can be undone.
    SPREAD = 0x9E3779B97F4A7C15
    GATHER = pow(SPREAD, -1, 2**64)

    @property
    def bits(self) -> int:
        """Width of a key: half of it must be able to shift the rest out, and a run needs its bits."""
        return max(self.upper + self.lower, self.runs + 1)

    def _fold(self, keys: np.ndarray) -> np.ndarray:
        return keys ^ (keys >> np.uint64((self.bits + 1) // 2))

    def _times(self, keys: np.ndarray, factor: int) -> np.ndarray:
        return (keys * np.uint64(factor)) & np.uint64((1 << self.bits) - 1)

    def scatter(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        return self._times(self._fold((first << np.uint64(self.lower)) | last), self.SPREAD)

    def gather(self, scattered: np.ndarray) -> np.ndarray:
        return self._fold(self._times(scattered, self.GATHER))

    def split(self, scattered: np.ndarray) -> Iterator[tuple[int, slice, np.ndarray]]:
        """(quotient, slice, remainders) of each run of sorted keys."""
        low = np.uint64(self.bits - self.runs)
        quotients, starts = np.unique(scattered >> low, return_index=True)
        for quotient, start, end in zip(quotients.tolist(), starts.tolist(), [*starts.tolist()[1:], len(scattered)]):
            yield quotient, slice(start, end), scattered[start:end] & np.uint64((1 << int(low)) - 1)

    def join(self, quotient: int, remainders: np.ndarray) -> np.ndarray:
        return remainders | np.uint64(quotient << (self.bits - self.runs))


def batch_of(rows: list[tuple], schema: str) -> pa.RecordBatch:
    """``rows`` as a batch by one of the schemas above. Tasks have no session that could read them."""
    names, kinds = zip(*(column.split(" ") for column in schema.split(", ")), strict=True)
    columns = zip(*rows, strict=True) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, ARROW[k]) for c, k in zip(columns, kinds, strict=True)], names=list(names))


def text_shards(docs: DataFrame, shard_words: int) -> DataFrame:
    """``docs`` (lang, text) as shards of one language each: a code per word, 0 between pieces of text.

    ``words`` and ``counts`` say what the codes from 1 on mean and how often each occurs; ``n`` is the
    number of words. A shard ends with the text that fills it.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = count(TaskContext.get().partitionId() << 32)
        texts: dict[str, tuple[defaultdict, list[int]]] = {}

        def shard(lang: str) -> pa.RecordBatch:
            known, codes = texts.pop(lang)
            codes = np.array(codes, np.int64)
            counts = np.bincount(codes, minlength=1)[1:]
            words = [word.decode() for word, code in known.items() if code]
            return batch_of([(next(numbers), lang, int(counts.sum()), pack(codes), words, pack(counts))], SHARDS)

        for batch in batches:
            for lang, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if lang not in texts:
                    texts[lang] = defaultdict(count(1).__next__, {bytes([b]): 0 for b in BREAKS}), []
                known, codes = texts[lang]
                codes.extend(map(known.__getitem__, TOKEN.findall((text or "").encode().lower())))
                codes.append(0)
                if len(codes) > shard_words:
                    yield shard(lang)
        for lang in list(texts):
            yield shard(lang)

    return docs.mapInArrow(encode, SHARDS)


def frequent_words(shards: DataFrame, runs: int, min_count: int) -> DataFrame:
    """Words that occur ``min_count`` times in their language, numbered from 1.

    A row without a shard lists those of a run, with totals. The others tell each shard which of
    its own codes they are. A run is a part of all words by hash, so it holds each once a shard.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, lang, words, counts in zip(*batch.columns, strict=True):
                words, counts = np.array(words.as_py(), object), unpack(counts.as_py())
                run = np.fromiter((crc32(w.encode()) for w in words), np.int64, len(words)) >> (32 - runs)
                order = np.argsort(run, kind="stable")
                numbers, starts = np.unique(run[order], return_index=True)
                parts = np.split(order, starts[1:])
                rows = [(int(r), shard.as_py(), lang.as_py(), words[p].tolist(), pack(p), pack(counts[p])) for r, p in zip(numbers, parts)]
                yield batch_of(rows, WORD_RUNS)

    def merge(rows: pa.Table) -> pa.Table:
        run, parts = rows["run"][0].as_py(), rows.to_pylist()
        totals: defaultdict[str, Counter] = defaultdict(Counter)
        for part in parts:
            totals[part["lang"]].update(dict(zip(part["words"], unpack(part["counts"]).tolist(), strict=True)))
        frequent = sorted((lang, word) for lang, words in totals.items() for word, n in words.items() if n >= min_count)
        ids = {pair: (i << runs) + run + 1 for i, pair in enumerate(frequent)}
        out = []
        for lang in sorted({lang for lang, _ in frequent}):
            words = [word for of, word in frequent if of == lang]
            out.append((None, None, pack(np.array([ids[lang, w] for w in words])), lang, words, [totals[lang][w] for w in words]))
        for part in parts:
            own = np.array([ids.get((part["lang"], word), 0) for word in part["words"]], np.int64)
            if own.any():
                out.append((part["shard"], pack(unpack(part["places"])[own > 0]), pack(own[own > 0]), None, None, None))
        return pa.Table.from_batches([batch_of(out, FREQUENT_WORDS)])

    return shards.select("shard", "lang", "words", "counts").mapInArrow(deal, WORD_RUNS).groupBy("run").applyInArrow(merge, FREQUENT_WORDS)


def own_answers(merged: DataFrame) -> DataFrame:
    """(shard, answers): what a merge tells each shard, in one row."""
    told = merged.where("shard IS NOT NULL")
    return told.groupBy("shard").agg(F.collect_list(F.struct("places", "ids")).alias("answers"))


def read_answers(answers: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    """All places and ids that a shard was told."""
    told = answers.as_py()
    return tuple(np.concatenate([unpack(part[name]) for part in told]) for name in ("places", "ids"))


def with_word_ids(shards: DataFrame, words: DataFrame) -> DataFrame:
    """The shards' texts (``STATE``) with ids instead of codes; infrequent words end a phrase as breaks do."""

    def translate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, codes, answers in zip(*batch.columns, strict=True):
                codes, (places, ids) = unpack(codes.as_py()), read_answers(answers)
                meaning = np.zeros(int(max(codes.max(initial=0), places.max() + 1)) + 1, np.uint64)
                meaning[places + 1] = ids
                yield batch_of([(shard.as_py(), pack(meaning[codes]), None)], STATE)

    return shards.select("shard", "codes").join(own_answers(words), "shard").select("shard", "codes", "answers").mapInArrow(translate, STATE)


def read_text(words: bytes, phrases: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Word ids of a shard's text, and ids of the frequent phrases that start there: the words themselves at first."""
    text = unpack(words)
    return text, text if phrases is None else unpack(phrases)


def longer_phrases(words: np.ndarray, phrases: np.ndarray, size: int, keys: Keys) -> tuple[np.ndarray, np.ndarray]:
    """Places and scattered keys of phrases of ``size`` words whose first and last ``size - 1`` words are frequent."""
    places = max(len(words) - size + 1, 0)
    starts = np.flatnonzero((phrases[:places] > 0) & (phrases[1 : places + 1] > 0))
    return starts, keys.scatter(phrases[starts], words[starts + size - 1])


def shard_filters(state: DataFrame, size: int, keys: Keys) -> DataFrame:
    """Each shard's phrases of ``size`` words, counted, as the runs of a quotient filter.

    Remainders are stored as the gaps between them.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, words, phrases in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found, counts = np.unique(longer_phrases(*read_text(words, phrases), size, keys)[1], return_counts=True)
                runs = keys.split(found)
                yield batch_of([(run, shard, pack(np.diff(left, prepend=np.uint64(0))), pack(counts[part])) for run, part, left in runs], RUNS)

    return state.mapInArrow(build, RUNS)


def merge_filters(filters: DataFrame, keys: Keys, min_count: int) -> DataFrame:
    """Adds up the shards' filters run by run and keeps what occurs ``min_count`` times, numbered from 1.

    A row without a shard lists a run's frequent phrases by packed key. The others tell each shard
    which of its own phrases these are, by scattered key.
    """

    def merge(rows: pa.Table) -> pa.Table:
        run = rows["run"][0].as_py()
        parts = [keys.join(run, np.cumsum(unpack(r), dtype=np.uint64)) for r in rows["remainders"].to_pylist()]
        counts = np.concatenate([unpack(c) for c in rows["counts"].to_pylist()]).astype(np.int64)
        found, place = np.unique(np.concatenate(parts), return_inverse=True)
        totals = np.zeros(len(found), np.int64)
        np.add.at(totals, place, counts)
        found, totals = found[totals >= min_count], totals[totals >= min_count]
        ids = (np.arange(len(found)) << keys.runs) + run + 1
        out = [(None, None, pack(ids), keys.gather(found).astype(np.int64), totals)] if len(found) else []
        for shard, own in zip(rows["shard"].to_pylist(), parts, strict=True):
            at = np.flatnonzero(np.isin(found, own, assume_unique=True))
            if len(at):
                out.append((shard, pack(found[at]), pack(ids[at]), None, None))
        return pa.Table.from_batches([batch_of(out, FREQUENT_PHRASES)])

    return filters.groupBy("run").applyInArrow(merge, FREQUENT_PHRASES)


def narrowed(state: DataFrame, merged: DataFrame, size: int, keys: Keys) -> DataFrame:
    """The shards' texts with the ids of frequent phrases of ``size`` words; text outside them goes."""

    def narrow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, words, phrases, answers in zip(*batch.columns, strict=True):
                words, phrases = read_text(words.as_py(), phrases.as_py())
                known, ids = read_answers(answers)
                order = np.argsort(known)
                known, ids = known[order], ids[order]
                starts, found = longer_phrases(words, phrases, size, keys)
                at = np.minimum(np.searchsorted(known, found), len(known) - 1)
                hit = known[at] == found
                starts, at = starts[hit], at[hit]
                new = np.zeros(len(words), np.uint64)
                new[starts] = ids[at]
                used = np.zeros(len(words) + 1, bool)
                for i in range(size):
                    used[starts + i] = True
                # One break stays after each stretch of frequent phrases.
                kept = used[:-1] | np.concatenate([[False], used[:-2]])
                yield batch_of([(shard.as_py(), pack(np.where(used[:-1], words, 0)[kept]), pack(new[kept]))], STATE)

    return state.join(own_answers(merged), "shard").select("shard", "words", "phrases", "answers").mapInArrow(narrow, STATE)


def numbered_rows(merged: DataFrame, *columns: str) -> DataFrame:
    """One row per frequent word or phrase of a merge, with its ``id``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [unpack(packed.as_py()).astype(np.int64) for packed in batch["ids"]]
            yield batch.append_column("id", pa.array(ids, pa.list_(pa.int64())))

    rows = merged.where("shard IS NULL")
    with_ids = rows.mapInArrow(read, T.StructType([*rows.schema.fields, T.StructField("id", T.ArrayType(T.LongType()))]))
    return with_ids.select(*[c for c in columns if c == "lang"], F.inline(F.arrays_zip("id", *[c for c in columns if c != "lang"])))


def frequent_phrases(
    docs: DataFrame, longest: int, min_count: int, shard_words: int = 1_000_000, run_words: int = 1_000_000
) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``longest`` words that ``docs`` (lang, text) hold ``min_count`` times in a language,
    as (lang, phrase, size, a), and the number of words of each language, as (lang, n)."""
    shards = bucketed(text_shards(docs, shard_words), "shard", "text-shards")
    languages = staged(shards.groupBy("lang").agg(F.sum("n").alias("n")), "languages")
    total = languages.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    # So many runs that each gets about ``run_words`` entries at most.
    runs = max(5, (total // run_words).bit_length())

    def width(phrases: DataFrame) -> int:
        return (phrases.agg(F.max("id")).first()[0] or 0).bit_length()

    merged = staged(frequent_words(shards, runs, min_count), "frequent-words")
    words = numbered_rows(merged, "lang", "words", "totals").select("id", "lang", F.col("words").alias("phrase"), F.col("totals").alias("a"), F.lit(1).alias("size"))
    found = shorter = words = staged(words, "words")
    state = bucketed(with_word_ids(shards, merged), "shard", "word-ids")
    lower = width(words)
    for size in range(2, longest + 1):
        keys = Keys(width(shorter), lower, runs)
        if keys.bits > 64:
            raise OverflowError("too many frequent phrases to pack; raise min_count")
        merged = staged(merge_filters(shard_filters(state, size, keys), keys, min_count), "phrase-filters")
        phrases = (
            numbered_rows(merged, "keys", "totals")
            .select("id", F.shiftrightunsigned("keys", lower).alias("first"), F.col("keys").bitwiseAND((1 << lower) - 1).alias("last"), F.col("totals").alias("a"))
            .join(shorter.select(F.col("id").alias("first"), "lang", "phrase"), "first")
            .join(words.select(F.col("id").alias("last"), F.col("phrase").alias("word")), "last")
        )
        shorter = staged(phrases.select("id", "lang", F.concat_ws(" ", "phrase", "word").alias("phrase"), "a", F.lit(size).alias("size")), "phrases")
        found = found.union(shorter)
        if size < longest:
            state = bucketed(narrowed(state, merged, size, keys), "shard", "phrase-ids")
    return found.select("lang", "phrase", "size", "a"), languages


def scored(phrases: DataFrame, languages: DataFrame) -> DataFrame:
    """(lang, phrase, a, l, r, n, score) of each phrase of two words or more, by its lowest-scoring cut.

    A cut after k words compares the phrase with its two parts, ``l`` and ``r`` times frequent. The
    score floor(1000 * a * n / (l * r)) is computed in whole numbers of up to 38 digits.
    """
    words = F.split("phrase", " ")
    cuts = phrases.where("size > 1").select("lang", "phrase", "size", "a", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select(
        "lang", "phrase", "a", "k", F.array_join(F.slice(words, 1, F.col("k")), " ").alias("left"),
        F.array_join(F.slice(words, F.col("k") + 1, F.col("size")), " ").alias("right"),
    )
    for part, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(part), F.col("a").alias(name)), ["lang", part])
    whole = {c: F.col(c).cast("decimal(19,0)") for c in ("a", "n", "l", "r")}
    above, below = (whole["a"] * 1000 * whole["n"]).cast("decimal(38,0)"), (whole["l"] * whole["r"]).cast("decimal(38,0)")
    exact = cuts.join(languages, "lang").withColumns({"_above": above, "_below": below}).withColumn("score", F.expr("_above div _below"))
    lowest = F.min(F.struct("score", "k", "l", "r", "a", "n")).alias("cut")
    return exact.groupBy("lang", "phrase").agg(lowest).select("lang", "phrase", "cut.a", "cut.l", "cut.r", "cut.n", "cut.score")


def absorbed(phrases: DataFrame, percent: int) -> DataFrame:
    """(lang, phrase): phrases that a longer one contains and that occur outside of it hardly ever.

    A phrase one word longer is at least as frequent as any other around it, so only these are compared.
    """
    words = F.split("phrase", " ")
    parts = F.array(F.array_join(F.slice(words, 1, F.col("size") - 1), " "), F.array_join(F.slice(words, 2, F.col("size") - 1), " "))
    around = phrases.where("size > 2").select("lang", F.explode(parts).alias("phrase"), F.col("a").alias("longer"))
    around = around.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    return phrases.join(around, ["lang", "phrase"]).where(F.col("longer") * 100 >= F.col("a") * percent).select("lang", "phrase")


def collocations(
    docs: DataFrame,
    longest: int = 5,
    min_count: int = 100,
    top: int = 2000,
    percent: int = 100,
    lang: str = "lang",
    text: str = "text",
) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language by score: (lang, rank, phrase, a, l, r, n, score).

    Phrases stand within a piece of text between ``.,;:!?`` and line ends and occur at least
    ``min_count`` times, overlaps included; A-Z counts as a-z. See ``scored`` for the numbers. A phrase
    goes if a longer one around it has ``percent`` of its occurrences. Ties go to the more frequent, then
    the first in byte order. A null language is ``und``, a null text is empty, repeated rows count each,
    and other columns play no part. Without frequent phrases the result is empty.
    """
    texts = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    phrases, languages = frequent_phrases(texts, longest, min_count)
    kept = scored(phrases, languages).join(absorbed(phrases, percent), ["lang", "phrase"], "left_anti")
    best = top_k(kept, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], top, ["phrase"])
    return best.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The strongest phrases of the ``documents`` in each language."""
    return collocations(table(spark, root, "documents"))
