"""Draws documents that resemble a target text collection, by importance weights.

Words (or short runs of them) are hashed into a fixed number of buckets. A bucket's gain says how
much more often the target uses it than the documents do; a document's weight is the sum of the
gains of its features. Seeded Gumbel noise turns the highest scores into a draw without replacement.
Where the draw ends is found without sorting everything: each partition names the median of what it
has left, and the median of these, weighted by size, rules out at least a quarter of the rest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.common import column_function, numbered, staged, table

# On UTF-8 bytes in lower case: digits, letters and everything outside ASCII.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

# What a partition says of its keys on either side of a pivot: how many, and their median.
SPLIT = "equal bigint, below bigint, below_a bigint, below_b bigint, above bigint, above_a bigint, above_b bigint"


def feature_buckets(text: str | None, longest: int, buckets: int) -> tuple[int, list[int]]:
    """Number of words of a whole text, and the bucket of each run of 1 to ``longest`` words."""
    words = WORD.findall((text or "").encode().lower())  # of bytes, lower() changes A-Z only
    runs = list(words)
    for n in range(2, longest + 1):
        runs += [b" ".join(words[i : i + n]) for i in range(len(words) - n + 1)]
    return len(words), [crc32(run) % buckets for run in runs]


def bucket_counts(texts: DataFrame, text: str, longest: int, buckets: int) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket. Tasks add up before anything moves."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for value in batch.column(0):
                counts += np.bincount(np.array(feature_buckets(value.as_py(), longest, buckets)[1], np.int64), minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(counts[used])], names=["bucket", "n"])

    per_bucket = texts.select(text).mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n"))
    totals = np.zeros(buckets, np.int64)
    for bucket, n in per_bucket.collect():  # at most one row a bucket
        totals[bucket] = n
    return totals


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares, rounded down."""
    size, all_source, all_target = len(source), int(source.sum()), int(target.sum())
    gains = [
        floor(1000 * log((t + 1) * (all_source + size) / ((s + 1) * (all_target + size))))
        for s, t in zip(source.tolist(), target.tolist(), strict=True)
    ]
    return np.array(gains, np.int64)


def gumbel_noise(key: Column, seed: int) -> Column:
    """Thousandths of standard Gumbel noise, the same whenever seed and key are."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share))).cast("bigint")


def before(rows: np.ndarray, key: tuple[int, int]) -> np.ndarray:
    """Which columns of ``rows`` come before ``key``, in order of both numbers."""
    return (rows[0] < key[0]) | (rows[0] == key[0]) & (rows[1] < key[1])


def middle(rows: np.ndarray) -> list[int | None]:
    """Number of keys, and the lower median of them."""
    n = rows.shape[1]
    return [n, *(rows[:, np.lexsort((rows[1], rows[0]))[(n - 1) // 2]].tolist() if n else (None, None))]


def nth_key(keys: DataFrame, n: int) -> tuple[int, int]:
    """The ``n``-th smallest of ``keys`` (two bigint columns without nulls), repeats counted.

    Each round is one job. The driver gets one row a partition. Whenever fifteen sixteenths are
    ruled out, the rest is written anew, so all rounds together read a few times the input.
    """
    low = high = None
    pivot = (2**63 - 1, 2**63 - 1)
    written = 0
    while True:

        def split(batches: Iterator[pa.RecordBatch], low=low, high=high, pivot=pivot) -> Iterator[pa.RecordBatch]:
            parts = [np.zeros((2, 0), np.int64), *(np.stack([c.to_numpy() for c in b.columns]) for b in batches)]
            rows = np.concatenate(parts, axis=1)
            if low:
                rows = rows[:, ~before(rows, low) & ((rows[0] != low[0]) | (rows[1] != low[1]))]
            if high:
                rows = rows[:, before(rows, high)]
            lower, equal = before(rows, pivot), (rows[0] == pivot[0]) & (rows[1] == pivot[1])
            values = [int(equal.sum()), *middle(rows[:, lower]), *middle(rows[:, ~lower & ~equal])]
            yield pa.RecordBatch.from_arrays([pa.array([v], pa.int64()) for v in values], names=[c.split()[0] for c in SPLIT.split(", ")])

        answers = keys.mapInArrow(split, SPLIT).collect()
        below, equal = sum(a.below for a in answers), sum(a.equal for a in answers)
        if below < n <= below + equal:
            return pivot
        if n <= below:
            high, medians = pivot, sorted((a.below_a, a.below_b, a.below) for a in answers if a.below)
        else:
            low, medians = pivot, sorted((a.above_a, a.above_b, a.above) for a in answers if a.above)
            n -= below + equal
        left = sum(size for *_, size in medians)
        passed = 0
        for *key, size in medians:
            passed += size
            if 2 * passed >= left:
                pivot = tuple(key)
                break
        if 16 * left <= written:
            a, b = (F.col(c) for c in keys.columns)
            kept = keys
            if low:
                kept = kept.where((a > low[0]) | (a == low[0]) & (b > low[1]))
            if high:
                kept = kept.where((a < high[0]) | (a == high[0]) & (b < high[1]))
            keys, written = staged(kept, "keys-left"), left
        written = written or left


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    min_words: int = 20,
    longest: int = 1,
    buckets: int = 10_000,
    seed: int = 2024,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Scores all ``docs`` by likeness to ``target`` and draws ``percent`` of those with enough words.

    Gives (key, n_features, weight, score, rank) for every document, all bigint; ``rank`` counts the
    drawn ones from the highest score, ties by the smaller id, and is null for the others. A null or
    empty text has no features and the weight 0. Rows that repeat an id take part each, with the
    same noise; rows without an id share one noise and come last among equals. Other columns play
    no part. An empty ``target`` only favours rare words; empty ``docs`` give an empty result.
    """
    gains = bucket_gains(bucket_counts(docs, text, longest, buckets), bucket_counts(target, text, longest, buckets))

    def weigh(value: str | None) -> tuple[int, int, int]:
        words, found = feature_buckets(value, longest, buckets)
        return words, len(found), int(gains[found].sum()) if found else 0

    weighed = docs.select(
        F.col(key).cast("bigint").alias(key),
        column_function(weigh, "struct<words:bigint,n_features:bigint,weight:bigint>")(text).alias("_w"),
    )
    scored = weighed.select(
        key, "_w.n_features", "_w.weight", (F.col("_w.weight") + gumbel_noise(F.col(key), seed)).alias("score"), (F.col("_w.words") >= min_words).alias("_fit")
    )
    scored = staged(scored, "scores")
    drawn = scored.where("_fit").count() * percent // 100
    undrawn = F.lit(None).cast("bigint").alias("rank")
    columns = [key, "n_features", "weight", "score"]
    if not drawn:
        return scored.select(*columns, undrawn)
    place = [-F.col("score"), F.coalesce(key, F.lit(2**63 - 1))]
    keys = scored.where("_fit").select(place[0].alias("a"), place[1].alias("b"))
    end = nth_key(keys, drawn)
    within = F.col("_fit") & ((place[0] < end[0]) | (place[0] == end[0]) & (place[1] <= end[1]))
    winners = numbered(scored.where(within).select(*columns), [*place, F.col("n_features")], "rank")
    # Rows equal to the last one drawn may be more than the draw holds.
    winners = winners.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return winners.union(scored.where(~within).select(*columns, undrawn))


def documents_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the ``documents``, drawn by their likeness to the ``benchmark`` texts."""
    return resample(table(spark, root, "documents"), table(spark, root, "benchmark"))
