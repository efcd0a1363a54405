import math
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np

from tallyframe.llm.resample import nth_key, resample


def plain(docs, target, percent, min_words, buckets, seed):
    """The same draw, with everything in one list."""

    def features(text):
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered)

    def counts(texts):
        return Counter(zlib.crc32(w.encode()) % buckets for t in texts for w in features(t))

    s, t = counts(d[1] for d in docs), counts(d[1] for d in target)
    all_s, all_t = s.total(), t.total()
    rows = []
    for key, text in docs:
        words = features(text)
        weight = 0
        for w in words:
            b = zlib.crc32(w.encode()) % buckets
            weight += math.floor(1000 * math.log((t[b] + 1) * (all_s + buckets) / ((s[b] + 1) * (all_t + buckets))))
        h = int(sha256(f"{seed}:{key}".encode()).hexdigest()[:8], 16)
        rows.append([key, len(words), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    fit = sorted((r for r in rows if r[1] >= min_words), key=lambda r: (-r[3], r[0], r[1]))
    for place, row in enumerate(fit[: len(fit) * percent // 100], 1):
        row[4] = place
    return sorted(map(repr, map(tuple, rows)))


def test_draw_equals_a_plain_one(spark):
    rng = np.random.default_rng(1)
    docs = [(i, " ".join(f"W{w}é" for w in rng.zipf(1.5, rng.integers(0, 30)) % 50)) for i in range(400)]
    docs += [(7, docs[7][1]), (900, None), (901, ""), (902, "Straße, İ 7x " * 20_000), (-3, docs[1][1])]
    target = [("a", "W1é w2é, w3é"), ("b", None)]
    frame = spark.createDataFrame(docs, "doc_id bigint, text string").selectExpr("*", "1 AS score", "2 AS rank", "3 AS _fit")
    got = resample(frame.repartition(5), spark.createDataFrame(target, "item_id string, text string"), 30, 4, 1, 97, 5)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(repr(tuple(r)) for r in got.collect()) == plain(docs, target, 30, 4, 97, 5)


def test_runs_of_words_are_features_too(spark):
    docs = spark.createDataFrame([(1, "a b c"), (None, "a b"), (None, None)], "doc_id bigint, text string")
    got = resample(docs, docs, percent=100, min_words=2, longest=2).orderBy("n_features").collect()
    assert [(r.n_features, r.rank is None) for r in got] == [(0, True), (3, False), (5, False)]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert resample(docs, docs).count() == 0


def test_nth_key_among_ties(spark):
    rng = np.random.default_rng(2)
    rows = [(int(a), int(b)) for a, b in zip(rng.integers(-5, 5, 3000), rng.integers(0, 40, 3000))]
    keys = spark.createDataFrame(rows, "a bigint, b bigint").repartition(7)
    for n in (1, 1499, 3000):
        assert nth_key(keys, n) == sorted(rows)[n - 1]
