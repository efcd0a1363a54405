import re
from collections import Counter

import numpy as np

from tallyframe.llm.collocations import Keys, collocations, pack, unpack

DOCS = "doc_id bigint, text string, lang string, phrase string, n int, shard int"


def plain(rows, longest, min_count, top, percent):
    """The same phrases, counted in one dictionary per language."""
    phrases = {}
    for _, text, lang, *_ in rows:
        found = phrases.setdefault(lang or "und", Counter())
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            found.update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, found in phrases.items():
        n = sum(c for p, c in found.items() if len(p) == 1)
        candidates = {p: a for p, a in found.items() if len(p) > 1 and a >= min_count}
        best = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and 100 * b >= percent * a and any(q[i : i + len(p)] == p for i in range(len(q))) for q, b in candidates.items()):
                continue
            cuts = [(1000 * a * n // (found[p[:k]] * found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p))]
            score, _, left, right = min(cuts)
            best.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(best)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(out)


def made_up_docs(rng):
    common = ["in spite of the rain", "New York City", "x y", "Ähre im Wind"]
    rows = []
    for i in range(300):
        parts = [rng.choice(common) if rng.random() < 0.4 else f"w{rng.zipf(1.6) % 40}" for _ in range(rng.integers(0, 40))]
        text = "".join(p + rng.choice([" ", "  ", "\t", ", ", ".", "\n"], p=[0.7, 0.1, 0.05, 0.05, 0.05, 0.05]) for p in parts)
        rows.append((i, text, [None, "en", "de"][i % 3], "x", 1, 2))
    return rows


def test_phrases_equal_a_plain_count(spark):
    rows = made_up_docs(np.random.default_rng(4))
    rows += [(300, None, "en", "", 0, 0), (301, "", "fr", "", 0, 0), (302, "a b " * 50_000, "en", "", 0, 0), rows[3], rows[3]]
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    for percent, top in ((100, 25), (60, 1000)):
        got = collocations(docs, 5, 6, top, percent)
        assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        assert sorted(map(tuple, got.collect())) == plain(rows, 5, 6, top, percent)


def test_no_frequent_phrases(spark):
    assert collocations(spark.createDataFrame([], DOCS)).count() == 0
    assert collocations(spark.createDataFrame([(1, "a b", "en", "", 0, 0)], DOCS)).count() == 0


def test_keys_can_be_read_back():
    rng = np.random.default_rng(5)
    for upper, lower, runs in ((32, 32, 9), (1, 1, 5), (17, 14, 6)):
        keys = Keys(upper, lower, runs)
        first, last = (np.append(rng.integers(0, 2**bits, 500, np.uint64), np.uint64(2**bits - 1)) for bits in (upper, lower))
        scattered = np.unique(keys.scatter(first, last))
        parts = [keys.join(run, rest) for run, _, rest in keys.split(scattered)]
        assert (np.concatenate(parts) == scattered).all()
        assert set(keys.gather(scattered).tolist()) == {int(f) << lower | int(l) for f, l in zip(first, last)}


def test_numbers_are_packed_tightly():
    for values in ([], [0], [255, 256], [2**64 - 1, 0, 7]):
        packed = pack(np.array(values, np.uint64))
        assert unpack(packed).tolist() == values
    assert len(pack(np.arange(200))) == 201
