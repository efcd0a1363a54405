"""Shares of sources in a mix."""

import pytest

from tallyframe.llm.mixing import block_quotas, cycling_weight, mix, take_mix, target_sizes


def slow_targets(sizes, weights, most=3):
    full, rest = set(), dict(sizes)
    while True:
        open_ = [s for s in sizes if s not in full]
        left = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        rest = {s: most * sizes[s] if s in full else left * weights[s] / sum(weights[o] for o in open_) for s in sizes}
        over = {s for s in open_ if rest[s] > most * sizes[s]}
        if not over:
            return rest
        full |= over


def test_targets_and_quotas(spark):
    sizes = {"a": 9000, "b": 10, "c": 700, None: 400, "e": 5000}
    weights = {"a": 1, "b": 2, "c": 3, None: 2, "e": 1}
    rows = [(s, n, weights[s]) for s, n in sizes.items()]
    targets = target_sizes(spark.createDataFrame(rows, "source string, source_size bigint, weight int"), 3)
    got = {r.source: r for r in block_quotas(targets, 100).collect()}
    assert {s: r.target for s, r in got.items()} == pytest.approx(slow_targets(sizes, weights))
    # Highest quotients, block by block.
    block = round(sum(sizes.values()) / 500)
    seats = dict.fromkeys(sizes, 0)
    for _ in range(round(sum(sizes.values()) / block)):
        seats[max(seats, key=lambda s: got[s].target / (2 * seats[s] + 1))] += 1
    assert {s: r.quota for s, r in got.items()} == {s: n * block for s, n in seats.items()}


def test_documents_add_up_to_the_targets(documents, words):
    docs = documents([(i, words(5 + i * 7 % 40)) for i in range(300)] + [(1000, None), (1001, ""), (7, words(9000)), (8, "a b"), (8, "a b")])
    rows = mix(docs, cycling_weight()).collect()
    assert len(rows) == docs.count() and all(0 <= r.taken <= 3 * r.size for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert sum(r.size for r in own) == own[0].source_size
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, rel=0.01)
    assert sorted(rows, key=str) == sorted(mix(docs, cycling_weight()).collect(), key=str)


def test_odd_tables(documents):
    assert mix(documents([(1, None), (2, "")]), cycling_weight()).where("taken <> 0").count() == 0
    assert mix(documents([(1, "a")]).where("false"), cycling_weight()).count() == 0
    assert [r.doc_id for r in take_mix(documents([(None, "a b"), (1, "a b"), (2, "")])).collect()] == [1]
