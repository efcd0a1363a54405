"""The corpus pipeline from end to end."""

import corpus_pipeline
import pytest

from tallyframe.llm.common import table
from tallyframe.llm.mixing import cycling_weight, mix


def test_stages_keep_the_columns_and_clean_documents(spark, data_dir):
    root = str(data_dir / "sf0.001")
    docs = left = table(spark, root, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = corpus_pipeline.staged(stage(spark, left, root), "left")
        assert left.columns == docs.columns
    assert 0.7 * docs.count() < left.count() < docs.count()
    mixed = corpus_pipeline.STAGES[-1][1](spark, left, root)
    assert mixed.columns == [*docs.columns, "taken"]
    rows = mixed.collect()
    ids = {r.doc_id for r in rows}
    assert len(ids) == len(rows) and all(r.taken > 0 for r in rows)
    # The sources' shares of what is left meet their targets.
    targets = {r.source: r.target for r in mix(left, cycling_weight()).collect()}
    taken = {source: sum(r.taken for r in rows if r.source == source) for source in targets}
    assert taken == pytest.approx(targets, rel=0.02)


def test_every_stage_takes_odd_tables(spark, data_dir, documents):
    root = str(data_dir / "sf0.001")
    odd = documents([(1, None), (2, ""), (2, ""), (None, None), (None, "a b c d"), (4, "Plain text, that stays as it is."), (4, "Plain text, that stays as it is.")])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert 4 in {r.doc_id for r in stage(spark, odd, root).collect()}
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, odd.where("false"), root).count() == 0
    assert {r.doc_id for r in corpus_pipeline.STAGES[-1][1](spark, odd, root).collect()} == {4}
