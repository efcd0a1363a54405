"""From raw documents to a training mix, in stages that are each written before the next reads them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.llm.common import staged, table
from tallyframe.llm.decontaminate import remove_passages
from tallyframe.llm.mixing import take_mix
from tallyframe.llm.passages import drop_repeats
from tallyframe.llm.quality import keep_good
from tallyframe.llm.simhash import keep_one_of_each_group


def quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps the documents that the quality classifier finds good."""
    return keep_good(docs, table(spark, root, "labels"))


def near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group of near-copies."""
    return keep_one_of_each_group(docs)


def repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cuts passages that an earlier document already has."""
    return drop_repeats(docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cuts passages of the benchmark's test items."""
    return remove_passages(docs, table(spark, root, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps the documents that the mix takes, and says how many words of each."""
    return take_mix(docs)


STAGES = [
    ("quality classifier", quality),
    ("near-copies", near_copies),
    ("repeated passages", repeats),
    ("benchmark passages", benchmark_passages),
    ("source mix", mix),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies the stages to the ``documents`` of a data root."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), f"corpus-{name.replace(' ', '-')}")
    return docs
