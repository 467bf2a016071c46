"""Turn raw documents into a training corpus: filter, deduplicate, decontaminate, mix and shard.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it
passes on.  :func:`run` applies them in turn and writes every stage's result
to the shared checkpoint folder, so a lost executor never sends the work
back to the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.llm import decontamination, mixing, near_copies, quality, sharding
from starloom.session import materialize
from starloom.sources.tables import load_table


def reject_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules certified on ``labels``."""
    return quality.keep_good(docs, load_table(spark, tables_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group of similar ones."""
    return near_copies.one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without any item of ``benchmark``."""
    return decontamination.without_leaks(docs, load_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents of the mix, repeated as often as their source's target asks."""
    return mixing.mixed_documents(docs).select(*docs.columns)


def assign_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents with the shard they belong to."""
    return sharding.with_shards(docs)


STAGES = [
    ("quality rules", reject_low_quality),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("shards", assign_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training corpus from the table ``documents``."""
    docs = load_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
