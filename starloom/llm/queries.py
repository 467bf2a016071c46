"""Jobs over stored tables: each applies one operator with production settings to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import (
    clustering,
    credentials,
    decontamination,
    html,
    language_model,
    mixing,
    near_copies,
    pieces,
    pii,
    quality,
    sharding,
    urls,
)
from starloom.sources.tables import load_table


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that a document contains."""
    return decontamination.find_leaks(load_table(spark, tables_dir, "documents"),
                                      load_table(spark, tables_dir, "benchmark"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    return pii.find_personal_data(load_table(spark, tables_dir, "documents"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality counts and the verdict of every document."""
    return quality.judge(load_table(spark, tables_dir, "documents"), load_table(spark, tables_dir, "labels"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and greedy word pieces of every document."""
    return pieces.count_pieces(load_table(spark, tables_dir, "documents"))


def text_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log probability of every document, under word frequencies and under the trained model."""
    return language_model.score_documents(load_table(spark, tables_dir, "documents"))


def near_copy_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of similar documents that every document belongs to, and its number of links."""
    return near_copies.join_near_copies(load_table(spark, tables_dir, "documents"))


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document."""
    return credentials.find_secrets(load_table(spark, tables_dir, "documents"))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mix by source weights takes of every document."""
    docs = load_table(spark, tables_dir, "documents")
    return mixing.plan_mix(docs).select("doc_id", "size", "source_size", "target", "taken", "passes", "in_shards")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document among eight shards, and its shard among nine."""
    placed = sharding.assign_shards(load_table(spark, tables_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return urls.judge_urls(load_table(spark, tables_dir, "pages"))


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page, without menus, adverts, notices and comments."""
    return html.extract_text(load_table(spark, tables_dir, "pages"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every embedding and how tight the clusters are."""
    return clustering.cluster_vectors(load_table(spark, tables_dir, "embeddings"))
