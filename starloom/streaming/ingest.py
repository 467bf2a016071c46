"""Incremental ingestion of extract files as they arrive.

Each micro-batch keeps, per order line, its first readable export
(smallest ``src_row``), drops ids already ingested by earlier batches and
quarantines lines whose order date does not read.  Both outputs are written
as the batch's own partition with a dynamic overwrite, so a batch replayed
after a restart replaces its earlier attempt instead of adding to it, and
the stream checkpoint records which files were consumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from starloom.functions import try_parse_export_time
from starloom.operators.relational import first_per_key
from starloom.schema import EXTRACT_NAMES, EXTRACT_SCHEMA
from starloom.sources.versioned import path_exists

BATCH = "batch_id"
_STORED = T.StructType([*EXTRACT_SCHEMA.fields, T.StructField(BATCH, T.LongType())])


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn(BATCH, F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH).parquet(path))


def start_extract_ingest(spark: SparkSession, source_dir: str, target: str, quarantine: str, checkpoint: str,
                         files_per_batch: int = 1000, available_now: bool = True) -> StreamingQuery:
    """Start ingesting extract files under ``source_dir`` into ``target``.

    Every micro-batch looks up all ids ingested before, so files that arrived
    together are taken together.
    """
    lines = spark.readStream.schema(EXTRACT_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)

    def ingest(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        parsed = batch.withColumn("_t", try_parse_export_time(F.col("order_date")))
        _write_batch(parsed.where(F.col("_t").isNull()).select(*EXTRACT_NAMES), quarantine, batch_id)
        fresh = first_per_key(parsed.where(F.col("_t").isNotNull()).select(*EXTRACT_NAMES), ["order_item_id"])
        if path_exists(s, target):
            # Batches without a readable line leave no file, so the columns are declared.
            seen = s.read.schema(_STORED).parquet(target).where(F.col(BATCH) < batch_id).select("order_item_id")
            fresh = fresh.join(seen, "order_item_id", "left_anti")
        _write_batch(fresh, target, batch_id)

    writer = lines.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def ingested(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(_STORED).parquet(target).select(*EXTRACT_NAMES)
