"""Per-listing occupancy maintained from a stream of raw calendar files.

Structured Streaming reads new files from the calendar folder. Rows are
normalised like the batch cleaner, exact repeats are dropped with streaming
deduplication (state keyed by the whole normalised row, kept in the state
store under the checkpoint), rejected rows are filtered, and a streaming
aggregate keeps per-(city, listing) counts and date bounds. There is no
watermark: late rows for old dates still count, so state grows with the
distinct rows. RocksDB holds it on disk, unless the session names another
state store.

Progress (source offsets and state) lives in the checkpoint folder, so a
stopped query restarts where it stopped without losing or counting a row
twice. Each micro-batch replaces the result table as a whole, which makes
a replayed batch harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions import parse as P
from staylens.plans.cleaning import CALENDAR_COLUMNS, calendar_normalized, calendar_reject_reason

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

RESULT_COLUMNS = ["listing_id", "city", "n_days", "n_days_available", "n_days_unavailable",
                  "occupancy_rate_proxy", "first_date", "last_date"]


def occupancy_counts(raw_stream: DataFrame) -> DataFrame:
    """Streaming plan: normalise, drop exact repeats, reject, count per listing."""
    distinct = calendar_normalized(raw_stream).dropDuplicates(CALENDAR_COLUMNS)
    kept = distinct.where(calendar_reject_reason().isNull())
    typed = kept.select("city", "listing_id", P.parse_date(F.col("date")).alias("date"),
                        F.lower(F.col("available")).isin(P.CALENDAR_TRUE_TOKENS).alias("available"))
    return typed.groupBy("city", "listing_id").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.count_if(F.col("available")).alias("n_days_available"),
        F.count_if(~F.col("available")).alias("n_days_unavailable"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))


def run_calendar_stream(spark: SparkSession, source: str, checkpoint: str, output: str,
                        max_files_per_trigger: int | None = None, schema=None, available_now: bool = True,
                        max_batches: int | None = None, file_glob: str = "*.parquet"):
    """Start (or resume) the occupancy stream over the files in folder
    ``source`` whose names match ``file_glob``.

    With ``available_now`` the query processes every file present and stops.
    ``max_batches`` stops it earlier (after that many micro-batches), which
    models an interrupted run that a later call resumes from ``checkpoint``.
    """
    schema = schema or spark.read.option("pathGlobFilter", file_glob).parquet(source).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    counts = occupancy_counts(reader.parquet(source))

    def replace_result(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    if STATE_STORE not in spark.conf.getAll:
        spark.conf.set(STATE_STORE, ROCKSDB)
    writer = (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(replace_result))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if max_batches is None:
        query.awaitTermination()
    else:
        import time
        while query.isActive and (query.lastProgress is None or query.lastProgress["batchId"] + 1 < max_batches):
            time.sleep(0.2)
        query.stop()
    return query


def read_stream_result(spark: SparkSession, output: str) -> DataFrame:
    """The maintained occupancy table with its rates."""
    df = spark.read.parquet(output)
    return df.withColumn("occupancy_rate_proxy", F.col("n_days_unavailable") / F.col("n_days")) \
        .select(*RESULT_COLUMNS)
