"""Long closures in the calendar, which are more likely a host's own blocks than stays."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Closed nights in a row that make a host block.
BLOCK_NIGHTS = 90


def night_runs(calendar: DataFrame) -> DataFrame:
    """Each listing's runs of consecutive nights that are all closed or all open.

    A night is a distinct date and counts as closed if no row has it open. A date
    without rows ends a run. Rows of one date are united before any night moves to its
    listing's task, so a listing with millions of rows brings no more than its dates."""
    nights = calendar.groupBy("city", "listing_id", "date").agg((~F.max("available")).alias("closed"))
    place = F.row_number().over(Window.partitionBy("city", "listing_id", "closed").orderBy("date"))
    return (nights.withColumn("run", F.date_sub("date", place)).groupBy("city", "listing_id", "closed", "run")
            .agg(F.min("date").alias("first_night"), F.max("date").alias("last_night"), F.count("*").alias("nights")).drop("run"))


def adjusted_occupancy(runs: DataFrame, block_nights: int = BLOCK_NIGHTS) -> DataFrame:
    """Occupancy per listing with and without closures of ``block_nights`` or more."""
    closed = F.when(F.col("closed"), F.col("nights")).otherwise(0)
    per_listing = runs.groupBy("city", "listing_id").agg(
        F.sum("nights").alias("nights"), F.sum(closed).alias("closed_nights"), F.max(closed).alias("longest_run"),
        F.sum(F.when(closed >= block_nights, closed).otherwise(0)).alias("blocked_nights"))
    return per_listing.withColumns({
        "raw_occupancy": F.col("closed_nights") / F.col("nights"),
        "adjusted_occupancy": F.try_divide(F.col("closed_nights") - F.col("blocked_nights"), F.col("nights") - F.col("blocked_nights"))})
