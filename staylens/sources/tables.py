"""Readers for the marketplace tables stored as Parquet under one root folder.

Each table lives at ``<root>/<name>.parquet`` (a file or a folder of parts).
Readers return lazy DataFrames; Catalyst prunes the columns a plan does not
use and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LISTINGS = "rental_listings"
EARLIER_LISTINGS = "earlier_listings"
CALENDAR = "listing_calendar"
REVIEWS = "guest_reviews"
PAGES = "stored_pages"
MARKETS = "market_facts"
LEXICON = "polarity_words"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table, with the file layout's own partitions.

    Whoever runs a job on files of a single row group can have them dealt out
    after the scan, by setting ``spark.staylens.scanPartitions``."""
    df = spark.read.parquet(table_path(root, name))
    partitions = spark.conf.get("spark.staylens.scanPartitions", None)
    return df.repartition(int(partitions)) if partitions else df


def raw_listings(spark, root) -> DataFrame:
    return read_table(spark, root, LISTINGS)


def earlier_listings(spark, root) -> DataFrame:
    return read_table(spark, root, EARLIER_LISTINGS)


def raw_calendar(spark, root) -> DataFrame:
    return read_table(spark, root, CALENDAR)


def raw_reviews(spark, root) -> DataFrame:
    return read_table(spark, root, REVIEWS)


def stored_pages(spark, root) -> DataFrame:
    return read_table(spark, root, PAGES)


def market_facts(spark, root) -> DataFrame:
    return read_table(spark, root, MARKETS)


def polarity_words(spark, root) -> DataFrame:
    return read_table(spark, root, LEXICON)
