"""Tables of text corpora and tables kept between stages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.session import scratch_path
from staylens.sources.tables import table_path


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared scratch folder and read it back.

    The result no longer depends on what made it, so a lost executor costs a
    read and not the work before."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bucket(key: Column, n: int) -> Column:
    """crc32 of a key's text, modulo ``n``: a split that any tool can repeat."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % n


def join_totals(rows: DataFrame, totals: DataFrame, key: str) -> DataFrame:
    """Join rows to a table with one row per key and ``n``, the number of rows with that key.

    Keys without a total drop out. One key may hold most rows: those that hold a
    thousandth of all or more, at most a thousand keys, are broadcast, and only the
    others are shuffled. Both tables are read several times, so keep them before."""
    least = (totals.agg(F.sum("n")).first()[0] or 0) / 1000
    frequent = F.broadcast(totals.where(F.col("n") >= least))
    others = rows.join(frequent.select(key), key, "left_anti").join(totals.where(F.col("n") < least), key)
    return rows.join(frequent, key).unionByName(others)
