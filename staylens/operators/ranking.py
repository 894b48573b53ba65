"""Ranking building blocks that stay distributed when one group is huge.

A plain ``row_number()`` over ``Window.partitionBy(group)`` sends every row of
a group to one task. Markets, strata and columns can each hold a third of a
table, so the helpers here split a group before ranking it:

* ``top_k_per_group`` ranks inside (group, salt) first and keeps k rows per
  salt, then ranks the at most ``k * salts`` survivors per group. The k best
  rows of a group are always among the k best of each of its slices.
* ``ordinal_within`` numbers every row of a group when the first ordering key
  is a uniform hash: the key's high bits give ordered buckets, bucket sizes
  give offsets, and rows are numbered inside (group, bucket).
* ``global_ordinal`` numbers all rows of a table in a total order with a
  range-partitioned sort and per-partition offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(xs) -> list[Column]:
    return [F.col(x) if isinstance(x, str) else x for x in xs]


def top_k_per_group(df: DataFrame, by, order, k: int, salt_key, out: str = "rank",
                    salts: int = 64) -> DataFrame:
    """Keep the first ``k`` rows of each group under ``order`` and number them 1..k.

    ``order`` must be a total order (end it with a unique key) so the result
    is deterministic. ``salt_key`` (plain columns, e.g. the row's key) spreads
    one group over ``salts`` slices for the first pass.
    """
    by_c, order_c = _cols(by), _cols(order)
    salt_src = _cols(salt_key)
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*[F.coalesce(c.cast("string"), F.lit("\u0000"))
                                                         for c in salt_src]), F.lit(salts)))
    w1 = Window.partitionBy(*by_c, F.col("_salt")).orderBy(*order_c)
    first = salted.withColumn("_r1", F.row_number().over(w1)).where(F.col("_r1") <= k)
    w2 = Window.partitionBy(*by_c).orderBy(*order_c)
    return (first.withColumn(out, F.row_number().over(w2)).where(F.col(out) <= k)
            .drop("_salt", "_r1"))


def ordinal_within(df: DataFrame, by, hash_key: str, order, out: str = "position",
                   buckets: int = 1024, key_bits: int = 32) -> DataFrame:
    """Number rows 0..n-1 within each group, ordered by ``order``.

    ``order`` must start with ``hash_key``, a non-negative integer spread
    uniformly over [0, 2**key_bits). Adds ``out`` and ``_group_size``.
    """
    by_c = _cols(by)
    bucket = F.floor(F.col(hash_key) * F.lit(buckets) / F.lit(float(2 ** key_bits))).cast("int")
    tagged = df.withColumn("_bucket", bucket)
    sizes = tagged.groupBy(*by_c, F.col("_bucket")).agg(F.count(F.lit(1)).alias("_bucket_n"))
    before = Window.partitionBy(*by_c).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by_c)
    offsets = sizes.select(*by_c, "_bucket",
                           F.coalesce(F.sum("_bucket_n").over(before), F.lit(0)).alias("_offset"),
                           F.sum("_bucket_n").over(whole).alias("_group_size"))
    keys = [c if isinstance(c, str) else None for c in by]
    join_keys = [k for k in keys if k is not None] + ["_bucket"]
    local = Window.partitionBy(*by_c, F.col("_bucket")).orderBy(*_cols(order))
    numbered = tagged.withColumn("_local", F.row_number().over(local) - 1)
    return (numbered.join(offsets, join_keys, "inner")
            .withColumn(out, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_bucket", "_local", "_offset"))


def global_ordinal(df: DataFrame, order, out: str = "ordinal", partitions: int | None = None) -> DataFrame:
    """Number all rows 1..n in the total order ``order``.

    The sort is range partitioned, so each task numbers one key range; a tiny
    table of per-partition counts turns local numbers into global ones. The
    sorted rows are checkpointed first, so both uses read the same partitions
    even if an executor is lost in between.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *_cols(order)).sortWithinPartitions(*_cols(order))
              .withColumn("_pid", F.spark_partition_id()))
    from staylens.session import ensure_checkpoint_dir
    ensure_checkpoint_dir(spark)
    ranged = ranged.checkpoint(eager=True)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = Window.partitionBy("_pid").orderBy(*_cols(order))
    return (ranged.withColumn("_local", F.row_number().over(local))
            .join(F.broadcast(offsets), "_pid")
            .withColumn(out, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_pid", "_local", "_offset"))


def unpivot_columns(df: DataFrame, ids, columns, name: str = "column_name", value: str = "value",
                    value_type: str = "double") -> DataFrame:
    """Long form of ``columns`` (cast to ``value_type``) keyed by ``ids``."""
    cast = df.select(*_cols(ids), *[F.col(c).cast(value_type).alias(c) for c in columns])
    return cast.unpivot(ids, list(columns), name, value)
