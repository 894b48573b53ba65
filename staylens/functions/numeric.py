"""Numeric column helpers shared by the analyses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_even(c, digits: int) -> Column:
    """Round half to even, the convention of the published tables."""
    return F.bround(_col(c), digits)


def clip(c, lo=None, hi=None) -> Column:
    """Clip into [lo, hi]; NULL stays NULL (unlike greatest/least)."""
    c = _col(c)
    out = c
    if lo is not None:
        out = F.when(c < F.lit(lo), F.lit(lo)).otherwise(out)
    if hi is not None:
        out = F.when(c > F.lit(hi), F.lit(hi)).otherwise(out)
    return F.when(c.isNull(), F.lit(None)).otherwise(out)


def safe_div(a, b) -> Column:
    """a / b, NULL when b is 0 or NULL."""
    return F.try_divide(_col(a), _col(b))


def pearson(a, b) -> Column:
    """Pearson correlation over pairwise-complete rows, NULL when a side is
    constant or fewer than two rows are present (never raises)."""
    a, b = _col(a), _col(b)
    both = a.isNotNull() & b.isNotNull()
    x = F.when(both, a)
    y = F.when(both, b)
    sxy = F.regr_sxy(y, x)
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)
    return F.when((sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))


def average_rank(df: DataFrame, value: str, out: str, partition_by=None,
                 descending: bool = True) -> DataFrame:
    """Rank where ties share the mean of their positions, truncated to an int.

    NULL values get a NULL rank and do not take positions. Meant for small
    (already aggregated) tables, or with ``partition_by`` on large ones.
    """
    order = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    parts = [F.col(p) for p in (partition_by or [])]
    w = Window.partitionBy(*parts).orderBy(order)
    wt = Window.partitionBy(*parts, F.col(value))
    r = F.rank().over(w) + (F.count(F.lit(1)).over(wt) - 1) / 2.0
    return df.withColumn(out, F.when(F.col(value).isNotNull(), F.floor(r).cast("int")))


def minmax_scaled(c, lo, hi, constant_value: float = 0.5) -> Column:
    """(x - lo) / (hi - lo); ``constant_value`` when the range is zero or NULL."""
    c = _col(c)
    rng = _col(hi) - _col(lo)
    return F.when(rng.isNull() | (rng == 0) | c.isNull(), F.lit(constant_value)).otherwise((c - _col(lo)) / rng)


def minmax_scale(df: DataFrame, columns, suffix: str = "_scaled", partition_by=None,
                 constant_value: float = 0.5) -> DataFrame:
    """Min-max scale columns across rows (or within partitions).

    Uses an unpartitioned window when ``partition_by`` is empty, so callers
    apply it to small, already aggregated tables only.
    """
    w = Window.partitionBy(*[F.col(p) for p in (partition_by or [])])
    for c in columns:
        df = df.withColumn(c + suffix, minmax_scaled(c, F.min(c).over(w), F.max(c).over(w), constant_value))
    return df


def md5_rank_key(*parts) -> Column:
    """Integer from the first eight hex digits of md5 of the parts joined by ':'.

    A seeded, partitioning-independent ordering key: the same value comes out
    of any engine that implements md5, so samples and splits are reproducible.
    """
    text = F.concat_ws(":", *[p if isinstance(p, Column) else F.lit(str(p)) for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
