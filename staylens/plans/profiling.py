"""Profiling and data-quality jobs over the raw and clean listing tables.

Per-column statistics are computed in one aggregate over the table (one
expression per column), not one job per column. Where a statistic needs the
values themselves (distinct counts, most frequent values) the table is
unpivoted to (column, value) and reduced with a partial aggregate, so the
shuffle carries distinct values, not rows; top values are cut with the
salted two-stage top-k so a high-cardinality column never lands in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions import parse as P
from staylens.functions.numeric import pearson
from staylens.operators.percentiles import exact_percentiles
from staylens.operators.ranking import top_k_per_group

NUMERIC_TYPES = ("tinyint", "smallint", "int", "bigint", "float", "double")
ID_COLUMNS = ("id", "host_id", "scrape_id")


def _is_numeric(dtype: str) -> bool:
    return dtype in NUMERIC_TYPES or dtype.startswith("decimal")


def _text_values(df: DataFrame) -> DataFrame:
    """(column_name, value) for every non-NULL cell, rendered as text."""
    cols = [c for c, _ in df.dtypes]
    cast = df.select(*[F.col(c).cast("string").alias(c) for c in cols])
    long = cast.unpivot([], cols, "column_name", "value")
    return long.where(F.col("value").isNotNull())


def _value_counts(df: DataFrame) -> DataFrame:
    return _text_values(df).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def _top_values(counts: DataFrame, k: int) -> DataFrame:
    """(column_name, top array) of the k most frequent values, ties by value."""
    top = top_k_per_group(counts, ["column_name"], [F.col("n").desc(), F.col("value")], k,
                          salt_key=["value"], out="_r")
    return top.groupBy("column_name").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_r", "value"))), lambda s: s["value"]).alias("top"))


def listing_column_profile(raw: DataFrame, max_distinct: int = 100, k: int = 10) -> DataFrame:
    """Per raw column: type, distinct and missing counts, and its most frequent
    values when it has fewer than ``max_distinct`` distinct values."""
    spark = raw.sparkSession
    types = spark.createDataFrame([(c, t) for c, t in raw.dtypes], "column_name string, data_type string")
    missing = raw.select(*[F.count_if(F.col(c).isNull()).alias(c) for c in raw.columns])
    missing = missing.unpivot([], raw.columns, "column_name", "missing_count")
    counts = _value_counts(raw)
    distinct = counts.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_count"))
    small = counts.join(F.broadcast(distinct.where(F.col("distinct_count") < max_distinct)), "column_name",
                        "left_semi")
    top = _top_values(small, k)
    out = (types.join(missing, "column_name", "left").join(distinct, "column_name", "left")
           .join(top, "column_name", "left"))
    return out.select("column_name", "data_type",
                      F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count"),
                      F.col("missing_count").cast("bigint"),
                      F.coalesce("top", F.array().cast("array<string>")).alias("top_values"))


def _missing(c: str, dtype: str) -> Column:
    if dtype == "string":
        return F.col(c).isNull() | (P.trim_ws(F.col(c)) == "")
    return F.col(c).isNull()


def listing_null_profile(raw: DataFrame, market_threshold: float = 1.0,
                         overall_threshold: float = 30.0) -> DataFrame:
    """Share of missing cells per column and market, plus city = 'ALL'."""
    cols = raw.columns
    per_city = raw.groupBy(F.col("city").alias("_city")).agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(_missing(c, t)).alias(f"m_{i}") for i, (c, t) in
                                            enumerate(raw.dtypes)])
    long = per_city.select(F.col("_city").alias("city"), F.col("_rows").alias("rows"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"m_{i}").alias("missing")) for i, c in enumerate(cols)]))
        .alias("_s")).select("city", "rows", "_s.*")
    total = long.groupBy("column_name").agg(F.sum("rows").alias("rows"), F.sum("missing").alias("missing")) \
        .withColumn("city", F.lit("ALL"))
    both = long.select("column_name", "city", "rows", "missing").unionByName(
        total.select("column_name", "city", "rows", "missing"))
    pct = 100.0 * F.col("missing") / F.col("rows")
    is_all = F.col("city") == "ALL"
    return both.select(
        "column_name", "city", F.col("rows").cast("bigint"), F.col("missing").cast("bigint"),
        pct.alias("null_pct"),
        (~is_all & (pct > market_threshold)).alias("flag_market"),
        (is_all & (pct >= overall_threshold)).alias("flag_overall"))


QUARTILES = [0.25, 0.5, 0.75]
DATE_SUFFIXES = ("_date", "_scraped", "_since", "_review")


def listing_typed_profile(raw: DataFrame, date_share: float = 0.95, numeric_share: float = 0.90) -> DataFrame:
    """Classify each raw column as date, numeric or text and summarise it.

    Kinds come from one pass of parse counts; the summaries from a second
    pass, with exact quartiles of the numeric columns."""
    spark = raw.sparkSession
    cols = raw.columns

    def as_text(c):
        return P.trim_ws(F.col(c).cast("string"))

    def as_number(c):
        v = as_text(c).try_cast("double")
        return F.when(~F.isnan(v), v)

    def as_day(c):
        t = as_text(c)
        return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(t, "yyyy-MM-dd"))

    shares = raw.agg(F.count(F.lit(1)).alias("_rows"),
                     *[F.count(as_day(c)).alias(f"d_{i}") for i, c in enumerate(cols)],
                     *[F.count(as_number(c)).alias(f"n_{i}") for i, c in enumerate(cols)]).first()
    rows = shares["_rows"] or 0
    kinds = {}
    for i, c in enumerate(cols):
        if c.endswith(DATE_SUFFIXES) or (rows and shares[f"d_{i}"] >= date_share * rows):
            kinds[c] = "date"
        elif rows and shares[f"n_{i}"] >= numeric_share * rows:
            kinds[c] = "numeric"
        else:
            kinds[c] = "text"
    numeric = {f"q_{i}": as_number(c).alias(f"q_{i}") for i, c in enumerate(cols) if kinds[c] == "numeric"}
    exprs = [F.count(F.col(c)).alias(f"nn_{i}") for i, c in enumerate(cols)]
    for i, c in enumerate(cols):
        if kinds[c] == "numeric":
            exprs += [F.min(as_number(c)).alias(f"min_{i}"), F.max(as_number(c)).alias(f"max_{i}")]
        elif kinds[c] == "date":
            exprs += [F.min(as_day(c)).alias(f"mind_{i}"), F.max(as_day(c)).alias(f"maxd_{i}")]
    stats = raw.agg(*exprs)
    if numeric:
        # One row on either side.
        stats = stats.join(exact_percentiles(raw.select(*numeric.values()), [], {q: QUARTILES for q in numeric}), how="left")
    rows_out = []
    for i, c in enumerate(cols):
        k = kinds[c]
        num = k == "numeric"
        dt = k == "date"
        rows_out.append(F.struct(
            F.lit(c).alias("column_name"), F.lit(k).alias("kind"), F.col(f"nn_{i}").cast("bigint").alias("non_null"),
            (F.col(f"min_{i}") if num else F.lit(None).cast("double")).alias("min"),
            (F.col(f"q_{i}")[0] if num else F.lit(None).cast("double")).alias("p25"),
            (F.col(f"q_{i}")[1] if num else F.lit(None).cast("double")).alias("p50"),
            (F.col(f"q_{i}")[2] if num else F.lit(None).cast("double")).alias("p75"),
            (F.col(f"max_{i}") if num else F.lit(None).cast("double")).alias("max"),
            (F.col(f"mind_{i}") if dt else F.lit(None).cast("date")).alias("min_date"),
            (F.col(f"maxd_{i}") if dt else F.lit(None).cast("date")).alias("max_date")))
    summary = stats.select(F.explode(F.array(*rows_out)).alias("_s")).select("_s.*")
    top = _top_values(_value_counts(raw), 3)
    del spark
    return summary.join(top, "column_name", "left").select(
        "column_name", "kind", "non_null", "min", "p25", "p50", "p75", "max", "min_date", "max_date",
        F.coalesce("top", F.array().cast("array<string>")).alias("top3"))


def listing_outlier_rates(raw: DataFrame, k: int = 20, fence: float = 1.5, min_values: int = 5,
                          exclude=ID_COLUMNS) -> DataFrame:
    """Numeric columns ranked by the share of rows outside the IQR fences."""
    cols = [c for c, t in raw.dtypes if _is_numeric(t) and c not in exclude]
    quartiles = exact_percentiles(raw, [], {c: [0.25, 0.75] for c in cols}).toDF(*[f"q_{i}" for i in range(len(cols))])
    bounds = quartiles.join(raw.agg(*[F.count(F.col(c)).alias(f"n_{i}") for i, c in enumerate(cols)]))
    flagged = raw.crossJoin(F.broadcast(bounds))
    exprs = []
    for i, c in enumerate(cols):
        q1, q3 = F.col(f"q_{i}")[0], F.col(f"q_{i}")[1]
        iqr = q3 - q1
        v = F.col(c).cast("double")
        out = (iqr > 0) & ((v < q1 - fence * iqr) | (v > q3 + fence * iqr))
        exprs.append(F.count_if(out).alias(f"o_{i}"))
    counts = flagged.agg(F.count(F.lit(1)).alias("_rows"), *exprs,
                         *[F.first(f"n_{i}").alias(f"n_{i}") for i in range(len(cols))])
    long = counts.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"o_{i}").alias("outliers"), F.col(f"n_{i}").alias("_n"))
        for i, c in enumerate(cols)])).alias("_s")).select("_rows", "_s.*")
    kept = long.where(F.col("_n") >= min_values).select(
        "column_name", F.col("outliers").cast("bigint"),
        (100.0 * F.col("outliers") / F.col("_rows")).alias("outlier_pct"))
    best = kept.orderBy(F.col("outlier_pct").desc(), F.col("column_name")).limit(k)
    from pyspark.sql import Window
    w = Window.orderBy(F.col("outlier_pct").desc(), F.col("column_name"))
    return best.withColumn("rank", F.row_number().over(w).cast("int"))


CALENDAR_RULES = [
    ("price_nonpositive", "price <= 0"),
    ("price_over_5000", "price > 5000"),
    ("min_nights_at_cap", "minimum_nights = 1125"),
    ("max_nights_at_cap", "maximum_nights = 1125"),
    ("min_over_max", "minimum_nights > maximum_nights"),
    ("date_before_window", "date < DATE'2025-06-01'"),
]


def calendar_rule_violations(clean_cal: DataFrame, rules=None) -> DataFrame:
    """Per (market, rule): clean calendar rows breaking the rule, and their share."""
    rules = rules or CALENDAR_RULES
    agg = clean_cal.groupBy("city").agg(F.count(F.lit(1)).alias("_rows"),
                                        *[F.count_if(F.expr(cond)).alias(name) for name, cond in rules])
    long = agg.unpivot(["city", "_rows"], [n for n, _ in rules], "rule", "violations")
    return long.select("city", "rule", F.col("violations").cast("bigint"),
                       (F.col("violations") / F.col("_rows")).alias("share"))


def amenities_json_quality(raw: DataFrame) -> DataFrame:
    """Status of each listing's amenities text as a JSON list, and list lengths."""
    a = F.col("amenities")
    parsed = F.try_parse_json(a)
    status = (F.when(a.isNull(), "null")
              .when(P.trim_ws(a) == "", "empty")
              .when(parsed.isNull(), "malformed")
              .when(F.schema_of_variant(parsed).startswith("ARRAY"), "ok")
              .otherwise("not_a_list"))
    tagged = raw.select(status.alias("status"), F.json_array_length(a).alias("_len"))
    st = tagged.groupBy("status").agg(F.count(F.lit(1)).alias("count"))
    ln = tagged.where(F.col("status") == "ok").groupBy("_len").agg(F.count(F.lit(1)).alias("count"))
    total = tagged.agg(F.count(F.lit(1)).alias("_all"), F.count_if(F.col("status") == "ok").alias("_ok"))
    rows = (st.select(F.lit("status").alias("measure"), F.col("status").alias("value"), "count")
            .unionByName(ln.select(F.lit("length").alias("measure"), F.col("_len").cast("string").alias("value"),
                                   "count")))
    return rows.crossJoin(F.broadcast(total)).select(
        "measure", "value", "count",
        F.when(F.col("measure") == "status", F.col("count") / F.col("_all"))
        .otherwise(F.col("count") / F.col("_ok")).alias("share"))


def occupancy_proxy_mismatch(master: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Listings whose calendar occupancy disagrees with their own availability."""
    checked = master.where(F.col("occupancy_rate_proxy").isNotNull() & F.col("availability_365").isNotNull()) \
        .withColumn("_gap", F.col("occupancy_rate_proxy") - (365 - F.col("availability_365")) / 365.0)

    def summary(df):
        return df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.abs("_gap") > tolerance).alias("mismatches"),
                      F.max(F.abs("_gap")).alias("max_abs_gap"), F.avg("_gap").alias("mean_gap"))

    per_city = checked.groupBy("city").agg(F.count(F.lit(1)).alias("rows"),
                                           F.count_if(F.abs("_gap") > tolerance).alias("mismatches"),
                                           F.max(F.abs("_gap")).alias("max_abs_gap"), F.avg("_gap").alias("mean_gap"))
    both = per_city.unionByName(summary(checked).withColumn("city", F.lit("ALL")))
    return both.select("city", "rows", "mismatches", F.try_divide(F.col("mismatches"), F.col("rows")).alias("share"),
                       "max_abs_gap", "mean_gap")


def listing_summary_statistics(listings: DataFrame, exclude=("id", "host_id")) -> DataFrame:
    """Count, missing, mean, sample std, min, quartiles and max per numeric column."""
    cols = [c for c, t in listings.dtypes if _is_numeric(t) and c not in exclude]
    quartiles = exact_percentiles(listings, [], {c: QUARTILES for c in cols}).toDF(*[f"q_{i}" for i in range(len(cols))])
    exprs = []
    for i, c in enumerate(cols):
        v = F.col(c).cast("double")
        exprs += [F.count(v).alias(f"n_{i}"), F.count_if(v.isNull()).alias(f"m_{i}"), F.avg(v).alias(f"a_{i}"),
                  F.stddev_samp(v).alias(f"s_{i}"), F.min(v).alias(f"lo_{i}"), F.max(v).alias(f"hi_{i}")]
    agg = listings.agg(*exprs).join(quartiles, how="left")
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"n_{i}").alias("count"), F.col(f"m_{i}").alias("missing"),
                     F.col(f"a_{i}").alias("mean"),
                     F.when(F.col(f"n_{i}") >= 2, F.col(f"s_{i}")).alias("std"), F.col(f"lo_{i}").alias("min"),
                     F.col(f"q_{i}")[0].alias("p25"), F.col(f"q_{i}")[1].alias("p50"),
                     F.col(f"q_{i}")[2].alias("p75"), F.col(f"hi_{i}").alias("max"))
            for i, c in enumerate(cols)]
    return agg.select(F.explode(F.array(*rows)).alias("_s")).select("_s.*")


SHAPE_QUANTILES = [("p1", 0.01), ("p5", 0.05), ("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p95", 0.95),
                   ("p99", 0.99), ("p99_9", 0.999)]


def price_distribution_shape(listings: DataFrame) -> DataFrame:
    """Tail percentiles, skewness and rows at or above p99 for price and log price."""
    priced = listings.where(F.col("price") > 0).select(F.col("price"), F.log(F.col("price")).alias("log_price"))
    long = priced.select(F.explode(F.array(
        F.struct(F.lit("price").alias("measure"), F.col("price").alias("v")),
        F.struct(F.lit("log_price").alias("measure"), F.col("log_price").alias("v")))).alias("_s")).select("_s.*")
    qs = F.array(*[F.lit(q) for _, q in SHAPE_QUANTILES])
    stats = long.groupBy("measure").agg(
        F.percentile("v", qs).alias("_q"), F.count(F.lit(1)).alias("_n"),
        F.avg("v").alias("_m"), F.var_pop("v").alias("_var"))
    moments = long.join(stats.select("measure", "_m"), "measure").groupBy("measure").agg(
        F.avg((F.col("v") - F.col("_m")) ** 3).alias("_m3"))
    tail = long.join(stats.select("measure", F.col("_q")[6].alias("_p99")), "measure") \
        .groupBy("measure").agg(F.count_if(F.col("v") >= F.col("_p99")).alias("rows_at_or_above_p99"))
    out = stats.join(moments, "measure").join(tail, "measure")
    skew = (F.when(F.col("_n") < 3, F.lit(None).cast("double"))
            .when(F.col("_var") <= 0, F.lit(0.0))
            .otherwise(F.col("_m3") / F.pow(F.col("_var"), 1.5)))
    return out.select("measure", *[F.col("_q")[i].alias(n) for i, (n, _) in enumerate(SHAPE_QUANTILES)],
                      skew.alias("skewness"), "rows_at_or_above_p99")


def listing_price_iqr_caps(listings: DataFrame, columns=("price", "minimum_nights"), fence: float = 1.5) -> DataFrame:
    """Each listing's price and minimum nights capped at the 1.5 IQR fences."""
    qs = F.array(F.lit(0.25), F.lit(0.75))
    bounds = listings.agg(*[F.percentile(F.col(c).cast("double"), qs).alias(c) for c in columns])
    long = listings.select("id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns]))
        .alias("_s")).select("id", "_s.*")
    fences = bounds.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 (F.col(c)[0] - fence * (F.col(c)[1] - F.col(c)[0])).alias("lower_fence"),
                 (F.col(c)[1] + fence * (F.col(c)[1] - F.col(c)[0])).alias("upper_fence")) for c in columns]))
        .alias("_s")).select("_s.*")
    j = long.join(F.broadcast(fences), "column_name")
    v, lo, hi = F.col("value"), F.col("lower_fence"), F.col("upper_fence")
    capped = F.when(v < lo, lo).when(v > hi, hi).otherwise(v)
    return j.select("id", "column_name", "value", capped.alias("capped"), "lower_fence", "upper_fence",
                    F.coalesce((v < lo) | (v > hi), F.lit(False)).alias("was_capped"))


def outlier_limits(listings: DataFrame, fence: float = 1.5, revenue_quantile: float = 0.99) -> DataFrame:
    """(column_name, lower_limit, upper_limit) beyond which a listing is an outlier; NULL stands for no limit.

    Price and minimum nights have fences around their quartiles, revenue has a highest
    quantile. All listings count together. They are read twice, so store them before."""
    wanted = {"price": [0.25, 0.75], "minimum_nights": [0.25, 0.75], "revenue": [revenue_quantile]}
    at = exact_percentiles(listings, [], wanted)
    limits = [F.struct(F.lit(c).alias("column_name"), (F.col(c)[0] - fence * (F.col(c)[1] - F.col(c)[0])).alias("lower_limit"),
                       (F.col(c)[1] + fence * (F.col(c)[1] - F.col(c)[0])).alias("upper_limit")) for c in ("price", "minimum_nights")]
    top = F.struct(F.lit("revenue").alias("column_name"), F.lit(None).cast("double").alias("lower_limit"), F.col("revenue")[0].alias("upper_limit"))
    return at.select(F.explode(F.array(*limits, top)).alias("_l")).select("_l.*")


def mark_outliers(listings: DataFrame, limits: DataFrame) -> DataFrame:
    """Listings with ``removed_by``, the names of all columns whose limits they break.

    A value equal to a limit breaks none, and neither does a NULL."""
    columns = ["price", "minimum_nights", "revenue"]
    one_row = limits.agg(*[F.first(F.when(F.col("column_name") == c, F.struct("lower_limit", "upper_limit")), ignorenulls=True).alias(f"_{c}")
                           for c in columns])
    broken = [F.when(F.coalesce(F.col(c) < F.col(f"_{c}.lower_limit"), F.lit(False)) | (F.col(c) > F.col(f"_{c}.upper_limit")), F.lit(c))
              for c in columns]
    return listings.join(F.broadcast(one_row)).select(*listings.columns, F.array_compact(F.array(*broken)).alias("removed_by"))


CORRELATION_MEASURES = ["price", "accommodates", "bedrooms", "bathrooms", "beds", "review_scores_rating",
                        "reviews_per_month", "number_of_reviews", "availability_365", "occupancy_rate_proxy"]


def listing_correlations(master: DataFrame, measures=None) -> DataFrame:
    """Pearson r and pairwise-complete n for every ordered pair of measures."""
    ms = list(measures or CORRELATION_MEASURES)
    pairs = [(a, b) for i, a in enumerate(ms) for b in ms[i + 1:]]
    exprs = []
    for i, (a, b) in enumerate(pairs):
        x, y = F.col(a).cast("double"), F.col(b).cast("double")
        exprs += [F.count_if(x.isNotNull() & y.isNotNull()).alias(f"n_{i}"), pearson(x, y).alias(f"r_{i}")]
    agg = master.agg(*exprs)
    rows = []
    for i, (a, b) in enumerate(pairs):
        r = F.when(F.col(f"n_{i}") >= 2, F.col(f"r_{i}"))
        rows.append(F.struct(F.lit(a).alias("measure_a"), F.lit(b).alias("measure_b"),
                             F.col(f"n_{i}").alias("n"), r.alias("r")))
        rows.append(F.struct(F.lit(b).alias("measure_a"), F.lit(a).alias("measure_b"),
                             F.col(f"n_{i}").alias("n"), r.alias("r")))
    return agg.select(F.explode(F.array(*rows)).alias("_s")).select("_s.*")


# Amenity signals tested against ratings: (signal, phrases any of which marks it).
AMENITY_SIGNALS = [
    ("self_check_in", ["self check-in", "self check in"]),
    ("keypad_lockbox", ["keypad", "lockbox"]),
    ("cleaning", ["cleaning"]),
    ("co_alarm", ["carbon monoxide alarm"]),
    ("host_greets", ["host greets you"]),
]


def signal_association(listings: DataFrame, signals=None, top_rating: float = 4.9) -> DataFrame:
    """Mean rating and top-rating share with and without each amenity signal
    and instant booking. Ratings of 0 (filled gaps) count as missing."""
    signals = signals or AMENITY_SIGNALS
    text = F.lower(F.coalesce(F.col("amenities"), F.lit("")))
    flags = [F.struct(F.lit(name).alias("signal"),
                      reduce(lambda a, b: a | b, [text.contains(p) for p in phrases]).alias("flag"))
             for name, phrases in signals]
    flags.append(F.struct(F.lit("instant_bookable").alias("signal"),
                          F.coalesce(F.col("instant_bookable"), F.lit(False)).alias("flag")))
    rating = F.when(F.col("review_scores_rating") > 0, F.col("review_scores_rating"))
    long = listings.select(rating.alias("_r"), F.explode(F.array(*flags)).alias("_s")).select("_r", "_s.*")
    agg = long.groupBy("signal", "flag").agg(
        F.count(F.lit(1)).alias("listings"), F.count("_r").alias("rated"), F.avg("_r").alias("mean_rating"),
        F.count_if(F.col("_r") >= top_rating).alias("_top"))
    return agg.select("signal", "flag", "listings", "rated", "mean_rating",
                      F.try_divide(F.col("_top"), F.col("rated")).alias("top_share"))


def listing_snapshot_diff(old: DataFrame, new: DataFrame, key: str = "id") -> DataFrame:
    """Compare two snapshots of a keyed table.

    Returns long rows (section, item, old_value, new_value, delta): schema
    changes per column, row counts, NULL counts per shared column, and
    counts of changed, new and missing keys. Rows with the same key are compared
    in all shared columns.
    """
    old_types, new_types = dict(old.dtypes), dict(new.dtypes)
    spark = old.sparkSession
    schema_rows = []
    for c in sorted(set(old_types) | set(new_types)):
        o, n = old_types.get(c), new_types.get(c)
        if o != n:
            schema_rows.append(("schema", c, o, n, None))
    shared = [c for c in old.columns if c in new_types and c != key]
    nulls_old = old.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in shared])
    nulls_new = new.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in shared])
    lo = nulls_old.unpivot([], ["_rows"] + shared, "item", "old_v")
    ln = nulls_new.unpivot([], ["_rows"] + shared, "item", "new_v")
    counts = lo.join(ln, "item").select(
        F.when(F.col("item") == "_rows", "rows").otherwise("nulls").alias("section"),
        F.when(F.col("item") == "_rows", "rows").otherwise(F.col("item")).alias("item"),
        F.col("old_v").cast("string").alias("old_value"), F.col("new_v").cast("string").alias("new_value"),
        (F.col("new_v") - F.col("old_v")).cast("bigint").alias("delta"))
    a = old.select(F.col(key).alias("_k"), F.struct(*[F.col(c).cast(new_types[c]) for c in shared]).alias("_o"))
    b = new.select(F.col(key).alias("_k"), F.struct(*[F.col(c) for c in shared]).alias("_n"))
    j = a.join(b, "_k", "full")
    changes = j.agg(
        F.count_if(F.col("_o").isNotNull() & F.col("_n").isNotNull() & ~F.col("_o").eqNullSafe(F.col("_n")))
        .alias("changed"),
        F.count_if(F.col("_o").isNull() & F.col("_n").isNotNull()).alias("new"),
        F.count_if(F.col("_o").isNotNull() & F.col("_n").isNull()).alias("missing"))
    change_rows = changes.unpivot([], ["changed", "new", "missing"], "item", "delta").select(
        F.lit("rows_by_key").alias("section"), "item", F.lit(None).cast("string").alias("old_value"),
        F.lit(None).cast("string").alias("new_value"), F.col("delta").cast("bigint"))
    schema = spark.createDataFrame(schema_rows, "section string, item string, old_value string, new_value string, "
                                                "delta bigint")
    return schema.unionByName(counts).unionByName(change_rows)
