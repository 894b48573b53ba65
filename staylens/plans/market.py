"""Market comparison: revenue, concentration, saturation and seasonality.

Inputs are listing-grain tables (the master table, clean listings) or the
clean calendar. Every analysis aggregates to a handful of rows per market, so
windows over the aggregated output (ranks, min-max scaling) are cheap. Exact
percentiles run on listing-grain rows, never on raw calendar rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions import parse as P
from staylens.functions.numeric import average_rank, minmax_scaled, pearson, round_even
from staylens.operators.percentiles import exact_percentiles
from staylens.session import stored

# Markets of the study, and their pivot-column slugs.
MARKETS = ["Hawaii", "Los Angeles", "Nashville", "New York", "San Francisco"]


def percentiles(col: str, qs):
    """Exact percentiles (linear interpolation) of a column, as an array."""
    return F.percentile(F.col(col), F.array(*[F.lit(float(q)) for q in qs]))


def revenue_rows(master: DataFrame) -> DataFrame:
    """Master rows with revenue = price * 365 * occupancy, NULL revenue dropped."""
    rev = F.col("price") * 365 * F.col("occupancy_rate_proxy")
    return master.withColumn("revenue", rev).where(F.col("revenue").isNotNull())


def _stored_revenue(master: DataFrame) -> DataFrame:
    return stored(revenue_rows(master).select("city", "price", "occupancy_rate_proxy", "revenue"))


def risk_adjusted_revenue(master: DataFrame) -> DataFrame:
    """Per market revenue level and spread, with ratio ranks.

    Statistics are rounded to 2 decimals (half to even) first; the IQR and the
    two ratios are computed from the rounded values, then ranked descending.
    """
    rows = _stored_revenue(master)
    ranked = exact_percentiles(rows, ["city"], {"price": [0.5], "occupancy_rate_proxy": [0.5], "revenue": [0.5, 0.1, 0.25, 0.75, 0.9]})
    agg = rows.groupBy("city").agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.avg("revenue").alias("revenue_mean"),
        F.stddev_samp("revenue").alias("revenue_std"),
    ).join(ranked.select("city", F.col("price")[0].alias("median_price"), F.col("occupancy_rate_proxy")[0].alias("median_occupancy"),
                         F.col("revenue")[0].alias("revenue_median"), F.slice("revenue", 2, 4).alias("_q")), "city")
    r2 = {c: round_even(c, 2) for c in ["median_price", "median_occupancy", "revenue_mean",
                                         "revenue_median", "revenue_std"]}
    out = agg.select(
        "city", F.col("n_listings").cast("bigint").alias("n_listings"),
        *[v.alias(k) for k, v in r2.items()],
        round_even(F.col("_q")[0], 2).alias("revenue_p10"),
        round_even(F.col("_q")[1], 2).alias("revenue_p25"),
        round_even(F.col("_q")[2], 2).alias("revenue_p75"),
        round_even(F.col("_q")[3], 2).alias("revenue_p90"),
    )
    out = out.withColumn("revenue_iqr", round_even(F.col("revenue_p75") - F.col("revenue_p25"), 2))
    out = out.withColumn("mean_over_std", round_even(F.try_divide("revenue_mean", "revenue_std"), 3))
    out = out.withColumn("median_over_iqr", round_even(F.try_divide("revenue_median", "revenue_iqr"), 3))
    out = average_rank(out, "mean_over_std", "rank_mean_over_std")
    return average_rank(out, "median_over_iqr", "rank_median_over_iqr")


def market_comparison(master: DataFrame) -> DataFrame:
    """Per market price, occupancy and revenue levels, ranked on each mean."""
    rows = _stored_revenue(master)
    ranked = exact_percentiles(rows, ["city"], {"price": [0.25, 0.75, 0.5], "occupancy_rate_proxy": [0.5], "revenue": [0.5]})
    agg = rows.groupBy("city").agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg("price").alias("price_mean"),
        F.avg("occupancy_rate_proxy").alias("occupancy_mean"),
        F.avg("revenue").alias("revenue_mean"),
    ).join(ranked.select("city", F.col("price").alias("_pq"), F.col("price")[2].alias("price_median"),
                         F.col("occupancy_rate_proxy")[0].alias("occupancy_median"), F.col("revenue")[0].alias("revenue_median")), "city")
    out = agg.select(
        "city", F.col("listings").cast("bigint").alias("listings"),
        round_even("price_mean", 2).alias("price_mean"),
        round_even("price_median", 2).alias("price_median"),
        round_even(F.col("_pq")[0], 2).alias("price_p25"),
        round_even(F.col("_pq")[1], 2).alias("price_p75"),
        round_even("occupancy_mean", 2).alias("occupancy_mean"),
        round_even("occupancy_median", 2).alias("occupancy_median"),
        round_even("revenue_mean", 2).alias("revenue_mean"),
        round_even("revenue_median", 2).alias("revenue_median"),
    )
    out = average_rank(out, "price_mean", "rank_price")
    out = average_rank(out, "occupancy_mean", "rank_occupancy")
    return average_rank(out, "revenue_mean", "rank_revenue")


def host_concentration(listings: DataFrame, owner: str = "host_id") -> DataFrame:
    """Per market host counts, HHI, top-ten share and multi-listing shares.

    Host sizes are counted with a partial aggregate; the HHI comes from
    sum(n^2) / listings^2 so no per-market window over all hosts is needed.
    The top-ten cut is a row_number filter, which Spark evaluates with a
    map-side group limit before the shuffle.
    """
    hosts = listings.groupBy("city", owner).agg(F.count(F.lit(1)).alias("n"))
    per_city = hosts.groupBy("city").agg(
        F.sum("n").alias("listings"),
        F.count(F.lit(1)).alias("hosts"),
        F.sum(F.col("n") * F.col("n")).alias("_sq"),
        F.count_if(F.col("n") > 1).alias("_multi_hosts"),
        F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).alias("_multi_listings"),
    )
    w = Window.partitionBy("city").orderBy(F.col("n").desc(), F.col(owner).asc_nulls_last())
    top = (hosts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= 10)
           .groupBy(F.col("city").alias("_tc")).agg(F.sum("n").alias("_top")))
    j = per_city.join(top, per_city.city == top._tc, "left")
    return j.select(
        "city", F.col("listings").cast("bigint").alias("listings"), F.col("hosts").cast("bigint").alias("hosts"),
        (F.col("_sq") / (F.col("listings") * F.col("listings"))).alias("hhi"),
        (F.col("_top") / F.col("listings")).alias("top10_share"),
        (F.col("_multi_hosts") / F.col("hosts")).alias("multi_host_share"),
        (F.col("_multi_listings") / F.col("listings")).alias("multi_listing_share"),
    )


def market_saturation(concentration: DataFrame, master: DataFrame, facts: DataFrame) -> DataFrame:
    """Saturation score from density, HHI, multi-listing share and weak occupancy."""
    occ = master.groupBy(F.col("city").alias("_oc")).agg(F.avg("occupancy_rate_proxy").alias("_occ"))
    pop = facts.select(F.col("city").alias("_fc"), "population")
    base = (concentration.join(pop, concentration.city == pop._fc, "left")
            .join(occ, concentration.city == occ._oc, "left"))
    base = base.select(
        "city",
        round_even(F.col("listings") / F.col("population") * 10000, 2).alias("listings_per_10k"),
        round_even("hhi", 5).alias("hhi"),
        round_even("multi_listing_share", 4).alias("multi_listing_share"),
        round_even("_occ", 4).alias("mean_occupancy"),
    )
    w = Window.partitionBy()
    for c, out in [("listings_per_10k", "density_scaled"), ("hhi", "hhi_scaled"),
                   ("multi_listing_share", "multi_scaled")]:
        base = base.withColumn(out, minmax_scaled(c, F.min(c).over(w), F.max(c).over(w)))
    lo, hi = F.min("mean_occupancy").over(w), F.max("mean_occupancy").over(w)
    base = base.withColumn("occupancy_scaled", round_even(
        1 - (F.col("mean_occupancy") - lo) / (hi - lo + 1e-9), 4))
    facets = ["density_scaled", "hhi_scaled", "multi_scaled", "occupancy_scaled"]
    present = sum((F.when(F.col(f).isNotNull(), 1).otherwise(0) for f in facets), F.lit(0))
    total = sum((F.coalesce(F.col(f), F.lit(0.0)) for f in facets), F.lit(0.0))
    base = base.withColumn("score", round_even(F.try_divide(total, present), 3))
    return average_rank(base, "score", "rank")


def month_key(date_col: str = "date"):
    return F.date_format(F.col(date_col), "yyyy-MM")


def monthly_demand(clean_cal: DataFrame, listings: DataFrame, complete_share: float = 0.85) -> DataFrame:
    """Per market and month: booked share of nights, implied revenue and a
    completeness flag against the market's busiest month."""
    monthly = clean_cal.groupBy("city", month_key().alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("available")).alias("available_count"),
    )
    med = listings.groupBy(F.col("city").alias("_mc")).agg(F.median("price").alias("median_price"))
    j = monthly.join(med, monthly.city == med._mc, "left").drop("_mc")
    w = Window.partitionBy("city")
    days = F.dayofmonth(F.last_day(F.to_date(F.concat(F.col("month"), F.lit("-01")))))
    demand = 1 - F.col("available_count") / F.col("rows")
    return j.select(
        "city", "month", F.col("rows").cast("bigint").alias("rows"),
        F.col("available_count").cast("bigint").alias("available_count"),
        demand.alias("demand"), "median_price", days.cast("int").alias("days_in_month"),
        (demand * F.col("median_price") * days).alias("revenue"),
        (F.col("rows") >= complete_share * F.max("rows").over(w)).alias("complete"),
    )


def seasonality_summary(monthly: DataFrame) -> DataFrame:
    """Seasonal swing of demand and revenue over complete months per market."""
    rows = monthly.where(F.col("complete"))
    long = rows.select("city", "month", F.explode(F.array(
        F.struct(F.lit("demand").alias("measure"), F.col("demand").alias("value")),
        F.struct(F.lit("revenue").alias("measure"), F.col("revenue").alias("value")),
    )).alias("m")).select("city", "month", "m.measure", "m.value")
    agg = long.groupBy("city", "measure").agg(
        F.count(F.lit(1)).alias("months"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min_by("month", F.struct(-F.col("value"), F.col("month"))).alias("peak_month"),
        F.max("value").alias("peak_value"),
        F.min_by("month", F.struct(F.col("value"), F.col("month"))).alias("low_month"),
        F.min("value").alias("low_value"),
    )
    return agg.select(
        "city", "measure", F.col("months").cast("bigint").alias("months"), "mean", "std",
        F.try_divide("std", "mean").alias("cv"), "peak_month", "peak_value", "low_month", "low_value",
        F.try_divide("peak_value", "low_value").alias("peak_low_ratio"),
    )


def monthly_occupancy(clean_cal: DataFrame) -> DataFrame:
    """Per market and month booked share and mean nightly rate, with each
    market's seasonal range repeated on its rows (partial months kept)."""
    m = clean_cal.groupBy("city", month_key().alias("month")).agg(
        F.count(F.lit(1)).alias("calendar_days"),
        F.count_if(~F.col("available")).alias("booked_days"),
        F.count_if(F.col("available")).alias("available_days"),
        F.avg(F.coalesce(F.col("adjusted_price"), F.col("price"))).alias("avg_calendar_rate"),
    )
    return _with_seasonal_range(m)


def monthly_occupancy_from_months(months: DataFrame) -> DataFrame:
    """``monthly_occupancy`` from nights counted per listing and month."""
    return _with_seasonal_range(months.groupBy("city", month_key("month").alias("month")).agg(
        F.sum("n_days").alias("calendar_days"), F.sum("n_days_unavailable").alias("booked_days"),
        F.sum("n_days_available").alias("available_days"),
        F.try_divide(F.sum("rate_sum"), F.sum("n_rates")).alias("avg_calendar_rate")))


def _with_seasonal_range(m: DataFrame) -> DataFrame:
    m = m.withColumn("monthly_occupancy_rate", F.col("booked_days") / F.col("calendar_days"))
    w = Window.partitionBy("city")
    r = F.col("monthly_occupancy_rate")
    return m.select(
        "city", "month", F.col("calendar_days").cast("bigint").alias("calendar_days"),
        F.col("booked_days").cast("bigint").alias("booked_days"),
        F.col("available_days").cast("bigint").alias("available_days"),
        "monthly_occupancy_rate", "avg_calendar_rate",
        F.avg(r).over(w).alias("occ_mean"), F.min(r).over(w).alias("occ_min"),
        F.max(r).over(w).alias("occ_max"), F.stddev_samp(r).over(w).alias("occ_std"),
        (F.max(r).over(w) - F.min(r).over(w)).alias("occ_gap"),
        F.try_divide(F.stddev_samp(r).over(w), F.avg(r).over(w)).alias("occ_cv"),
    )


def market_month_pivot(monthly_occ: DataFrame, markets=None) -> DataFrame:
    """Wide monthly occupancy, one column per market slug."""
    markets = markets or MARKETS
    slugs = [m.lower().replace(" ", "_") for m in markets]
    return (monthly_occ.withColumn("_slug", P.slug(F.col("city")))
            .groupBy("month").pivot("_slug", slugs).agg(F.first("monthly_occupancy_rate"))
            .select("month", *[F.col(s).cast("double").alias(s) for s in slugs]))


def snapshot_freshness(raw_listings: DataFrame) -> DataFrame:
    """Distinct scrape dates per market and the span between first and last."""
    d = P.parse_date(F.col("last_scraped")) if dict(raw_listings.dtypes)["last_scraped"] == "string" \
        else F.col("last_scraped").cast("date")
    agg = raw_listings.select("city", d.alias("d")).groupBy("city").agg(
        F.count_distinct("d").alias("scrape_dates"), F.min("d").alias("first_scrape"),
        F.max("d").alias("last_scrape"))
    return agg.select("city", F.col("scrape_dates").cast("bigint").alias("scrape_dates"),
                      "first_scrape", "last_scrape",
                      F.datediff("last_scrape", "first_scrape").cast("int").alias("span_days"))


def market_correlation(monthly_occ: DataFrame) -> DataFrame:
    """Pearson correlation of monthly occupancy for each ordered market pair."""
    a = monthly_occ.select(F.col("city").alias("city_a"), F.col("month"), F.col("monthly_occupancy_rate").alias("x"))
    b = monthly_occ.select(F.col("city").alias("city_b"), F.col("month").alias("_m"), F.col("monthly_occupancy_rate").alias("y"))
    cities_a = a.select("city_a").distinct()
    cities_b = b.select("city_b").distinct()
    pairs = cities_a.join(cities_b, F.col("city_a") != F.col("city_b"))
    shared = a.join(b, (a.month == b._m) & (a.city_a != b.city_b))
    stats = shared.groupBy("city_a", "city_b").agg(
        F.count(F.lit(1)).alias("shared_months"), pearson("x", "y").alias("r"))
    out = pairs.join(stats, ["city_a", "city_b"], "left")
    return out.select("city_a", "city_b",
                      F.coalesce(F.col("shared_months"), F.lit(0)).cast("bigint").alias("shared_months"),
                      F.when(F.col("shared_months") >= 2, F.coalesce(F.col("r"), F.lit(0.0)))
                      .otherwise(F.lit(0.0)).alias("corr"))


def price_histogram(listings: DataFrame, bins: int = 30, lo: float = 0.0, hi: float = 1000.0) -> DataFrame:
    """Equal-width price histogram per market; the last bin includes ``hi``."""
    width = (hi - lo) / bins
    rows = listings.where((F.col("price") >= lo) & (F.col("price") <= hi))
    b = F.least(F.floor((F.col("price") - lo) * bins / (hi - lo)) + 1, F.lit(bins)).cast("int")
    counts = rows.groupBy("city", b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    cities = listings.select("city").distinct()
    spine = cities.select("city", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    j = spine.join(counts, ["city", "bin"], "left").fillna(0, ["count"])
    total = F.sum("count").over(Window.partitionBy("city"))
    return j.select(
        "city", "bin", (lo + (F.col("bin") - 1) * width).alias("lo"), (lo + F.col("bin") * width).alias("hi"),
        F.col("count").cast("bigint").alias("count"),
        F.try_divide(F.col("count"), total * width).alias("density"))


def revenue_box_stats(master: DataFrame) -> DataFrame:
    """Quartiles, whiskers within 1.5 IQR and outlier counts per market."""
    rows = _stored_revenue(master)
    q = exact_percentiles(rows, ["city"], {"revenue": [0.25, 0.5, 0.75]}).toDF("_qc", "_q")
    q = q.select("_qc", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    # One row per market: a dimension-sized side, safe to broadcast.
    j = rows.join(F.broadcast(q), rows.city == q._qc)
    iqr = F.col("q3") - F.col("q1")
    lo_f, hi_f = F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr
    return j.groupBy("city").agg(
        F.count(F.lit(1)).alias("n"), F.first("q1").alias("q1"), F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(F.col("revenue") >= lo_f, F.col("revenue"))).alias("whisker_low"),
        F.max(F.when(F.col("revenue") <= hi_f, F.col("revenue"))).alias("whisker_high"),
        F.count_if((F.col("revenue") < lo_f) | (F.col("revenue") > hi_f)).alias("outliers"),
    ).select("city", F.col("n").cast("bigint").alias("n"), "q1", "median", "q3", "whisker_low",
             "whisker_high", F.col("outliers").cast("bigint").alias("outliers"))


def property_type_counts(listings: DataFrame, k: int = 10) -> DataFrame:
    """The k most common property types per market with their shares."""
    c = listings.where(F.col("property_type").isNotNull()).groupBy("city", "property_type") \
        .agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("city").orderBy(F.col("count").desc(), F.col("property_type").asc())
    total = F.sum("count").over(Window.partitionBy("city"))
    out = c.withColumn("share", F.col("count") / total).withColumn("rank", F.row_number().over(w))
    return out.where(F.col("rank") <= k).select(
        "city", "property_type", F.col("count").cast("bigint").alias("count"), "share",
        F.col("rank").cast("int").alias("rank"))


# --------------------------------------------------------------------------- reviews over time

def review_intensity(reviews: DataFrame, year: int = 2024) -> DataFrame:
    """Reviews per reviewed listing (median, p75, p95, p99 truncated, max) and
    one year's reviews per reviewed listing, per market."""
    per = reviews.groupBy("city", "listing_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.year("date") == year).alias("n_year"))
    agg = per.groupBy("city").agg(
        F.count(F.lit(1)).alias("listings_reviewed"),
        percentiles("n", [0.5, 0.75, 0.95, 0.99]).alias("_q"),
        F.max("n").alias("max"), F.sum("n_year").alias("reviews_year"))
    return agg.select(
        "city", F.col("listings_reviewed").cast("bigint").alias("listings_reviewed"),
        *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(["median", "p75", "p95", "p99"])],
        F.col("max").cast("bigint").alias("max"),
        F.col("reviews_year").cast("bigint").alias(f"reviews_{year}"),
        (F.col("reviews_year") / F.col("listings_reviewed")).alias(f"per_listing_{year}"))


def review_month_mix(reviews: DataFrame, since: str = "2022-01-01") -> DataFrame:
    """Share of each market's reviews per month of the year, empty months kept."""
    r = reviews.where(F.col("date") >= F.lit(since).cast("date"))
    counts = r.groupBy("city", F.month("date").alias("month_of_year")).agg(F.count(F.lit(1)).alias("count"))
    cities = r.select("city").distinct()
    spine = cities.select("city", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month_of_year"))
    j = spine.join(counts, ["city", "month_of_year"], "left").fillna(0, ["count"])
    w = Window.partitionBy("city")
    peak_m = F.min_by("month_of_year", F.struct(-F.col("count"), F.col("month_of_year"))).over(w)
    low_m = F.min_by("month_of_year", F.struct(F.col("count"), F.col("month_of_year"))).over(w)
    return j.select(
        "city", F.col("month_of_year").cast("int").alias("month_of_year"),
        F.col("count").cast("bigint").alias("count"),
        (F.col("count") / F.sum("count").over(w)).alias("share"),
        (F.col("month_of_year") == peak_m).alias("is_peak"),
        (F.col("month_of_year") == low_m).alias("is_trough"),
        F.try_divide(F.max("count").over(w), F.min("count").over(w)).cast("double").alias("peak_trough_ratio"))


def review_yearly_index(reviews: DataFrame, base_year: int = 2019) -> DataFrame:
    """Yearly review counts per market, gaps as 0, indexed to the base year."""
    r = reviews.where(F.col("date").isNotNull())
    counts = r.groupBy("city", F.year("date").alias("year")).agg(F.count(F.lit(1)).alias("count"))
    span = counts.groupBy("city").agg(F.min("year").alias("y0"), F.max("year").alias("y1"))
    spine = span.select("city", F.explode(F.sequence("y0", "y1")).alias("year"), "y1")
    j = spine.join(counts, ["city", "year"], "left").fillna(0, ["count"])
    w = Window.partitionBy("city")
    base = F.max(F.when(F.col("year") == base_year, F.col("count"))).over(w)
    return j.select(
        "city", F.col("year").cast("int").alias("year"), F.col("count").cast("bigint").alias("count"),
        F.when(base > 0, 100.0 * F.col("count") / base).alias("index"),
        (F.col("year") == F.col("y1")).alias("is_latest"))


# --------------------------------------------------------------------------- two scrapes

def market_turnover(before: DataFrame, now: DataFrame) -> DataFrame:
    """Per market, the listings that stayed, went and came between two raw scrapes, and the price change of those that stayed.

    Listings match on id and city. Rows that repeat both are one listing, with its
    highest price. The change is the median over listings with two different prices above 0."""
    scrapes = [scrape.select("city", "id", F.lit(new).alias("new"), P.parse_listing_money(F.col("price")).alias("price"))
               for scrape, new in ((before, False), (now, True))]
    old, new = ~F.col("new"), F.col("new")
    priced = (F.col("old_price") > 0) & (F.col("new_price") > 0) & (F.col("old_price") != F.col("new_price"))
    listings = stored(scrapes[0].union(scrapes[1]).groupBy("city", "id").agg(
        F.max(old).alias("was"), F.max(new).alias("is"), F.max(F.when(old, F.col("price"))).alias("old_price"),
        F.max(F.when(new, F.col("price"))).alias("new_price")).select(
        "city", "was", "is", F.when(priced, F.col("new_price") / F.col("old_price") - 1).alias("change")))
    change = exact_percentiles(listings, ["city"], {"change": [0.5]}).select(F.col("city").alias("_city"), F.col("change")[0].alias("price_change"))
    counts = listings.groupBy("city").agg(
        F.count_if("was").alias("listings_before"), F.count_if("is").alias("listings_now"), F.count_if(F.col("was") & F.col("is")).alias("stayed"),
        F.count_if(~F.col("is")).alias("gone"), F.count_if(~F.col("was")).alias("new"), F.count("change").alias("repriced"))
    return counts.join(change, F.col("city").eqNullSafe(F.col("_city")), "left").select(
        "city", "listings_before", "listings_now", "stayed", "gone", "new", F.try_divide("gone", "listings_before").alias("gone_share"),
        F.try_divide("new", "listings_now").alias("new_share"), "repriced", "price_change")


#: Nights that one review stands for: half of all guests write one, and they stay three nights.
NIGHTS_PER_REVIEW = 6


def review_based_occupancy(listings: DataFrame, reviews: DataFrame, nights_per_review: int = NIGHTS_PER_REVIEW) -> DataFrame:
    """Occupancy of each listing as its reviews of the year before the scrape suggest, next to the calendar's.

    A calendar cannot tell a booked night from one that the host has closed. A positive
    gap hints at closed nights. ``listings`` are master rows with ``last_scraped``; without that
    date all columns made from reviews are NULL. A listing's reviews are counted by date before
    they move, so that a listing with a great many brings no more than its dates."""
    dates = (reviews.where("listing_id is not null and date is not null").groupBy("listing_id", "date").agg(F.count("*").alias("n"))
             .groupBy("listing_id").agg(F.collect_list(F.struct("date", "n")).alias("_dates")))
    last = F.col("last_scraped")
    within = F.filter("_dates", lambda d: (d["date"] > F.date_sub(last, 365)) & (d["date"] <= last))
    counted = F.coalesce(F.aggregate(within, F.lit(0).cast("bigint"), lambda total, d: total + d["n"]), F.lit(0).cast("bigint"))
    year = listings.join(dates, listings["id"] == dates["listing_id"], "left").select(
        "id", "city", "price", F.col("occupancy_rate_proxy").alias("calendar_occupancy"), F.when(last.isNotNull(), counted).alias("reviews_year"))
    nights = year.withColumn("review_nights", F.when(F.col("reviews_year").isNotNull(), F.least(F.col("reviews_year") * nights_per_review, F.lit(365))))
    return nights.withColumn("review_occupancy", F.col("review_nights") / 365).select(
        "id", "city", "reviews_year", F.col("review_nights").cast("bigint").alias("review_nights"), "review_occupancy",
        (F.col("price") * F.col("review_nights")).alias("review_revenue"), "calendar_occupancy",
        (F.col("calendar_occupancy") - F.col("review_occupancy")).alias("gap"))
