"""Investment decision: from listing economics to two-property portfolios.

Stages: screen listings a purchase budget could buy, summarise them per
segment, shortlist segments, validate each against its nearest comparable
listings, build revenue scenarios and a bootstrap interval, score risk, and
score every pair of top segments as a portfolio.

All candidates are processed in one plan; there is no driver loop over
segments. Tables that grow with the data (listings, comparables pools,
bootstrap draws) are joined and aggregated by key. Tables bounded by a
parameter (the shortlist of ``k`` segments, the portfolio pool of ``pool``
segments and its pairs) are the only ones broadcast or paired.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.numeric import clip, minmax_scaled
from staylens.operators.ranking import global_ordinal
from staylens.session import stored

SEGMENT_KEYS = ["city", "neighbourhood", "neighbourhood_group", "property_type", "bedrooms"]

# Lower-cased property-type fragments of home types a purchase budget targets.
ALLOWED_TYPE_FRAGMENTS = ["condo", "rental unit", "home", "townhouse", "guest suite",
                          "serviced apartment", "loft", "bungalow", "cottage", "apartment"]

# Feasible bedroom range per market: (city, lo, hi); New York depends on the
# borough group: Manhattan 0-1, elsewhere 0-2.
BEDROOM_RULES = {"Hawaii": (0, 1), "San Francisco": (0, 1), "Los Angeles": (1, 2), "Nashville": (2, 4)}
NEW_YORK_MANHATTAN = (0, 1)
NEW_YORK_OTHER = (0, 2)


# --------------------------------------------------------------------------- stage 1: screen

def listing_economics(master: DataFrame) -> DataFrame:
    """Booked days, occupancy, effective nightly price and annual revenue per
    listing, with the study's fallbacks; carries the segment keys and the
    master fields later stages need."""
    booked = clip(F.col("estimated_occupancy_l365d"), 0, 365)
    occ = F.when(F.col("occupancy_rate_proxy").isNotNull(), clip("occupancy_rate_proxy", 0.0, 1.0)) \
        .otherwise(booked / 365.0)
    rev = F.col("estimated_revenue_l365d")
    nightly = F.when((rev > 0) & (booked > 0), rev / booked).otherwise(F.col("price"))
    annual = F.when(rev > 0, rev).otherwise(F.col("price") * occ * 365)
    return master.select(
        "id", "city", "neighbourhood_cleansed", "neighbourhood_group_cleansed", "property_type",
        "room_type", "bedrooms", booked.cast("bigint").alias("booked_days"),
        clip(F.col("availability_365"), 0, 365).cast("bigint").alias("available_days"),
        occ.alias("occupancy"), nightly.alias("nightly_price"), annual.alias("annual_revenue"),
        "bathrooms", "beds", "review_scores_rating", "reviews_per_month",
    )


ECONOMICS_COLUMNS = ["id", "city", "neighbourhood_cleansed", "neighbourhood_group_cleansed",
                     "property_type", "room_type", "bedrooms", "booked_days", "available_days",
                     "occupancy", "nightly_price", "annual_revenue"]


def _bedroom_ok():
    b = F.col("bedrooms")
    group = F.lower(F.coalesce(F.col("neighbourhood_group_cleansed"), F.lit("")))
    cond = F.lit(False)
    for city, (lo, hi) in BEDROOM_RULES.items():
        cond = cond | ((F.col("city") == city) & b.between(lo, hi))
    ny = F.col("city") == "New York"
    cond = cond | (ny & group.contains("manhattan") & b.between(*NEW_YORK_MANHATTAN))
    cond = cond | (ny & ~group.contains("manhattan") & b.between(*NEW_YORK_OTHER))
    return cond


def feasible_listings(economics: DataFrame) -> DataFrame:
    """Entire homes of an allowed type within the budget rules."""
    ptype = F.lower(F.coalesce(F.col("property_type"), F.lit("")))
    type_ok = F.lit(False)
    for frag in ALLOWED_TYPE_FRAGMENTS:
        type_ok = type_ok | ptype.contains(frag)
    return economics.where(
        (F.col("room_type") == "Entire home/apt") & type_ok
        & F.col("nightly_price").between(50, 1500) & F.col("occupancy").between(0, 1)
        & F.col("annual_revenue").between(1000, 250000) & F.col("bedrooms").isNotNull()
        & _bedroom_ok())


FEASIBLE_COLUMNS = ["id", "city", "neighbourhood_cleansed", "property_type", "bedrooms",
                    "nightly_price", "occupancy", "annual_revenue"]


def _q(col, qs):
    return F.percentile(F.col(col), F.array(*[F.lit(float(q)) for q in qs]))


def candidate_segments(feasible: DataFrame) -> DataFrame:
    """Per segment (NULL keys kept as groups): comparables, quartiles of price,
    occupancy and revenue, review medians, reliability and revenue spread."""
    seg = feasible.select(
        "id", "city", F.col("neighbourhood_cleansed").alias("neighbourhood"),
        F.col("neighbourhood_group_cleansed").alias("neighbourhood_group"), "property_type", "bedrooms",
        "nightly_price", "occupancy", "annual_revenue", "review_scores_rating", "reviews_per_month")
    agg = seg.groupBy(*SEGMENT_KEYS).agg(
        F.count_distinct("id").alias("comp_count"),
        _q("nightly_price", [0.25, 0.5, 0.75]).alias("_p"),
        _q("occupancy", [0.25, 0.5, 0.75]).alias("_o"),
        _q("annual_revenue", [0.25, 0.5, 0.75]).alias("_r"),
        F.median("review_scores_rating").alias("rating_median"),
        F.median("reviews_per_month").alias("rpm_median"),
    )
    out = agg.select(
        *SEGMENT_KEYS, F.col("comp_count").cast("bigint").alias("comp_count"),
        *[F.col("_p")[i].alias(f"price_p{q}") for i, q in enumerate([25, 50, 75])],
        *[F.col("_o")[i].alias(f"occ_p{q}") for i, q in enumerate([25, 50, 75])],
        *[F.col("_r")[i].alias(f"rev_p{q}") for i, q in enumerate([25, 50, 75])],
        "rating_median", "rpm_median",
        F.when(F.col("comp_count") >= 50, "strong").when(F.col("comp_count") >= 25, "usable")
        .otherwise("thin").alias("reliability"),
    )
    return out.select(
        "*", (F.col("rev_p50") - F.col("rev_p25")).alias("downside_gap"),
        (F.col("rev_p75") - F.col("rev_p50")).alias("upside_gap"),
        (F.col("rev_p75") - F.col("rev_p25")).alias("revenue_iqr"),
    ).withColumn("median_over_iqr", F.try_divide("rev_p50", "revenue_iqr"))


def _key_order():
    return [F.col(k).asc_nulls_last() for k in SEGMENT_KEYS]


def segment_shortlist(segments: DataFrame, min_comps: int = 25, min_rating: float = 4.5,
                      k: int = 25) -> DataFrame:
    """The k best qualifying segments by median revenue, with rank 1..k.

    The result is bounded by ``k`` rows, which later stages broadcast.
    """
    q = segments.where((F.col("comp_count") >= min_comps) & (F.col("rating_median") >= min_rating))
    order = [F.col("rev_p50").desc_nulls_last(), F.col("occ_p50").desc_nulls_last(),
             F.col("comp_count").desc(), *_key_order()]
    # Distributed top-k first; the numbering window then sees at most k rows.
    top = q.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


SHORTLIST_COLUMNS = ["rank", "city", "neighbourhood", "neighbourhood_group", "property_type", "bedrooms",
                     "comp_count", "rev_p50", "occ_p50", "price_p50"]


def _segment_members(feasible: DataFrame, shortlist: DataFrame) -> DataFrame:
    """Feasible listings of each shortlisted segment (NULL-safe key match)."""
    s = shortlist.select(F.col("rank").alias("segment_rank"), *[F.col(k).alias(f"_s_{k}") for k in SEGMENT_KEYS])
    f = feasible.withColumnRenamed("neighbourhood_cleansed", "neighbourhood") \
        .withColumnRenamed("neighbourhood_group_cleansed", "neighbourhood_group")
    cond = None
    for k in SEGMENT_KEYS:
        c = f[k].eqNullSafe(s[f"_s_{k}"])
        cond = c if cond is None else cond & c
    # The shortlist is bounded by its k parameter.
    return f.join(F.broadcast(s), cond).drop(*[f"_s_{k}" for k in SEGMENT_KEYS])


# --------------------------------------------------------------------------- stage 2: comparables

KNN_FEATURES = ["bedrooms", "bathrooms", "beds", "nightly_price", "occupancy", "review_scores_rating",
                "reviews_per_month"]
SCOPES = ["neighbourhood_and_type", "neighbourhood", "property_type", "pool"]


def knn_comparables(feasible: DataFrame, shortlist: DataFrame, k: int = 15) -> DataFrame:
    """For each shortlisted segment, its k nearest feasible listings of the same
    market and bedroom count.

    Scope is the first of same neighbourhood and type, same neighbourhood,
    same type, whole pool, that holds k rows. Features are scaled by the pool's
    IQR (else sample std, else 1); NULL features and the bathroom and bed
    targets take pool medians. One plan: a broadcast of the k-bounded shortlist,
    grouped pool statistics, and a per-segment row_number limit.
    """
    s = shortlist.select(
        F.col("rank").alias("segment_rank"), F.col("city").alias("_city"), F.col("bedrooms").alias("_bed"),
        F.col("neighbourhood").alias("_nb"), F.col("property_type").alias("_pt"),
        F.col("price_p50").alias("t_nightly_price"), F.col("occ_p50").alias("t_occupancy"),
        F.col("rating_median").alias("t_review_scores_rating"), F.col("rpm_median").alias("t_reviews_per_month"),
        F.col("bedrooms").cast("double").alias("t_bedrooms"))
    pool = feasible.join(F.broadcast(s), (feasible.city == s._city) & (feasible.bedrooms == s._bed))
    same_nb = F.coalesce(pool.neighbourhood_cleansed == pool._nb, F.lit(False))
    same_pt = F.coalesce(pool.property_type == pool._pt, F.lit(False))
    pool = pool.withColumn("_in_scope", F.array(same_nb & same_pt, same_nb, same_pt, F.lit(True)))

    stats_aggs = [F.count_if(F.col("_in_scope")[i]).alias(f"_n{i}") for i in range(4)]
    for f in KNN_FEATURES:
        stats_aggs += [_q(f, [0.25, 0.5, 0.75]).alias(f"_q_{f}"), F.stddev_samp(f).alias(f"_sd_{f}")]
    stats = pool.groupBy("segment_rank").agg(*stats_aggs)
    scope_idx = (F.when(F.col("_n0") >= k, 0).when(F.col("_n1") >= k, 1)
                 .when(F.col("_n2") >= k, 2).otherwise(3))
    sel = [F.col("segment_rank").alias("_sr"), scope_idx.alias("_scope")]
    for f in KNN_FEATURES:
        iqr = F.col(f"_q_{f}")[2] - F.col(f"_q_{f}")[0]
        sd = F.col(f"_sd_{f}")
        sel += [F.col(f"_q_{f}")[1].alias(f"_med_{f}"),
                F.when(iqr > 0, iqr).when(sd > 0, sd).otherwise(F.lit(1.0)).alias(f"_sc_{f}")]
    stats = stats.select(*sel)
    # One row per shortlisted segment: bounded by the shortlist size.
    j = pool.join(F.broadcast(stats), pool.segment_rank == stats._sr).where(F.col("_in_scope")[F.col("_scope")])
    sq = F.lit(0.0)
    for f in KNN_FEATURES:
        x = F.coalesce(F.col(f).cast("double"), F.col(f"_med_{f}"))
        target = F.col(f"_med_{f}") if f in ("bathrooms", "beds") else \
            F.coalesce(F.col(f"t_{f}"), F.col(f"_med_{f}"))
        d = (x - target) / F.col(f"_sc_{f}")
        sq = sq + d * d
    j = j.withColumn("distance", F.sqrt(sq))
    w = Window.partitionBy("segment_rank").orderBy(F.col("distance").asc(), F.col("annual_revenue").desc(),
                                                   F.col("id").asc())
    scope_name = F.element_at(F.array(*[F.lit(x) for x in SCOPES]), F.col("_scope") + 1)
    return (j.withColumn("neighbour_rank", F.row_number().over(w)).where(F.col("neighbour_rank") <= k)
            .select(F.col("segment_rank").cast("int").alias("segment_rank"), "id", scope_name.alias("scope"),
                    "distance", F.col("neighbour_rank").cast("int").alias("neighbour_rank"), "annual_revenue",
                    "nightly_price", "occupancy", "review_scores_rating"))


KNN_COLUMNS = ["segment_rank", "id", "scope", "distance", "neighbour_rank", "annual_revenue"]


def comparable_validation(knn: DataFrame, shortlist: DataFrame, tolerance: float = 0.9) -> DataFrame:
    """Comparables' revenue quartiles and medians against each segment's median."""
    agg = knn.groupBy("segment_rank").agg(
        F.count(F.lit(1)).alias("comps"), _q("annual_revenue", [0.25, 0.5, 0.75]).alias("_r"),
        F.median("nightly_price").alias("comp_price_p50"), F.median("occupancy").alias("comp_occ_p50"),
        F.median("review_scores_rating").alias("comp_rating_p50"))
    s = shortlist.select(F.col("rank").alias("_sr"), F.col("rev_p50").alias("_seg_rev"))
    j = agg.join(F.broadcast(s), agg.segment_rank == s._sr)
    return j.select(
        "segment_rank", F.col("comps").cast("bigint").alias("comps"),
        F.col("_r")[0].alias("comp_rev_p25"), F.col("_r")[1].alias("comp_rev_p50"),
        F.col("_r")[2].alias("comp_rev_p75"), "comp_price_p50", "comp_occ_p50", "comp_rating_p50",
        (F.col("_r")[1] - F.col("_seg_rev")).alias("gap"),
        (F.col("_r")[1] >= tolerance * F.col("_seg_rev")).alias("supported"))


# --------------------------------------------------------------------------- stage 3: scenarios

def revenue_scenarios(feasible: DataFrame, shortlist: DataFrame) -> DataFrame:
    """Conservative, moderate and optimistic quartile cases per segment; each
    measure's quartile is taken on its own."""
    m = _segment_members(feasible, shortlist)
    agg = m.groupBy("segment_rank").agg(
        _q("nightly_price", [0.25, 0.5, 0.75]).alias("_p"), _q("occupancy", [0.25, 0.5, 0.75]).alias("_o"),
        _q("annual_revenue", [0.25, 0.5, 0.75]).alias("_r"))
    cases = F.array(*[F.struct(F.lit(name).alias("scenario"), F.lit(i).alias("i"))
                      for i, name in enumerate(["conservative", "moderate", "optimistic"])])
    e = agg.select("*", F.explode(cases).alias("c"))
    return e.select(F.col("segment_rank").cast("int").alias("segment_rank"), F.col("c.scenario").alias("scenario"),
                    F.col("_p")[F.col("c.i")].alias("nightly_price"), F.col("_o")[F.col("c.i")].alias("occupancy"),
                    F.col("_r")[F.col("c.i")].alias("annual_revenue"))


def median_ranks(n: int, replicates: int, random: np.random.Generator) -> np.ndarray:
    """The two ranks around the median of ``n`` draws with replacement from ranks 1..n, for each replicate.

    They come from the joint distribution of the middle order statistics, so no draw is
    made for a single row. The ranks are equal when ``n`` is odd."""
    middle = (n + 1) // 2
    low = random.beta(middle, n - middle + 1, replicates)
    high = low if n % 2 else 1 - (1 - low) * random.random(replicates) ** (1 / (n - middle))
    return np.clip(np.ceil(np.stack((low, high), axis=1) * n), 1, n).astype(np.int64)


def bootstrap_median(feasible: DataFrame, shortlist: DataFrame, replicates: int = 1000,
                     seed: int = 42) -> DataFrame:
    """Bootstrap interval of each segment's median revenue.

    Every replicate draws only the ranks of its median, so the work is one sort of the
    listings and ``replicates`` rows per segment, however many listings a segment has."""
    m = _segment_members(feasible, shortlist).where(F.col("annual_revenue").isNotNull())
    numbered = stored(global_ordinal(m.select("segment_rank", "id", "annual_revenue"), ["segment_rank", "annual_revenue", "id"], out="_at"))
    sizes = numbered.groupBy("segment_rank").agg(F.count("*").alias("n"), F.min("_at").alias("_first"))

    def draw(frames):
        for frame in frames:
            for segment, n, first in frame.itertuples(index=False):
                ranks = median_ranks(n, replicates, np.random.default_rng([seed, segment]))
                yield pd.DataFrame({"segment_rank": segment, "rep": np.repeat(np.arange(replicates), 2), "_at": ranks.ravel() + first - 1})

    # The shortlist is bounded by its k parameter, and so are the draws.
    drawn = F.broadcast(sizes.mapInPandas(draw, "segment_rank long, rep long, _at long"))
    medians = numbered.select("_at", "annual_revenue").join(drawn, "_at").groupBy("segment_rank", "rep").agg(F.avg("annual_revenue").alias("median"))
    stats = medians.groupBy("segment_rank").agg(
        F.avg("median").alias("boot_mean"), _q("median", [0.05, 0.95]).alias("_q"))
    out = stats.join(sizes, "segment_rank")
    return out.select(F.col("segment_rank").cast("int").alias("segment_rank"), F.col("n").cast("bigint").alias("n"),
                      "boot_mean", F.col("_q")[0].alias("boot_p5"), F.col("_q")[1].alias("boot_p95"),
                      (F.col("_q")[1] - F.col("_q")[0]).alias("width"))


# Stress cases: (name, price factor, occupancy shift in points of share).
STRESS_CASES = [("base", 1.0, 0.0), ("price_down_10", 0.9, 0.0), ("occupancy_down_10pt", 1.0, -0.10),
                ("both_down", 0.9, -0.10), ("upside", 1.1, 0.05)]


def stress_cases(shortlist: DataFrame, cases=None) -> DataFrame:
    """Revenue under price and occupancy shocks from each segment's medians."""
    cases = cases or STRESS_CASES
    arr = F.array(*[F.struct(F.lit(n).alias("case_name"), F.lit(p).alias("pf"), F.lit(o).alias("od"))
                    for n, p, o in cases])
    e = shortlist.select(F.col("rank").alias("segment_rank"), "price_p50", "occ_p50",
                         F.posexplode(arr).alias("_pos", "c"))
    occ = clip(F.col("occ_p50") + F.col("c.od"), 0.0, 1.0)
    price = F.col("price_p50") * F.col("c.pf")
    e = e.select("segment_rank", "_pos", F.col("c.case_name").alias("case_name"), price.alias("price"),
                 occ.alias("occupancy"), (price * occ * 365).alias("revenue"))
    base = F.first(F.when(F.col("case_name") == "base", F.col("revenue")), ignorenulls=True).over(
        Window.partitionBy("segment_rank"))
    return e.select(F.col("segment_rank").cast("int").alias("segment_rank"), "case_name", "price", "occupancy",
                    "revenue", (F.try_divide(F.col("revenue"), base) - 1).alias("change_vs_base"))


# --------------------------------------------------------------------------- stage 4: risk

def neighborhood_risk(feasible: DataFrame) -> DataFrame:
    """Feasible supply, median occupancy and revenue quartiles per neighbourhood."""
    agg = feasible.groupBy("city", F.col("neighbourhood_cleansed").alias("neighbourhood")).agg(
        F.count(F.lit(1)).alias("listings"), F.median("occupancy").alias("occ_median"),
        _q("annual_revenue", [0.5, 0.25]).alias("_r"))
    return agg.select("city", "neighbourhood", F.col("listings").cast("bigint").alias("listings"), "occ_median",
                      F.col("_r")[0].alias("rev_p50"), F.col("_r")[1].alias("rev_p25"),
                      (F.col("_r")[0] - F.col("_r")[1]).alias("downside_gap"))


def market_risk(feasible: DataFrame, monthly_occ: DataFrame, freshness: DataFrame,
                facts: DataFrame) -> DataFrame:
    """Market risk from feasible supply, seasonal occupancy gap and scrape span,
    each min-max scaled across markets."""
    cities = facts.select("city")
    sup = feasible.groupBy(F.col("city").alias("_c1")).agg(F.count(F.lit(1)).alias("feasible"))
    gap = monthly_occ.groupBy(F.col("city").alias("_c2")).agg(F.first("occ_gap").alias("occ_gap"))
    span = freshness.select(F.col("city").alias("_c3"), "span_days")
    j = (cities.join(sup, cities.city == sup._c1, "left").join(gap, cities.city == gap._c2, "left")
         .join(span, cities.city == span._c3, "left"))
    j = j.select("city", F.coalesce("feasible", F.lit(0)).cast("bigint").alias("feasible"), "occ_gap",
                 F.col("span_days").cast("int").alias("span_days"))
    j = j.withColumn("_supply", F.log1p("feasible"))
    w = Window.partitionBy()
    for src, out in [("_supply", "supply_scaled"), ("occ_gap", "gap_scaled"), ("span_days", "span_scaled")]:
        j = j.withColumn(out, minmax_scaled(src, F.min(src).over(w), F.max(src).over(w)))
    return j.select("city", "feasible", "occ_gap", "span_days", "supply_scaled", "gap_scaled", "span_scaled",
                    (0.5 * F.col("supply_scaled") + 0.4 * F.col("gap_scaled") + 0.1 * F.col("span_scaled"))
                    .alias("market_risk"))


def candidate_risk(shortlist: DataFrame, boot: DataFrame, monthly_occ: DataFrame, nb_risk: DataFrame,
                   freshness: DataFrame, facts: DataFrame, default_regulatory: float = 0.5) -> DataFrame:
    """Weighted, min-max scaled risk and risk-adjusted revenue per shortlisted
    segment. Every side joined here is at most one row per market,
    neighbourhood or segment."""
    s = shortlist.select(F.col("rank").alias("segment_rank"), "city", "neighbourhood", "rev_p50", "rev_p25")
    gap = monthly_occ.groupBy(F.col("city").alias("_gc")).agg(F.first("occ_gap").alias("occ_gap"))
    nb = nb_risk.select(F.col("city").alias("_nc"), F.col("neighbourhood").alias("_nn"), F.col("listings").alias("_nl"))
    fr = freshness.select(F.col("city").alias("_fc"), "span_days")
    fa = facts.select(F.col("city").alias("_mc"), F.col("regulatory_score").alias("_reg"))
    b = boot.select(F.col("segment_rank").alias("_br"), "width")
    j = (s.join(b, s.segment_rank == b._br, "left").join(gap, s.city == gap._gc, "left")
         .join(nb, (s.city == nb._nc) & s.neighbourhood.eqNullSafe(nb._nn), "left")
         .join(fr, s.city == fr._fc, "left").join(fa, s.city == fa._mc, "left"))
    j = j.select(
        F.col("segment_rank").cast("int").alias("segment_rank"), "rev_p50",
        F.try_divide(F.col("rev_p50") - F.col("rev_p25"), F.col("rev_p50")).alias("downside_ratio"),
        F.try_divide(F.col("width"), F.col("rev_p50")).alias("boot_ratio"),
        "occ_gap", F.log1p(F.col("_nl")).alias("supply"), F.col("span_days").cast("int").alias("span_days"),
        F.coalesce(F.col("_reg"), F.lit(default_regulatory)).alias("regulatory_score"))
    w = Window.partitionBy()
    weights = [("downside_ratio", 0.23), ("boot_ratio", 0.23), ("occ_gap", 0.20), ("supply", 0.14),
               ("span_days", 0.05)]
    risk = F.lit(0.0)
    for c, wt in weights:
        risk = risk + wt * minmax_scaled(c, F.min(c).over(w), F.max(c).over(w))
    risk = risk + 0.15 * F.col("regulatory_score")
    j = j.withColumn("risk", risk)
    return j.select("segment_rank", "downside_ratio", "boot_ratio", "occ_gap", "supply", "span_days",
                    "regulatory_score", "risk", (F.col("rev_p50") / (1 + F.col("risk"))).alias("adjusted_revenue"))


# --------------------------------------------------------------------------- stage 5: portfolios

def segment_label():
    """'city / neighbourhood / property_type / nBR' with NULL parts as 'unknown'."""
    def part(c):
        return F.coalesce(F.col(c).cast("string"), F.lit("unknown"))
    return F.concat_ws(" / ", part("city"), part("neighbourhood"), part("property_type"),
                       F.concat(part("bedrooms"), F.lit("BR")))


def portfolio_pool(segments: DataFrame, min_comps: int = 25, min_rating: float = 4.5,
                   per_market: int = 12, pool: int = 50) -> DataFrame:
    """Top segments per market, then overall, by median revenue (ties by key)."""
    q = segments.where((F.col("comp_count") >= min_comps) & (F.col("rating_median") >= min_rating))
    w1 = Window.partitionBy("city").orderBy(F.col("rev_p50").desc_nulls_last(), *_key_order())
    q = q.withColumn("_r1", F.row_number().over(w1)).where(F.col("_r1") <= per_market)
    order = [F.col("rev_p50").desc_nulls_last(), *_key_order()]
    return q.orderBy(*order).limit(pool).withColumn("segment", segment_label())


def portfolio_scores(pool_df: DataFrame, correlation: DataFrame, risk: DataFrame, facts: DataFrame) -> DataFrame:
    """Score every unordered pair of pooled segments as a two-property portfolio.

    The pool is bounded by its ``pool`` parameter, so the pair table holds at
    most pool * (pool - 1) / 2 rows.
    """
    mr = risk.select(F.col("city").alias("_mrc"), "market_risk")
    reg = facts.select(F.col("city").alias("_rc"), F.col("regulatory_score"))
    p = (pool_df.join(mr, pool_df.city == mr._mrc, "left").join(reg, pool_df.city == reg._rc, "left")
         .select("segment", *SEGMENT_KEYS, "rev_p25", "rev_p50", "rev_p75", "revenue_iqr", F.coalesce("market_risk", F.lit(0.5)).alias("market_risk"),
                 F.coalesce("regulatory_score", F.lit(0.5)).alias("regulatory_score")))
    a = p.select(*[F.col(c).alias(f"a_{c}") for c in p.columns])
    b = p.select(*[F.col(c).alias(f"b_{c}") for c in p.columns])
    # Labels leave out the neighbourhood group, so equal ones are told apart by the whole key.
    order = ["segment", *SEGMENT_KEYS]
    pairs = F.broadcast(a).join(b, F.struct(*[F.col(f"a_{c}").alias(c) for c in order])
                                < F.struct(*[F.col(f"b_{c}").alias(c) for c in order]))
    corr = correlation.select(F.col("city_a").alias("_ca"), F.col("city_b").alias("_cb"), F.col("corr").alias("_corr"))
    pairs = pairs.join(F.broadcast(corr), (pairs.a_city == corr._ca) & (pairs.b_city == corr._cb), "left")
    same_city = F.col("a_city") == F.col("b_city")
    corr_v = F.when(same_city, F.lit(1.0)).otherwise(F.coalesce(F.col("_corr"), F.lit(0.5)))
    same_nb = F.coalesce(F.col("a_neighbourhood") == F.col("b_neighbourhood"), F.lit(False))
    same_pt = F.coalesce(F.col("a_property_type") == F.col("b_property_type"), F.lit(False))
    penalty = (F.when(same_city, 0.2).otherwise(0.0) + F.when(same_nb, 0.2).otherwise(0.0)
               + F.when(same_pt, 0.1).otherwise(0.0))
    bonus = (F.when(~same_city, 0.15).otherwise(0.0) + F.when(~same_pt, 0.05).otherwise(0.0)
             + F.when(corr_v < 0.5, 0.1).otherwise(0.0))
    rev = F.col("a_rev_p50") + F.col("b_rev_p50")
    rev25 = F.col("a_rev_p25") + F.col("b_rev_p25")
    rev75 = F.col("a_rev_p75") + F.col("b_rev_p75")
    iqr_ratio = (F.coalesce(F.try_divide("a_revenue_iqr", "a_rev_p50"), F.lit(0.0))
                 + F.coalesce(F.try_divide("b_revenue_iqr", "b_rev_p50"), F.lit(0.0))) / 2
    raw = (0.25 * F.coalesce(F.try_divide(rev - rev25, rev), F.lit(0.0)) + 0.20 * iqr_ratio
           + 0.20 * (F.col("a_market_risk") + F.col("b_market_risk")) / 2
           + 0.15 * (F.col("a_regulatory_score") + F.col("b_regulatory_score")) / 2
           + 0.10 * F.greatest(corr_v, F.lit(0.0)) + penalty - bonus)
    s = pairs.select(F.col("a_segment").alias("segment_a"), F.col("b_segment").alias("segment_b"),
                     rev.alias("revenue"), rev25.alias("revenue_p25"), rev75.alias("revenue_p75"),
                     corr_v.alias("corr"), penalty.alias("penalty"), bonus.alias("bonus"), raw.alias("raw_risk"))
    w = Window.partitionBy()
    rs = minmax_scaled("revenue", F.min("revenue").over(w), F.max("revenue").over(w))
    ks = minmax_scaled("raw_risk", F.min("raw_risk").over(w), F.max("raw_risk").over(w))
    s = s.withColumn("_rev_scaled", rs).withColumn("risk_scaled", ks)
    return s.select("segment_a", "segment_b", "revenue", "revenue_p25", "revenue_p75", "corr", "penalty", "bonus",
                    "raw_risk", "risk_scaled",
                    (0.65 * F.col("_rev_scaled") - 0.35 * F.col("risk_scaled") + 0.1 * F.col("bonus")).alias("score"),
                    (F.col("revenue") / (1 + F.col("risk_scaled"))).alias("adjusted_revenue"))


def portfolio_picks(scores: DataFrame, max_corr: float = 0.75) -> DataFrame:
    """Highest revenue, best diversified score, and lowest risk; a pick with no
    qualifying pair is absent."""
    cols = ["segment_a", "segment_b", "revenue", "risk_scaled", "score"]
    ab = [F.col("segment_a").asc(), F.col("segment_b").asc()]
    a_city = F.split(F.col("segment_a"), " / ")[0]
    b_city = F.split(F.col("segment_b"), " / ")[0]

    def top(df, name, order):
        w = Window.orderBy(*order, *ab)
        return df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1) \
            .select(F.lit(name).alias("pick"), *cols)

    picks = top(scores, "max_revenue", [F.col("revenue").desc()])
    picks = picks.unionByName(top(scores.where((a_city != b_city) & (F.col("corr") < max_corr)), "diversified",
                                  [F.col("score").desc()]))
    return picks.unionByName(top(scores, "lowest_risk", [F.col("risk_scaled").asc(), F.col("revenue").desc()]))


def pareto_frontier(scores: DataFrame, risk: str = "risk_scaled", reward: str = "revenue") -> DataFrame:
    """Rows no other row matches on both measures and beats on one.

    Uses a running maximum of the best reward over lower risk values instead
    of a pairwise dominance test; exact ties all stay.
    """
    best = scores.groupBy(F.col(risk).alias("_risk")).agg(F.max(reward).alias("_best"))
    w = Window.orderBy("_risk").rowsBetween(Window.unboundedPreceding, -1)
    best = best.withColumn("_prior", F.max("_best").over(w))
    keep = best.where(F.col("_prior").isNull() | (F.col("_best") > F.col("_prior")))
    j = scores.join(keep, (scores[risk] == keep._risk) & (scores[reward] == keep._best), "left_semi")
    rw = Window.orderBy(F.col(risk).asc(), F.col(reward).desc(), F.col("segment_a"), F.col("segment_b"))
    return j.select(F.row_number().over(rw).cast("int").alias("rank"), "segment_a", "segment_b", risk, reward)
