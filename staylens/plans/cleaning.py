"""Cleaning jobs: raw listings, calendar and reviews to typed tables.

Each cleaner is a lazy plan. The calendar and review cleaners first build a
*tagged* table: one row per distinct raw row with its copy count and the first
reason it is rejected (NULL when kept). The clean table and the audit are both
cheap projections of that one aggregate, so a run that writes both persists
the tagged rows once instead of scanning the raw data twice.

Scale notes: the calendar is the largest input (hundreds of rows per listing).
Exact-duplicate collapse is one hash aggregate on all eight columns. The nights
of a listing meet in one task, but a listing that sends a tenth of all rows is
split in pieces by the whole row, and so still spreads. The per-listing rollup is a partial
(map-side) aggregate, so a hot listing contributes one row per map task to
the shuffle. The listing-price join happens after the rollup, at listing
grain, and is left for adaptive execution to broadcast or sort-merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions import parse as P
from staylens.operators.percentiles import exact_percentiles
from staylens.operators.ranking import top_k_per_group
from staylens.functions.numeric import clip
from staylens.session import dealt, dealt_by

# (output column, target type, parse rule) for the clean listing table.
LISTING_COLUMNS = [
    ("id", "bigint", "int"),
    ("host_id", "bigint", "int"),
    ("city", "string", "copy"),
    ("name", "string", "text"),
    ("neighbourhood_cleansed", "string", "text"),
    ("neighbourhood_group_cleansed", "string", "text"),
    ("property_type", "string", "text"),
    ("room_type", "string", "text"),
    ("accommodates", "bigint", "int"),
    ("bedrooms", "bigint", "int"),
    ("beds", "bigint", "int"),
    ("bathrooms", "double", "num"),
    ("bathrooms_text", "string", "text"),
    ("price", "double", "money"),
    ("minimum_nights", "bigint", "int"),
    ("maximum_nights", "bigint", "int"),
    ("availability_365", "bigint", "int"),
    ("number_of_reviews", "bigint", "int"),
    ("estimated_occupancy_l365d", "bigint", "int"),
    ("estimated_revenue_l365d", "double", "num"),
    ("reviews_per_month", "double", "num"),
    ("review_scores_rating", "double", "num"),
    ("review_scores_cleanliness", "double", "num"),
    ("review_scores_checkin", "double", "num"),
    ("review_scores_communication", "double", "num"),
    ("review_scores_location", "double", "num"),
    ("host_response_rate", "double", "rate"),
    ("host_acceptance_rate", "double", "rate"),
    ("host_is_superhost", "boolean", "bool"),
    ("host_identity_verified", "boolean", "bool"),
    ("instant_bookable", "boolean", "bool"),
    ("host_since", "date", "date"),
    ("first_review", "date", "date"),
    ("last_review", "date", "date"),
    ("last_scraped", "date", "date"),
    ("latitude", "double", "num"),
    ("longitude", "double", "num"),
    ("amenities", "string", "text"),
    ("calculated_host_listings_count", "bigint", "int"),
]

# Fill policy applied after parsing: gaps in these columns take a constant.
LISTING_FILLS = {
    "bedrooms": 0, "beds": 0, "bathrooms": 0.0,
    "review_scores_rating": 0.0, "review_scores_cleanliness": 0.0,
    "review_scores_checkin": 0.0, "review_scores_communication": 0.0,
    "review_scores_location": 0.0, "reviews_per_month": 0.0,
    "host_response_rate": 0.0, "host_acceptance_rate": 0.0,
    "estimated_revenue_l365d": 0.0,
    "host_since": "1900-01-01", "first_review": "1900-01-01", "last_review": "1900-01-01",
    "name": "unknown", "neighbourhood_group_cleansed": "unknown", "bathrooms_text": "unknown",
    "host_is_superhost": False, "host_identity_verified": False,
}

# Columns of the master table: clean listing columns plus three calendar rates.
MASTER_COLUMNS = [
    "id", "host_id", "city", "neighbourhood_cleansed", "neighbourhood_group_cleansed",
    "property_type", "room_type", "accommodates", "bedrooms", "bathrooms", "beds", "price",
    "review_scores_rating", "reviews_per_month", "number_of_reviews", "availability_365",
    "estimated_occupancy_l365d", "estimated_revenue_l365d", "minimum_nights",
    "availability_rate", "unavailability_rate", "occupancy_rate_proxy",
]

MARKETS = ["Hawaii", "Los Angeles", "Nashville", "New York", "San Francisco"]

CALENDAR_COLUMNS = ["listing_id", "date", "available", "price", "adjusted_price",
                    "minimum_nights", "maximum_nights", "city"]
REVIEW_KEYS = ["listing_id", "id", "date", "reviewer_id", "reviewer_name", "comments"]

PRICE_CAP = 10000.0
NIGHTS_MIN, NIGHTS_MAX = 1, 1125
MIN_REVIEW_LENGTH = 30


# --------------------------------------------------------------------------- listings

def _parse(col: str, dtype_in: str, target: str, rule: str):
    c = F.col(col)
    if rule == "copy":
        return c.cast(target)
    if rule == "text":
        return P.normalize_missing(c) if dtype_in == "string" else c.cast("string")
    if rule == "money":
        return P.parse_listing_money(c) if dtype_in == "string" else c.cast("double")
    if rule == "rate":
        return P.parse_rate(c) if dtype_in == "string" else c.cast("double")
    if rule == "bool":
        return P.parse_boolean(c) if dtype_in == "string" else c.cast("boolean")
    if rule == "date":
        return P.parse_date(c) if dtype_in == "string" else c.cast("date")
    if rule == "int":
        return P.as_bigint(c, dtype_in)
    return P.as_double(c, dtype_in)


def parsed_listings(raw: DataFrame) -> DataFrame:
    """Typed listing columns before any row is dropped or gap filled."""
    types = dict(raw.dtypes)
    cols = []
    for name, target, rule in LISTING_COLUMNS:
        if name in types:
            cols.append(_parse(name, types[name], target, rule).alias(name))
        else:
            cols.append(F.lit(None).cast(target).alias(name))
    return raw.select(*cols)


def apply_fill_policy(df: DataFrame, fills: dict | None = None) -> DataFrame:
    fills = LISTING_FILLS if fills is None else fills
    out = []
    for name, dtype in df.dtypes:
        if name in fills:
            v = fills[name]
            lit = F.lit(v).cast("date") if dtype == "date" else F.lit(v).cast(dtype)
            out.append(F.coalesce(F.col(name), lit).alias(name))
        else:
            out.append(F.col(name))
    return df.select(*out)


def clean_listings(raw: DataFrame) -> DataFrame:
    """Typed, market-tagged listings with a parsable price and gaps filled.

    Rows whose price is missing or unparsable are dropped (zero and very high
    prices stay); other gaps follow the fixed fill policy. No shuffle.
    """
    return apply_fill_policy(parsed_listings(raw).where(F.col("price").isNotNull()))


def _null_cell(col: str, dtype: str):
    if dtype == "string":
        return P.normalize_missing(F.col(col)).isNull()
    return F.col(col).isNull()


def listing_cleaning_audit(raw: DataFrame) -> DataFrame:
    """Per market: rows in, rows without a price, rows out and NULL cells before
    and after cleaning. One pass and one small aggregate over the raw table."""
    types = dict(raw.dtypes)
    before = sum((F.when(_null_cell(c, t), 1).otherwise(0) for c, t in raw.dtypes), F.lit(0))
    parsed = {}
    for name, target, rule in LISTING_COLUMNS:
        e = _parse(name, types[name], target, rule) if name in types else F.lit(None).cast(target)
        if name in LISTING_FILLS:
            e = F.coalesce(e, F.lit(LISTING_FILLS[name]).cast(target))
        parsed[name] = e
    after = sum((F.when(e.isNull(), 1).otherwise(0) for e in parsed.values()), F.lit(0))
    rows = raw.select(F.col("city"), before.alias("_before"),
                      parsed["price"].isNotNull().alias("_priced"), after.alias("_after"))
    agg = rows.groupBy("city").agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(~F.col("_priced")).alias("rows_no_price"),
        F.sum("_before").cast("bigint").alias("null_cells_before"),
        F.coalesce(F.sum(F.when(F.col("_priced"), F.col("_after"))), F.lit(0)).cast("bigint").alias("null_cells_after"),
    )
    return agg.select(
        "city", "rows_in", "rows_no_price",
        (F.col("rows_in") - F.col("rows_no_price")).alias("rows_out"),
        (F.col("rows_no_price") / F.col("rows_in")).alias("drop_share"),
        "null_cells_before", "null_cells_after",
    )


# --------------------------------------------------------------------------- calendar

def calendar_normalized(raw: DataFrame) -> DataFrame:
    """The eight raw calendar columns after trimming and missing-token handling."""
    types = dict(raw.dtypes)

    def norm(c):
        return P.normalize_cells(c) if types.get(c) == "string" else F.col(c)

    lid = F.col("listing_id") if types.get("listing_id") != "string" else P.normalize_id(F.col("listing_id"))
    normalized = raw.select(
        lid.cast("bigint").alias("listing_id"), norm("date").alias("date"),
        norm("available").alias("available"), norm("price").alias("price"),
        norm("adjusted_price").alias("adjusted_price"),
        F.col("minimum_nights").cast("bigint").alias("minimum_nights")
        if types.get("minimum_nights") != "string" else P.normalize_id(F.col("minimum_nights")).alias("minimum_nights"),
        F.col("maximum_nights").cast("bigint").alias("maximum_nights")
        if types.get("maximum_nights") != "string" else P.normalize_id(F.col("maximum_nights")).alias("maximum_nights"),
        F.col("city"),
    )
    return normalized


def calendar_reject_reason():
    """First reason a normalised calendar row is rejected; NULL when kept."""
    avail = F.lower(F.col("available"))
    return (
        F.when(F.col("listing_id").isNull() | F.col("date").isNull() | F.col("available").isNull(),
               F.lit("missing_required"))
        .when(P.day("date").isNull(), F.lit("bad_date"))
        .when(~avail.isin(P.CALENDAR_TRUE_TOKENS + P.CALENDAR_FALSE_TOKENS), F.lit("bad_available"))
    )


def calendar_tagged(raw: DataFrame) -> DataFrame:
    """Distinct normalised calendar rows with copy count and reject reason.

    Columns: the eight raw columns after trimming and missing-token handling,
    ``n_copies`` and ``reject_reason`` ('missing_required', 'bad_date',
    'bad_available' or NULL when the row is kept).
    """
    # Few rows are copies, so they are dealt out before they are counted: a task then holds its share, not a whole file.
    # Most steps that follow group by listing, so its nights stay together.
    rows, keys = dealt_by(calendar_normalized(raw), "listing_id", *CALENDAR_COLUMNS)
    distinct = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_copies")).select(*CALENDAR_COLUMNS, "n_copies")
    # Naming the count keeps a filter by reason above the aggregate, where it reads columns that
    # are normalised already. Below, it would normalise them again for every use.
    return distinct.withColumn("reject_reason", F.when(F.col("n_copies") > 0, calendar_reject_reason()))


def _clean_calendar_columns(tagged: DataFrame) -> DataFrame:
    price = P.calendar_money("price")
    adj = P.calendar_money("adjusted_price")
    return tagged.select(
        "listing_id", "city",
        P.day("date").alias("date"),
        F.lower(F.col("available")).isin(P.CALENDAR_TRUE_TOKENS).alias("available"),
        F.when(price <= PRICE_CAP, price).alias("price"),
        F.when(adj <= PRICE_CAP, adj).alias("adjusted_price"),
        clip("minimum_nights", NIGHTS_MIN, NIGHTS_MAX).cast("bigint").alias("minimum_nights"),
        clip("maximum_nights", NIGHTS_MIN, NIGHTS_MAX).cast("bigint").alias("maximum_nights"),
        F.col("n_copies"), F.col("reject_reason"),
        (price > PRICE_CAP).alias("_price_capped"),
        ((F.col("minimum_nights") < NIGHTS_MIN) | (F.col("minimum_nights") > NIGHTS_MAX)
         | (F.col("maximum_nights") < NIGHTS_MIN) | (F.col("maximum_nights") > NIGHTS_MAX)).alias("_clipped"),
    )


def clean_calendar_from_tagged(tagged: DataFrame) -> DataFrame:
    out = _clean_calendar_columns(tagged.where(F.col("reject_reason").isNull()))
    return out.select("listing_id", "city", "date", "available", "price", "adjusted_price",
                      "minimum_nights", "maximum_nights")


def clean_calendar(raw: DataFrame) -> DataFrame:
    """Typed, deduplicated calendar rows; rejected rows are left out.

    ``available`` is true when the night is open. Prices above 10,000 become
    NULL; night limits are clipped to 1..1125. Rows sharing (listing_id, date)
    with different values all stay.
    """
    return clean_calendar_from_tagged(calendar_tagged(raw))


def calendar_rejects(tagged: DataFrame) -> DataFrame:
    """Rejected distinct calendar rows with their reason, for quarantine."""
    return tagged.where(F.col("reject_reason").isNotNull()).drop("n_copies")


def occupancy_rollup(clean_cal: DataFrame, raw_listings_df: DataFrame) -> DataFrame:
    """One occupancy and revenue proxy per (city, listing_id).

    occupancy_rate_proxy is the share of observed nights that are not open.
    The listing price comes from the raw listing row with the same id, NULL
    above 10,000; revenue = price * occupancy * 365.
    """
    return occupancy_from_nights(clean_cal.groupBy("city", "listing_id").agg(*_night_counts()), raw_listings_df)


def _night_counts() -> list:
    return [
        F.count(F.lit(1)).alias("n_days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_if(F.col("available")).alias("n_days_available"),
        F.count_if(~F.col("available")).alias("n_days_unavailable"),
        F.min("minimum_nights").alias("min_minimum_nights"),
        F.max("maximum_nights").alias("max_maximum_nights"),
    ]


def nights_by_month(clean_cal: DataFrame) -> DataFrame:
    """The clean calendar in one row per (city, listing_id, month), for jobs that need both occupancy and months.

    ``month`` is the first day of the month; ``rate_sum`` and ``n_rates`` give the mean nightly rate."""
    rate = F.coalesce(F.col("adjusted_price"), F.col("price"))
    return clean_cal.groupBy("city", "listing_id", F.trunc("date", "month").alias("month")).agg(
        *_night_counts(), F.sum(rate).alias("rate_sum"), F.count(rate).alias("n_rates"))


def occupancy_from_months(months: DataFrame, raw_listings_df: DataFrame) -> DataFrame:
    """``occupancy_rollup`` from the rows of ``nights_by_month``."""
    how = {"first_date": F.min, "last_date": F.max, "min_minimum_nights": F.min, "max_maximum_nights": F.max}
    counted = ["n_days", "first_date", "last_date", "n_days_available", "n_days_unavailable", "min_minimum_nights", "max_maximum_nights"]
    return occupancy_from_nights(months.groupBy("city", "listing_id").agg(*[how.get(c, F.sum)(c).alias(c) for c in counted]), raw_listings_df)


def occupancy_from_nights(per_listing: DataFrame, raw_listings_df: DataFrame) -> DataFrame:
    """Rates and revenue from the counted nights of each (city, listing_id)."""
    ptype = dict(raw_listings_df.dtypes).get("price")
    lp = P.parse_listing_money(F.col("price")) if ptype == "string" else F.col("price").cast("double")
    prices = raw_listings_df.select(F.col("id").alias("_pid"), F.when(lp <= PRICE_CAP, lp).alias("listing_price"))
    joined = per_listing.join(prices, per_listing.listing_id == prices._pid, "left")
    occ = F.col("n_days_unavailable") / F.col("n_days")
    return joined.select(
        "listing_id", "city", "n_days", "first_date", "last_date",
        "n_days_available", "n_days_unavailable",
        (F.col("n_days_available") / F.col("n_days")).alias("availability_rate"),
        occ.alias("unavailability_rate"),
        occ.alias("occupancy_rate_proxy"),
        "listing_price", "min_minimum_nights", "max_maximum_nights",
        (F.col("listing_price") * occ * 365).alias("est_annual_revenue_proxy"),
    )


def calendar_cleaning_audit(tagged: DataFrame, occupancy: DataFrame) -> DataFrame:
    """Per market: rows in and out, removals by reason, clips, price caps,
    availability split, listings, mean occupancy and median revenue."""
    t = _clean_calendar_columns(tagged)
    kept = F.col("reject_reason").isNull()
    counts = t.groupBy("city").agg(
        F.sum("n_copies").cast("bigint").alias("rows_in"),
        F.sum(F.col("n_copies") - 1).cast("bigint").alias("duplicates"),
        F.count_if(F.col("reject_reason") == "missing_required").alias("missing_required"),
        F.count_if(F.col("reject_reason") == "bad_date").alias("bad_date"),
        F.count_if(F.col("reject_reason") == "bad_available").alias("bad_available"),
        F.count_if(kept).alias("rows_out"),
        F.count_if(kept & F.coalesce(F.col("_clipped"), F.lit(False))).alias("nights_clipped"),
        F.count_if(kept & F.coalesce(F.col("_price_capped"), F.lit(False))).alias("price_capped"),
        F.count_if(kept & F.col("available")).alias("available_rows"),
        F.count_if(kept & ~F.col("available")).alias("unavailable_rows"),
        F.count_distinct(F.when(kept, F.col("listing_id"))).alias("listings"),
    )
    rates = occupancy.select("city", "occupancy_rate_proxy", "est_annual_revenue_proxy")
    middle = exact_percentiles(rates, ["city"], {"est_annual_revenue_proxy": [0.5]}).toDF("_mc", "_median")
    occ = rates.groupBy(F.col("city").alias("_oc")).agg(F.avg("occupancy_rate_proxy").alias("mean_occupancy"))
    occ = occ.join(middle, F.col("_oc") == F.col("_mc"), "left").select("_oc", "mean_occupancy", F.col("_median")[0].alias("median_revenue"))
    return counts.join(occ, counts.city == occ._oc, "left").drop("_oc")


# --------------------------------------------------------------------------- master

class DuplicateKeyError(ValueError):
    """Raised when a one-to-one join finds a key twice."""


def assert_unique(df: DataFrame, key: str, what: str) -> None:
    """Fail when ``key`` repeats; reports up to ten offending keys.

    A distributed aggregate; only the (at most ten) examples reach the driver.
    """
    dups = (df.where(F.col(key).isNotNull()).groupBy(key).count()
            .where(F.col("count") > 1).select(key).orderBy(key).limit(10).collect())
    if dups:
        raise DuplicateKeyError(f"{what}: {key} is not unique, e.g. {[r[0] for r in dups]}")


def attach_rates(listings: DataFrame, occupancy: DataFrame, check_unique: bool = True) -> DataFrame:
    """Every clean listing column plus the three calendar rates (left join).

    With ``check_unique`` the job fails when a listing has more than one occupancy
    row, which would count it twice. The check is part of the join's own plan."""
    rates = occupancy.select(
        F.col("listing_id").alias("_lid"), "availability_rate", "unavailability_rate", "occupancy_rate_proxy")
    if check_unique:
        names = rates.columns[1:]
        once = F.when(F.count("*") > 1, F.raise_error(F.concat(
            F.lit("occupancy: listing_id is not unique, e.g. "), F.col("_lid").cast("string")))).otherwise(F.first("_all"))
        rates = (rates.select("_lid", F.struct(*names).alias("_all")).groupBy("_lid").agg(once.alias("_all"))
                 .select("_lid", "_all.*"))
    return listings.join(rates, listings.id == rates._lid, "left").drop("_lid")


def build_master(listings: DataFrame, occupancy: DataFrame, check_unique: bool = True) -> DataFrame:
    """Clean listings left-joined one-to-one to their calendar rates."""
    return attach_rates(listings, occupancy, check_unique).select(*MASTER_COLUMNS)


def validate_master(master: DataFrame, markets=None) -> DataFrame:
    """One row per declared constraint: violations, passed, up to ten example ids."""
    markets = markets or MARKETS
    missing_cols = [c for c in MASTER_COLUMNS if c not in master.columns]
    occ = F.col("occupancy_rate_proxy")
    rat = F.col("review_scores_rating")
    rules = {
        "id_not_null": F.col("id").isNull(),
        "price_not_null": F.col("price").isNull(),
        "city_allowed": F.col("city").isNull() | ~F.col("city").isin(markets),
        "occupancy_in_range": occ.isNotNull() & ((occ < 0) | (occ > 1)),
        "rating_in_range": rat.isNotNull() & ((rat < 0) | (rat > 5)),
    }
    repeated = master.groupBy("id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    counts = (master.agg(*[F.count_if(bad).alias(name) for name, bad in rules.items()])
              .unpivot([], list(rules), "constraint_name", "violations")
              .union(repeated.agg(F.lit("id_unique"), F.coalesce(F.sum("_n"), F.lit(0))))
              .union(master.sparkSession.range(1).select(F.lit("required_columns"), F.lit(len(missing_cols)))))
    broken = (master.select("id", F.explode(F.array_compact(F.array(
                  *[F.when(bad, F.lit(name)) for name, bad in rules.items()]))).alias("constraint_name"))
              .union(repeated.select("id", F.lit("id_unique"))).where(F.col("id").isNotNull()).distinct())
    examples = (top_k_per_group(broken, ["constraint_name"], ["id"], 10, salt_key=["id"])
                .groupBy("constraint_name").agg(F.sort_array(F.collect_list("id")).alias("ex")))
    return counts.join(examples, "constraint_name", "left").select(
        "constraint_name", F.col("violations").cast("bigint").alias("violations"), (F.col("violations") == 0).alias("passed"),
        F.coalesce(F.col("ex"), F.array().cast("array<bigint>")).alias("examples"))


# --------------------------------------------------------------------------- reviews

def reviews_tagged(raw: DataFrame) -> DataFrame:
    """Distinct normalised review rows (within a city) with copy count, clean
    text and the first reason each is dropped (NULL when kept)."""
    types = dict(raw.dtypes)

    def norm(c):
        return P.normalize_missing(F.col(c)) if types.get(c) == "string" else F.col(c)

    def key(c):
        return P.normalize_id(F.col(c)) if types.get(c) == "string" else F.col(c).cast("bigint")

    normalized = raw.select(
        key("listing_id").alias("listing_id"), key("id").alias("id"), norm("date").alias("date"),
        key("reviewer_id").alias("reviewer_id"), norm("reviewer_name").alias("reviewer_name"),
        norm("comments").alias("comments"), F.col("city"),
    )
    distinct = dealt(normalized, "city", *REVIEW_KEYS).groupBy("city", *REVIEW_KEYS).agg(F.count(F.lit(1)).alias("n_copies"))
    cleaned = P.clean_text(F.col("comments"))
    any_null = F.lit(False)
    for c in REVIEW_KEYS:
        any_null = any_null | F.col(c).isNull()
    staged = distinct.withColumn("comments_clean", cleaned).withColumn(
        "comments_clean_length", F.length("comments_clean").cast("bigint"))
    reason = (F.when(any_null, F.lit("missing"))
              .when(F.col("comments_clean_length") == 0, F.lit("blank"))
              .when(F.col("comments_clean_length") < MIN_REVIEW_LENGTH, F.lit("short")))
    return staged.withColumn("drop_reason", F.when(F.col("n_copies") > 0, reason))


def clean_reviews_from_tagged(tagged: DataFrame) -> DataFrame:
    return tagged.where(F.col("drop_reason").isNull()).select(
        "listing_id", "id", P.parse_date(F.col("date")).alias("date"), "reviewer_id",
        "reviewer_name", "comments", "comments_clean", "comments_clean_length", "city")


def clean_reviews(raw: DataFrame) -> DataFrame:
    """Deduplicated, complete reviews with cleaned text of 30+ characters."""
    return clean_reviews_from_tagged(reviews_tagged(raw))


def review_cleaning_audit(tagged: DataFrame) -> DataFrame:
    """Per market: duplicates, missing, blank, short and kept counts with
    shares, HTML rows, changed rows and mean kept length."""
    kept = F.col("drop_reason").isNull()
    agg = tagged.groupBy("city").agg(
        F.sum("n_copies").cast("bigint").alias("rows_in"),
        F.sum(F.col("n_copies") - 1).cast("bigint").alias("duplicates"),
        F.count_if(F.col("drop_reason") == "missing").alias("missing"),
        F.count_if(F.col("drop_reason") == "blank").alias("blank"),
        F.count_if(F.col("drop_reason") == "short").alias("short"),
        F.count_if(kept).alias("kept"),
        F.count_if(kept & P.has_html(F.col("comments"))).alias("html_rows"),
        F.count_if(kept & (F.col("comments_clean") != F.col("comments"))).alias("changed_rows"),
        F.avg(F.when(kept, F.col("comments_clean_length"))).alias("mean_kept_length"),
    )
    shares = [(F.col(c) / F.col("rows_in")).alias(f"{c}_share")
              for c in ["duplicates", "missing", "blank", "short", "kept"]]
    shares[0] = (F.col("duplicates") / F.col("rows_in")).alias("duplicate_share")
    return agg.select("city", "rows_in", "duplicates", "missing", "blank", "short", "kept",
                      *shares, "html_rows", "changed_rows", "mean_kept_length")

