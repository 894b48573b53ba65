"""Reference SQL (DuckDB dialect) for the cleaning jobs.

Each constant is a standalone statement over views named after the raw
tables. The tests run them in DuckDB and compare with the Spark plans.
"""

# Unicode white space, matching Java's White_Space property.
WS = r"[\t\n\x0B\f\r\x{85}\pZ]"


def _norm(col: str) -> str:
    """Trimmed text with '', 'nan' and 'None' as NULL."""
    t = f"regexp_replace({col}, '^{WS}+|{WS}+$', '', 'g')"
    return f"(CASE WHEN {t} IN ('', 'nan', 'None') THEN NULL ELSE {t} END)"


def _date(col: str) -> str:
    n = _norm(col)
    return f"(CASE WHEN regexp_full_match({n}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(TRY_STRPTIME({n}, '%Y-%m-%d') AS DATE) END)"


def _money(col: str) -> str:
    return f"TRY_CAST(regexp_replace({_norm(col)}, '[$,]', '', 'g') AS DOUBLE)"


def _rate(col: str) -> str:
    return f"TRY_CAST(replace({_norm(col)}, '%', '') AS DOUBLE)"


def _bool(col: str) -> str:
    n = f"lower({_norm(col)})"
    return f"(CASE WHEN {n} IN ('t','true','1','yes') THEN TRUE WHEN {n} IN ('f','false','0','no') THEN FALSE END)"


CLEAN_LISTINGS_CTE = f"""
clean_listings AS (
  SELECT id, host_id, city,
    coalesce({_norm('name')}, 'unknown') AS name,
    {_norm('neighbourhood_cleansed')} AS neighbourhood_cleansed,
    coalesce({_norm('neighbourhood_group_cleansed')}, 'unknown') AS neighbourhood_group_cleansed,
    {_norm('property_type')} AS property_type, {_norm('room_type')} AS room_type,
    accommodates, coalesce(bedrooms, 0) AS bedrooms, coalesce(beds, 0) AS beds,
    coalesce(bathrooms, 0.0) AS bathrooms, coalesce({_norm('bathrooms_text')}, 'unknown') AS bathrooms_text,
    {_money('price')} AS price, minimum_nights, maximum_nights, availability_365, number_of_reviews,
    estimated_occupancy_l365d, coalesce(estimated_revenue_l365d, 0.0) AS estimated_revenue_l365d,
    coalesce(reviews_per_month, 0.0) AS reviews_per_month,
    coalesce(review_scores_rating, 0.0) AS review_scores_rating,
    coalesce(review_scores_cleanliness, 0.0) AS review_scores_cleanliness,
    coalesce(review_scores_checkin, 0.0) AS review_scores_checkin,
    coalesce(review_scores_communication, 0.0) AS review_scores_communication,
    coalesce(review_scores_location, 0.0) AS review_scores_location,
    coalesce({_rate('host_response_rate')}, 0.0) AS host_response_rate,
    coalesce({_rate('host_acceptance_rate')}, 0.0) AS host_acceptance_rate,
    coalesce({_bool('host_is_superhost')}, FALSE) AS host_is_superhost,
    coalesce({_bool('host_identity_verified')}, FALSE) AS host_identity_verified,
    {_bool('instant_bookable')} AS instant_bookable,
    coalesce({_date('host_since')}, DATE '1900-01-01') AS host_since,
    coalesce({_date('first_review')}, DATE '1900-01-01') AS first_review,
    coalesce({_date('last_review')}, DATE '1900-01-01') AS last_review,
    {_date('last_scraped')} AS last_scraped, latitude, longitude,
    {_norm('amenities')} AS amenities, calculated_host_listings_count
  FROM rental_listings
  WHERE {_money('price')} IS NOT NULL
)"""

CALENDAR_TAGGED_CTE = f"""
cal_norm AS (
  SELECT listing_id, {_norm('date')} AS date, {_norm('available')} AS available,
         {_norm('price')} AS price, {_norm('adjusted_price')} AS adjusted_price,
         minimum_nights, maximum_nights, city
  FROM listing_calendar
),
cal_tagged AS (
  SELECT *, CASE
      WHEN listing_id IS NULL OR date IS NULL OR available IS NULL THEN 'missing_required'
      WHEN {_date('date')} IS NULL THEN 'bad_date'
      WHEN lower(available) NOT IN ('t','true','1','f','false','0') THEN 'bad_available'
    END AS reject_reason
  FROM (SELECT listing_id, date, available, price, adjusted_price, minimum_nights, maximum_nights, city,
               count(*) AS n_copies
        FROM cal_norm GROUP BY ALL)
),
cal_parsed AS (
  SELECT listing_id, city, {_date('date')} AS date,
    lower(available) IN ('t','true','1') AS available,
    TRY_CAST(regexp_replace(price, '[^0-9.\\-]', '', 'g') AS DOUBLE) AS p,
    TRY_CAST(regexp_replace(adjusted_price, '[^0-9.\\-]', '', 'g') AS DOUBLE) AS ap,
    minimum_nights AS mn, maximum_nights AS mx, n_copies, reject_reason
  FROM cal_tagged
),
clean_calendar AS (
  SELECT listing_id, city, date, available,
    CASE WHEN p <= 10000 THEN p END AS price,
    CASE WHEN ap <= 10000 THEN ap END AS adjusted_price,
    CASE WHEN mn < 1 THEN 1 WHEN mn > 1125 THEN 1125 ELSE mn END AS minimum_nights,
    CASE WHEN mx < 1 THEN 1 WHEN mx > 1125 THEN 1125 ELSE mx END AS maximum_nights
  FROM cal_parsed WHERE reject_reason IS NULL
)"""

OCCUPANCY_CTE = f"""
occupancy AS (
  SELECT o.*, CASE WHEN lp.lp <= 10000 THEN lp.lp END AS listing_price,
         (CASE WHEN lp.lp <= 10000 THEN lp.lp END) * o.occupancy_rate_proxy * 365 AS est_annual_revenue_proxy
  FROM (
    SELECT listing_id, city, count(*) AS n_days, min(date) AS first_date, max(date) AS last_date,
      count(*) FILTER (WHERE available) AS n_days_available,
      count(*) FILTER (WHERE NOT available) AS n_days_unavailable,
      (count(*) FILTER (WHERE available)) / count(*) AS availability_rate,
      (count(*) FILTER (WHERE NOT available)) / count(*) AS unavailability_rate,
      (count(*) FILTER (WHERE NOT available)) / count(*) AS occupancy_rate_proxy,
      min(minimum_nights) AS min_minimum_nights, max(maximum_nights) AS max_maximum_nights
    FROM clean_calendar GROUP BY listing_id, city) o
  LEFT JOIN (SELECT id, {_money('price')} AS lp FROM rental_listings) lp ON o.listing_id = lp.id
)"""

MASTER_CTE = """
master AS (
  SELECT l.id, l.host_id, l.city, l.neighbourhood_cleansed, l.neighbourhood_group_cleansed,
    l.property_type, l.room_type, l.accommodates, l.bedrooms, l.bathrooms, l.beds, l.price,
    l.review_scores_rating, l.reviews_per_month, l.number_of_reviews, l.availability_365,
    l.estimated_occupancy_l365d, l.estimated_revenue_l365d, l.minimum_nights,
    o.availability_rate, o.unavailability_rate, o.occupancy_rate_proxy
  FROM clean_listings l LEFT JOIN occupancy o ON l.id = o.listing_id
)"""

MASTER_WITH = "WITH " + ",".join([CLEAN_LISTINGS_CTE, CALENDAR_TAGGED_CTE, OCCUPANCY_CTE, MASTER_CTE])

CLEAN_LISTINGS_SQL = "WITH " + CLEAN_LISTINGS_CTE + " SELECT * FROM clean_listings"

CLEAN_CALENDAR_SQL = "WITH " + CALENDAR_TAGGED_CTE + " SELECT * FROM clean_calendar"

OCCUPANCY_ROLLUP_SQL = "WITH " + ",".join([CALENDAR_TAGGED_CTE, OCCUPANCY_CTE]) + """
SELECT listing_id, city, n_days, first_date, last_date, n_days_available, n_days_unavailable,
  availability_rate, unavailability_rate, occupancy_rate_proxy, listing_price,
  min_minimum_nights, max_maximum_nights, est_annual_revenue_proxy FROM occupancy"""

BUILD_MASTER_SQL = MASTER_WITH + " SELECT * FROM master"

CALENDAR_CLEANING_AUDIT_SQL = "WITH " + ",".join([CALENDAR_TAGGED_CTE, OCCUPANCY_CTE]) + """
SELECT c.city, c.rows_in, c.duplicates, c.missing_required, c.bad_date, c.bad_available, c.rows_out,
  c.nights_clipped, c.price_capped, c.available_rows, c.unavailable_rows, c.listings,
  o.mean_occupancy, o.median_revenue
FROM (
  SELECT city, CAST(sum(n_copies) AS BIGINT) AS rows_in, CAST(sum(n_copies - 1) AS BIGINT) AS duplicates,
    count(*) FILTER (WHERE reject_reason = 'missing_required') AS missing_required,
    count(*) FILTER (WHERE reject_reason = 'bad_date') AS bad_date,
    count(*) FILTER (WHERE reject_reason = 'bad_available') AS bad_available,
    count(*) FILTER (WHERE reject_reason IS NULL) AS rows_out,
    count(*) FILTER (WHERE reject_reason IS NULL AND (mn < 1 OR mn > 1125 OR mx < 1 OR mx > 1125)) AS nights_clipped,
    count(*) FILTER (WHERE reject_reason IS NULL AND p > 10000) AS price_capped,
    count(*) FILTER (WHERE reject_reason IS NULL AND available) AS available_rows,
    count(*) FILTER (WHERE reject_reason IS NULL AND NOT available) AS unavailable_rows,
    count(DISTINCT CASE WHEN reject_reason IS NULL THEN listing_id END) AS listings
  FROM cal_parsed GROUP BY city) c
LEFT JOIN (SELECT city, avg(occupancy_rate_proxy) AS mean_occupancy,
                  quantile_cont(est_annual_revenue_proxy, 0.5) AS median_revenue
           FROM occupancy GROUP BY city) o ON c.city = o.city"""

CLEAN_REVIEWS_CTE = f"""
rev_norm AS (
  SELECT listing_id, id, {_norm('date')} AS date, reviewer_id, {_norm('reviewer_name')} AS reviewer_name,
         {_norm('comments')} AS comments, city
  FROM guest_reviews
),
rev_distinct AS (
  SELECT listing_id, id, date, reviewer_id, reviewer_name, comments, city, count(*) AS n_copies
  FROM rev_norm GROUP BY ALL
),
rev_clean_text AS (
  SELECT *, lower(regexp_replace(regexp_replace(regexp_replace(
      replace(replace(replace(replace(replace(replace(replace(comments,
        '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&apos;', ''''), '&nbsp;', ' '), '&amp;', '&'),
      '<[^>]+>', ' ', 'g'), '{WS}+', ' ', 'g'), '^ | $', '', 'g')) AS comments_clean
  FROM rev_distinct
),
rev_tagged AS (
  SELECT *, length(comments_clean) AS comments_clean_length,
    CASE WHEN listing_id IS NULL OR id IS NULL OR date IS NULL OR reviewer_id IS NULL
              OR reviewer_name IS NULL OR comments IS NULL THEN 'missing'
         WHEN length(comments_clean) = 0 THEN 'blank'
         WHEN length(comments_clean) < 30 THEN 'short' END AS drop_reason
  FROM rev_clean_text
),
clean_reviews AS (
  SELECT listing_id, id, {_date('date')} AS date, reviewer_id, reviewer_name, comments, comments_clean,
         comments_clean_length, city
  FROM rev_tagged WHERE drop_reason IS NULL
)"""

CLEAN_REVIEWS_SQL = "WITH " + CLEAN_REVIEWS_CTE + " SELECT * FROM clean_reviews"

REVIEW_CLEANING_AUDIT_SQL = "WITH " + CLEAN_REVIEWS_CTE + """
SELECT city, CAST(sum(n_copies) AS BIGINT) AS rows_in, CAST(sum(n_copies - 1) AS BIGINT) AS duplicates,
  count(*) FILTER (WHERE drop_reason = 'missing') AS missing,
  count(*) FILTER (WHERE drop_reason = 'blank') AS blank,
  count(*) FILTER (WHERE drop_reason = 'short') AS short,
  count(*) FILTER (WHERE drop_reason IS NULL) AS kept,
  CAST(sum(n_copies - 1) AS DOUBLE) / sum(n_copies) AS duplicate_share,
  (count(*) FILTER (WHERE drop_reason = 'missing')) / sum(n_copies) AS missing_share,
  (count(*) FILTER (WHERE drop_reason = 'blank')) / sum(n_copies) AS blank_share,
  (count(*) FILTER (WHERE drop_reason = 'short')) / sum(n_copies) AS short_share,
  (count(*) FILTER (WHERE drop_reason IS NULL)) / sum(n_copies) AS kept_share,
  count(*) FILTER (WHERE drop_reason IS NULL AND regexp_matches(comments, '<[a-zA-Z/]|&[#a-zA-Z0-9]+;')) AS html_rows,
  count(*) FILTER (WHERE drop_reason IS NULL AND comments_clean <> comments) AS changed_rows,
  avg(CASE WHEN drop_reason IS NULL THEN comments_clean_length END) AS mean_kept_length
FROM rev_tagged GROUP BY city"""
