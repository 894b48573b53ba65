"""Reference SQL (DuckDB dialect) for the market analyses."""

from staylens.plans.cleaning_sql import CALENDAR_TAGGED_CTE, CLEAN_LISTINGS_CTE, CLEAN_REVIEWS_CTE, MASTER_WITH, _money


def _avg_rank(col: str) -> str:
    """Descending average rank, truncated; NULL values get NULL."""
    return (f"CASE WHEN {col} IS NOT NULL THEN CAST(floor(rank() OVER (ORDER BY {col} DESC NULLS LAST)"
            f" + (count(*) OVER (PARTITION BY {col}) - 1) / 2.0) AS INTEGER) END")


RISK_ADJUSTED_REVENUE_SQL = MASTER_WITH + f""",
rev AS (SELECT *, price * 365 * occupancy_rate_proxy AS revenue FROM master
        WHERE price * 365 * occupancy_rate_proxy IS NOT NULL),
stats AS (
  SELECT city, count(*) AS n_listings,
    round_even(quantile_cont(price, 0.5), 2) AS median_price,
    round_even(quantile_cont(occupancy_rate_proxy, 0.5), 2) AS median_occupancy,
    round_even(avg(revenue), 2) AS revenue_mean,
    round_even(quantile_cont(revenue, 0.5), 2) AS revenue_median,
    round_even(stddev_samp(revenue), 2) AS revenue_std,
    round_even(quantile_cont(revenue, 0.1), 2) AS revenue_p10,
    round_even(quantile_cont(revenue, 0.25), 2) AS revenue_p25,
    round_even(quantile_cont(revenue, 0.75), 2) AS revenue_p75,
    round_even(quantile_cont(revenue, 0.9), 2) AS revenue_p90
  FROM rev GROUP BY city),
ratios AS (
  SELECT *, round_even(revenue_p75 - revenue_p25, 2) AS revenue_iqr,
    round_even(CASE WHEN revenue_std <> 0 THEN revenue_mean / revenue_std END, 3) AS mean_over_std,
    round_even(CASE WHEN round_even(revenue_p75 - revenue_p25, 2) <> 0
                    THEN revenue_median / round_even(revenue_p75 - revenue_p25, 2) END, 3) AS median_over_iqr
  FROM stats)
SELECT *, {_avg_rank('mean_over_std')} AS rank_mean_over_std,
          {_avg_rank('median_over_iqr')} AS rank_median_over_iqr
FROM ratios"""

MARKET_COMPARISON_SQL = MASTER_WITH + f""",
rev AS (SELECT *, price * 365 * occupancy_rate_proxy AS revenue FROM master
        WHERE price * 365 * occupancy_rate_proxy IS NOT NULL),
stats AS (
  SELECT city, count(*) AS listings,
    round_even(avg(price), 2) AS price_mean, round_even(quantile_cont(price, 0.5), 2) AS price_median,
    round_even(quantile_cont(price, 0.25), 2) AS price_p25, round_even(quantile_cont(price, 0.75), 2) AS price_p75,
    round_even(avg(occupancy_rate_proxy), 2) AS occupancy_mean,
    round_even(quantile_cont(occupancy_rate_proxy, 0.5), 2) AS occupancy_median,
    round_even(avg(revenue), 2) AS revenue_mean, round_even(quantile_cont(revenue, 0.5), 2) AS revenue_median
  FROM rev GROUP BY city)
SELECT *, {_avg_rank('price_mean')} AS rank_price, {_avg_rank('occupancy_mean')} AS rank_occupancy,
          {_avg_rank('revenue_mean')} AS rank_revenue
FROM stats"""

HOST_CONCENTRATION_SQL = "WITH " + CLEAN_LISTINGS_CTE + """,
hosts AS (SELECT city, host_id, count(*) AS n FROM clean_listings GROUP BY city, host_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY city ORDER BY n DESC, host_id) AS r FROM hosts)
SELECT city, sum(n) AS listings, count(*) AS hosts,
  sum(n * n) / (sum(n) * sum(n)) AS hhi,
  sum(n) FILTER (WHERE r <= 10) / sum(n) AS top10_share,
  count(*) FILTER (WHERE n > 1) / count(*) AS multi_host_share,
  coalesce(sum(n) FILTER (WHERE n > 1), 0) / sum(n) AS multi_listing_share
FROM ranked GROUP BY city"""

MONTHLY_DEMAND_SQL = "WITH " + CLEAN_LISTINGS_CTE + "," + CALENDAR_TAGGED_CTE + """,
m AS (SELECT city, strftime(date, '%Y-%m') AS month, count(*) AS rows,
             count(*) FILTER (WHERE available) AS available_count
      FROM clean_calendar GROUP BY ALL),
med AS (SELECT city, quantile_cont(price, 0.5) AS median_price FROM clean_listings GROUP BY city)
SELECT m.city, m.month, m.rows, m.available_count, 1 - m.available_count / m.rows AS demand, med.median_price,
  CAST(dayofmonth(last_day(CAST(m.month || '-01' AS DATE))) AS INTEGER) AS days_in_month,
  (1 - m.available_count / m.rows) * med.median_price * dayofmonth(last_day(CAST(m.month || '-01' AS DATE))) AS revenue,
  m.rows >= 0.85 * max(m.rows) OVER (PARTITION BY m.city) AS complete
FROM m LEFT JOIN med ON m.city = med.city"""

MONTHLY_OCCUPANCY_SQL = "WITH " + CALENDAR_TAGGED_CTE + """,
m AS (SELECT city, strftime(date, '%Y-%m') AS month, count(*) AS calendar_days,
        count(*) FILTER (WHERE NOT available) AS booked_days, count(*) FILTER (WHERE available) AS available_days,
        avg(coalesce(adjusted_price, price)) AS avg_calendar_rate
      FROM clean_calendar GROUP BY ALL),
r AS (SELECT *, booked_days / calendar_days AS monthly_occupancy_rate FROM m)
SELECT city, month, calendar_days, booked_days, available_days, monthly_occupancy_rate, avg_calendar_rate,
  avg(monthly_occupancy_rate) OVER w AS occ_mean, min(monthly_occupancy_rate) OVER w AS occ_min,
  max(monthly_occupancy_rate) OVER w AS occ_max, stddev_samp(monthly_occupancy_rate) OVER w AS occ_std,
  max(monthly_occupancy_rate) OVER w - min(monthly_occupancy_rate) OVER w AS occ_gap,
  stddev_samp(monthly_occupancy_rate) OVER w / avg(monthly_occupancy_rate) OVER w AS occ_cv
FROM r WINDOW w AS (PARTITION BY city)"""

SNAPSHOT_FRESHNESS_SQL = """
WITH d AS (SELECT city, CASE WHEN regexp_full_match(trim(last_scraped), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                             THEN TRY_CAST(TRY_STRPTIME(trim(last_scraped), '%Y-%m-%d') AS DATE) END AS d
           FROM rental_listings)
SELECT city, count(DISTINCT d) AS scrape_dates, min(d) AS first_scrape, max(d) AS last_scrape,
       CAST(date_diff('day', min(d), max(d)) AS INTEGER) AS span_days
FROM d GROUP BY city"""

REVIEW_INTENSITY_SQL = "WITH " + CLEAN_REVIEWS_CTE + """,
per AS (SELECT city, listing_id, count(*) AS n, count(*) FILTER (WHERE year(date) = 2024) AS n_year
        FROM clean_reviews GROUP BY city, listing_id)
SELECT city, count(*) AS listings_reviewed,
  CAST(trunc(quantile_cont(n, 0.5)) AS BIGINT) AS median, CAST(trunc(quantile_cont(n, 0.75)) AS BIGINT) AS p75,
  CAST(trunc(quantile_cont(n, 0.95)) AS BIGINT) AS p95, CAST(trunc(quantile_cont(n, 0.99)) AS BIGINT) AS p99,
  max(n) AS max, CAST(sum(n_year) AS BIGINT) AS reviews_2024, sum(n_year) / count(*) AS per_listing_2024
FROM per GROUP BY city"""

MARKET_TURNOVER_SQL = f"""
WITH b AS (SELECT city, id, max({_money('price')}) AS p FROM earlier_listings GROUP BY city, id),
n AS (SELECT city, id, max({_money('price')}) AS p FROM rental_listings GROUP BY city, id),
j AS (SELECT coalesce(b.city, n.city) AS city, b.id IS NOT NULL AS was, n.id IS NOT NULL AS now,
        CASE WHEN b.p > 0 AND n.p > 0 AND b.p <> n.p THEN n.p / b.p - 1 END AS change
      FROM b FULL JOIN n ON b.id = n.id AND b.city = n.city)
SELECT city, count_if(was)::BIGINT AS listings_before, count_if(now)::BIGINT AS listings_now, count_if(was AND now)::BIGINT AS stayed,
  count_if(NOT now)::BIGINT AS gone, count_if(NOT was)::BIGINT AS new,
  count_if(NOT now) / nullif(count_if(was), 0) AS gone_share, count_if(NOT was) / nullif(count_if(now), 0) AS new_share,
  count(change) AS repriced, quantile_cont(change, 0.5) AS price_change
FROM j GROUP BY city"""

REVIEW_BASED_OCCUPANCY_SQL = MASTER_WITH + "," + CLEAN_REVIEWS_CTE + """,
scraped AS (SELECT m.id, m.city, m.price, m.occupancy_rate_proxy, l.last_scraped FROM master m JOIN clean_listings l ON m.id = l.id),
counted AS (
  SELECT s.*, CASE WHEN last_scraped IS NOT NULL THEN (
    SELECT count(*) FROM clean_reviews r
    WHERE r.listing_id = s.id AND r.date BETWEEN s.last_scraped - 364 AND s.last_scraped) END AS reviews_year
  FROM scraped s),
nights AS (SELECT *, CASE WHEN reviews_year IS NOT NULL THEN least(6 * reviews_year, 365) END AS review_nights FROM counted)
SELECT id, city, reviews_year, review_nights, review_nights / 365 AS review_occupancy, price * review_nights AS review_revenue,
  occupancy_rate_proxy AS calendar_occupancy, occupancy_rate_proxy - review_nights / 365 AS gap
FROM nights"""
