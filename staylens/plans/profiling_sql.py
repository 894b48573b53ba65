"""Reference SQL (DuckDB dialect) for profiling, pricing-table and rule jobs.

Statements run over views named after the raw tables and reuse the
cleaning reference CTEs.
"""

from staylens.plans.cleaning_sql import CALENDAR_TAGGED_CTE, CLEAN_LISTINGS_CTE, MASTER_WITH, WS
from staylens.plans.profiling import CALENDAR_RULES, CORRELATION_MEASURES
from staylens.plans.pricing import PRICING_RULES

CALENDAR_RULE_VIOLATIONS_SQL = "WITH " + CALENDAR_TAGGED_CTE + ",\nrules AS (" + " UNION ALL ".join(
    f"SELECT city, '{name}' AS rule, count_if({cond})::BIGINT AS violations, count(*) AS n "
    f"FROM clean_calendar GROUP BY city" for name, cond in CALENDAR_RULES) + """)
SELECT city, rule, violations, violations / n AS share FROM rules
"""

AMENITIES_JSON_QUALITY_SQL = f"""
WITH s AS (
  SELECT CASE WHEN amenities IS NULL THEN 'null'
              WHEN regexp_replace(amenities, '^{WS}+|{WS}+$', '', 'g') = '' THEN 'empty'
              WHEN NOT json_valid(amenities) THEN 'malformed'
              WHEN json_type(amenities) = 'ARRAY' THEN 'ok'
              ELSE 'not_a_list' END AS status,
         CASE WHEN json_valid(amenities) AND json_type(amenities) = 'ARRAY' THEN json_array_length(amenities) END AS n
  FROM rental_listings),
tot AS (SELECT count(*) AS all_rows, count_if(status = 'ok') AS ok_rows FROM s)
SELECT 'status' AS measure, status AS value, count(*)::BIGINT AS count, count(*) / any_value(all_rows) AS share
FROM s, tot GROUP BY status
UNION ALL
SELECT 'length', n::VARCHAR, count(*)::BIGINT, count(*) / any_value(ok_rows)
FROM s, tot WHERE status = 'ok' GROUP BY n
"""

OCCUPANCY_PROXY_MISMATCH_SQL = MASTER_WITH + """,
g AS (SELECT city, occupancy_rate_proxy - (365 - availability_365) / 365.0 AS gap
      FROM master WHERE occupancy_rate_proxy IS NOT NULL AND availability_365 IS NOT NULL),
both_levels AS (SELECT city, gap FROM g UNION ALL SELECT 'ALL', gap FROM g)
SELECT city, count(*)::BIGINT AS rows, count_if(abs(gap) > 0.01)::BIGINT AS mismatches,
       count_if(abs(gap) > 0.01) / count(*) AS share, max(abs(gap)) AS max_abs_gap, avg(gap) AS mean_gap
FROM both_levels GROUP BY city
"""

_SHAPE = """
SELECT '{m}' AS measure,
  quantile_cont(v, 0.01) AS p1, quantile_cont(v, 0.05) AS p5, quantile_cont(v, 0.25) AS p25,
  quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, quantile_cont(v, 0.95) AS p95,
  quantile_cont(v, 0.99) AS p99, quantile_cont(v, 0.999) AS p99_9,
  CASE WHEN count(*) < 3 THEN NULL WHEN var_pop(v) <= 0 THEN 0.0
       ELSE (SELECT avg(power(x.v - s.m, 3)) FROM {src} x, (SELECT avg(v) AS m FROM {src}) s)
            / power(var_pop(v), 1.5) END AS skewness,
  (SELECT count(*) FROM {src} WHERE v >= (SELECT quantile_cont(v, 0.99) FROM {src}))::BIGINT AS rows_at_or_above_p99
FROM {src}"""

PRICE_DISTRIBUTION_SHAPE_SQL = "WITH " + CLEAN_LISTINGS_CTE + """,
p AS (SELECT price AS v FROM clean_listings WHERE price > 0),
lp AS (SELECT ln(price) AS v FROM clean_listings WHERE price > 0)
""" + _SHAPE.format(m="price", src="p") + " UNION ALL " + _SHAPE.format(m="log_price", src="lp")

PRICING_FILTER_FUNNEL_SQL = MASTER_WITH + """,
tagged AS (SELECT CASE """ + " ".join(f"WHEN {cond} THEN {i}" for i, (_, cond) in enumerate(PRICING_RULES, 1)) + """
           END AS step FROM master),
steps AS (SELECT * FROM (VALUES (0, 'start')""" + "".join(
    f", ({i}, '{n}')" for i, (n, _) in enumerate(PRICING_RULES, 1)) + """) t(step, rule)),
removed AS (SELECT s.step, s.rule, count(t.step)::BIGINT AS removed
            FROM steps s LEFT JOIN tagged t ON s.step = t.step GROUP BY s.step, s.rule),
start AS (SELECT count(*) AS n FROM master)
SELECT step::INTEGER AS step, rule, removed,
       (n - sum(removed) OVER (ORDER BY step))::BIGINT AS remaining,
       100.0 * sum(removed) OVER (ORDER BY step) / n AS cumulative_removed_pct
FROM removed, start
"""

PRICE_BANDS_SQL = MASTER_WITH + """,
rows AS (SELECT price, occupancy_rate_proxy AS o FROM master WHERE price > 0 AND occupancy_rate_proxy IS NOT NULL),
cuts AS (SELECT quantile_cont(price, 1.0 / 3) AS c1, quantile_cont(price, 2.0 / 3) AS c2 FROM rows),
banded AS (SELECT *, CASE WHEN price <= c1 THEN 'low' WHEN price <= c2 THEN 'mid' ELSE 'high' END AS band
           FROM rows, cuts)
SELECT band, CASE band WHEN 'low' THEN NULL WHEN 'mid' THEN any_value(c1) ELSE any_value(c2) END AS lower_cut,
       CASE band WHEN 'low' THEN any_value(c1) WHEN 'mid' THEN any_value(c2) ELSE NULL END AS upper_cut,
       count(*)::BIGINT AS listings, avg(price) AS mean_price, avg(o * 365) AS mean_nights,
       avg(price * o * 365) AS mean_revenue
FROM banded GROUP BY band
"""

SIGNAL_ASSOCIATION_SQL = "WITH " + CLEAN_LISTINGS_CTE + """,
f AS (SELECT CASE WHEN review_scores_rating > 0 THEN review_scores_rating END AS r,
        lower(coalesce(amenities, '')) AS a, coalesce(instant_bookable, FALSE) AS ib FROM clean_listings),
long AS (
  SELECT 'self_check_in' AS signal, contains(a, 'self check-in') OR contains(a, 'self check in') AS flag, r FROM f
  UNION ALL SELECT 'keypad_lockbox', contains(a, 'keypad') OR contains(a, 'lockbox'), r FROM f
  UNION ALL SELECT 'cleaning', contains(a, 'cleaning'), r FROM f
  UNION ALL SELECT 'co_alarm', contains(a, 'carbon monoxide alarm'), r FROM f
  UNION ALL SELECT 'host_greets', contains(a, 'host greets you'), r FROM f
  UNION ALL SELECT 'instant_bookable', ib, r FROM f)
SELECT signal, flag, count(*)::BIGINT AS listings, count(r)::BIGINT AS rated, avg(r) AS mean_rating,
       count_if(r >= 4.9) / nullif(count(r), 0) AS top_share
FROM long GROUP BY signal, flag
"""

SUPERHOST_RULE_METRICS_SQL = "WITH " + CLEAN_LISTINGS_CTE + """,
c AS (SELECT count_if(y AND p) AS tt, count_if(NOT y AND p) AS ft, count_if(y AND NOT p) AS tf,
             count_if(NOT y AND NOT p) AS ff
      FROM (SELECT host_is_superhost AS y, coalesce(review_scores_rating >= 4.8, FALSE) AS p
            FROM clean_listings WHERE host_is_superhost IS NOT NULL)),
per AS (
  SELECT 'true' AS class, tt AS tp, ft AS fp, tf AS fn, tt + tf AS support, (tt + ff) / (tt + ft + tf + ff) AS accuracy FROM c
  UNION ALL
  SELECT 'false', ff, tf, ft, ff + ft, (tt + ff) / (tt + ft + tf + ff) FROM c),
m AS (SELECT class, tp::BIGINT AS tp, fp::BIGINT AS fp, fn::BIGINT AS fn, support::BIGINT AS support,
        coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall, accuracy
      FROM per),
m2 AS (SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1 FROM m)
SELECT class, tp, fp, fn, support, precision, recall, f1, accuracy FROM m2
UNION ALL
SELECT 'weighted', NULL, NULL, NULL, NULL, sum(precision * support) / sum(support), sum(recall * support) / sum(support),
       sum(f1 * support) / sum(support), any_value(accuracy) FROM m2
"""


def _pair(a: str, b: str) -> str:
    x = f"CASE WHEN {a} IS NOT NULL AND {b} IS NOT NULL THEN {a} END"
    y = f"CASE WHEN {a} IS NOT NULL AND {b} IS NOT NULL THEN {b} END"
    r = (f"CASE WHEN count({x}) >= 2 AND regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0 "
         f"THEN regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END")
    return f"SELECT '{a}' AS measure_a, '{b}' AS measure_b, count({x})::BIGINT AS n, {r} AS r FROM master"


LISTING_CORRELATIONS_SQL = MASTER_WITH + "\n" + " UNION ALL ".join(
    _pair(a, b) for a in CORRELATION_MEASURES for b in CORRELATION_MEASURES if a != b)

OUTLIER_FREE_LISTINGS_SQL = MASTER_WITH + """,
rated AS (SELECT id, city, price, minimum_nights, price * 365 * occupancy_rate_proxy AS revenue FROM master),
q AS (SELECT quantile_cont(price, 0.25) AS p1, quantile_cont(price, 0.75) AS p3, quantile_cont(minimum_nights::DOUBLE, 0.25) AS n1,
             quantile_cont(minimum_nights::DOUBLE, 0.75) AS n3, quantile_cont(revenue, 0.99) AS top FROM rated)
SELECT id, city, price, minimum_nights, revenue FROM rated, q
WHERE coalesce(price BETWEEN p1 - 1.5 * (p3 - p1) AND p3 + 1.5 * (p3 - p1), TRUE)
  AND coalesce(minimum_nights BETWEEN n1 - 1.5 * (n3 - n1) AND n3 + 1.5 * (n3 - n1), TRUE)
  AND coalesce(revenue <= top, TRUE)"""
