"""Reference SQL (DuckDB dialect) for the review text jobs.

Statements run over views named after the raw tables and reuse the clean
review and clean listing CTEs of the cleaning reference SQL.
"""

from staylens.plans.cleaning_sql import CLEAN_LISTINGS_CTE, CLEAN_REVIEWS_CTE, WS, _date
from staylens.plans.text import BAG_STOP_WORDS, COMPLAINT_PATTERN, ENGLISH_KEYWORDS


def _list(words) -> str:
    return ", ".join("'" + w + "'" for w in words)


_TERMS_CTE = """
review_terms AS (
  SELECT city, id, listing_id, term, count(*)::BIGINT AS count
  FROM (SELECT city, id, listing_id, unnest(regexp_extract_all(comments_clean, '[a-z0-9]+')) AS term
        FROM clean_reviews)
  WHERE length(term) >= 2
  GROUP BY ALL
)"""

REVIEW_TERM_COUNTS_SQL = "WITH " + CLEAN_REVIEWS_CTE + "," + _TERMS_CTE + " SELECT * FROM review_terms"

_DOCS_CTE = """
documents AS (
  SELECT r.listing_id, l.city, count(*)::BIGINT AS n_reviews,
         (sum(r.comments_clean_length) + count(*) - 1)::BIGINT AS n_chars,
         string_agg(r.comments_clean, chr(10) ORDER BY r.date NULLS LAST, r.id, r.comments_clean) AS document
  FROM clean_reviews r JOIN clean_listings l ON r.listing_id = l.id
  GROUP BY r.listing_id, l.city
)"""

LISTING_REVIEW_DOCUMENTS_SQL = ("WITH " + CLEAN_REVIEWS_CTE + "," + CLEAN_LISTINGS_CTE + "," + _DOCS_CTE
                                + " SELECT * FROM documents")

LISTING_TFIDF_SQL = "WITH " + CLEAN_REVIEWS_CTE + "," + CLEAN_LISTINGS_CTE + "," + _DOCS_CTE + "," + _TERMS_CTE + """,
counts AS (SELECT t.listing_id, d.city, t.term, sum(t.count) AS count
           FROM review_terms t JOIN documents d ON t.listing_id = d.listing_id GROUP BY ALL),
n AS (SELECT count(*) AS big_n FROM documents),
stats AS (SELECT term, count(*) AS df, sum(count) AS total FROM counts GROUP BY term),
vocab AS (SELECT term, df FROM stats, n WHERE df >= 10 AND df <= 0.85 * big_n
          ORDER BY total DESC, term LIMIT 8000),
w AS (SELECT c.listing_id, c.city, c.term, (1 + ln(c.count)) * (ln((1 + big_n) / (1 + v.df)) + 1) AS w
      FROM counts c JOIN vocab v ON c.term = v.term, n)
SELECT listing_id, city, term, w / sqrt(sum(w * w) OVER (PARTITION BY listing_id)) AS tfidf FROM w
"""

REVIEW_LANGUAGE_SHARE_SQL = f"""
SELECT city, count(*)::BIGINT AS reviews, count_if(hits >= 2)::BIGINT AS english,
       count_if(hits >= 2) / count(*) AS english_share
FROM (SELECT city, len(list_filter(regexp_split_to_array(lower(comments), '{WS}+'),
                                   lambda t: t IN ({_list(ENGLISH_KEYWORDS)}))) AS hits
      FROM guest_reviews WHERE comments IS NOT NULL)
GROUP BY city
"""

RECONCILE_REVIEW_KEYS_SQL = "WITH " + CLEAN_REVIEWS_CTE + """,
raw AS (SELECT DISTINCT city, id FROM guest_reviews WHERE id IS NOT NULL),
clean AS (SELECT DISTINCT city, id FROM clean_reviews),
both_sides AS (SELECT coalesce(r.city, c.city) AS city, r.id AS rid, c.id AS cid
               FROM raw r FULL JOIN clean c ON r.city = c.city AND r.id = c.id)
SELECT city, count(rid)::BIGINT AS raw_ids, count(cid)::BIGINT AS clean_ids,
       count_if(rid IS NOT NULL AND cid IS NULL)::BIGINT AS dropped_ids,
       count_if(rid IS NULL AND cid IS NOT NULL)::BIGINT AS extra_ids,
       count_if(rid IS NOT NULL AND cid IS NULL) / nullif(count(rid), 0) AS drop_share,
       count_if(rid IS NULL AND cid IS NOT NULL) = 0 AS same_snapshot
FROM both_sides GROUP BY city
"""

_TRIM = "regexp_replace(comments, '^{ws}+|{ws}+$', '', 'g')".format(ws=WS)

RAW_REVIEW_INVENTORY_SQL = f"""
SELECT city, count(*)::BIGINT AS rows, count(DISTINCT listing_id)::BIGINT AS listings,
  count(DISTINCT reviewer_id)::BIGINT AS reviewers, count(DISTINCT id)::BIGINT AS distinct_ids,
  (count(*) - count(DISTINCT id) - count_if(id IS NULL))::BIGINT AS duplicate_ids,
  count_if(comments IS NULL)::BIGINT AS null_comments,
  count_if(length({_TRIM}) = 0)::BIGINT AS blank,
  count_if(length({_TRIM}) < 10)::BIGINT AS under_10,
  count_if(length({_TRIM}) < 30)::BIGINT AS under_30,
  count_if(regexp_matches(comments, '<[a-zA-Z/]'))::BIGINT AS html_rows,
  count_if(regexp_matches(comments, '[^\\x00-\\x7F]'))::BIGINT AS non_ascii_rows,
  avg(length(comments)) AS length_mean, quantile_cont(length(comments), 0.5) AS length_median,
  quantile_cont(length(comments), 0.95) AS length_p95, max(length(comments))::BIGINT AS length_max,
  min({_date('date')}) AS first_date, max({_date('date')}) AS last_date
FROM guest_reviews GROUP BY city
"""

CLEAN_REVIEW_INVENTORY_SQL = "WITH " + CLEAN_REVIEWS_CTE + """,
ids AS (SELECT city, id, count(*) AS n FROM clean_reviews GROUP BY city, id),
dups AS (SELECT city, sum(CASE WHEN n > 1 THEN n ELSE 0 END)::BIGINT AS duplicate_ids FROM ids GROUP BY city)
SELECT c.city, count(*)::BIGINT AS rows, count_if(date IS NULL)::BIGINT AS bad_dates,
  any_value(d.duplicate_ids) AS duplicate_ids,
  count_if(comments_clean_length = 0)::BIGINT AS blank, count_if(comments_clean_length < 30)::BIGINT AS short,
  count_if(regexp_matches(comments_clean, '<[a-zA-Z/]'))::BIGINT AS html_left,
  min(comments_clean_length)::BIGINT AS len_min,
  quantile_cont(comments_clean_length, 0.25) AS len_p25, quantile_cont(comments_clean_length, 0.5) AS len_p50,
  quantile_cont(comments_clean_length, 0.75) AS len_p75, quantile_cont(comments_clean_length, 0.95) AS len_p95,
  quantile_cont(comments_clean_length, 0.99) AS len_p99, max(comments_clean_length)::BIGINT AS len_max
FROM clean_reviews c JOIN dups d ON c.city = d.city GROUP BY c.city
"""

COMPLAINT_CUE_RATE_SQL = "WITH " + CLEAN_REVIEWS_CTE + "," + CLEAN_LISTINGS_CTE + f""",
tagged AS (
  SELECT r.city, coalesce(l.property_type, 'Unknown') AS property_type,
         regexp_matches(lower(r.comments_clean), '{COMPLAINT_PATTERN}') AS cue
  FROM clean_reviews r LEFT JOIN clean_listings l ON r.listing_id = l.id
),
cuts AS (SELECT 'city' AS cut, city AS value, cue FROM tagged
         UNION ALL SELECT 'property_type', property_type, cue FROM tagged)
SELECT cut, value, count(*)::BIGINT AS reviews, count_if(cue)::BIGINT AS with_cue,
       count_if(cue) / count(*) AS rate
FROM cuts GROUP BY cut, value
"""

REVIEW_BAG_OF_WORDS_SQL = "WITH " + CLEAN_REVIEWS_CTE + f""",
docs AS (SELECT row_number() OVER () AS doc, comments_clean FROM clean_reviews),
toks AS (SELECT doc, unnest(regexp_extract_all(lower(comments_clean), '[\\p{{L}}\\p{{N}}]{{2,}}')) AS term FROM docs),
kept AS (SELECT * FROM toks WHERE term NOT IN ({_list(BAG_STOP_WORDS)})),
counts AS (SELECT term, count(*)::BIGINT AS count, count(DISTINCT doc)::BIGINT AS documents FROM kept GROUP BY term)
SELECT term, count, documents, rank::INTEGER AS rank, rank <= 20 AS top20
FROM (SELECT *, row_number() OVER (ORDER BY count DESC, term) AS rank FROM counts)
WHERE rank <= 100
"""

REVIEW_SAMPLE_PER_MARKET_SQL = "WITH " + CLEAN_REVIEWS_CTE + """
SELECT city, position::INTEGER AS position, id, listing_id, comments_clean FROM (
  SELECT *, row_number() OVER (
      PARTITION BY city
      ORDER BY ('0x' || substr(md5('42:' || id::VARCHAR || ':' || listing_id::VARCHAR), 1, 8))::BIGINT,
               id, listing_id, comments_clean, date NULLS FIRST, reviewer_id, reviewer_name) AS position
  FROM clean_reviews)
WHERE position <= 2000
"""
