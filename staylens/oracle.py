"""Reference SQL statements, by query name, for checking the Spark plans.

The statements run in DuckDB over views named after the raw tables
(rental_listings, listing_calendar, guest_reviews, market_facts, ...).
"""

from __future__ import annotations

from staylens.plans import cleaning_sql as CS
from staylens.plans import market_sql as MS
from staylens.plans import profiling_sql as PS
from staylens.plans import text_sql as TS


def oracle_queries() -> dict[str, str]:
    return {
        "clean_listings": CS.CLEAN_LISTINGS_SQL,
        "clean_calendar": CS.CLEAN_CALENDAR_SQL,
        "occupancy_rollup": CS.OCCUPANCY_ROLLUP_SQL,
        "build_master": CS.BUILD_MASTER_SQL,
        "calendar_cleaning_audit": CS.CALENDAR_CLEANING_AUDIT_SQL,
        "clean_reviews": CS.CLEAN_REVIEWS_SQL,
        "review_cleaning_audit": CS.REVIEW_CLEANING_AUDIT_SQL,
        "risk_adjusted_revenue": MS.RISK_ADJUSTED_REVENUE_SQL,
        "market_comparison": MS.MARKET_COMPARISON_SQL,
        "host_concentration": MS.HOST_CONCENTRATION_SQL,
        "monthly_demand": MS.MONTHLY_DEMAND_SQL,
        "monthly_occupancy": MS.MONTHLY_OCCUPANCY_SQL,
        "snapshot_freshness": MS.SNAPSHOT_FRESHNESS_SQL,
        "review_intensity": MS.REVIEW_INTENSITY_SQL,
        "review_term_counts": TS.REVIEW_TERM_COUNTS_SQL,
        "listing_review_documents": TS.LISTING_REVIEW_DOCUMENTS_SQL,
        "listing_tfidf": TS.LISTING_TFIDF_SQL,
        "review_language_share": TS.REVIEW_LANGUAGE_SHARE_SQL,
        "reconcile_review_keys": TS.RECONCILE_REVIEW_KEYS_SQL,
        "raw_review_inventory": TS.RAW_REVIEW_INVENTORY_SQL,
        "clean_review_inventory": TS.CLEAN_REVIEW_INVENTORY_SQL,
        "complaint_cue_rate": TS.COMPLAINT_CUE_RATE_SQL,
        "review_bag_of_words": TS.REVIEW_BAG_OF_WORDS_SQL,
        "review_sample_per_market": TS.REVIEW_SAMPLE_PER_MARKET_SQL,
        "calendar_rule_violations": PS.CALENDAR_RULE_VIOLATIONS_SQL,
        "amenities_json_quality": PS.AMENITIES_JSON_QUALITY_SQL,
        "occupancy_proxy_mismatch": PS.OCCUPANCY_PROXY_MISMATCH_SQL,
        "price_distribution_shape": PS.PRICE_DISTRIBUTION_SHAPE_SQL,
        "signal_association": PS.SIGNAL_ASSOCIATION_SQL,
        "listing_correlations": PS.LISTING_CORRELATIONS_SQL,
        "outlier_free_listings": PS.OUTLIER_FREE_LISTINGS_SQL,
        "market_turnover": MS.MARKET_TURNOVER_SQL,
        "review_based_occupancy": MS.REVIEW_BASED_OCCUPANCY_SQL,
    }


def register_views(con, root: str, names=None) -> None:
    """Register each Parquet table under ``root`` as a DuckDB view."""
    import os
    names = names or [f[:-len(".parquet")] for f in os.listdir(root) if f.endswith(".parquet")]
    for n in names:
        con.execute(f"CREATE OR REPLACE VIEW {n} AS SELECT * FROM read_parquet('{root.rstrip('/')}/{n}.parquet')")
