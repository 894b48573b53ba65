"""Named jobs over a folder of marketplace tables.

Every function here takes ``(spark, root)``, reads the raw tables under
``root`` and returns a lazy DataFrame. They compose the plan modules; shared
intermediates (clean listings, clean calendar, master) are rebuilt as lazy
sub-plans, and Spark's exchange reuse removes repeated scans within a plan.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from staylens.plans import cleaning as C
from staylens.plans import investment as I
from staylens.plans import market as M
from staylens.plans import neighbours as N
from staylens.plans import text as X
from staylens.plans import profiling as R
from staylens import jobs as J
from staylens.session import checkpoint_root, ensure_checkpoint_dir, scratch_path as _scratch, stored
from staylens.streaming import calendar as ST
from staylens.sources import tables as T
from staylens.sources.versioned import VersionedTable


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job's outputs under the shared checkpoint root."""
    ensure_checkpoint_dir(spark)
    return _scratch(spark, name)


def output_path(spark: SparkSession, root: str, name: str) -> str:
    """The folder of one job's outputs for one folder of tables: a rerun finds and replaces them."""
    ensure_checkpoint_dir(spark)
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:12]}"


# --------------------------------------------------------------------------- shared inputs

def listings_clean(spark: SparkSession, root: str) -> DataFrame:
    return C.clean_listings(T.raw_listings(spark, root))


def calendar_clean(spark: SparkSession, root: str) -> DataFrame:
    return C.clean_calendar(T.raw_calendar(spark, root))


def occupancy(spark: SparkSession, root: str) -> DataFrame:
    return C.occupancy_rollup(calendar_clean(spark, root), T.raw_listings(spark, root))


def master(spark: SparkSession, root: str, check_unique: bool = True) -> DataFrame:
    """Master table; fails on listings with more than one occupancy row."""
    return C.build_master(listings_clean(spark, root), occupancy(spark, root), check_unique=check_unique)


def master_wide(spark: SparkSession, root: str) -> DataFrame:
    """Master rows with every clean listing column, for feature building."""
    return C.attach_rates(listings_clean(spark, root), occupancy(spark, root))


def reviews_clean(spark: SparkSession, root: str) -> DataFrame:
    return C.clean_reviews(T.raw_reviews(spark, root))


# --------------------------------------------------------------------------- cleaning

def clean_listings(spark, root):
    return listings_clean(spark, root)


def listing_cleaning_audit(spark, root):
    return C.listing_cleaning_audit(T.raw_listings(spark, root))


def clean_calendar(spark, root):
    return calendar_clean(spark, root)


def calendar_cleaning_audit(spark, root):
    tagged = stored(C.calendar_tagged(T.raw_calendar(spark, root)))
    occ = C.occupancy_rollup(C.clean_calendar_from_tagged(tagged), T.raw_listings(spark, root))
    return C.calendar_cleaning_audit(tagged, occ)


def occupancy_rollup(spark, root):
    return occupancy(spark, root)


def build_master(spark, root):
    listings = listings_clean(spark, root)
    C.assert_unique(listings, "id", "listings")
    return C.build_master(listings, occupancy(spark, root))


def validate_master(spark, root):
    return C.validate_master(stored(master(spark, root, check_unique=False)))


def clean_reviews(spark, root):
    return reviews_clean(spark, root)


def review_cleaning_audit(spark, root):
    return C.review_cleaning_audit(C.reviews_tagged(T.raw_reviews(spark, root)))


# --------------------------------------------------------------------------- market analysis

def risk_adjusted_revenue(spark, root):
    return M.risk_adjusted_revenue(master(spark, root))


def market_comparison(spark, root):
    return M.market_comparison(master(spark, root))


def host_concentration(spark, root):
    return M.host_concentration(listings_clean(spark, root))


def market_saturation(spark, root):
    return M.market_saturation(M.host_concentration(listings_clean(spark, root)),
                               master(spark, root), T.market_facts(spark, root))


def monthly_demand(spark, root):
    return M.monthly_demand(calendar_clean(spark, root), listings_clean(spark, root))


def seasonality_summary(spark, root):
    return M.seasonality_summary(monthly_demand(spark, root))


def monthly_occupancy(spark, root):
    return M.monthly_occupancy(calendar_clean(spark, root))


def market_month_pivot(spark, root):
    return M.market_month_pivot(monthly_occupancy(spark, root))


def snapshot_freshness(spark, root):
    return M.snapshot_freshness(T.raw_listings(spark, root))


def market_correlation(spark, root):
    return M.market_correlation(monthly_occupancy(spark, root))


def price_histogram(spark, root):
    return M.price_histogram(listings_clean(spark, root))


def revenue_box_stats(spark, root):
    return M.revenue_box_stats(master(spark, root))


def property_type_counts(spark, root):
    return M.property_type_counts(listings_clean(spark, root))


def review_intensity(spark, root):
    return M.review_intensity(reviews_clean(spark, root))


def review_month_mix(spark, root):
    return M.review_month_mix(reviews_clean(spark, root))


def review_yearly_index(spark, root):
    return M.review_yearly_index(reviews_clean(spark, root))


# --------------------------------------------------------------------------- investment decision

def _economics(spark, root):
    return I.listing_economics(master(spark, root))


def _feasible(spark, root):
    return I.feasible_listings(_economics(spark, root))


def _segments(spark, root):
    return I.candidate_segments(_feasible(spark, root))


def _shortlist(spark, root):
    return I.segment_shortlist(_segments(spark, root))


def _screened(spark, root):
    """Feasible listings, worked out once, and the shortlist drawn from them."""
    feasible = stored(_feasible(spark, root))
    return feasible, I.segment_shortlist(I.candidate_segments(feasible))


def _feasible_and_months(spark, root):
    """Feasible listings and monthly occupancy, both from one cleaning of the calendar."""
    months = stored(C.nights_by_month(calendar_clean(spark, root)))
    rates = C.occupancy_from_months(months, T.raw_listings(spark, root))
    economics = I.listing_economics(C.build_master(listings_clean(spark, root), rates))
    return stored(I.feasible_listings(economics)), stored(M.monthly_occupancy_from_months(months))


def listing_economics(spark, root):
    return _economics(spark, root).select(*I.ECONOMICS_COLUMNS)


def feasibility_screen(spark, root):
    return _feasible(spark, root).select(*I.FEASIBLE_COLUMNS)


def candidate_segments(spark, root):
    return _segments(spark, root)


def segment_shortlist(spark, root):
    return _shortlist(spark, root).select(*I.SHORTLIST_COLUMNS)


def knn_comparables(spark, root):
    return I.knn_comparables(*_screened(spark, root)).select(*I.KNN_COLUMNS)


def comparable_validation(spark, root):
    feasible, shortlist = _screened(spark, root)
    return I.comparable_validation(I.knn_comparables(feasible, shortlist), shortlist)


def revenue_scenarios(spark, root):
    return I.revenue_scenarios(*_screened(spark, root))


def bootstrap_median_revenue(spark, root):
    return I.bootstrap_median(*_screened(spark, root))


def stress_cases(spark, root):
    return I.stress_cases(_shortlist(spark, root))


def neighborhood_risk(spark, root):
    return I.neighborhood_risk(_feasible(spark, root))


def market_risk(spark, root):
    return I.market_risk(*_feasible_and_months(spark, root),
                         snapshot_freshness(spark, root), T.market_facts(spark, root))


def candidate_risk(spark, root):
    feas, months = _feasible_and_months(spark, root)
    short = stored(I.segment_shortlist(I.candidate_segments(feas)))
    return I.candidate_risk(short, I.bootstrap_median(feas, short), months,
                            I.neighborhood_risk(feas), snapshot_freshness(spark, root), T.market_facts(spark, root))


def portfolio_scores(spark, root):
    feas, months = _feasible_and_months(spark, root)
    risk = I.market_risk(feas, months, snapshot_freshness(spark, root),
                         T.market_facts(spark, root))
    return I.portfolio_scores(I.portfolio_pool(I.candidate_segments(feas)), M.market_correlation(months),
                              risk, T.market_facts(spark, root))


def portfolio_picks(spark, root):
    return I.portfolio_picks(stored(portfolio_scores(spark, root)))


def portfolio_frontier(spark, root):
    return I.pareto_frontier(stored(portfolio_scores(spark, root)))


# --------------------------------------------------------------------------- review text

def _documents(spark, root):
    return X.listing_review_documents(reviews_clean(spark, root), listings_clean(spark, root))


def _counted_documents(spark, root):
    """Term counts per listing and the listings' documents without their text, each worked out once."""
    reviews = stored(reviews_clean(spark, root).drop("comments", "reviewer_name"))
    documents = stored(X.listing_review_documents(reviews, listings_clean(spark, root)).drop("document"))
    return stored(X.listing_term_counts(X.review_term_counts(reviews), documents)), documents


def _deviation(spark, root):
    counts, documents = _counted_documents(spark, root)
    return X.peer_deviation_terms(stored(X.listing_tfidf(counts, documents)), documents)


def review_term_counts(spark, root):
    return X.review_term_counts(reviews_clean(spark, root))


def listing_review_documents(spark, root):
    return _documents(spark, root)


def listing_tfidf(spark, root):
    return X.listing_tfidf(*_counted_documents(spark, root))


def peer_deviation_terms(spark, root):
    return _deviation(spark, root)


def market_top_terms(spark, root):
    return X.market_top_terms(_counted_documents(spark, root)[0])


def top_tier_term_lift(spark, root):
    return X.top_tier_term_lift(stored(_deviation(spark, root)), listings_clean(spark, root))


def review_bag_of_words(spark, root):
    return X.review_bag_of_words(reviews_clean(spark, root))


def review_tfidf(spark, root):
    numbered = stored(X.numbered_reviews(reviews_clean(spark, root)).select("doc_no", "id", "comments_clean"))
    return X.review_tfidf(numbered)


def review_tfidf_top_terms(spark, root):
    numbered = stored(X.numbered_reviews(reviews_clean(spark, root)).select("doc_no", "id", "comments_clean"))
    return X.review_tfidf_top_terms(X.review_tfidf(numbered), numbered)


def review_term_conflation(spark, root):
    return X.review_term_conflation(X.review_term_counts(reviews_clean(spark, root)))


def review_sentiment(spark, root):
    return X.review_sentiment(reviews_clean(spark, root), T.polarity_words(spark, root))


def market_sentiment_summary(spark, root):
    return X.market_sentiment_summary(review_sentiment(spark, root), listings_clean(spark, root))


def complaint_cue_rate(spark, root):
    return X.complaint_cue_rate(reviews_clean(spark, root), listings_clean(spark, root))


def review_language_share(spark, root):
    return X.review_language_share(T.raw_reviews(spark, root))


def review_sample_per_market(spark, root):
    return X.review_sample_per_market(reviews_clean(spark, root))


def reconcile_review_keys(spark, root):
    return X.reconcile_review_keys(T.raw_reviews(spark, root), reviews_clean(spark, root))


def raw_review_inventory(spark, root):
    return X.raw_review_inventory(T.raw_reviews(spark, root))


def clean_review_inventory(spark, root):
    return X.clean_review_inventory(reviews_clean(spark, root))


# --------------------------------------------------------------------------- profiling and quality

def listing_column_profile(spark, root):
    return R.listing_column_profile(T.raw_listings(spark, root))


def listing_null_profile(spark, root):
    return R.listing_null_profile(T.raw_listings(spark, root))


def listing_typed_profile(spark, root):
    return R.listing_typed_profile(T.raw_listings(spark, root))


def listing_outlier_rates(spark, root):
    return R.listing_outlier_rates(T.raw_listings(spark, root))


def calendar_rule_violations(spark, root):
    return R.calendar_rule_violations(calendar_clean(spark, root))


def amenities_json_quality(spark, root):
    return R.amenities_json_quality(T.raw_listings(spark, root))


def occupancy_proxy_mismatch(spark, root):
    return R.occupancy_proxy_mismatch(master(spark, root))


def listing_summary_statistics(spark, root):
    return R.listing_summary_statistics(listings_clean(spark, root))


def price_distribution_shape(spark, root):
    return R.price_distribution_shape(listings_clean(spark, root))


def listing_price_iqr_caps(spark, root):
    return R.listing_price_iqr_caps(listings_clean(spark, root))


def listing_correlations(spark, root):
    return R.listing_correlations(master(spark, root))


def signal_association(spark, root):
    return R.signal_association(listings_clean(spark, root))


def listing_snapshot_diff(spark, root):
    """What changed between the earlier scrape and this one, both cleaned.

    A column counts as part of a snapshot only if its scrape had it."""
    def snapshot(raw):
        clean = C.clean_listings(raw)
        return clean.select(*[c for c in clean.columns if c in raw.columns])

    return R.listing_snapshot_diff(snapshot(T.earlier_listings(spark, root)), snapshot(T.raw_listings(spark, root)))


# --------------------------------------------------------------------------- pricing


# --------------------------------------------------------------------------- segmentation


# --------------------------------------------------------------------------- guest experience models


def review_naive_bayes(spark, root):
    return J.review_classifier_run(reviews_clean(spark, root), listings_clean(spark, root), output_path(spark, root, "review_naive_bayes"))


# --------------------------------------------------------------------------- pages, exports, streams and jobs


def calendar_stream_rollup(spark, root):
    """Run the occupancy stream over the calendar table to completion and
    return the maintained table."""
    # As a pattern, the path may name a single file as well as a folder of parts.
    source = T.table_path(root, f"{{{T.CALENDAR}}}")
    work = scratch_path(spark, "calendar_stream")
    ST.run_calendar_stream(spark, source, f"{work}/checkpoint", f"{work}/occupancy")
    return ST.read_stream_result(spark, f"{work}/occupancy")


def cleaning_run(spark, root):
    return J.cleaning_run(spark, root, output_path(spark, root, "cleaning_run"))


def scrape_refresh_run(spark, root):
    """Start a version table from the earlier scrape and load the newer one into it."""
    table = VersionedTable(spark, scratch_path(spark, "listing_versions"))
    markets = T.market_facts(spark, root)
    J.scrape_refresh_run(table, T.earlier_listings(spark, root), markets)
    return J.scrape_refresh_run(table, T.raw_listings(spark, root), markets)


def host_block_adjusted_occupancy(spark, root):
    return J.host_block_run(calendar_clean(spark, root), output_path(spark, root, "host_blocks"))


def outlier_free_listings(spark, root):
    return J.outlier_removal_run(master(spark, root), output_path(spark, root, "outliers"))


def market_turnover(spark, root):
    return M.market_turnover(T.earlier_listings(spark, root), T.raw_listings(spark, root))


def review_based_occupancy(spark, root):
    return M.review_based_occupancy(master_wide(spark, root), reviews_clean(spark, root))


def market_analysis_run(spark, root):
    return J.market_analysis_run(spark, root, output_path(spark, root, "market_analysis_run"))


def text_mining_run(spark, root):
    return J.text_mining_run(spark, root, output_path(spark, root, "text_mining_run"))


def investment_decision_run(spark, root):
    return J.investment_decision_run(spark, root, output_path(spark, root, "investment_decision_run"))
