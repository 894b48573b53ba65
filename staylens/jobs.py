"""End-to-end jobs that write their outputs and return a small summary.

Each job writes under one output root (a shared folder, e.g. below the
cluster's checkpoint directory) with ``overwrite`` semantics per table, so a
rerun after a failure replaces partial outputs instead of appending to them.
Stage boundaries are written tables: later stages read them back instead of
recomputing their lineage, which both cuts the plan and lets a lost executor
recompute only the current stage.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.plans import cleaning as C
from staylens.plans import closures as B
from staylens.plans import expected_price as E
from staylens.plans import experience as G
from staylens.plans import history as H
from staylens.plans import investment as I
from staylens.plans import market as M
from staylens.plans import profiling as R
from staylens.plans import text as X
from staylens.sources import tables as T
from staylens.sources.market_files import read_market_files
from staylens.sources.versioned import VersionedTable


def _write(df: DataFrame, root: str, name: str, partition_by: str | None = "city") -> DataFrame:
    """Write one output table (Parquet, replaced as a whole) and read it back."""
    path = f"{root.rstrip('/')}/{name}"
    w = df.write.mode("overwrite")
    if partition_by and partition_by in df.columns:
        w = w.partitionBy(partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)


def cleaning_run(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Clean listings, calendar and reviews, roll up occupancy, build and
    validate the master table, and write every output and audit.

    Returns (table_name, rows) per written table. Rejected calendar rows are
    quarantined with their reason; the master table is written only after
    its key checks pass."""
    raw_listings = T.raw_listings(spark, source)
    raw_calendar = T.raw_calendar(spark, source)
    raw_reviews = T.raw_reviews(spark, source)

    listings = _write(C.clean_listings(raw_listings), out, "listings")
    _write(C.listing_cleaning_audit(raw_listings), out, "audit_listings", None)

    tagged = _write(C.calendar_tagged(raw_calendar), out, "_staging/calendar_tagged")
    calendar = _write(C.clean_calendar_from_tagged(tagged), out, "calendar")
    rejects = _write(C.calendar_rejects(tagged), out, "calendar_rejects")
    occupancy = _write(C.occupancy_rollup(calendar, raw_listings), out, "occupancy")
    _write(C.calendar_cleaning_audit(tagged, occupancy), out, "audit_calendar", None)

    review_tags = _write(C.reviews_tagged(raw_reviews), out, "_staging/reviews_tagged")
    reviews = _write(C.clean_reviews_from_tagged(review_tags), out, "reviews")
    _write(C.review_cleaning_audit(review_tags), out, "audit_reviews", None)

    # Both sides are checked before the write, which begins by removing the master table of the last run.
    C.assert_unique(listings, "id", "listings")
    C.assert_unique(occupancy, "listing_id", "occupancy")
    master = _write(C.build_master(listings, occupancy), out, "master")
    _write(C.validate_master(master), out, "master_validation", None)

    counts = [(name, df.count()) for name, df in [
        ("listings", listings), ("calendar", calendar), ("calendar_rejects", rejects),
        ("occupancy", occupancy), ("reviews", reviews), ("master", master)]]
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def market_files_cleaning_run(spark: SparkSession, folder: str, markets: DataFrame, out: str) -> DataFrame:
    """Clean the scrape files of all known markets, and write one table of each kind.

    ``folder`` holds ``<table>_<market>.csv`` files; ``markets`` names the known markets
    (city, city_slug). Lines with too many fields are skipped. Every file is parsed once,
    into a staged table that the counts and the cleaners read. Returns per table and
    market: rows_read, lines_skipped, columns_dropped and rows_clean. A rerun replaces
    the tables."""
    cities = {row.city_slug: row.city for row in markets.select("city", "city_slug").collect()}
    counted = []
    for table, clean, multi_line in [(T.LISTINGS, C.clean_listings, True), (T.CALENDAR, C.clean_calendar, False), (T.REVIEWS, C.clean_reviews, True)]:
        found = read_market_files(spark, folder, table, cities, multi_line)
        # Not partitioned by market: the writer would first sort each file as a whole, though it holds one market.
        staged = _write(found.rows, out, f"_staging/{table}", None)
        cleaned = _write(clean(staged.where("not skipped").drop("skipped")), out, table)
        read = {r.city: r for r in staged.groupBy("city").agg(F.count_if(~F.col("skipped")).alias("kept"), F.count_if("skipped").alias("skipped")).collect()}
        kept = {r.city: r["count"] for r in cleaned.groupBy("city").count().collect()}
        counted += [(table, city, read[city].kept if city in read else 0, read[city].skipped if city in read else 0,
                     found.dropped.get(city, 0), kept.get(city, 0)) for city in cities.values()]
    return spark.createDataFrame(counted, "table_name string, city string, rows_read bigint, lines_skipped bigint, columns_dropped bigint, rows_clean bigint")


def scrape_refresh_run(table: VersionedTable, scrape: DataFrame, markets: DataFrame) -> DataFrame:
    """Load a raw scrape into a standing table of listing versions.

    The first scrape starts the table. Readers see the table as it was until the load is
    complete, and a load that stopped can simply run again."""
    new, standing = H.scraped_versions(scrape), table.read()
    return table.replace(new if standing is None else H.load_scrape(standing, new, markets))


def host_block_run(calendar: DataFrame, out: str) -> DataFrame:
    """Write every run of closed or open nights of a clean calendar, and return the occupancy
    of each listing without host blocks."""
    return B.adjusted_occupancy(_write(B.night_runs(calendar), out, "night_runs"))


def outlier_removal_run(master: DataFrame, out: str) -> DataFrame:
    """Listings of the master table without outliers in price, minimum stay and revenue.

    Writes the limits, and the removed listings with every rule that removed them."""
    revenue = (F.col("price") * 365 * F.col("occupancy_rate_proxy")).alias("revenue")
    rated = _write(master.select("id", "city", "price", "minimum_nights", revenue), out, "_staging/rated", None)
    marked = R.mark_outliers(rated, _write(R.outlier_limits(rated), out, "limits", None))
    _write(marked.where("size(removed_by) > 0"), out, "removed", None)
    return marked.where("size(removed_by) = 0").drop("removed_by")


def price_boosting_run(data: DataFrame, out: str) -> DataFrame:
    """Fit boosted price trees until they stop improving, and return the error of every round.

    Writes the model of the best round and its metrics on the test rows."""
    rounds, model = E.boost_prices(data)
    model.write().overwrite().save(f"{out}/model")
    _write(E.held_out_metrics(model, data), out, "test_metrics", None)
    return data.sparkSession.createDataFrame(rounds, "round int, train_rmse double, validation_rmse double, chosen boolean")


def price_benchmark_run(data: DataFrame, listings: DataFrame, out: str) -> DataFrame:
    """Fit and save a price model, then compare all listings' prices with what the saved model expects."""
    E.fit_expected_price(data).write().overwrite().save(f"{out}/model")
    return E.price_gaps(PipelineModel.load(f"{out}/model"), listings)


def review_classifier_run(reviews: DataFrame, listings: DataFrame, out: str) -> DataFrame:
    """Tell reviews of top-rated listings by their words; returns a prediction for every test review.

    Writes the 15 terms that speak most for each class, and accuracy and AUC on the test reviews."""
    model = G.ReviewBayes(reviews, listings)
    found = _write(model.predictions(), out, "predictions", None)
    _write(model.top_terms(), out, "top_terms", None)
    _write(G.binary_scores(found), out, "test_metrics", None)
    return found


def market_analysis_run(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Market ranking, comparison, concentration, saturation and seasonality
    tables, written; returns one summary row per market."""
    listings = C.clean_listings(T.raw_listings(spark, source))
    calendar = _write(C.clean_calendar(T.raw_calendar(spark, source)), out, "_staging/calendar")
    occupancy = C.occupancy_rollup(calendar, T.raw_listings(spark, source))
    master = _write(C.build_master(listings, occupancy), out, "_staging/master")
    listings = _write(listings, out, "_staging/listings")
    risk = _write(M.risk_adjusted_revenue(master), out, "risk_adjusted_revenue", None)
    comparison = _write(M.market_comparison(master), out, "market_comparison", None)
    concentration = _write(M.host_concentration(listings), out, "host_concentration", None)
    saturation = _write(M.market_saturation(concentration, master, T.market_facts(spark, source)), out,
                        "market_saturation", None)
    monthly = _write(M.monthly_demand(calendar, listings), out, "monthly_demand", None)
    season = _write(M.seasonality_summary(monthly), out, "seasonality_summary", None)
    demand = season.where(F.col("measure") == "demand").select("city", F.col("peak_low_ratio").alias("demand_peak_low_ratio"))
    return (risk.select("city", "rank_median_over_iqr")
            .join(comparison.select("city", "rank_revenue"), "city", "full")
            .join(saturation.select("city", F.col("rank").alias("saturation_rank"),
                                    F.col("score").alias("saturation_score")), "city", "full")
            .join(demand, "city", "left")
            .select("city", F.col("rank_median_over_iqr").cast("int"), F.col("rank_revenue").cast("int"),
                    F.col("saturation_rank").cast("int"), F.col("saturation_score").cast("double"),
                    "demand_peak_low_ratio"))


def text_mining_run(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Review documents, listing and market TF-IDF, deviation terms and
    sentiment, written as long tables; returns the market sentiment summary."""
    listings = _write(C.clean_listings(T.raw_listings(spark, source)), out, "_staging/listings")
    reviews = _write(C.clean_reviews(T.raw_reviews(spark, source)), out, "_staging/reviews")
    documents = _write(X.listing_review_documents(reviews, listings), out, "listing_review_documents")
    counts = _write(X.listing_terms(reviews, documents), out, "listing_term_counts")
    tfidf = _write(X.listing_tfidf(counts, documents), out, "listing_tfidf")
    _write(X.peer_deviation_terms(tfidf, documents), out, "peer_deviation_terms")
    _write(X.market_top_terms(counts), out, "market_top_terms")
    sentiment = _write(X.review_sentiment(reviews, T.polarity_words(spark, source)), out, "review_sentiment")
    return _write(X.market_sentiment_summary(sentiment, listings), out, "market_sentiment_summary", None)


def investment_decision_run(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Screen, shortlist, validate, stress and score segments, then pick
    two-property portfolios; every stage table is written. Returns the picks."""
    listings = C.clean_listings(T.raw_listings(spark, source))
    calendar = _write(C.clean_calendar(T.raw_calendar(spark, source)), out, "_staging/calendar")
    occupancy = C.occupancy_rollup(calendar, T.raw_listings(spark, source))
    master = C.build_master(listings, occupancy)
    facts = T.market_facts(spark, source)
    # Stage 1: screen and shortlist.
    feasible = _write(I.feasible_listings(I.listing_economics(master)), out, "feasible_listings")
    monthly_occ = _write(M.monthly_occupancy(calendar), out, "monthly_occupancy", None)
    freshness = _write(M.snapshot_freshness(T.raw_listings(spark, source)), out, "snapshot_freshness", None)
    segments = _write(I.candidate_segments(feasible), out, "candidate_segments", None)
    shortlist = _write(I.segment_shortlist(segments), out, "segment_shortlist", None)
    # Stage 2: comparables.
    knn = _write(I.knn_comparables(feasible, shortlist), out, "knn_comparables", None)
    _write(I.comparable_validation(knn, shortlist), out, "comparable_validation", None)
    # Stage 3: scenarios.
    _write(I.revenue_scenarios(feasible, shortlist), out, "revenue_scenarios", None)
    boot = _write(I.bootstrap_median(feasible, shortlist), out, "bootstrap_median_revenue", None)
    _write(I.stress_cases(shortlist), out, "stress_cases", None)
    # Stage 4: risk.
    nb_risk = _write(I.neighborhood_risk(feasible), out, "neighborhood_risk", None)
    risk = _write(I.market_risk(feasible, monthly_occ, freshness, facts), out, "market_risk", None)
    _write(I.candidate_risk(shortlist, boot, monthly_occ, nb_risk, freshness, facts), out, "candidate_risk", None)
    # Stage 5: portfolios and frontier.
    corr = _write(M.market_correlation(monthly_occ), out, "market_correlation", None)
    scores = _write(I.portfolio_scores(I.portfolio_pool(segments), corr, risk, facts), out, "portfolio_scores", None)
    _write(I.pareto_frontier(scores), out, "portfolio_frontier", None)
    return _write(I.portfolio_picks(scores), out, "portfolio_picks", None)
