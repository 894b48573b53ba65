"""Listings over time: versions of each listing, kept as newer scrapes arrive."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.plans.cleaning import parsed_listings

#: A change in one of these makes a new version of a listing.
TRACKED = ["host_id", "room_type", "price", "minimum_nights", "instant_bookable"]
VERSION_COLUMNS = ["id", "status", "city", *TRACKED, "valid_from", "valid_to"]


def scraped_versions(raw: DataFrame) -> DataFrame:
    """The listings of one scrape as current versions; listings without a price stay.

    Of repeated ids the row scraped last counts."""
    values = F.struct(F.col("last_scraped").alias("valid_from"), "city", *TRACKED)
    return parsed_listings(raw).groupBy("id").agg(F.max(values).alias("row")).select(
        "id", F.lit("current").alias("status"), "row.city", *(F.col("row")[c].alias(c) for c in TRACKED), "row.valid_from",
        F.lit(None).cast("date").alias("valid_to"))


def load_scrape(standing: DataFrame, scrape: DataFrame, markets: DataFrame) -> DataFrame:
    """The version table after a scrape was loaded into it; both as ``scraped_versions`` makes them.

    A listing gets a new version if its id is new, or if it was scraped later than its
    latest version began and a tracked value differs or it had gone. The version before
    becomes 'replaced' and ends where the new one begins. Listings missing from the scrape are
    'gone' as of their market's scrape date. Loading a scrape again changes nothing.

    One join by id; no listing has more than one version that is not yet replaced."""
    old = standing.where("status <> 'replaced'").select("id", F.struct(*VERSION_COLUMNS).alias("old"))
    new = scrape.select("id", F.struct(*VERSION_COLUMNS).alias("new"))
    ends = markets.groupBy("city").agg(F.max("scrape_date").alias("scrape_date"))
    both = (old.join(new, "id", "full").withColumn("city", F.col("old.city")).join(F.broadcast(ends), "city", "left"))

    later = F.col("new.valid_from").isNotNull() & (F.col("old.valid_from").isNull() | (F.col("new.valid_from") > F.col("old.valid_from")))
    gone = F.col("old.status") == "gone"
    differs = reduce(lambda a, b: a | b, [~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in TRACKED])
    added = F.when(F.col("old").isNull(), True).when(F.col("new").isNull(), False).otherwise(later & (gone | differs))
    ended = F.struct(*[{"status": F.lit("replaced"), "valid_to": F.when(gone, F.col("old.valid_to")).otherwise(F.col("new.valid_from"))}
                       .get(c, F.col(f"old.{c}")).alias(c) for c in VERSION_COLUMNS])
    vanished = F.struct(*[{"status": F.lit("gone"), "valid_to": F.col("scrape_date")}.get(c, F.col(f"old.{c}")).alias(c) for c in VERSION_COLUMNS])
    kept = F.when(F.col("old").isNotNull(), F.when(added, ended).when(F.col("new").isNull() & ~gone, vanished).otherwise(F.col("old")))
    versions = both.select(F.explode(F.array_compact(F.array(kept, F.when(added, F.col("new"))))).alias("v")).select("v.*")
    return standing.where("status = 'replaced'").select(VERSION_COLUMNS).unionByName(versions)
