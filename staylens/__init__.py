"""staylens: Spark-native analytics for short-term-rental marketplace data.

The package turns raw listing, calendar and review scrapes into typed tables,
then compares markets, segments listings, models price, mines review text and
ranks investment candidates. Every job is a lazy Spark plan built from
DataFrame operators; only bounded summaries ever reach the driver.

Layout:

* ``functions``  column expressions (parsing, text cleaning, ranking helpers)
* ``sources``    table readers, CSV and HTML-table sources, sinks
* ``operators``  general DataFrame building blocks (joins, stats, profiles)
* ``plans``      the analyses, one module per study area
* ``streaming``  incremental versions of batch rollups
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
