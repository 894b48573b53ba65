"""Scrape files of one market each, as they are downloaded: ``<table>_<market>.csv``.

A large table may come in several files per market, ``<table>_<market>.<number>.csv``.
Files are UTF-8 with or without a byte-order mark, with a header and quoted fields.
They may differ in columns from market to market and may hold broken lines. Files with
the same header are read together. A file whose fields hold line breaks is read by one
task, so a market's larger tables should come without them (``multi_line=False``).
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

OPTIONS = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8", "lineSep": "\n", "enforceSchema": "true",
           "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "columnNameOfCorruptRecord": "_broken"}


@dataclass
class MarketTable:
    """One table from all markets' files.

    ``rows`` has the shared columns as text, ``city``, and ``skipped``, which marks
    lines with too many fields. ``dropped`` counts the columns of each market's file
    that other files lack."""

    rows: DataFrame
    dropped: dict[str, int]


def _as_text(columns: list[str]) -> str:
    return ", ".join(f"`{c}` string" for c in [*columns, "_broken"])


def _too_many_fields(columns: list[str]) -> Column:
    """Whether a line has more fields than the header; a shorter line ends in NULLs instead.

    Spark keeps the text of lines that do not fit. With one more field put at its end, a
    shorter line still has that field among its columns, and a longer one does not."""
    last = "\x01"
    line = F.concat(F.regexp_replace("_broken", r"[\r\n]+$", ""), F.lit(f",{last}"))
    line_options = {k: v for k, v in OPTIONS.items() if k not in ("header", "lineSep", "encoding", "enforceSchema")}
    fields = F.from_csv(line, _as_text(columns), line_options)
    return F.col("_broken").isNotNull() & ~F.array_contains(F.array(*[F.coalesce(fields[c], F.lit("")) for c in columns]), last)


def read_market_files(spark: SparkSession, folder: str, table: str, cities: dict[str, str], multi_line: bool = True) -> MarketTable:
    """Read a table's files of the markets in ``cities`` (city by the name its files carry).

    Files of other markets are left alone. Only columns that all files share are kept.
    Empty fields are NULL. Without any file the table has no rows and no columns but
    ``city`` and ``skipped``."""
    options = OPTIONS | {"multiLine": str(multi_line).lower()}
    listed = spark.read.format("binaryFile").option("pathGlobFilter", f"{table}_*.csv").load(folder).select("path").collect()
    headers: dict[tuple[str, ...], list[str]] = {}
    dropped = {}
    for path in sorted(row.path for row in listed):
        market = re.sub(r"\.[0-9]+$", "", path.rsplit("/", 1)[-1][len(table) + 1:-len(".csv")])
        if market in cities:
            columns = tuple(c.lstrip("\ufeff").strip('"') for c in spark.read.options(**options).csv(path).columns)
            headers.setdefault(columns, []).append(path)
            dropped[cities[market]] = len(columns)
    shared = [c for c in next(iter(headers), ()) if all(c in columns for columns in headers)]
    market = F.regexp_extract(F.col("_metadata.file_name"), rf"^{table}_(.*?)(\.[0-9]+)?\.csv$", 1)
    named = F.create_map(*[F.lit(x) for pair in cities.items() for x in pair]) if cities else None
    rows = spark.createDataFrame([], ", ".join([*(f"`{c}` string" for c in shared), "city string", "skipped boolean"]))
    for columns, paths in headers.items():
        read = spark.read.options(**options).schema(_as_text(list(columns))).csv(paths)
        rows = rows.unionByName(read.select(*(F.col(f"`{c}`") for c in shared), named[market].alias("city"),
                                            _too_many_fields(list(columns)).alias("skipped")))
    return MarketTable(rows, {city: n - len(shared) for city, n in dropped.items()})
