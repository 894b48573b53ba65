"""Stretches of text that match patterns, found and replaced by column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start:int,end:int,kind:int,value:string>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def find_spans(text: Column, kind: int, pattern: str | Column, group: int = 0, least: int = 1) -> Column:
    """Leftmost non-overlapping matches of ``pattern``, as an array of spans.

    Positions are code points and the end is exclusive. ``value`` is the given
    group; matches whose value has fewer than ``least`` characters are dropped
    afterwards, so they still use up their stretch of text. A null text has no
    spans. Positions follow from the lengths of the matches and of what lies
    between them."""
    regex = F.lit(pattern) if isinstance(pattern, str) else pattern

    def place(parts: Column) -> Column:
        start = F.struct(F.length(F.get(parts["between"], F.lit(0))).alias("at"), F.array().cast(f"array<{SPAN}>").alias("found"))

        def step(seen: Column, i: Column) -> Column:
            end = (seen["at"] + F.length(F.get(parts["all"], i))).cast("int")
            span = F.struct(seen["at"].alias("start"), end.alias("end"), F.lit(kind).alias("kind"),
                            F.get(parts["values"], i).alias("value"))
            return F.struct((end + F.length(F.get(parts["between"], i + 1))).cast("int").alias("at"),
                            F.concat(seen["found"], F.array(span)).alias("found"))

        return F.aggregate(F.sequence(F.lit(0), F.size(parts["all"]) - 1), start, step, lambda seen: seen["found"])

    parts = F.struct(F.split(text, regex, -1).alias("between"), F.regexp_extract_all(text, regex, F.lit(0)).alias("all"),
                     F.regexp_extract_all(text, regex, F.lit(group)).alias("values"))
    found = F.filter(let(parts, place), lambda s: F.length(s["value"]) >= least)
    return F.when(F.rlike(text, regex), found).otherwise(F.array().cast(f"array<{SPAN}>"))


def in_order(spans: Column) -> Column:
    """Spans by start, then kind."""
    return F.array_sort(spans, lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"])
                        .when(a["kind"] != b["kind"], a["kind"] - b["kind"]).otherwise(a["end"] - b["end"]))


def overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))


def replace_spans(text: Column, spans: Column) -> Column:
    """The text with each span (start, end, put) replaced by ``put``.

    Spans must be in order; one that begins inside an earlier span only removes
    what of it lies beyond."""
    begin = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def step(seen: Column, s: Column) -> Column:
        plain = F.substring(text, seen["at"] + 1, F.greatest(s["start"] - seen["at"], F.lit(0)))
        return F.struct(F.concat(seen["out"], plain, F.when(s["start"] >= seen["at"], s["put"]).otherwise(F.lit(""))).alias("out"),
                        F.greatest(seen["at"], s["end"]).alias("at"))

    return F.aggregate(spans, begin, step,
                       lambda seen: F.concat(seen["out"], F.substring(text, seen["at"] + 1, F.length(text))))
