"""Quality rules: how far a document's letters and words stray from its language.

Each language has reference histograms, made from all its documents: shares of
character classes, and shares of its most common words. A document whose own
histograms lie too far from them, by Jensen-Shannon distance, reads unlike the
language: shouted, garbled, listed or generated text. Short documents are spared,
since their histograms say little. Only column expressions, aggregations and a
join with one row per language are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.spans import let
from staylens.operators.ranking import top_k_per_group

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"
CLASSES = ("[a-z]+", "[A-Z]+", "[0-9]+", r"[^\x00-\x7F]+", SPACE, SYMBOLS)
RUN = 5
COMMON = 25
ANY = "*"


def words_of(text: Column) -> Column:
    return F.filter(F.split(text, SPACE), lambda w: w != "")


def class_counts(text: Column) -> Column:
    """Characters of each class, then of none. Each class is taken from what the earlier ones leave."""
    def take(left: Column, pattern: str) -> Column:
        return let(left, lambda own: let(F.regexp_replace(own["rest"], pattern, ""), lambda rest: F.struct(F.concat(
            own["counts"], F.array(F.length(own["rest"]) - F.length(rest))).alias("counts"), rest.alias("rest"))))

    left = reduce(take, CLASSES, F.struct(F.array().cast("array<int>").alias("counts"), text.alias("rest")))
    return let(left, lambda own: F.concat(own["counts"], F.array(F.length(own["rest"])))).cast("array<double>")


def repeated_words(words: Column) -> Column:
    """Words inside windows of ``RUN`` words that occur twice or more, the first time included."""
    def places(rows: Column) -> Column:
        """Where windows start whose code a neighbour in code order shares."""
        code = lambda i: F.get(rows, i)["code"]
        same = F.filter(rows, lambda row, i: F.coalesce(row["code"] == code(i + 1), F.lit(False)) | (
            (i > 0) & F.coalesce(row["code"] == code(i - 1), F.lit(False))))
        return F.array_sort(F.transform(same, lambda row: row["at"]))

    def covered(codes: Column) -> Column:
        placed = F.array_sort(F.transform(codes, lambda code, i: F.struct(code.alias("code"), i.alias("at"))))
        total = let(let(placed, places), lambda at: F.aggregate(F.transform(at, lambda p, i: F.least(
            F.lit(RUN), F.coalesce(F.get(at, i + 1) - p, F.lit(RUN)))), F.lit(0), lambda a, b: a + b))
        return F.when(F.size(F.array_distinct(codes)) < F.size(codes), total).otherwise(F.lit(0))

    codes = F.transform(F.sequence(F.lit(0), F.size(words) - RUN),
                        lambda i: F.xxhash64(*(F.get(words, i + j) for j in range(RUN))))
    return F.when(F.size(words) > RUN, let(codes, covered)).otherwise(F.lit(0))


def distance(counts: Column, shares: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) between counts and reference shares."""
    def from_own(own: Column) -> Column:
        def part(a: Column, b: Column) -> Column:
            return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(F.lit(0.0))

        return F.aggregate(F.zip_with(own, shares, lambda p, q: part(p, q) + part(q, p)), F.lit(0.0), lambda a, b: a + b)

    def normal(own: Column) -> Column:
        total = F.aggregate(own, F.lit(0.0), lambda a, b: a + b)
        return let(total, lambda t: F.transform(own, lambda n: n / F.greatest(t, F.lit(1.0))))

    return F.sqrt(F.greatest(let(let(counts, normal), from_own) / 2, F.lit(0.0)))


def language_references(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """Reference shares per language, from all documents.

    Columns: ``lang``, ``common`` (its most common words), ``word_shares`` (of
    these, then of all others) and ``class_shares``. The row ``*`` holds all
    documents together, for the figures of documents without a language."""
    rows = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit(ANY)).alias("lang"),
                       F.col(text).cast("string").alias("text")).where("text is not null")
    classes = len(CLASSES) + 1
    counts = (rows.select("lang", F.explode(words_of(F.lower("text"))).alias("word")).groupBy("lang", "word")
              .agg(F.count("*").alias("n")).persist())
    totals = F.broadcast(counts.groupBy("lang").agg(F.sum("n").alias("total")))
    sums = (rows.select("lang", class_counts(F.col("text")).alias("c")).groupBy("lang")
            .agg(F.array(*(F.sum(F.get("c", F.lit(k))) for k in range(classes))).alias("c")).join(totals, "lang", "left").withColumn("total", F.coalesce("total", F.lit(1))).persist())

    def reference(sums: DataFrame, words: DataFrame) -> DataFrame:
        common = (top_k_per_group(words, ["lang"], [F.desc("n"), "word"], COMMON, ["word"]).groupBy("lang")
                  .agg(F.array_sort(F.collect_list(F.struct("rank", "word", "n"))).alias("top")))
        share = F.transform("top", lambda t: t["n"] / F.col("total"))
        rest = F.greatest(1 - F.aggregate(share, F.lit(0.0), lambda a, b: a + b), F.lit(0.0))
        size = F.greatest(F.aggregate("c", F.lit(0.0), lambda a, b: a + b), F.lit(1.0))
        both = sums.join(common, "lang", "left")
        both = both.withColumn("top", F.coalesce("top", F.array().cast(common.schema["top"].dataType)))
        return both.select("lang", F.col("top.word").alias("common"), F.concat(share, F.array(rest)).alias(
            "word_shares"), F.transform("c", lambda n: n / size).alias("class_shares"))

    every = sums.agg(F.lit(ANY).alias("lang"), F.array(*(F.coalesce(F.sum(F.get("c", F.lit(k))), F.lit(0.0)) for k in range(classes))).alias("c"),
                     F.coalesce(F.sum("total"), F.lit(1)).alias("total"))
    all_words = counts.groupBy("word").agg(F.sum("n").alias("n")).select(F.lit(ANY).alias("lang"), "word", "n")
    return reference(sums.where(F.col("lang") != ANY), counts.where(F.col("lang") != ANY)).union(reference(every, all_words))


def assess(docs: DataFrame, references: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
           most_class: float = 0.25, most_word: float = 0.42, least_chars: int = 300, least_words: int = 40) -> DataFrame:
    """Quality figures and a verdict for every document, from its whole text.

    Returns the key, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (under 10 words, or over a fifth of them
    repeated), ``kept``, ``class_distance`` and ``word_distance``. A document
    fails the method if one of its distances is above its limit; below
    ``least_chars`` or ``least_words`` that distance is not judged, nor is any without a
    reference of the document's own language. A null text has no words and fails. Repeated rows are judged alike."""
    refs = F.broadcast(references.withColumnRenamed("lang", "_lang"))  # one row a language
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"),
                       F.coalesce(F.col(lang).cast("string"), F.lit(ANY)).alias("lang"))
    known = F.broadcast(references.select(F.col("lang").alias("_known")))
    rows = rows.join(known, F.col("lang") == F.col("_known"), "left").withColumn("_own", F.coalesce("_known", F.lit(ANY)))
    rows = rows.join(refs, F.col("_own") == F.col("_lang"), "left")
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))

    def of_words(words: Column) -> Column:
        low = F.transform(F.filter(words, lambda w: F.array_contains("common", F.lower(w))), F.lower)
        counts = let(low, lambda own: F.concat(F.transform("common", lambda c: F.size(F.filter(own, lambda w: w == c))), F.array(
            F.size(words) - F.size(own)))).cast("array<double>")
        return F.struct(F.size(words).alias("n_words"), repeated_words(words).alias("n_repeat_words"), distance(counts, F.col("word_shares")).alias("word_distance"))

    found = rows.select(
        "key", (F.col("_own") != ANY).alias("judged"), let(words_of(F.col("text")), of_words).alias("w"), F.length("text").alias("n_chars"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"),
        let(class_counts(F.col("text")), lambda c: F.struct(
            F.get(c, F.lit(CLASSES.index(SYMBOLS))).alias("n_symbols"),
            (F.length("text") - F.get(c, F.lit(CLASSES.index(SPACE)))).alias("word_chars"), distance(c, F.col("class_shares")).alias("class_distance"))).alias("c"))
    failed = (F.col("w.n_words") < 10) | (100 * F.col("w.n_repeat_words") > 20 * F.col("w.n_words"))
    strays = ((F.col("n_chars") >= least_chars) & (F.col("c.class_distance") > most_class)) | (
        (F.col("w.n_words") >= least_words) & (F.col("w.word_distance") > most_word))
    return found.select(
        F.col("key").alias(key), *(F.col(c).cast("long").alias(c.split(".")[-1]) for c in (
            "w.n_words", "c.word_chars", "c.n_symbols", "n_dup_lines", "w.n_repeat_words")),
        failed.alias("base_failed"), (~failed & ~F.coalesce(F.col("judged") & strays, F.lit(False))).alias("kept"),
        "c.class_distance", "w.word_distance")
