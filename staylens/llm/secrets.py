"""Secret scanning, with corpus-wide ownership to tell live credentials from examples.

Candidates are found by pattern. A credential that many owners share is an
example from some manual; one that only a single owner or two have looks live.
So every candidate's hash is counted over distinct repositories and owners of the
whole corpus. Everything here is a column expression, an aggregation or a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.spans import SPAN, find_spans, in_order, overlaps, replace_spans
from staylens.llm.tables import keep

#: Patterns in the order of their kinds, the group that is the secret, and its least length.
KINDS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
#: Other long runs that mix letters and digits count only while they look live.
OPAQUE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{32,}"
NAMES = [*KINDS, "opaque"]
WIDELY = 3


def candidates(text: Column) -> Column:
    """All candidate spans of a text in order; opaque ones only outside the others."""
    known = F.concat(*(find_spans(text, k, *rule) for k, rule in enumerate(KINDS.values())))
    opaque = find_spans(text, len(KINDS), OPAQUE)
    return F.when(text.isNull(), F.array().cast(f"array<{SPAN}>")).otherwise(
        in_order(F.concat(known, F.filter(opaque, lambda s: ~overlaps(s, known)))))


def ownership(found: DataFrame) -> DataFrame:
    """Distinct owners and repositories of each secret, from rows (secret, owner, repo)."""
    return (found.groupBy("secret", "owner", "repo").agg(F.lit(1).alias("one"))
            .groupBy("secret", "owner").agg(F.count("*").alias("repos"))
            .groupBy("secret").agg(F.count("*").alias("owners"), F.sum("repos").alias("repos")))


def scan(docs: DataFrame, key: str = "doc_id", text: str = "text", owner: str = "source", repo: str = "doc_id",
         widely: int = WIDELY) -> DataFrame:
    """Secrets of every document with the corpus-wide verdict on each.

    Returns a row per document: the key, ``text_id`` (a digest of the text) and
    ``secrets``, an array of (start, end, kind, value, owners, repos, live) in
    order of position. ``live`` is false for what ``widely`` or more owners have.
    An opaque run is kept only if it is live. A null owner or repository counts
    as one of its own; a null or empty text has no secrets; repeated rows get
    the same answer each."""
    rows = keep(docs.select(
        F.col(key).alias("key"), F.md5(F.col(text).cast("binary")).alias("text_id"),
        F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
        F.coalesce(F.col(repo).cast("string"), F.lit("")).alias("repo"),
        candidates(F.col(text).cast("string")).alias("spans")).withColumn("row", F.monotonically_increasing_id()), "secrets")
    each = rows.where(F.size("spans") > 0).select("row", "owner", "repo", F.explode("spans").alias("span")).withColumn(
        "secret", F.sha2(F.col("span.value"), 256))
    verdicts = (each.select("row", "span", "secret").join(ownership(each), "secret")
                .withColumn("live", F.col("owners") < widely)
                .where((F.col("span.kind") < len(KINDS)) | F.col("live"))
                .groupBy("row").agg(F.collect_list(F.struct("span.*", "owners", "repos", "live")).alias("secrets")))
    found = rows.drop("spans", "owner", "repo").join(verdicts, "row", "left").drop("row")
    empty = F.array().cast(found.schema["secrets"].dataType)
    return found.select(F.col("key").alias(key), "text_id", F.coalesce(in_order(F.col("secrets")), empty).alias("secrets"))


def redact(docs: DataFrame, key: str = "doc_id", text: str = "text", owner: str = "source", repo: str = "doc_id",
           widely: int = WIDELY) -> DataFrame:
    """Replace every secret in the texts: live ones by ``<secret>``, examples by ``<example>``.

    In assignments only the value goes. Documents without secrets pass as they
    are, and all columns stay."""
    found = scan(docs, key, text, owner, repo, widely).where(F.size("secrets") > 0).select(
        F.col(key).alias("_key"), F.col("text_id").alias("_text_id"), F.transform("secrets", lambda s: F.struct(
            (s["end"] - F.when(s["kind"] == 0, F.length(s["value"])).otherwise(s["end"] - s["start"])).alias("start"),
            s["end"].alias("end"), F.when(s["live"], "<secret>").otherwise("<example>").alias("put"))).alias("_spans")
        ).dropDuplicates(["_key", "_text_id"])
    suspect = F.lit(False)
    for pattern in (*(rule[0] for rule in KINDS.values()), OPAQUE):
        suspect = suspect | F.coalesce(F.col(text).cast("string").rlike(pattern), F.lit(False))
    held = docs.where(suspect)  # only these texts are shuffled
    same = held[key].eqNullSafe(found["_key"]) & (F.md5(held[text].cast("binary")) == found["_text_id"])
    changed = held.join(found, same, "left").withColumn(text, F.when(
        F.col("_spans").isNotNull(), replace_spans(F.col(text), F.array_sort("_spans"))).otherwise(F.col(text)))
    return docs.where(~suspect).union(changed.select(*docs.columns))
