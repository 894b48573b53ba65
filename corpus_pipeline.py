"""A training corpus from raw documents, in five stages.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame. It works
on all that the stage before kept; its result is written as Parquet and read again
for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm import decontamination, language_id, piece_codec, secrets, similarity_join
from staylens.llm.tables import bucket, keep, read

#: Below this share of explained n-grams a text is in none of the known languages.
LEAST_SCORE = 0.2


def in_known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop texts without letters and texts that no learned language explains.

    If no document has a language, none can be told from the others, and all stay."""
    filters = language_id.learn_filters(docs.where(bucket(F.col("doc_id"), 3) != 1))
    if filters.languages == [language_id.UNKNOWN]:
        return docs
    found = language_id.identify(docs, filters)
    return found.where((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= LEAST_SCORE)).select(*docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return similarity_join.one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    marked = decontamination.mark_passages(docs, read(spark, root, "benchmark"))
    return decontamination.drop_contaminated(marked).select(*docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Put placeholders for all credentials; ``n_chars`` follows the new text."""
    return secrets.redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def as_pieces(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The piece ids of each remaining document."""
    return piece_codec.encode(docs, piece_codec.model_file()).select("doc_id", "token_ids")


STAGES = [
    ("language", in_known_language),
    ("near duplicates", without_copies),
    ("decontamination", without_benchmark),
    ("secrets", without_secrets),
    ("pieces", as_pieces),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = keep(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
