"""The corpus operators as queries over the tables of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm import (
    context_mixing, decontamination, importance, language_id, packing, piece_codec, quality, secrets, similarity_join, surrogates,
    vector_codes, vector_links)
from staylens.llm.tables import bucket, read


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group and number of links of every document, by shingle overlap of 0.8 or more."""
    return similarity_join.similar_documents(read(spark, root, "documents"))


def personal_data_surrogates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its personal data replaced by surrogates."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(docs, secret="documents")


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document, learned from six sevenths of them."""
    return context_mixing.score_texts(read(spark, root, "documents"), bucket(F.col("doc_id"), 7) == 2)


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to its text."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    model = piece_codec.model_file()
    both = piece_codec.decode(piece_codec.encode(docs, model), model)
    return both.select("doc_id", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"),
                       (F.col("decoded") == F.translate(F.coalesce("text", F.lit("")), "\u2581", " ")).alias("round_trip"))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """What every document shares with the benchmark, and a digest of the items."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    found = decontamination.mark_passages(docs, read(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = read(spark, root, "documents").select("doc_id", "text", "lang").withColumn("held_out", bucket(F.col("doc_id"), 3) == 1)
    filters = language_id.learn_filters(docs.where(~F.col("held_out")))
    return language_id.identify(docs.select("doc_id", "text", "held_out"), filters).select("doc_id", "held_out", "lang_pred", "score")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality figures and a verdict for every document."""
    docs = read(spark, root, "documents")
    return quality.assess(docs, quality.language_references(docs))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """The secrets of every document, with digests of their places."""
    found = secrets.scan(read(spark, root, "documents").select("doc_id", "text", "source"))
    names = F.array(*map(F.lit, secrets.NAMES))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def count(test):
        return F.size(F.filter("secrets", test)).cast("long")

    def of_kind(kind):
        return lambda s: s["kind"] == kind

    base = F.filter("secrets", lambda s: s["kind"] < len(secrets.KINDS))
    return found.select(
        "doc_id", *(count(of_kind(k)).alias(f"n_{name}") for k, name in enumerate(secrets.KINDS)),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
        count(lambda s: s["live"]).alias("n_live"), count(lambda s: ~s["live"]).alias("n_examples"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every document, packed into rows of 2048."""
    return packing.pack(read(spark, root, "documents"), packing.rank_file())


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's code and error, with a digest of the codebooks."""
    coded, books = vector_codes.compress(read(spark, root, "embeddings"))
    numbers = ",".join(map(str, books.entries.ravel().tolist()))
    return coded.select("vec_id", F.array_join(F.transform("codes", lambda c: F.format_string("%02x", c)), "").alias("code"),
                        "error", "label_error", F.sha2(F.lit(numbers), 256).alias("codebooks_sha256"))


def linked_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The group of every embedding under links of cosine 0.9 or more."""
    return vector_links.link(read(spark, root, "embeddings"))


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """The weight of every document, and the rank of the 5 % drawn as most like the benchmark."""
    return importance.resample(read(spark, root, "documents"), read(spark, root, "benchmark"))
