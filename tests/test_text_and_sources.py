"""Text jobs, HTML tables, quoted CSV and the occupancy stream: laws and round trips."""

import math
import os
import random
import shutil
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from frames import assert_same_rows, data_dir
from staylens import queries as Q
from staylens.plans import cleaning as C
from staylens.plans import text as X
from staylens.sources import tables as T
from staylens.streaming import calendar as ST


def test_review_tfidf_rows_have_unit_norm(spark):
    root = data_dir("sf0.01")
    numbered = X.numbered_reviews(Q.reviews_clean(spark, root))
    w = X.review_tfidf(numbered)
    norms = w.groupBy("doc_no").agg(F.sum(F.col("weight") ** 2).alias("s")).collect()
    assert norms and all(abs(r["s"] - 1.0) < 1e-9 for r in norms)
    n = numbered.count()
    assert sorted(r["doc_no"] for r in numbered.select("doc_no").collect()) == list(range(1, n + 1))
    assert w.select("term").distinct().count() <= 500


def test_listing_tfidf_and_deviation_laws(spark):
    root = data_dir("sf0.01")
    tfidf = Q.listing_tfidf(spark, root)
    norms = tfidf.groupBy("listing_id").agg(F.sum(F.col("tfidf") ** 2).alias("s")).collect()
    assert norms and all(abs(r["s"] - 1.0) < 1e-9 for r in norms)
    dev = Q.peer_deviation_terms(spark, root).collect()
    per = {}
    for r in dev:
        per.setdefault(r["listing_id"], []).append(r["rank"])
    assert per and all(sorted(v) == list(range(1, len(v) + 1)) and len(v) <= 15 for v in per.values())


def test_review_term_counts_sum_to_token_counts(spark):
    root = data_dir("odd")
    reviews = Q.reviews_clean(spark, root)
    counts = X.review_term_counts(reviews).groupBy("city", "id", "listing_id").agg(F.sum("count").alias("n"))
    import re
    want = {}
    for r in reviews.collect():
        k = (r["city"], r["id"], r["listing_id"])
        want[k] = want.get(k, 0) + len([t for t in re.findall(r"[a-z0-9]+", r["comments_clean"]) if len(t) >= 2])
    got = {(r["city"], r["id"], r["listing_id"]): r["n"] for r in counts.collect()}
    assert got == {k: v for k, v in want.items() if v > 0}


def test_review_sentiment_matches_brute_force(spark):
    # Made-up lexicon and review texts for the test.
    lexicon = spark.createDataFrame([("good", 0.5, "word"), ("bad", -0.6, "word"), ("great", 0.9, "word"),
                                     ("not", None, "negation"), ("never", None, "negation")],
                                    "word string, polarity double, kind string")
    texts = ["good good bad", "not good at all", "never bad, great!", "nothing here", None,
             "great great great great", "bad not bad", "not"]
    reviews = spark.createDataFrame([("A", i, 1, t) for i, t in enumerate(texts)],
                                    "city string, id long, listing_id long, comments_clean string")
    got = {r["id"]: (r["polarity"], r["sentiment"]) for r in X.review_sentiment(reviews, lexicon).collect()}
    lex = {"good": 0.5, "bad": -0.6, "great": 0.9}
    for i, t in enumerate(texts):
        toks = __import__("re").findall("[a-z]+", t or "")
        scores = [lex[w] * (-1 if j > 0 and toks[j - 1] in ("not", "never") else 1)
                  for j, w in enumerate(toks) if w in lex]
        pol = max(-1.0, min(1.0, sum(scores) / len(scores))) if scores else 0.0
        cls = "positive" if pol > 0.1 else "negative" if pol < -0.1 else "neutral"
        assert math.isclose(got[i][0], pol, abs_tol=1e-12) and got[i][1] == cls, (t, got[i], pol)


def test_calendar_stream_survives_restart_and_matches_batch(spark):
    root = data_dir("sf0.001")
    table = pq.read_table(T.table_path(root, T.CALENDAR))
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = os.path.join(work, "in")
    os.makedirs(src)
    rows = list(range(table.num_rows))
    random.Random(3).shuffle(rows)
    chunks = [rows[i::6] for i in range(6)]
    # Replay the first chunk at the end: repeated rows must not be counted twice.
    chunks.append(chunks[0][:200])
    staged = os.path.join(work, "staged")
    os.makedirs(staged)
    for i, idx in enumerate(chunks):
        pq.write_table(table.take(idx), os.path.join(staged, f"part-{i:02d}.parquet"))
    ckpt, out = os.path.join(work, "ckpt"), os.path.join(work, "out")
    for i in range(3):
        shutil.copy(os.path.join(staged, f"part-{i:02d}.parquet"), src)
    ST.run_calendar_stream(spark, src, ckpt, out, max_files_per_trigger=1, max_batches=2)
    for i in range(3, len(chunks)):
        shutil.copy(os.path.join(staged, f"part-{i:02d}.parquet"), src)
    ST.run_calendar_stream(spark, src, ckpt, out, max_files_per_trigger=2)
    got = ST.read_stream_result(spark, out)
    batch = C.occupancy_rollup(C.clean_calendar(T.raw_calendar(spark, root)), T.raw_listings(spark, root))
    cols = ST.RESULT_COLUMNS
    assert_same_rows([r.asDict() for r in got.collect()], [r.asDict() for r in batch.select(*cols).collect()], cols)
