"""Terms of reviews, summed per listing, on made-up reviews."""

import math
import re
from collections import Counter

import pytest

from staylens.plans import text as X


def test_terms_are_never_sent_whole_to_every_executor(spark):
    # Made-up counts; as small as they are, Spark would choose to broadcast them.
    counts = spark.createDataFrame([("A", 1, 7, "bed", 2), ("A", 2, 7, "bed", 1), ("A", 3, 8, "sofa", 1), ("A", 4, 9, "sofa", 1)],
                                   "city string, id long, listing_id long, term string, count long")
    documents = spark.createDataFrame([(7, "B"), (8, "A")], "listing_id long, city string")
    found = X.listing_term_counts(counts, documents)
    assert sorted(map(tuple, found.collect())) == [(7, "bed", "B", 3), (8, "sofa", "A", 1)]
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("large", [0, 300])
def test_reviews_of_a_listing_meet_before_their_terms_are_counted(spark, monkeypatch, large):
    # Made-up reviews: one comes twice, one has no text, and listing 9 has very many or none.
    rows = [("A", i, i % 7, f"room {i % 3} room x") for i in range(100)] + [("A", 1, 1, "quiet"), ("B", 1, 1, None), (None, 5, None, "lost room")]
    rows += [("B", i, 9, f"bed {i % 5} bed") for i in range(large)]
    reviews = spark.createDataFrame(rows, "city string, id long, listing_id long, comments_clean string")
    documents = spark.createDataFrame([(i, "C") for i in (1, 2, 9)], "listing_id long, city string")
    monkeypatch.setattr(X, "DEALT_REVIEWS", 200)
    found = X.listing_terms(reviews, documents)
    want = Counter((listing, term) for _, _, listing, text in rows if listing in (1, 2, 9) for term in re.findall("[a-z0-9]{2,}", text or ""))
    assert {(r.listing_id, r.term): r["count"] for r in found.collect()} == want and found.count() == len(want)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert bool(re.search(r"hashpartitioning\([^)]*term#", plan)) == bool(large)


def test_terms_are_counted_in_parts_of_as_many_reviews(spark, monkeypatch):
    plans, store = [], X.stored

    def watched(rows):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return store(rows)

    monkeypatch.setattr(X, "stored", watched)
    monkeypatch.setattr(X, "DEALT_REVIEWS", 10)
    reviews = spark.range(200).selectExpr("id doc_no", "id", "concat('quiet room ', id % 7) comments_clean")
    assert X.review_tfidf(reviews).select("doc_no").distinct().count() == 200
    assert any(re.search(r"hashpartitioning\(doc_no#\w+, 20\)", plan) for plan in plans)


def test_reviews_are_numbered_without_their_raw_text(spark):
    reviews = spark.createDataFrame([("B", 1, 1, "late", "<b>late</b>", None, 1, "Ada"), ("A", 2, 1, "soon", "soon", None, 1, None)],
                                    "city string, id long, listing_id long, comments_clean string, comments string, date date, reviewer_id long, reviewer_name string")
    numbered = X.numbered_reviews(reviews)
    assert "comments" not in numbered.columns and {r.doc_no: r.comments_clean for r in numbered.collect()} == {1: "soon", 2: "late"}


def test_terms_of_a_review_are_weighted_without_moving_them(spark):
    # Made-up reviews: some have no text or no id, and number 4 comes with two ids.
    rows = [(1, 10, "Quiet room, quiet street"), (2, 11, None), (3, None, "quiet the room"), (4, 12, "street"), (4, 13, "street quiet"), (5, 14, "")]
    found = X.review_tfidf(spark.createDataFrame(rows, "doc_no long, id long, comments_clean string"))
    assert "hashpartitioning(doc_no" not in found._jdf.queryExecution().executedPlan().toString()
    counts = Counter()
    for doc, key, text in rows:
        words = [w for w in re.findall(r"\w{2,}", (text or "").lower()) if w != "the"]
        counts.update((doc, key, term) for term in words + [" ".join(pair) for pair in zip(words, words[1:])])
    df = Counter(term for _, _, term in counts)
    raw = {key: n * (math.log((1 + len(rows)) / (1 + df[key[2]])) + 1) for key, n in counts.items()}
    want = {key: w / math.sqrt(sum(x * x for other, x in raw.items() if other[0] == key[0])) for key, w in raw.items()}
    assert {(r.doc_no, r.id, r.term): r.weight for r in found.collect()} == pytest.approx(want)
