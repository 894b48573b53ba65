"""Review text mining: term counts, TF-IDF, deviation terms, sentiment, cues.

Term tables are long ``(document, term, value)`` rows, never wide matrices:
a term count is one row, so a listing with many reviews spreads over the
shuffle like any other key. Vocabularies are cut with a distributed top-k
(``orderBy().limit()`` plans as a take-ordered) and are bounded by their
size argument, which is what makes broadcasting them safe. Corpus sizes (N)
are one-row aggregates joined in, never collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions import parse as P
from staylens.functions.numeric import md5_rank_key
from staylens.operators.ranking import global_ordinal, top_k_per_group
from staylens.session import dealt, dealt_by, stored

# Stop words removed from the bag-of-words vocabulary (English function words).
BAG_STOP_WORDS = ["a", "an", "and", "are", "as", "at", "be", "but", "by", "for", "from", "has", "have",
                  "i", "in", "is", "it", "its", "of", "on", "or", "our", "so", "that", "the", "this",
                  "to", "was", "we", "were", "with", "you"]

# Keywords of the quick English test: two hits (repeats count) mark a review English.
ENGLISH_KEYWORDS = ["the", "and", "was", "is", "to", "a", "we", "very", "great", "place", "stay",
                    "host", "clean", "in"]

# Complaint cues: words that start with one of these stems ...
COMPLAINT_STEMS = ["noise", "noisy", "loud", "smell", "stink", "mold", "mould", "bug", "roach",
                   "cockroach", "dirty", "dirt", "stain", "broken", "leak", "problem", "issue",
                   "disappoint", "frustrat", "rude", "unresponsive", "slow", "wait", "delay",
                   "misleading", "inaccurate", "unsafe", "cold", "hvac", "construction"]
# ... or one of these phrases (each a regular expression over whole words).
COMPLAINT_PHRASES = [r"(too|very|so|really) hot", r"overheat[\p{L}\p{N}]*", r"stuffy",
                     r"(too|quite|very|slightly|a bit|felt) small", r"(too|very|quite|felt) cramped",
                     r"(loud|noisy) part(y|ies)"]

_WORD_START = r"(^|[^\p{L}\p{N}])"
_WORD_END = r"([^\p{L}\p{N}]|$)"
COMPLAINT_PATTERN = (_WORD_START + "(" + "|".join(COMPLAINT_STEMS) + ")"
                     + "|" + _WORD_START + "(" + "|".join(COMPLAINT_PHRASES) + ")" + _WORD_END)

ASCII_TERM = r"[a-z0-9]+"
WORD_TOKEN = r"[\p{L}\p{N}]{2,}"


# --------------------------------------------------------------------------- tokens and counts

#: Reviews in a part whose terms are counted together. A review has about a hundred terms.
DEALT_REVIEWS = 20_000


def review_term_counts(reviews: DataFrame, keys=("city", "id", "listing_id")) -> DataFrame:
    """(city, id, listing_id, term, count) over clean review text.

    Terms are maximal runs of a-z0-9 of at least two characters. Review rows
    that share (city, id, listing_id) are summed. ``keys`` has these names, and
    what ``dealt_by`` adds to them.
    """
    toks = F.filter(F.regexp_extract_all(F.col("comments_clean"), F.lit(ASCII_TERM), 0),
                    lambda t: F.length(t) >= 2)
    exploded = reviews.select(*keys, F.explode(toks).alias("term"))
    counts = exploded.groupBy(*keys, "term").agg(F.count(F.lit(1)).alias("count"))
    return counts.select("city", "id", "listing_id", "term", "count")


def listing_review_documents(reviews: DataFrame, known_listings: DataFrame) -> DataFrame:
    """One document per known listing: its reviews joined by newlines in
    (date, id) order, NULL dates last, with review and character counts.

    ``known_listings`` has ``id`` and ``city`` (the listing's market)."""
    known = known_listings.select(F.col("id").alias("listing_id"), F.col("city").alias("_lcity"))
    r = reviews.join(known, "listing_id", "inner")
    parts = F.array_sort(F.collect_list(F.struct(
        F.col("date").isNull().alias("_nd"), F.col("date"), F.col("id"), F.col("comments_clean"))))
    agg = r.groupBy("listing_id").agg(
        F.first("_lcity").alias("city"),
        F.count(F.lit(1)).alias("n_reviews"),
        F.sum("comments_clean_length").alias("_chars"),
        parts.alias("_parts"))
    return agg.select(
        "listing_id", "city", "n_reviews",
        (F.col("_chars") + F.col("n_reviews") - 1).cast("bigint").alias("n_chars"),
        F.array_join(F.transform("_parts", lambda p: p["comments_clean"]), "\n").alias("document"))


def listing_term_counts(term_counts: DataFrame, documents: DataFrame) -> DataFrame:
    """Review term counts summed per listing, for listings that have a document.

    The join names its method: terms look as small as the compressed reviews they come
    from, and Spark would otherwise send all of them to every executor."""
    summed = term_counts.groupBy("listing_id", "term").agg(F.sum("count").alias("count"))
    return summed.join(documents.select("listing_id", "city").hint("merge"), "listing_id").select("listing_id", "term", "city", "count")


def listing_terms(reviews: DataFrame, documents: DataFrame) -> DataFrame:
    """``listing_term_counts`` of reviews that are stored, so that reading them twice costs little.

    The reviews of a listing meet before they are taken apart, as their terms take many times
    the room. Only a listing with very many reviews is counted in pieces that are summed later."""
    rows, keys = dealt_by(reviews, "listing_id", "city", "id", "listing_id", rows=DEALT_REVIEWS)
    return listing_term_counts(review_term_counts(rows, keys), documents)


def _sublinear_tfidf(counts: DataFrame, doc: str, n_docs: DataFrame, vocab: DataFrame) -> DataFrame:
    """tf = 1 + ln(count), idf = ln((1 + N) / (1 + df)) + 1, L2 per document.

    ``vocab`` holds (term, df) and is bounded by the vocabulary size."""
    kept = counts.join(F.broadcast(vocab), "term", "inner").crossJoin(F.broadcast(n_docs))
    raw = (1 + F.log(F.col("count"))) * (F.log((1 + F.col("_N")) / (1 + F.col("df"))) + 1)
    w = Window.partitionBy(doc)
    weighted = kept.withColumn("_w", raw)
    return weighted.withColumn("tfidf", F.col("_w") / F.sqrt(F.sum(F.col("_w") * F.col("_w")).over(w)))


def listing_tfidf(listing_counts: DataFrame, documents: DataFrame, min_df: int = 10,
                  max_df_share: float = 0.85, max_terms: int = 8000) -> DataFrame:
    """Sublinear TF-IDF per listing document over terms within df limits."""
    n_docs = documents.agg(F.count(F.lit(1)).alias("_N"))
    stats = listing_counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("count").alias("_total"))
    eligible = stats.crossJoin(F.broadcast(n_docs)).where(
        (F.col("df") >= min_df) & (F.col("df") <= F.lit(max_df_share) * F.col("_N")))
    vocab = eligible.orderBy(F.col("_total").desc(), F.col("term")).limit(max_terms).select("term", "df")
    out = _sublinear_tfidf(listing_counts, "listing_id", n_docs, vocab)
    return out.select("listing_id", "city", "term", "tfidf")


def peer_deviation_terms(tfidf: DataFrame, documents: DataFrame, k: int = 15) -> DataFrame:
    """Each listing's k terms most above its market's mean TF-IDF weight.

    Market mean and population variance count every listing document of the
    market, with 0 for terms a listing lacks."""
    city_docs = documents.groupBy("city").agg(F.count(F.lit(1)).alias("_n"))
    per_term = tfidf.groupBy("city", "term").agg(F.sum("tfidf").alias("_s"),
                                                 F.sum(F.col("tfidf") * F.col("tfidf")).alias("_ss"))
    stats = per_term.join(city_docs, "city").select(
        "city", "term", (F.col("_s") / F.col("_n")).alias("city_mean_tfidf"),
        F.greatest(F.col("_ss") / F.col("_n") - (F.col("_s") / F.col("_n")) ** 2, F.lit(1e-12)).alias("_var"))
    # The means are bounded by the vocabulary of each market; the weights grow with the reviews.
    z = tfidf.join(F.broadcast(stats), ["city", "term"]).withColumn(
        "z_vs_city_mean", (F.col("tfidf") - F.col("city_mean_tfidf")) / (F.sqrt("_var") + F.lit(1e-9)))
    w = Window.partitionBy("listing_id").orderBy(F.col("z_vs_city_mean").desc(), F.col("term"))
    ranked = z.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("listing_id", "city", "term", "tfidf", "city_mean_tfidf", "z_vs_city_mean",
                         F.col("rank").cast("int"))


def market_top_terms(listing_counts: DataFrame, max_terms: int = 4000, k: int = 30) -> DataFrame:
    """Top k distinguishing terms per market from one TF-IDF document per market."""
    city_counts = listing_counts.groupBy("city", "term").agg(F.sum("count").alias("count"))
    n_docs = city_counts.agg(F.count_distinct("city").alias("_N"))
    stats = city_counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("count").alias("_total"))
    vocab = stats.orderBy(F.col("_total").desc(), F.col("term")).limit(max_terms).select("term", "df")
    weighted = _sublinear_tfidf(city_counts, "city", n_docs, vocab)
    w = Window.partitionBy("city").orderBy(F.col("tfidf").desc(), F.col("term"))
    ranked = weighted.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("city", "term", F.col("tfidf").alias("weight"), F.col("rank").cast("int"))


def top_tier_term_lift(deviation: DataFrame, listings: DataFrame, quantile: float = 0.75,
                       k: int = 40) -> DataFrame:
    """Deviation terms over-represented among top-rated listings, by lift.

    Top tier: rating at or above the ``quantile`` of the rated listings that
    have deviation terms. lift = (top + 1) / (other + 1), counted in full
    before the top k are cut."""
    rated = (deviation.select("listing_id").distinct()
             .join(listings.select(F.col("id").alias("listing_id"), F.col("review_scores_rating").alias("_r")),
                   "listing_id").where(F.col("_r") > 0))
    cut = rated.agg(F.percentile("_r", quantile).alias("_cut"))
    tiers = rated.crossJoin(F.broadcast(cut)).select("listing_id", (F.col("_r") >= F.col("_cut")).alias("_top"))
    counts = deviation.join(tiers, "listing_id").groupBy("term").agg(
        F.count_if("_top").alias("top"), F.count_if(~F.col("_top")).alias("other"))
    lifted = counts.withColumn("lift", (F.col("top") + 1) / (F.col("other") + 1))
    best = lifted.orderBy(F.col("lift").desc(), F.col("term")).limit(k)
    w = Window.orderBy(F.col("lift").desc(), F.col("term"))
    return best.select("term", "top", "other", "lift", F.row_number().over(w).cast("int").alias("rank"))


# --------------------------------------------------------------------------- bag of words and review TF-IDF

def _word_tokens(text: Column, stop_words) -> Column:
    toks = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD_TOKEN), 0)
    stops = F.array(*[F.lit(w) for w in stop_words])
    return F.filter(toks, lambda t: ~F.array_contains(stops, t))


def review_bag_of_words(reviews: DataFrame, k: int = 100, top: int = 20, stop_words=None) -> DataFrame:
    """The k most frequent review words (stop words removed), with corpus
    count, documents containing each word, rank and a top-``top`` mark."""
    stop_words = BAG_STOP_WORDS if stop_words is None else stop_words
    per_doc = reviews.select(F.explode(F.array_distinct(_word_tokens(F.col("comments_clean"), stop_words)))
                             .alias("term"), F.lit(1).alias("_d"))
    toks = reviews.select(F.explode(_word_tokens(F.col("comments_clean"), stop_words)).alias("term"))
    counts = toks.groupBy("term").agg(F.count(F.lit(1)).alias("count"))
    docs = per_doc.groupBy("term").agg(F.count(F.lit(1)).alias("documents"))
    best = counts.orderBy(F.col("count").desc(), F.col("term")).limit(k)
    w = Window.orderBy(F.col("count").desc(), F.col("term"))
    ranked = best.join(docs, "term").withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.select("term", "count", "documents", "rank", (F.col("rank") <= top).alias("top20"))


def numbered_reviews(reviews: DataFrame) -> DataFrame:
    """Clean reviews, without their raw text, with ``doc_no`` 1..N in (city, id, listing_id, text) order."""
    order = ["city", "id", "listing_id", "comments_clean", "date", "reviewer_id", "reviewer_name"]
    return global_ordinal(reviews.select(order), [F.col(c).asc_nulls_first() for c in order], out="doc_no")


def review_ngrams(numbered: DataFrame, stop_words=None, keep=("doc_no", "id")) -> DataFrame:
    """The columns ``keep`` and a term, for every uni- and bi-gram of kept word tokens."""
    stop_words = BAG_STOP_WORDS if stop_words is None else stop_words
    toks = _word_tokens(F.col("comments_clean"), stop_words)
    with_toks = numbered.select(*keep, toks.alias("_t"))
    bigrams = F.transform(F.sequence(F.lit(1), F.greatest(F.size("_t") - 1, F.lit(1))),
                          lambda i: F.concat_ws(" ", F.try_element_at("_t", i), F.try_element_at("_t", i + 1)))
    bigrams = F.filter(bigrams, lambda b: b.contains(" "))
    grams = F.concat(F.col("_t"), F.when(F.size("_t") >= 2, bigrams).otherwise(F.array().cast("array<string>")))
    return with_toks.select(*keep, F.explode(grams).alias("term"))


def review_tfidf(numbered: DataFrame, max_terms: int = 500, stop_words=None) -> DataFrame:
    """Raw-count TF-IDF of review uni- and bi-grams over the ``max_terms`` most
    frequent terms, L2-normalised per review; rows with weight > 0."""
    # Only terms of the vocabulary are counted review by review. Reviews move once, before
    # they are taken apart, so that each task counts its own.
    totals = review_ngrams(numbered, stop_words).groupBy("term").agg(F.count(F.lit(1)).alias("_total"))
    best = totals.orderBy(F.col("_total").desc(), F.col("term")).limit(max_terms)
    at = F.row_number().over(Window.orderBy(F.col("_total").desc(), F.col("term"))) - 1
    frequent = stored(best.select("term", at.alias("at")))
    grams = review_ngrams(dealt(numbered, "doc_no", rows=DEALT_REVIEWS), stop_words).join(F.broadcast(frequent), "term")
    counts = grams.groupBy("doc_no", "id", "term", "at").agg(F.count(F.lit(1)).alias("count"))
    # The terms of a review are stored in one row, so that weighting them together moves nothing.
    reviews = stored(counts.groupBy("doc_no").agg(F.collect_list(F.struct("id", "term", "at", "count")).alias("terms")))
    n_docs = numbered.agg(F.count(F.lit(1)).alias("_N"))
    vocab = reviews.select(F.explode("terms.at").alias("at")).groupBy("at").agg(F.count(F.lit(1)).alias("df"))
    idf = F.log((1 + F.col("_N")) / (1 + F.col("df"))) + 1
    # One value for each term of the vocabulary, in its order.
    idfs = vocab.crossJoin(F.broadcast(n_docs)).agg(F.sort_array(F.collect_list(F.struct("at", idf.alias("idf"))))["idf"].alias("_idf"))
    raw = F.transform("terms", lambda t: F.struct(t["id"].alias("id"), t["term"].alias("term"), (t["count"] * F.get("_idf", t["at"])).alias("_w")))
    kept = reviews.crossJoin(F.broadcast(idfs)).select("doc_no", raw.alias("terms"))
    norm = F.sqrt(F.aggregate("terms", F.lit(0.0), lambda total, t: total + t["_w"] * t["_w"]))
    # In a step of its own, as Spark works out what stands beside inline() again for every term.
    out = kept.withColumn("_norm", norm).select("doc_no", "_norm", F.inline("terms")).withColumn("weight", F.col("_w") / F.col("_norm"))
    return out.where(F.col("weight") > 0).select("doc_no", "id", "term", "weight")


def review_tfidf_top_terms(weights: DataFrame, numbered: DataFrame, k: int = 20) -> DataFrame:
    """Terms with the highest mean weight over all N review documents."""
    n_docs = numbered.agg(F.count(F.lit(1)).alias("_N"))
    means = weights.groupBy("term").agg(F.sum("weight").alias("_s")).crossJoin(F.broadcast(n_docs)) \
        .select("term", (F.col("_s") / F.col("_N")).alias("mean_weight"))
    best = means.orderBy(F.col("mean_weight").desc(), F.col("term")).limit(k)
    w = Window.orderBy(F.col("mean_weight").desc(), F.col("term"))
    return best.select("term", "mean_weight", F.row_number().over(w).cast("int").alias("rank"))


# --------------------------------------------------------------------------- term families

# Endings of inflected forms and what stands in their place in the plain form, most likely first.
INFLECTIONS = [("ies", "y"), ("ies", "ie"), ("s", ""), ("es", ""), ("ied", "y"), ("ied", "ie"), ("ed", "e"), ("ed", ""), ("ing", "e"), ("ing", "")]
DOUBLED = r"([bdgmnprt])\1$"
# Words that only look like an inflected form of another word.
PLAIN = ["news", "during", "morning"]


def plain_forms(term: Column) -> Column:
    """(order, base, bare) of each form a term may be inflected from, by its spelling alone.

    ``bare`` marks a plain form with nothing but -ing put after it, as in staying and evening."""
    forms = []
    for order, (ending, put) in enumerate(INFLECTIONS):
        base = F.concat(term.substr(F.lit(1), F.length(term) - len(ending)), F.lit(put))
        fits = term.endswith(ending) & (F.length(base) >= 3) & ~term.rlike("(ss|us|is|eed)$") & ~term.isin(PLAIN)
        if ending == "es":
            fits = fits & base.rlike("(s|x|z|ch|sh|o)$")
        forms.append(F.when(fits, F.struct(F.lit(order).alias("order"), base.alias("base"), F.lit((ending, put) == ("ing", "")).alias("bare"))))
        if ending in ("ed", "ing") and not put:
            forms.append(F.when(fits & base.rlike(DOUBLED), F.struct(F.lit(order + len(INFLECTIONS)).alias("order"), F.regexp_replace(
                base, DOUBLED, "$1").alias("base"), F.lit(False).alias("bare"))))
    return F.array_compact(F.array(*forms))


def term_stems(terms: DataFrame) -> DataFrame:
    """(term, stem) of every distinct term: the plain form it is inflected from, or itself.

    A plain form counts only if it is among the terms too. One with a bare -ing also needs
    another inflected form beside it, which parts evening from even but not staying from stay."""
    own = terms.select("term").distinct()
    known = own.select("term", F.explode(plain_forms(F.col("term"))).alias("form")).select("term", "form.*").join(
        own.select(F.col("term").alias("base")), "base")
    sure = known.where("not bare")
    sure = sure.unionByName(known.where("bare").join(sure.select("base"), "base", "left_semi"))
    first = sure.groupBy("term").agg(F.min(F.struct("order", "base"))["base"].alias("base"))
    # The plain form may be inflected itself: meetings, meeting, meet.
    again = first.select(F.col("term").alias("base"), F.col("base").alias("root"))
    return own.join(first, "term", "left").join(again, "base", "left").select("term", F.coalesce("root", "base", "term").alias("stem"))


def review_term_conflation(term_counts: DataFrame) -> DataFrame:
    """Corpus counts of review terms merged per stem family.

    One row per stem: total count, review count, the number of surface forms
    and the forms themselves (most frequent first; a family has few forms)."""
    corpus = term_counts.groupBy("term").agg(F.sum("count").alias("count"),
                                             F.count(F.lit(1)).alias("reviews"))
    words = stored(corpus.where(~F.col("term").rlike("^[0-9]+$")))
    fam = words.join(term_stems(words), "term").groupBy("stem").agg(
        F.sum("count").alias("count"), F.sum("reviews").alias("form_reviews"),
        F.count(F.lit(1)).alias("n_forms"),
        F.transform(F.array_sort(F.collect_list(F.struct((-F.col("count")).alias("_n"), F.col("term")))),
                    lambda s: s["term"]).alias("forms"))
    return fam.select("stem", "count", "form_reviews", F.col("n_forms").cast("int"), "forms")


# --------------------------------------------------------------------------- sentiment

def review_sentiment(reviews: DataFrame, lexicon: DataFrame, threshold: float = 0.1) -> DataFrame:
    """Lexicon polarity of each review in [-1, 1] and its class.

    Tokens are runs of a-z. A lexicon word scores its polarity, negated when
    the token before it is a negation. The lexicon is folded into one map
    (a fixed, small table) and applied with array functions, row by row."""
    lex = lexicon.agg(
        F.map_from_entries(F.collect_list(F.when(F.col("kind") == "word",
                                                 F.struct("word", F.col("polarity").cast("double"))))).alias("_lex"),
        F.collect_set(F.when(F.col("kind") == "negation", F.col("word"))).alias("_neg"))
    toks = F.regexp_extract_all(F.coalesce(F.col("comments_clean"), F.lit("")), F.lit("[a-z]+"), 0)
    scored = reviews.select("city", "id", "listing_id", toks.alias("_t")).crossJoin(F.broadcast(lex))
    scores = F.transform(F.col("_t"), lambda t, i: F.when(
        F.map_contains_key(F.col("_lex"), t),
        F.try_element_at(F.col("_lex"), t) * F.when(
            F.coalesce(F.array_contains(F.col("_neg"), F.when(i > 0, F.try_element_at(F.col("_t"), i))),
                       F.lit(False)), F.lit(-1.0))
        .otherwise(F.lit(1.0))))
    hits = F.filter(scores, lambda s: s.isNotNull())
    mean = F.aggregate(hits, F.lit(0.0), lambda acc, s: acc + s) / F.size(hits)
    pol = F.when(F.size(hits) == 0, F.lit(0.0)).otherwise(F.least(F.greatest(mean, F.lit(-1.0)), F.lit(1.0)))
    out = scored.select("city", "id", "listing_id", pol.alias("polarity"))
    cls = (F.when(F.col("polarity") > threshold, "positive")
           .when(F.col("polarity") < -threshold, "negative").otherwise("neutral"))
    return out.withColumn("sentiment", cls)


def market_sentiment_summary(sentiment: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Per market: reviews of known listings, mean polarity and class shares."""
    s = sentiment.join(known_ids.select(F.col("id").alias("listing_id")).distinct(), "listing_id", "left_semi")
    agg = s.groupBy("city").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("polarity").alias("mean_polarity"),
        F.count_if(F.col("sentiment") == "positive").alias("_p"),
        F.count_if(F.col("sentiment") == "neutral").alias("_u"),
        F.count_if(F.col("sentiment") == "negative").alias("_n"))
    return agg.select("city", "reviews", "mean_polarity",
                      (F.col("_p") / F.col("reviews")).alias("positive_share"),
                      (F.col("_u") / F.col("reviews")).alias("neutral_share"),
                      (F.col("_n") / F.col("reviews")).alias("negative_share"))


# --------------------------------------------------------------------------- cues, language, samples

def complaint_cue_rate(reviews: DataFrame, listings: DataFrame, pattern: str = COMPLAINT_PATTERN) -> DataFrame:
    """Share of reviews with a complaint cue, by market and by property type."""
    types = listings.select(F.col("id").alias("listing_id"), F.col("property_type").alias("_pt"))
    r = reviews.join(types, "listing_id", "left").select(
        "city", F.coalesce(F.col("_pt"), F.lit("Unknown")).alias("property_type"),
        F.lower(F.col("comments_clean")).rlike(pattern).alias("_cue"))
    cuts = r.select(F.explode(F.array(
        F.struct(F.lit("city").alias("cut"), F.col("city").alias("value"), F.col("_cue")),
        F.struct(F.lit("property_type").alias("cut"), F.col("property_type").alias("value"), F.col("_cue"))))
        .alias("_c")).select("_c.*")
    agg = cuts.groupBy("cut", "value").agg(F.count(F.lit(1)).alias("reviews"), F.count_if("_cue").alias("with_cue"))
    return agg.withColumn("rate", F.col("with_cue") / F.col("reviews"))


def review_language_share(raw_reviews: DataFrame, keywords=None, min_hits: int = 2) -> DataFrame:
    """Share of non-NULL raw comments per market that pass the English keyword test."""
    kw = F.array(*[F.lit(w) for w in (keywords or ENGLISH_KEYWORDS)])
    toks = F.split(F.lower(F.col("comments")), r"(?U)\s+")
    hits = F.size(F.filter(toks, lambda t: F.array_contains(kw, t)))
    r = raw_reviews.where(F.col("comments").isNotNull()).select("city", (hits >= min_hits).alias("_en"))
    agg = r.groupBy("city").agg(F.count(F.lit(1)).alias("reviews"), F.count_if("_en").alias("english"))
    return agg.withColumn("english_share", F.col("english") / F.col("reviews"))


def review_sample_per_market(reviews: DataFrame, n: int = 2000, seed: int = 42) -> DataFrame:
    """A reproducible sample of at most n clean reviews per market.

    Rows are ordered by a seeded md5 key of (id, listing_id); the sample is the
    first n per market, found by a salted two-stage top-k."""
    keyed = reviews.withColumn("_k", md5_rank_key(seed, F.col("id").cast("string"),
                                                   F.col("listing_id").cast("string")))
    order = [F.col("_k"), F.col("id"), F.col("listing_id"), F.col("comments_clean"),
             F.col("date").asc_nulls_first(), F.col("reviewer_id"), F.col("reviewer_name")]
    top = top_k_per_group(keyed, ["city"], order, n, salt_key=["id", "listing_id"], out="position")
    return top.select("city", F.col("position").cast("int"), "id", "listing_id", "comments_clean")


# --------------------------------------------------------------------------- inventories

_TAG_START = r"<[a-zA-Z/]"


def reconcile_review_keys(raw_reviews: DataFrame, clean: DataFrame) -> DataFrame:
    """Distinct review ids per market on the raw and clean side, with the set
    differences both ways."""
    sides = (raw_reviews.where(F.col("id").isNotNull()).select("city", "id", F.lit(1).alias("_raw"),
                                                               F.lit(0).alias("_clean"))
             .unionByName(clean.select("city", "id", F.lit(0).alias("_raw"), F.lit(1).alias("_clean"))))
    per_id = sides.groupBy("city", "id").agg(F.max("_raw").alias("r"), F.max("_clean").alias("c"))
    agg = per_id.groupBy("city").agg(
        F.count_if(F.col("r") == 1).alias("raw_ids"), F.count_if(F.col("c") == 1).alias("clean_ids"),
        F.count_if((F.col("r") == 1) & (F.col("c") == 0)).alias("dropped_ids"),
        F.count_if((F.col("r") == 0) & (F.col("c") == 1)).alias("extra_ids"))
    return agg.select("city", "raw_ids", "clean_ids", "dropped_ids", "extra_ids",
                      F.try_divide(F.col("dropped_ids"), F.col("raw_ids")).alias("drop_share"),
                      (F.col("extra_ids") == 0).alias("same_snapshot"))


def raw_review_inventory(raw_reviews: DataFrame) -> DataFrame:
    """Per market description of the raw review text before any cleaning."""
    c = F.col("comments")
    trimmed_len = F.length(P.trim_ws(c))
    raw_len = F.length(c)
    d = P.parse_date(F.col("date"))
    agg = raw_reviews.groupBy("city").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("listing_id").alias("listings"),
        F.count_distinct("reviewer_id").alias("reviewers"),
        F.count_distinct("id").alias("distinct_ids"),
        F.count_if(F.col("id").isNull()).alias("_null_ids"),
        F.count_if(c.isNull()).alias("null_comments"),
        F.count_if(trimmed_len == 0).alias("blank"),
        F.count_if(trimmed_len < 10).alias("under_10"),
        F.count_if(trimmed_len < 30).alias("under_30"),
        F.count_if(c.rlike(_TAG_START)).alias("html_rows"),
        F.count_if(c.rlike(r"[^\x00-\x7F]")).alias("non_ascii_rows"),
        F.avg(raw_len).alias("length_mean"),
        F.percentile(raw_len, F.array(F.lit(0.5), F.lit(0.95))).alias("_q"),
        F.max(raw_len).cast("bigint").alias("length_max"),
        F.min(d).alias("first_date"), F.max(d).alias("last_date"))
    return agg.select(
        "city", "rows", "listings", "reviewers", "distinct_ids",
        (F.col("rows") - F.col("distinct_ids") - F.col("_null_ids")).alias("duplicate_ids"),
        "null_comments", "blank", "under_10", "under_30", "html_rows", "non_ascii_rows",
        "length_mean", F.col("_q")[0].alias("length_median"), F.col("_q")[1].alias("length_p95"),
        "length_max", "first_date", "last_date")


def clean_review_inventory(clean: DataFrame) -> DataFrame:
    """Per market defects left after cleaning and the clean length distribution."""
    id_counts = clean.groupBy("city", "id").agg(F.count(F.lit(1)).alias("_n"))
    dups = id_counts.groupBy("city").agg(F.sum(F.when(F.col("_n") > 1, F.col("_n")).otherwise(0))
                                         .cast("bigint").alias("duplicate_ids"))
    L = F.col("comments_clean_length")
    qs = [0.25, 0.5, 0.75, 0.95, 0.99]
    agg = clean.groupBy("city").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("date").isNull()).alias("bad_dates"),
        F.count_if(L == 0).alias("blank"), F.count_if(L < 30).alias("short"),
        F.count_if(F.col("comments_clean").rlike(_TAG_START)).alias("html_left"),
        F.min(L).cast("bigint").alias("len_min"),
        F.percentile(L, F.array(*[F.lit(q) for q in qs])).alias("_q"),
        F.max(L).cast("bigint").alias("len_max"))
    out = agg.join(dups, "city", "left")
    return out.select("city", "rows", "bad_dates", F.coalesce("duplicate_ids", F.lit(0)).alias("duplicate_ids"),
                      "blank", "short", "html_left", "len_min",
                      *[F.col("_q")[i].alias(n) for i, n in enumerate(["len_p25", "len_p50", "len_p75",
                                                                        "len_p95", "len_p99"])],
                      "len_max")
