"""Character references and term families on made-up words and comments."""

import pytest
from pyspark.sql import functions as F

from staylens.functions.parse import clean_text
from staylens.plans.text import term_stems


@pytest.mark.parametrize("raw, want", [
    ("a &#9999999; b", "a &#9999999; b"), ("a &#xD800; b", "a &#xd800; b"), ("&#0;x", "&#0;x"), ("&#38;lt;b", "&lt;b"),
    ("&amp;lt;b", "&lt;b"), ("caf&#233; &#x1F600;", "café \U0001F600"), ("Tom &amp; Jo&#39;s<br/>flat", "tom & jo's flat"),
    ("", ""), (None, None)])
def test_clean_text_decodes_once_and_never_fails(spark, raw, want):
    df = spark.createDataFrame([(raw,)], "t string")
    assert df.select(clean_text(F.col("t"))).first()[0] == want


@pytest.mark.parametrize("forms", ["place places", "house houses", "egg eggs", "love loved", "add added adding", "stop stopped", "run running",
                                   "family families", "movie movies", "cookie cookies", "use used uses", "try tries tried", "stay stays staying",
                                   "meet meets meeting meetings"])
def test_forms_of_a_word_share_a_stem(spark, forms):
    df = spark.createDataFrame([(w,) for w in forms.split()], "term string")
    assert {r.stem for r in term_stems(df).collect()} == {forms.split()[0]}


def test_other_words_stay_apart(spark):
    words = "even evening not notes new news see seed glass glas"
    df = spark.createDataFrame([(w,) for w in words.split()], "term string")
    assert all(r.stem == r.term for r in term_stems(df).collect())
