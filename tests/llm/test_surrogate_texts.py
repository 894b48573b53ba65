"""Personal data in texts that are hard on patterns, and names that come up again; all of it made up."""

import time

from staylens.llm.surrogates import replace_personal_data


def replaced(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [(r.text, r.n_entities) for r in replace_personal_data(docs, "key").orderBy("doc_id").collect()]


def test_long_runs_take_seconds(spark):
    run, parts = "a1b2c3d4e5" * 100_000, "x@" + "a." * 10_000 + "1"
    started = time.monotonic()
    got = replaced(spark, [run, parts, f"{run} ann@mail.org", "a-" * 50_000 + "@mail.org", "9" * 1_000_000])
    assert time.monotonic() - started < 60
    assert [n for _, n in got] == [0, 0, 1, 1, 0] and got[0][0] == run and got[1][0] == parts
    assert got[2][0].startswith(run) and "ann@" not in got[2][0]


def test_a_name_is_replaced_wherever_it_stands(spark):
    (text, n), (other, _) = replaced(spark, ["Mrs. Anna Schmidt met Mr. Lee. Schmidt said Anna Schmidt and Lee agreed; Leeds and Annabel did not.", "Anna Schmidt"])
    assert n == 6 and "Schmidt" not in text and "Anna " not in text and "Leeds and Annabel" in text and other == "Anna Schmidt"
    first, last = text.split()[1:3]
    assert text.split("said ")[1].startswith(f"{first} {last} and ") and f". {last} said" in text
