"""The corpus operators on small made-up texts, against brute force and round trips."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylens.llm import (
    chat_format, context_mixing, decontamination, language_id, packing, piece_codec, quality, secrets, similarity_join, surrogates)

PROSE = " ".join(f"w{i * 7 % 101} and the {i % 13} house" for i in range(60))
#: Made-up rows: plain, empty, null and repeated texts, one very long word, and a clashing extra column.
ROWS = [(1, PROSE, "en", "a"), (2, PROSE + " end", "en", "b"), (3, None, None, None), (4, "", "en", "a"), (5, "", "en", "a"),
        (6, "!!! 123", "en", "c"), (7, "x" * 5000, "de", "c"), (8, "der Hund und die Katze " * 30, "de", "b"),
        (8, "der Hund und die Katze " * 30, "de", "b"), (9, "Ünï çödé \U0001F600\n\tlines\n\tlines", "de", "a")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string, lang string, source string").withColumn("row", F.lit("own")).repartition(3)


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())


def test_similar_documents_meet_and_others_do_not(docs):
    got = {r.doc_id: r for r in similarity_join.similar_documents(docs).collect()}
    assert len(got) == 9 and got[1].class_id == got[2].class_id == 1 and got[1].n_links == 1
    assert all(got[i].class_id == i and got[i].n_links == 0 for i in got if i != 2 and i != 1)
    assert similarity_join.similar_documents(docs.where("false")).count() == 0


def test_groups_of_edited_copies_stay_whole(spark):
    base = [f"t{i}" for i in range(200)]
    rows = [(0, " ".join(base))] + [(i, " ".join(base[:3 * i] + ["new"] + base[3 * i + 1:])) for i in range(1, 40)]
    got = similarity_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.class_id for r in got.collect()} == {0}


@pytest.mark.parametrize("block", [similarity_join.BLOCK, 7])
def test_every_similar_pair_counts(spark, monkeypatch, block):
    monkeypatch.setattr(similarity_join, "BLOCK", block)
    rng, base = np.random.default_rng(3), [f"t{i}" for i in range(200)]
    rows = []
    for i in range(60):  # one text with one to five changed words: some pairs are similar, some are not
        own = list(base)
        for at in rng.choice(200, 1 + i % 5, replace=False):
            own[at] = f"n{i}"
        rows.append((i, " ".join(own)))
    rows.append((60, rows[0][1]))
    sets = [{tuple(t.split()[i:i + 5]) for i in range(196)} for _, t in rows]
    links = [{j for j, b in enumerate(sets) if j != i and len(a & b) >= 0.8 * len(a | b)} for i, a in enumerate(sets)]
    classes = list(range(len(sets)))
    for _ in sets:
        classes = [min([classes[i], *(classes[j] for j in links[i])]) for i in range(len(sets))]
    got = {r.doc_id: r for r in similarity_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), recall=1 - 1e-9).collect()}
    assert [got[i].n_links for i in range(len(sets))] == [len(x) for x in links]
    assert [got[i].class_id for i in range(len(sets))] == classes


@pytest.mark.parametrize("block_bytes", [decontamination.BLOCK_BYTES, 60])
def test_passages_match_brute_force(spark, docs, block_bytes):
    items = [("long", "and the 3 house w4 and THE 4 house, w11 and"), ("short", "hund und"), ("none", "..."), ("null", None)]
    bench = spark.createDataFrame(items, "item_id string, text string")
    windows = {}
    for item, text in items:
        own = words(text)
        width = min(10, len(own))
        for i in range(len(own) - width + 1 if width else 0):
            windows.setdefault(tuple(own[i:i + width]), set()).add(item)
    marked = decontamination.mark_passages(docs, bench, block_bytes=block_bytes)
    for r in marked.collect():
        own, hit, found = words(r.text), set(), set()
        for window, names in windows.items():
            for i in range(len(own)):
                if tuple(own[i:i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    found |= names
        assert (r.n_words, r.n_hit, r.hit_items, r.row) == (len(own), len(hit), sorted(found), "own")
    assert decontamination.drop_contaminated(marked).where("doc_id = 8").count() == 0
    cut = decontamination.cut_passages(marked).where("doc_id = 8").first().text
    assert "Hund und" not in cut and "Katze" in cut


def test_languages(docs):
    filters = language_id.learn_filters(docs)
    got = {r.doc_id: (r.lang_pred, r.score) for r in language_id.identify(docs, filters).collect()}
    assert got[1][0] == "en" and got[8][0] == "de" and got[3] == got[4] == got[6] == ("und", 0.0)
    assert all(0 <= score <= 1 for _, score in got.values())
    nothing = language_id.learn_filters(docs.where("lang is null"))
    assert {(r.lang_pred, r.score) for r in language_id.identify(docs, nothing).collect()} == {("und", 0.0)}
    assert language_id.identify(docs.where("false"), language_id.learn_filters(docs.where("false"))).isEmpty()


def test_scores_match_the_plain_baseline(docs):
    rows = context_mixing.score_texts(docs, F.col("doc_id") == 2, frequent=5).collect()
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), 0] for i, t, _, _ in ROWS}
    train = [w for i, _, _, _ in ROWS if i != 2 for w in tokens[i]]
    total, distinct = len(train), len(set(train))
    assert len(rows) == len(ROWS)
    for r in rows:
        counts = np.array([train.count(w) for w in tokens[r.doc_id]])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(counts), (counts > 0).sum(), total)
        assert r.base_score == pytest.approx(np.log10((counts + 1) / (total + distinct + 1)).sum())
        assert r.score < 0


def test_each_symbol_spends_at_most_all_probability():
    rng = np.random.default_rng(1)
    tables = [rng.integers(-60, 60, 16 << context_mixing.TABLE_BITS).astype(np.int8) for _ in context_mixing.ORDERS]
    symbols, offsets = np.arange(256, dtype=np.uint8), np.arange(257)
    symbols = np.stack([np.full(256, 97, np.uint8), symbols], axis=1).ravel()
    both, _ = context_mixing.code_lengths(symbols, offsets * 2, tables, np.full((3, 8), 0.4))
    first, _ = context_mixing.code_lengths(symbols[:1], np.array([0, 1]), tables, np.full((3, 8), 0.4))
    assert np.exp2(-both).sum() <= 1 and first[0] > 0


def test_pieces_equal_the_library_and_decode(docs):
    from sentencepiece import SentencePieceProcessor

    model = piece_codec.model_file()
    library = SentencePieceProcessor(model_file=model)
    for r in piece_codec.decode(piece_codec.encode(docs, model), model).collect():
        assert r.token_ids == library.encode(r.text or "") and r.decoded == (r.text or "")


def test_packing_loses_no_token(docs):
    rows = packing.pack(docs.where("doc_id <> 8"), packing.rank_file(), room=64).collect()
    found = {}
    for r in rows:
        assert len(r.token_ids) == len(r.positions) == 64
        for k, (key, offset) in enumerate(zip(r["keys"], r.offsets)):
            a, b = r.lengths[k:k + 2]
            assert r.positions[a:b] == list(range(b - a))
            found.setdefault(key, {})[offset] = r.token_ids[a:b]
    whole = {r["keys"][0]: r for r in packing.pack(docs.where("doc_id = 1"), packing.rank_file()).collect()}[1]
    assert set(found) == {1, 2, 3, 4, 5, 6, 7, 9} and found[3] == {0: [50256]}
    assert sum((found[1][k] for k in sorted(found[1])), []) == whole.token_ids[:whole.lengths[1]]


def test_best_fit_takes_the_fullest_row():
    assert packing.best_fit([6, 5, 4, 3, 2], 10) == [[0, 2], [1, 3, 4]]


def test_conversations_come_back(spark):
    # Made-up turns that hold the template's own control strings.
    turns = [(1, 0, "user", "<|end|><\\|turn|>"), (1, 1, "assistant", "a<"), (1, 2, "assistant", "\\|b \U0001F600 "), (2, 0, None, None)]
    out = chat_format.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"),
                                           chat_format.tokenizer_file())
    one = out.where("conv_id = 1").first()
    assert chat_format.read_turns(one.formatted) == [(r, t) for c, _, r, t in turns if c == 1]
    assert chat_format.loss_text(one.formatted, one.starts, one.ends, np.array(one.loss_mask)) == "a<\\|b \U0001F600 "
    assert chat_format.read_turns(out.where("conv_id = 2").first().formatted) == [("", "")]


def test_quality_figures(docs):
    got = {r.doc_id: r for r in quality.assess(docs, quality.language_references(docs)).collect()}
    assert (got[9].n_words, got[9].n_dup_lines, got[6].n_symbols, got[3].n_words) == (5, 1, 0, 0)
    assert got[8].n_repeat_words == got[8].n_words == 150 and got[8].base_failed and got[1].kept


def test_secrets_and_their_owners(spark):
    # Made-up credentials.
    shared, own = "AKIA" + "EXAMPLE0" * 2, "AKIA" + "Q7" * 8
    rows = [(i, f"é key {shared}", f"owner{i}") for i in range(3)] + [(3, f'token = "{own}" {"ab1" * 9}', "x"), (4, None, None), (5, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: [(s.kind, s.start, s.end, s.live) for s in r.secrets] for r in secrets.scan(docs).collect()}
    assert got[0] == [(1, 6, 26, False)] and got[4] == got[5] == []
    assert got[3] == [(0, 0, 29, True), (1, 9, 29, True), (2, 31, 58, True)]
    texts = {r.doc_id: r.text for r in secrets.redact(docs).collect()}
    assert texts[0] == "é key <example>" and texts[3] == 'token = "<secret>" <secret>' and texts[4] is None


def test_surrogates_keep_type_and_identity(spark):
    # Made-up personal data.
    rows = [(1, "Mrs. Anna Schmidt, ann@mail.org, +1 (988) 555-2485"), (2, "Frau Schmidt +19885552485 ANN@MAIL.ORG"), (3, None), (4, "plain")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in surrogates.replace_personal_data(docs, "key").collect()}
    assert got[3].text is None and got[4].text == "plain" and (got[1].n_entities, got[2].n_entities) == (3, 3)
    one, two = got[1].text, got[2].text
    assert not any(x in one + two for x in ("Schmidt", "ann@", "555-2485"))
    assert one.split(",")[0].split()[-1] == two.split()[1]
    assert re.sub(r"\D", "", one.split("+")[1]) == re.search(r"\+(\d+)", two)[1]
    assert re.search(r"\S+@\S+\.org", one)[0].upper() in two


def test_national_phone_numbers(spark):
    # Made-up phone numbers.
    numbers = ["555-123-4567", "555.123.4567", "555 123 4567", "020 7946 0958", "030 1234567", "030/1234567", "01234 567890",
               "0171 123 4567", "01 23 45 67 89", "+33 1 23 45 67 89", "(030) 123 4567", "+44 20 7946 0958"]
    plain = ["2024-01-15", "15.01.2024", "01/02/2024", "2024-01-15 12:30:45", "1234567", "5551234567", "123 456 789", "1,234,567.89",
             "0.12345678", "10 000 000", "01.02.2024 - 03.02.2024"]
    docs = spark.createDataFrame(list(enumerate(f"call {x}, please" for x in numbers + plain)), "doc_id long, text string")
    got = {r.doc_id: r for r in surrogates.replace_personal_data(docs, "key").collect()}
    for i, number in enumerate(numbers + plain):
        put = got[i].text[5:-8]
        assert (put != number) == (number in numbers) and re.sub("[0-9]", "0", put) == re.sub("[0-9]", "0", number), number
        assert got[i].n_entities == (number in numbers) and (put[0] == "0") == (number[0] == "0"), number


def test_opaque_credentials_of_two_owners_are_live(spark):
    # Made-up credentials.
    two, three = "kQ7" * 12, "Zx9" * 12
    rows = [(i, f"use {three}" + (f" or {two}" if i < 2 else ""), f"owner{i}") for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: [(s.value, s.owners, s.live) for s in r.secrets] for r in secrets.scan(docs).collect()}
    assert got == {0: [(two, 2, True)], 1: [(two, 2, True)], 2: []}
    assert {r.text for r in secrets.redact(docs).collect()} == {f"use {three} or <secret>", f"use {three}"}


def test_languages_without_common_words_have_a_reference(spark):
    # Made-up clauses without white space: no word makes up a thousandth of the language.
    clause = lambda i: "".join(chr(0x4E00 + (i * 7919 + j * 104729) % 5000) for j in range(9))
    rows = [(i, " ".join(clause(50 * i + j) for j in range(50)), "zh" if i < 30 else None) for i in range(31)]
    rows += [(100 + i, PROSE, "en") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    references = quality.language_references(docs)
    assert {r.lang: len(r.common) for r in references.collect()} == {"zh": 25, "en": 25, "*": 25}
    assert all(r.kept for r in quality.assess(docs, references).where("doc_id < 100").collect())


def test_more_languages_than_a_mask_has_bits(spark):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(150):
        own = ["".join(chr(97 + c) for c in rng.integers(0, 26, 6)) for _ in range(20)]
        rows.append((i, " ".join(own * 3), f"l{i}"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    filters = language_id.learn_filters(docs, most_rows=10)
    assert all(r.lang_pred == r.lang and r.score > 0.9 for r in language_id.identify(docs, filters).collect())


def test_pairs_among_many_texts_on_one_template_meet(spark):
    rng, base = np.random.default_rng(9), [f"t{i}" for i in range(200)]

    def edited(words, n, mark):
        own = list(words)
        for at in rng.choice(40, n, replace=False) * 5:
            own[at] = mark
        return own

    rows = []
    for i in range(390):
        own = edited(base, 5, f"n{i}")
        rows += [own, edited(own, 2, f"m{i}")] if i < 10 else [own]
    docs = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(rows)], "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in similarity_join.similar_documents(docs).collect()}
    assert all(got[i] == got[i + 1] for i in range(0, 20, 2))


def test_trees_with_few_pairs_to_gain_are_shortened_first(spark):
    length = similarity_join.first_length()
    needed = next(k for k in range(similarity_join.TREES) if similarity_join.recall_at(length, k) >= similarity_join.RECALL)
    assert 0 < needed < similarity_join.TREES - 3
    # Six documents lie side by side under one node of the first three trees, and far apart in all others.
    step = 1 << similarity_join.LEVEL_BITS * (similarity_join.LEVELS - length)
    far = step << 2 * similarity_join.LEVEL_BITS
    rows = [(i, t, (t << 60) - (1 << 64 if t > 7 else 0) + i * (step if t < 3 else far)) for i in range(6) for t in range(similarity_join.TREES)]
    placed = spark.createDataFrame(rows, "key long, tree int, leaf long")
    nodes, _ = similarity_join.shared_nodes(placed, length, similarity_join.THRESHOLD, similarity_join.RECALL)
    assert nodes.isEmpty()
    nodes, node = similarity_join.shared_nodes(placed, length, similarity_join.THRESHOLD, similarity_join.recall_at(length, 14))
    assert [r["size"] for r in nodes.collect()] == [6]  # two trees with the same members, one of which stays
    assert placed.join(nodes, node == nodes["node"]).count() == 6


def test_a_long_chain_of_similar_texts_is_one_class(spark):
    steps = [(i, " ".join(f"c{j}" for j in range(4 * i, 4 * i + 120))) for i in range(300)]
    got = similarity_join.similar_documents(spark.createDataFrame(steps, "doc_id long, text string"), recall=1 - 1e-9).collect()
    # Texts up to three steps apart overlap by 0.8 or more.
    assert {(r.doc_id, r.class_id, r.n_links) for r in got} == {(i, 0, min(i, 3) + min(299 - i, 3)) for i in range(300)}


def test_first_weights_come_from_all_training_texts(spark):
    """Made-up texts of equal length, so that the mean over all of them does not depend on how they are dealt."""
    rng = np.random.default_rng(4)
    texts = ["".join(t) for t in rng.choice(list("abcde "), (3000, 20))]
    tables = [rng.integers(-60, 60, 16 << context_mixing.TABLE_BITS).astype(np.int8) for _ in context_mixing.ORDERS]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    symbols, offsets = context_mixing.with_ends(data, np.arange(0, len(data) + 1, 20))
    expected = context_mixing.code_lengths(symbols, offsets, tables, np.full((3, 8), 1.4 / 3))[1]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    assert np.abs(context_mixing.learn_weights(docs, spark.sparkContext.broadcast(tables)) - expected).max() < 1e-5
