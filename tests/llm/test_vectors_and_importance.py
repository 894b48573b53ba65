"""Vector codes, vector links and importance resampling on small made-up rows, against brute force."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from staylens.llm import components, importance, vector_codes, vector_links

NAN = float("nan")
#: Made-up vectors that are missing, broken, zero or short.
ODD = [(9001, None, 1), (9002, [1.0, None] * 16, 1), (9003, [NAN] * 32, None), (9004, [0.0] * 32, None), (9005, [float("inf")] * 32, 2)]
SCHEMA = "vec_id long, embedding array<double>, label int"


def vector_rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'own' key", "1 n", "2 component", "3 codes").repartition(3)


def units(n, width=32, seed=5):
    x = np.random.default_rng(seed).normal(size=(n, width))
    return x / np.linalg.norm(x, axis=1)[:, None]


def partners(x, share, seed=6):
    """For each row a vector at the given cosine to it."""
    z = np.random.default_rng(seed).normal(size=x.shape)
    z -= (z * x).sum(axis=1)[:, None] * x
    return share * x + np.sqrt(1 - share ** 2) * z / np.linalg.norm(z, axis=1)[:, None]


def test_transform_keeps_distances_and_orders_by_sign_changes():
    table = vector_codes.sequency_transform(np.eye(16, dtype=np.int64)).T
    assert (np.abs(table) == 1).all() and (table @ table.T == 16 * np.eye(16)).all()
    assert [(np.diff(row) != 0).sum() for row in table] == list(range(16))


@pytest.mark.parametrize("width", [1, 3, 4, 7])
def test_nearest_entry_is_exact_and_ties_go_to_the_first(width):
    random = np.random.default_rng(width)
    parts, entries = random.integers(-4, 5, (500, width)), random.integers(-4, 5, (64, width))
    distances = ((parts[:, None] - entries) ** 2).sum(axis=-1)
    found, errors = vector_codes.nearest(parts, entries)
    assert (found == distances.argmin(axis=1)).all() and (errors == distances.min(axis=1)).all()


def test_codes_equal_those_of_plain_rounds(spark):
    x = units(300, 40)
    rows = [(i, v.tolist(), i % 3 or None) for i, v in enumerate(x)] + ODD[:3] + ODD[4:]
    coded, books = vector_codes.compress(vector_rows(spark, rows))
    parts = np.floor(np.pad(x, ((0, 0), (0, 8))) * 256).astype(int).reshape(-1, 16, 3)
    entries = parts[:64].transpose(1, 0, 2).copy()
    for last in (False, False, True):
        distances = ((parts[:, :, None] - entries) ** 2).sum(axis=-1)
        codes = distances.argmin(axis=-1)
        for part, own in enumerate(entries if not last else []):
            for k in set(codes[:, part]):
                own[k] = parts[codes[:, part] == k, part].sum(axis=0) // (codes[:, part] == k).sum()
    errors = distances.min(axis=-1).sum(axis=1)
    sums = Counter()
    for i, e in enumerate(errors):
        sums[i % 3] += e
    assert (books.entries == entries).all()
    assert {r.vec_id: (r.codes, r.error, r.label_error) for r in coded.collect()} == {
        i: (codes[i].tolist(), errors[i], sums[i % 3]) for i in range(300)}
    assert np.abs(books.decode(codes)[:, :40] - x).mean() < 0.1


def test_codes_of_few_repeated_and_no_vectors(spark):
    rows = [(1, [1.0] * 16, None), (1, [1.0] * 16, None), (2, [], 1), (None, [0.5], 1)]
    coded, books = vector_codes.compress(vector_rows(spark, rows))
    assert [r.error for r in coded.collect()] == [0] * 4 and books.entries.shape == (16, 4, 1)
    assert vector_codes.compress(vector_rows(spark, ODD[:3]))[0].count() == 0


def test_estimates_are_right_on_average_and_within_bounds():
    x = units(400, 64)
    both = np.concatenate((x, partners(x, 0.9)))
    rotation, _ = vector_links.random_directions(64)
    found, off = vector_links.estimate(vector_links.decode(*vector_links.encode(both, rotation)))
    apart = ~np.eye(len(both), dtype=bool)
    wrong = (found - both @ both.T)[apart]
    assert abs(wrong.mean()) < 1e-3 and (np.abs(wrong) <= off[apart]).mean() > 0.9999


def linked_by_all_pairs(rows):
    x = np.array([v for _, v, _ in rows])
    x /= np.linalg.norm(x, axis=1)[:, None]
    near = x @ x.T >= 0.9
    first = np.arange(len(x))
    for _ in range(len(x)):
        first, before = np.where(near, first, len(x)).min(axis=1), first
        if (first == before).all():
            break
    return {rows[i][0]: (int(near[i].sum()) - 1, rows[first[i]][0], first[i] == i) for i in range(len(x))}


def test_links_equal_those_of_all_pairs(spark):
    x = units(300)
    # A class larger than one task takes: most vectors near its centre, some far out.
    wide = x[:1] + np.random.default_rng(8).normal(size=(1500, 32)) * np.linspace(0.01, 0.09, 1500)[:, None]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(np.concatenate((x, partners(x[1:], 0.97), partners(x[1:], 0.6), x[5:9], 3 * wide)))]
    got = {r[0]: tuple(r)[1:] for r in vector_links.link(vector_rows(spark, rows + ODD)).collect()}
    assert {k: got.pop(k) for k, _, _ in ODD} == {k: (0, k, True) for k, _, _ in ODD}
    assert got == linked_by_all_pairs(rows)


def test_nine_in_ten_pairs_at_the_threshold_are_found(spark):
    x = units(1000, 64)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(np.concatenate((x, partners(x, 0.9001))))]
    assert vector_links.link(vector_rows(spark, rows)).where("n_links > 0").count() >= 0.9 * 2000


def test_links_of_repeated_rows_and_of_none(spark):
    rows = [(3, [1.0, 0.0], 0), (3, [1.0, 0.0], 0), (4, [2.0], 0), (None, [1.0, 0.0], 0), (5, [0.0, 1.0, 0.0], 0)]
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_links.link(vector_rows(spark, rows)).collect()}
    assert got == {3: (1, 3), 4: (1, 3), None: (0, None), 5: (0, 5)}
    assert vector_links.link(vector_rows(spark, rows).where("false")).count() == 0


def test_a_long_chain_is_one_component(spark):
    links = spark.range(1000).selectExpr("id a", "id + 1 b").union(spark.createDataFrame([(2000, 2001), (3000, 3000)], "a long, b long"))
    got = {r.node: r.component for r in components.components(links).collect()}
    assert got == {**{i: 0 for i in range(1001)}, 2000: 2000, 2001: 2000}


WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def run_hashes(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [zlib.crc32(" ".join(words[i:i + k]).encode()) % 10000 for k in (1, 2, 3) for i in range(len(words) - k + 1)]


def test_draw_equals_that_of_spelled_out_runs(spark):
    base = "The tide at Ünïcode pier ÉTÉ turns twice a day and 42 gulls know it well before anyone else on shore does".split()
    texts = [" ".join(base[i % 7:] + base[:i % 7] + [f"note{i}"] * (i % 5)) for i in range(200)]
    rows = [*enumerate(texts), (500, None), (501, ""), (502, "!?"), (503, "x" * 300_000 + " end"), (504, "a b\nc-d"), (None, texts[0]), (7, texts[7])]
    target = [(1, "gulls know it well"), (2, None), (3, "note3 note3 note4")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'own' key", "0 weight", "1 rank").repartition(4)
    got = importance.resample(docs, spark.createDataFrame(target, "item_id long, text string")).collect()

    runs = [(key, *run_hashes(text)) for key, text in rows]
    own, aim = (Counter(h for *_, hashes in some for h in hashes) for some in (runs, [run_hashes(t) for _, t in target]))
    most, best = own.total() + 10000, aim.total() + 10000
    expected = []
    for key, n, hashes in runs:
        chance = (int(hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
        weight = sum(math.floor(1000 * math.log((aim[h] + 1) * most / ((own[h] + 1) * best))) for h in hashes)
        expected.append((n, key, len(hashes), weight, weight + math.floor(-1000 * math.log(-math.log(chance)))))
    able = sorted((e for e in expected if e[0] >= 20), key=lambda e: (-e[4], math.inf if e[1] is None else e[1]))
    assert Counter(tuple(r)[:4] for r in got) == Counter(e[1:] for e in expected)
    assert sorted((r["rank"], r.doc_id) for r in got if r["rank"]) == [(i + 1, e[1]) for i, e in enumerate(able[:len(able) * 5 // 100])]


def test_draw_without_documents_or_target(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert importance.resample(none, none).count() == 0
    only = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    assert [tuple(r)[:2] + (r["rank"],) for r in importance.resample(only, none).collect()] == [(1, 3, None)]


def test_no_pair_is_lost_in_a_crowded_cell(spark, monkeypatch):
    """All vectors lean the same way, so they crowd into few cells, but only partners are similar."""
    monkeypatch.setattr(vector_links, "BLOCK", 8)
    x = units(300)
    x = 0.8 * units(1, seed=8) + 0.6 * x
    x /= np.linalg.norm(x, axis=1)[:, None]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(np.concatenate((x, partners(x, 0.99))))]
    assert vector_links.link(vector_rows(spark, rows)).where("n_links > 0").count() >= 0.99 * 600
