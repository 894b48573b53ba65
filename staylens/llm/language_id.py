"""Language identification with bit-sliced Bloom filters of n-grams.

Every language has a Bloom filter of its frequent n-grams, and all filters share
one table: slot i holds a bit mask of the languages whose filter has bit i set, in as
many 64-bit numbers as there are languages for.
The AND of an n-gram's slots therefore names all languages that contain it at
once. A text is counted per language, each count is corrected for the filter's
rate of false positives, and the largest one decides.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.words import ALPHANUMERIC, LOWER, mix, slices, text_bytes

UNKNOWN = "und"
GRAM = 4
MASK = 64

_LETTERS = ALPHANUMERIC.copy()
_LETTERS[48:58] = False


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed n-grams of letters and single spaces, and their bounds per row.

    Everything but letters reads as a space, and n-grams that would hold two
    spaces side by side or cross into another text are left out."""
    symbols = np.where(_LETTERS[data], LOWER[data], 32).astype(np.uint32)
    n = len(symbols) - GRAM + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    packed = np.zeros(n, np.uint32)
    for j in range(GRAM):
        packed = (packed << np.uint32(8)) | symbols[j:j + n]
    space = symbols == 32
    double = np.concatenate(([0], np.cumsum(space[1:] & space[:-1])))
    good = double[GRAM - 1:GRAM - 1 + n] == double[:n]
    last = np.maximum(offsets[1:] - GRAM + 1, offsets[:-1])
    for a, b in zip(last.tolist(), offsets[1:].tolist(), strict=True):
        good[a:b] = False
    at = np.flatnonzero(good)
    return packed[at].astype(np.uint64), np.searchsorted(at, offsets)


@dataclass
class LanguageFilters:
    """The shared table of slots, and what corrects the counts of each language."""

    languages: list[str]
    slots: np.ndarray
    false_rate: np.ndarray
    common: int

    def contained(self, grams: np.ndarray) -> np.ndarray:
        """For each n-gram, the masks of the languages whose filter contains it; a row for every 64 languages."""
        one, two = _slots(grams, self.slots.shape[1])
        return self.slots[:, one] & self.slots[:, two]

    def decide(self, grams: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per row the best language's index and the share of n-grams it explains."""
        masks, sizes = self.contained(grams), np.diff(bounds)
        shares = np.zeros((len(self.languages), len(sizes)))
        for k in range(len(self.languages)):
            counts = np.concatenate(([0], np.cumsum((masks[k // MASK] >> np.uint64(k % MASK)) & np.uint64(1), dtype=np.int64)))
            found = (counts[bounds[1:]] - counts[bounds[:-1]]) / np.maximum(sizes, 1)
            shares[k] = np.clip((found - self.false_rate[k]) / (1 - self.false_rate[k]), 0, 1)
        shares[self.common] += 1e-12
        best = shares.argmax(axis=0)
        return best, np.clip(shares[best, np.arange(len(sizes))], 0, 1)


def _slots(grams: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    codes = mix(grams + np.uint64(1))
    return codes & np.uint64(n - 1), (codes >> np.uint64(32)) & np.uint64(n - 1)


def learn_filters(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
                  most_rows: int = 40_000, own_rows: int = 1000, least_share: float = 2e-5, slots: int = 1 << 20) -> LanguageFilters:
    """Fit the filters on about ``most_rows`` labelled documents.

    They are chosen by a hash of the key. A language with few documents among them
    gets about ``own_rows`` of its own, or all it has, so every language is learned.

    A language's filter holds the n-grams that make up at least ``least_share``
    of its text, so mislabelled documents and stray foreign words do not fill
    it. Rows without a text or language are left out. Without any labelled row
    no language is known, and every text will be ``und``."""
    rows = labelled.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"),
                           F.col(lang).cast("string").alias("lang")).where("text is not null and lang is not null")

    def count(batches):
        for batch in batches:
            for part in slices(batch, "text", 8 << 20):
                langs = np.array(part.column(2).to_pylist(), object)
                for name in sorted(set(langs)):
                    own = part.filter(pa.array(langs == name))
                    grams, n = np.unique(_grams(*text_bytes(own.column(1)))[0], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([name] * len(grams), pa.string()), pa.array(
                        grams.astype(np.int64)), pa.array(n, pa.int64())], ["lang", "gram", "n"])

    held = rows.groupBy("lang").agg(F.count("*").alias("held"))
    total = held.agg(F.sum("held")).first()[0] or 1
    chance = F.greatest(F.lit(most_rows / total), own_rows / F.col("held"))
    sample = (rows.join(F.broadcast(held), "lang").where(F.pmod(F.xxhash64("key"), F.lit(1 << 30)) < chance * (1 << 30))
              .select("key", "text", "lang"))
    grams = (sample.mapInArrow(count, "lang string, gram long, n long")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")).persist())
    totals = grams.groupBy("lang").agg(F.sum("n").alias("total"))
    sizes = [(r.lang, r.total) for r in totals.orderBy(F.desc("total"), "lang").collect()]
    sizes = sizes or [(UNKNOWN, 0)]
    languages = sorted(name for name, _ in sizes)
    # At least a share of 1 / least_share n-grams per language can remain, whatever the corpus.
    frequent = grams.join(F.broadcast(totals), "lang").where(F.col("n") >= least_share * F.col("total"))
    table = np.zeros((-(-len(languages) // MASK), slots), np.uint64)
    places = {name: k for k, name in enumerate(languages)}
    for row in frequent.groupBy("lang").agg(F.collect_list("gram").alias("grams")).toLocalIterator():
        k = places[row.lang]
        for at in _slots(np.array(row.grams, np.uint64), slots):
            table[k // MASK, at] |= np.uint64(1 << k % MASK)
    grams.unpersist()
    fill = np.array([np.count_nonzero(table[k // MASK] & np.uint64(1 << k % MASK)) / slots for k in range(len(languages))])
    return LanguageFilters(languages, table, fill ** 2, languages.index(sizes[0][0]))


def identify(docs: DataFrame, filters: LanguageFilters, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every document, from its whole text.

    ``lang_pred`` is a learned language, or ``und`` for a text that is null or
    has no letter. ``score`` is the share of the text's n-grams which that
    language explains: near 1 for plain prose, low for text in no learned
    language, and 0 for ``und`` and for texts too short for an n-gram, which get
    the most common language. Ties go to the most common language, then to the
    first by name. Existing columns with these names are replaced."""
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(vars(filters))
    names = docs.columns
    has_letter: Column = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))

    def predict(batches):
        known = LanguageFilters(**shared.value)
        labels = np.array(known.languages, object)
        for batch in batches:
            for part in slices(batch, text):
                best, score = known.decide(*_grams(*text_bytes(part.column(names.index(text)))))
                found = np.where(np.asarray(part.column(len(names)).to_pylist(), bool), labels[best], UNKNOWN)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array(found, pa.string()),
                     pa.array(np.where(found == UNKNOWN, 0.0, score))], [*names, "lang_pred", "score"])

    schema = docs.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return docs.withColumn("_has_letter", has_letter).mapInArrow(predict, schema)
