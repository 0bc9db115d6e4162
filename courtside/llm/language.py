"""Language identification by rank-order profiles of character n-grams.

A language's profile lists its most frequent n-grams, most frequent first.  A
document gets the language whose profile its own list is closest to, by the sum
of how far each n-gram is out of place (Cavnar and Trenkle, 1994).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.llm.batches import row_slices

UNDETERMINED = "und"
PROFILE_SIZE = 400
#: N-grams of one to three letters are told apart by a hash of this many bits.
SLOT_BITS = 16
SLOTS = 1 << SLOT_BITS
LETTER_CODES = 0x33480


@cache
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter; there are none beyond the table."""
    return np.fromiter((chr(i).isalpha() for i in range(LETTER_CODES)), dtype=bool, count=LETTER_CODES)


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray] | None:
    """The n-gram slots that occur in ``text`` and how often each does; None if
    it has no letter.  Runs of other characters count as one word boundary."""
    if not text:
        return None
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letter = _letters()[np.minimum(codes, LETTER_CODES - 1)]
    if not letter.any():
        return None
    codes = np.where(letter, codes, 0)
    codes = codes[np.r_[True, letter[1:] | letter[:-1]]]
    codes = np.concatenate(([0], codes, [0])).astype(np.uint32)
    shift = np.uint32(32 - SLOT_BITS)
    one = codes * np.uint32(2654435761)
    two = (one[:-1] ^ codes[1:]) * np.uint32(2246822519)
    three = (two[:-1] ^ codes[2:]) * np.uint32(3266489917)
    found = np.sort((np.concatenate((one[codes > 0], two, three)) >> shift).astype(np.uint16), kind="stable")
    first = np.flatnonzero(np.concatenate(([True], found[1:] != found[:-1])))
    return found[first].astype(np.int64), np.diff(first, append=len(found))


def ranked(slots: np.ndarray, counts: np.ndarray, size: int = PROFILE_SIZE) -> np.ndarray:
    """The most frequent slots, most frequent first, ties by slot."""
    return slots[np.argsort(-counts, kind="stable")[:size]]


def _count_by_language(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in row_slices(batches):
        for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist(), strict=True):
            counts = ngram_counts(text)
            if counts is not None:
                totals.setdefault(lang, np.zeros(SLOTS, dtype=np.int64))[counts[0]] += counts[1]
    for lang, counts in totals.items():
        slots = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(slots), pa.string()), pa.array(slots, pa.int64()), pa.array(counts[slots], pa.int64())],
            names=["lang", "slot", "n"],
        )


def learn_profiles(labelled: DataFrame, size: int = PROFILE_SIZE) -> dict[str, list[int]]:
    """Each language's most frequent n-gram slots over all of ``labelled``
    (text, lang).  Rows without text or language teach nothing.  What reaches
    the driver is ``size`` numbers for each language."""
    counts = (
        labelled.select("text", "lang")
        .where(F.col("lang").isNotNull() & F.col("text").isNotNull())
        .mapInArrow(_count_by_language, "lang string, slot long, n long")
        .groupBy("lang", "slot")
        .agg(F.sum("n").alias("n"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "slot")
    top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
    profiles: dict[str, list[int]] = {}
    for row in top.orderBy("lang", "rank").collect():
        profiles.setdefault(row["lang"], []).append(row["slot"])
    return profiles


def identify_language(docs: DataFrame, profiles: dict[str, list[int]], size: int = PROFILE_SIZE) -> DataFrame:
    """``lang_pred`` and ``score`` for every row of ``docs`` (doc_id, text).

    The score is one minus the out-of-place distance as a share of the largest
    possible one.  A null text, a text without any letter, and every text when
    there are no profiles get ``und`` and score 0.  Equal distances go to the
    language that sorts first."""
    langs = sorted(profiles)
    places = np.full((len(langs), SLOTS), size, dtype=np.int32)
    for row, lang in enumerate(langs):
        places[row, profiles[lang]] = np.arange(len(profiles[lang]))

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches):
            found, scores = [], []
            for text in batch["text"].to_pylist():
                counts = ngram_counts(text) if langs else None
                if counts is None:
                    found.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                top = ranked(*counts, size)
                place = places[:, top]
                away = np.where(place == size, size, np.abs(place - np.arange(len(top)))).sum(axis=1)
                best = int(np.argmin(away))
                found.append(langs[best])
                scores.append(1.0 - float(away[best]) / (size * len(top)))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(found, pa.string()), pa.array(scores, pa.float64())],
                names=["doc_id", "lang_pred", "score"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double"
    )
