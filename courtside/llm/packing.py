"""Packing of tokenized documents into training sequences of one length.

First-fit decreasing: the longest piece first, each into the first sequence
with room for it.  A tournament tree over the free room finds that sequence in
logarithmic time.  Documents are dealt at random into groups that are packed
independently, so the work spreads over tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.batches import binary_column, row_slices, whole_groups
from courtside.llm.tokens import task_encoder

SEQUENCE_TOKENS = 1024
GROUP_DOCUMENTS = 4096
#: Pieces whose ids are copied and handed on together.
WRITTEN_PIECES = 1_000


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every piece.  No length may exceed ``capacity``."""
    bins = np.zeros(len(lengths), dtype=np.int64)
    offsets = np.zeros(len(lengths), dtype=np.int64)
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    room = [capacity] * (2 * leaves)  # room[i] is the most that any leaf below node i has left
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        node = 1
        while node < leaves:
            node *= 2
            if room[node] < length:
                node += 1
        bins[piece], offsets[piece] = node - leaves, capacity - room[node]
        room[node] -= length
        while node > 1:
            node //= 2
            most = max(room[2 * node], room[2 * node + 1])
            if room[node] == most:
                break
            room[node] = most
    return bins, offsets


def pack_sequences(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int = 0,
    capacity: int = SEQUENCE_TOKENS,
    group_documents: int = GROUP_DOCUMENTS,
) -> DataFrame:
    """One row for each piece of every document of ``docs`` (doc_id, text):
    doc_id, start (ids of the document before it), length, doc_tokens,
    sequence_id, offset in the sequence, and its ids as little-endian unsigned
    32-bit integers.

    A document is its text's ids and ``end_id``; a null or empty text is the
    end id alone.  Documents longer than ``capacity`` are cut into full pieces
    and a rest.  Groups hold about ``group_documents`` documents."""
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    end = np.array([end_id], dtype="<u4").tobytes()
    groups = max(1, -(-docs.count() // group_documents))

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with task_encoder(definition) as encoder:
            for batch in row_slices(batches):
                ids = binary_column([encoder.encode(text) + end for text in batch["text"].to_pylist()])
                yield pa.RecordBatch.from_arrays([batch["bunch"], batch["doc_id"], ids], names=["bunch", "doc_id", "ids"])

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["bunch"], group_documents):
            bunches = np.unique(table["bunch"].to_numpy(), return_index=True, return_counts=True)
            for bunch, at, count in zip(*(b.tolist() for b in bunches), strict=True):
                rows = table.slice(at, count)
                doc_ids, totals = rows["doc_id"].to_numpy(), pc.binary_length(rows["ids"]).to_numpy().astype(np.int64) // 4
                pieces = -(-totals // capacity)
                doc = np.repeat(np.arange(count), pieces)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
                length = np.minimum(capacity, totals[doc] - start)
                bins, offsets = first_fit_decreasing(length, capacity)
                for some in range(0, len(doc), WRITTEN_PIECES):
                    part = slice(some, some + WRITTEN_PIECES)
                    first, last = int(doc[part][0]), int(doc[part][-1])
                    texts = rows["ids"].slice(first, last - first + 1).to_pylist()
                    cut = [texts[d - first][4 * s : 4 * (s + n)] for d, s, n in zip(doc[part], start[part], length[part], strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(doc_ids[doc[part]]), pa.array(start[part]), pa.array(length[part]), pa.array(totals[doc[part]]),
                            pa.array((bunch << 32) + bins[part]), pa.array(offsets[part]), binary_column(cut),
                        ],
                        names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
                    )

    return (
        docs.select(F.pmod(F.xxhash64("doc_id"), F.lit(groups)).cast("long").alias("bunch"), F.col("doc_id").cast("long").alias("doc_id"), "text")
        .mapInArrow(encoded, "bunch long, doc_id long, ids binary")
        .repartition("bunch")
        .sortWithinPartitions("bunch", "doc_id")
        .mapInArrow(packed, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
    )
