"""Token ids of texts, and a compact table format that stores them.

Every id takes as many bits as the largest id of the vocabulary needs.  Since
all ids are equally wide, a block is unpacked with a few numpy operations, and
any id is found from its position alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from courtside.llm.batches import binary_column, return_memory

#: A block ends with the document in which it reaches this many ids.
BLOCK_IDS = 1 << 16
#: Memory for the ids of words that a task remembers, and what each word takes
#: besides its characters and ids.
KNOWN_BYTES, WORD_BYTES = 96_000_000, 160

#: White space as tokenizers see it, without the separators U+001C to U+001F
#: that Python counts too.  A run of it stays whole, before the word it precedes.
_CHUNKS = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
_WORD = re.compile(r"( ?)([A-Za-zÀ-ÖØ-öø-ÿ]+)")
_WORD_AND_MARK = re.compile(r"([ \n]?)([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]?)")


class _Letters(dict):
    """The form in which the tokenizer's model sees a letter."""

    def __init__(self, seen):
        super().__init__()
        self._seen = seen

    def __missing__(self, code: int) -> str:
        self[code] = self._seen(chr(code))
        return self[code]


class WordEncoder(dict):
    """Encodes texts exactly as ``tokenizer`` does, without special tokens, and
    remembers the ids of words, since most of a text repeats earlier words.

    Byte-pair tokenizers never join characters across the start of a run of white space,
    nor a letter with the mark behind it, so a text can be cut there."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._letters = _Letters(self._seen)
        self._space = self._seen(" a").removesuffix(self._seen("a"))
        self._folds = self._seen("A") == self._seen("a")
        self._size = 0

    def _seen(self, text: str) -> str:
        normalizer = self._tokenizer.normalizer
        text = normalizer.normalize_str(text) if normalizer else text
        return "".join(piece for piece, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(text))

    def __missing__(self, chunk: str) -> bytes:
        if word := _WORD.fullmatch(chunk):
            piece = (self._space if word[1] else "") + word[2].translate(self._letters)
            ids = [token.id for token in self._model.tokenize(piece)]
            found = np.array(ids, dtype="<u4").tobytes()
        elif (word := _WORD_AND_MARK.fullmatch(chunk)) and (word[3] or word[1]):
            lead = word[1] + word[2] if word[1] != "\n" else word[2]
            found = (self["\n"] if word[1] == "\n" else b"") + self[lead] + (self[word[3]] if word[3] else b"")
        else:
            ids = self._tokenizer.encode(chunk, add_special_tokens=False).ids
            found = np.array(ids, dtype="<u4").tobytes()
        self._size += WORD_BYTES + 4 * len(chunk) + len(found)
        if self._size > KNOWN_BYTES:
            self.forget()
        else:
            self[chunk] = found
        return found

    def forget(self) -> None:
        """Drop all remembered words."""
        self.clear()
        self._size = 0

    def encode(self, text: str | None) -> bytes:
        """The ids as little-endian unsigned 32-bit integers; none for null."""
        if not text:
            return b""
        # Special tokens such as <|endoftext|> count in their own case alone.
        if self._folds and text.isascii() and "<|" not in text:
            text = text.lower()
        # Without white space among the ids, a word is the same wherever it stands.
        chunks = _CHUNKS.findall(text) if self._space else text.replace("\n", " ").split(" ")
        return b"".join(map(self.__getitem__, chunks))


@lru_cache(maxsize=2)
def word_encoder(definition: str) -> WordEncoder:
    """The encoder for a tokenizer's JSON definition, made once in a process."""
    return WordEncoder(Tokenizer.from_str(definition))


@contextmanager
def task_encoder(definition: str) -> Iterator[WordEncoder]:
    """The process's encoder for one task.  The words it remembers go with the
    task, so that the next one, which may do other work, has their memory."""
    encoder = word_encoder(definition)
    try:
        yield encoder
    finally:
        encoder.forget()
        return_memory()


def id_width(definition: str, *more_ids: int) -> int:
    """Bits that the largest id of the vocabulary, or of ``more_ids``, needs."""
    return max(Tokenizer.from_str(definition).get_vocab_size() - 1, *more_ids, 1).bit_length()


def pack(ids: np.ndarray, width: int) -> bytes:
    """Unsigned 32-bit ids as a gapless run of ``width`` bits each, low bit first."""
    octets = np.ascontiguousarray(ids, dtype="<u4").view(np.uint8).reshape(-1, 4)
    if width % 8 == 0:
        return octets[:, : width // 8].tobytes()
    return np.packbits(np.unpackbits(octets, axis=1, count=width, bitorder="little"), bitorder="little").tobytes()


def unpack(packed: bytes, width: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a packed run; only their own bytes are read."""
    count = stop - start
    first = start * width
    octets = np.frombuffer(packed, np.uint8)[first // 8 : -(-stop * width // 8)]
    out = np.zeros((count, 4), dtype=np.uint8)
    if width % 8 == 0:
        out[:, : width // 8] = octets.reshape(count, width // 8)
    elif count:
        bits = np.unpackbits(octets, bitorder="little")[first % 8 :][: count * width].reshape(count, width)
        short = np.packbits(bits, axis=1, bitorder="little")
        out[:, : short.shape[1]] = short
    return out.view("<u4").ravel()


def write_token_blocks(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode every text of ``docs`` (doc_id, text), append ``end_id`` to each
    and save the ids in ascending doc_id order as packed blocks under ``path``.

    Each row is one block: its shard, the ids before it in that shard, the bit
    width, its documents with their lengths, and the packed ids.  A document
    lies in one block.  A null or empty text has the end id alone.  Shards
    follow each other in doc_id order.  Spark's own writer saves the files, so
    a lost task leaves nothing behind and any store will do."""
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    width = id_width(definition, end_id)
    end = np.array([end_id], dtype="<u4").tobytes()

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        doc_ids: list[int] = []
        texts: list[bytes] = []
        start = held = 0

        def block() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), "<u4")
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([shard], pa.int32()), pa.array([start], pa.int64()), pa.array([width], pa.int32()),
                    pa.array([doc_ids], pa.list_(pa.int64())), pa.array([[len(t) // 4 for t in texts]], pa.list_(pa.int64())),
                    binary_column([pack(ids, width)]),
                ],
                names=["shard", "first", "width", "doc_ids", "lengths", "packed"],
            )

        with task_encoder(definition) as encoder:
            for batch in batches:
                for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                    doc_ids.append(doc_id)
                    texts.append(encoder.encode(text) + end)
                    held += len(texts[-1]) // 4
                    if held >= BLOCK_IDS:
                        yield block()
                        start, held, doc_ids, texts = start + held, 0, [], []
        if texts:
            yield block()

    (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(blocks, "shard int, first long, width int, doc_ids array<long>, lengths array<long>, packed binary")
        .write.parquet(path)
    )


def read_token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document saved under ``path``;
    start counts the ids of all documents before it, and ids holds its own as
    little-endian unsigned 32-bit integers."""
    blocks = spark.read.parquet(path)
    # One row for each shard, so this window stays small.
    totals = blocks.groupBy("shard").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)).alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))

    def documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                stops = np.cumsum(row["lengths"], dtype=np.int64)
                starts = stops - row["lengths"]
                ids = unpack(row["packed"], row["width"], 0, int(stops[-1])).tobytes()
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["first"] + row["base"]),
                        pa.array(row["lengths"], pa.int64()), binary_column([ids[4 * a : 4 * b] for a, b in zip(starts, stops, strict=True)]),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    return blocks.join(F.broadcast(bases), "shard").mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")
