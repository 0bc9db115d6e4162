"""Removal of passages that occur earlier in the corpus, byte for byte.

A byte goes if some window of ``WINDOW`` bytes over it also starts earlier: in a
document with a smaller doc_id, or earlier in the same one.  Windows are too many
to compare all with all, so each belongs to an anchor: the run of ``ANCHOR`` bytes
in it with the smallest hash.  Equal windows have equal anchors in the same place.
Windows that follow each other mostly share an anchor, and the text under them is
its context.

1. Anchors that occur once need no more work.  Where a context repeats as a whole,
   all its windows but the first copy's are repeats.
2. What is left are anchors with differing contexts, as around the edits of a near
   copy.  A suffix array over the contexts shows which of their windows repeat.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.llm.batches import binary_column, row_slices, text_bytes, whole_groups
from courtside.llm.suffixes import common_prefixes, suffix_array
from courtside.operators.commands import materialize

WINDOW, ANCHOR = 100, 32
STARTS = WINDOW - ANCHOR + 1  # places of an anchor in a window
COLUMNS = STARTS - 1 + WINDOW  # bytes that windows around one anchor can reach
#: Texts are hashed together up to about this many bytes, which fits a processor's cache.
CHUNK = 1 << 17
#: The low bits of a value hold a position, the high bits its hash.
POSITION = np.uint64((1 << 28) - 1)

_rng = np.random.default_rng(5)
BYTE_CODES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xD6E8FEB86659FD93)


@cache
def _powers(base: int, bits: int) -> np.ndarray:
    """Powers of ``base`` modulo 2**64, from the zeroth, 2**bits of them."""
    return np.cumprod(np.r_[np.uint64(1), np.full((1 << bits) - 1, base, dtype=np.uint64)])


def _anchor_hashes(codes: np.ndarray) -> np.ndarray:
    """A hash of every run of ANCHOR bytes."""
    hashes, width, base = codes, 1, np.uint64(BASE)
    while width < ANCHOR:
        hashes = hashes[:-width] * base + hashes[width:]
        width, base = 2 * width, base * base
    hashes = (hashes ^ (hashes >> np.uint64(32))) * MIX
    return hashes ^ (hashes >> np.uint64(32))


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - width + reach], values[width - reach :]) if width > reach else values


def anchored_contexts(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """For every context in ``texts``: its text's index, the start of its first
    window, how many windows it has, how far behind that start its anchor lies,
    and the hashes of anchor and context."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < WINDOW:
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(6))
    stops = np.cumsum([len(t) for t in texts])
    with np.errstate(over="ignore"):
        codes = BYTE_CODES[data]
        hashes = _anchor_hashes(codes)
        places = (hashes & ~POSITION) | np.arange(len(hashes), dtype=np.uint64)
        anchor = (_window_minimum(places, STARTS) & POSITION).astype(np.int64)
        text = np.searchsorted(stops, np.arange(len(anchor)), side="right")
        change = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
        first = np.flatnonzero(np.concatenate(([True], change)))
        last = np.minimum(np.append(first[1:], len(anchor)) - 1, stops[text[first]] - WINDOW)
        whole = last >= first  # the others' windows would run into the next text
        first, last = first[whole], last[whole]
        bits = int(len(data)).bit_length()
        sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(codes * _powers(BASE, bits)[: len(data)])))
        context = (sums[last + WINDOW] - sums[first]) * _powers(pow(BASE, -1, 1 << 64), bits)[first]
        context = (context ^ (context >> np.uint64(32))) * MIX
    text, anchor = text[first], anchor[first]
    start = first - (stops[text] - [len(texts[t]) for t in text])
    return text, start, last - first + 1, anchor - first, hashes[anchor].view(np.int64), context.view(np.int64)


def _contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in row_slices(batches):
        ids, texts = batch["doc_id"].to_numpy(), text_bytes(batch["text"])
        ends = np.cumsum([len(t) for t in texts])
        at = 0
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + CHUNK)))
            text, start, count, offset, anchor, context = anchored_contexts(texts[at:to])
            # One number for the place keeps rows short: start, anchor's offset, windows.
            place = (start << 14) | (offset << 7) | count
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor), pa.array(context), pa.array(ids[at:to][text]), pa.array(place)],
                names=["anchor", "context", "doc_id", "place"],
            )
            at = to


def _repeated(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contexts whose anchor occurs again, from rows sorted by anchor, context
    and place in the corpus.  ``whole``: an earlier copy of the context exists.
    Contexts that are the first copy are kept only if the anchor has others."""
    for table in whole_groups(batches, ["anchor"]):
        anchor, context = table["anchor"].to_numpy(), table["context"].to_numpy()
        same_anchor = np.concatenate(([False], anchor[1:] == anchor[:-1]))
        whole = same_anchor & np.concatenate(([False], context[1:] == context[:-1]))
        group = np.cumsum(~same_anchor) - 1
        contexts = np.bincount(group, ~whole)
        keep = pa.array(whole | (contexts[group] > 1))
        yield from table.append_column("whole", pa.array(whole)).drop_columns(["context"]).filter(keep).to_batches()


def _context_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in row_slices(batches):
        batch = batch.filter(batch["marks"].is_valid())
        anchors, ids, places, found = [], [], [], []
        for doc_id, text, marks in zip(batch["doc_id"].to_pylist(), text_bytes(batch["text"]), batch["marks"], strict=True):
            fields = marks.values
            for anchor, place in zip(fields.field("anchor").to_pylist(), fields.field("place").to_pylist(), strict=True):
                start = place >> 14
                anchors.append(anchor)
                ids.append(doc_id)
                places.append(place)
                found.append(text[start : start + (place & 127) - 1 + WINDOW])
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchors, pa.int64()), pa.array(ids, pa.int64()), pa.array(places, pa.int64()), binary_column(found)],
            names=["anchor", "doc_id", "place", "text"],
        )


def _as_symbols(group: np.ndarray, left: np.ndarray, lengths: np.ndarray, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts of a group laid over each other at the anchor, text i from column
    ``left[i]`` on.  Where they agree and differ in the same way over several
    columns, those columns are one part, and each text has one symbol for it, so
    that a suffix array sorts a few symbols for each text.

    Returns all symbols, with a 0 behind each text; where each text's symbols
    begin, less its first part; and the part of every column for each text."""
    count = len(texts)
    row = np.repeat(np.arange(count), lengths)
    column = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths - left, lengths)
    table = np.full((COLUMNS, count), -1, dtype=np.int16)
    table[column, row] = np.frombuffer(b"".join(texts), np.uint8)
    heads = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
    cuts = np.ones((COLUMNS, len(heads)), dtype=bool)
    alike = np.zeros((COLUMNS, count), dtype=np.int32)  # the first text of the group with the same byte there
    for c in range(COLUMNS):
        _, first, which = np.unique(group * 257 + table[c], return_index=True, return_inverse=True)
        alike[c] = first[which]
        if c:
            cuts[c] = np.logical_or.reduceat(alike[c] != alike[c - 1], heads)
    part = np.cumsum(cuts, axis=0, dtype=np.uint8)[:, group]
    rows = np.arange(count)
    start_part, end_part = part[left, rows].astype(np.int64), part[left + lengths - 1, rows].astype(np.int64)
    used = np.concatenate((np.zeros((1, count), dtype=bool), part[1:] == part[:-1]))
    used = ~used.T & (part.T >= start_part[:, None]) & (part.T <= end_part[:, None])
    # A part may begin left of the text; its symbol is then that of the text's first byte.
    owner, column = np.nonzero(used)
    symbol = alike[np.maximum(column, left[owner]), owner].astype(np.int64) * COLUMNS + part[column, owner]
    sizes = end_part - start_part + 2
    ends = np.cumsum(sizes)
    symbols = np.zeros(int(sizes.sum()), dtype=np.int64)
    inside = np.ones(len(symbols), dtype=bool)
    inside[ends - 1] = False
    symbols[inside] = np.unique(symbol, return_inverse=True)[1] + 1
    return symbols, ends - sizes - start_part, part


def repeated_windows(group: np.ndarray, order: np.ndarray, offset: np.ndarray, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Windows of ``texts`` that also occur in an earlier text of their group:
    the text's index and the window's start in it.  Groups are numbered from 0
    and contiguous, ``order`` is each text's rank in the corpus, and the group's
    anchor lies ``offset`` bytes into each text."""
    lengths = np.array([len(t) for t in texts])
    left = STARTS - 1 - offset  # the column of each text's first byte
    text, begin, part = _as_symbols(group, left, lengths, texts)
    suffixes = suffix_array(text)
    shared = common_prefixes(text, suffixes)
    rank = np.empty(len(text), dtype=np.int32)
    rank[suffixes] = np.arange(len(text))
    corpus_order = np.repeat(order, np.diff(np.flatnonzero(text == 0), prepend=-1))[suffixes]
    # Every window as the suffix it starts in and how many symbols it reaches.
    windows = lengths - WINDOW + 1
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), windows)
    start = (np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)).astype(np.int32)
    from_part = part[left[owner] + start, owner]
    reach = part[left[owner] + start + WINDOW - 1, owner] - from_part + np.uint8(1)
    suffix = rank[begin[owner] + from_part]
    repeated = np.zeros(len(owner), dtype=bool)
    for symbols in np.unique(reach):
        run = np.cumsum(shared < symbols) - 1
        earliest = np.minimum.reduceat(corpus_order, np.flatnonzero(shared < symbols))
        mine = np.flatnonzero(reach == symbols)
        repeated[mine] = earliest[run[suffix[mine]]] < order[owner[mine]]
    return owner[repeated], start[repeated]


def _compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches, ["anchor"], 10_000):
        anchor, ids, places = (table[c].to_numpy() for c in ("anchor", "doc_id", "place"))
        group = np.cumsum(np.concatenate(([False], anchor[1:] != anchor[:-1])))
        start, offset = places >> 14, (places >> 7) & 127
        order = np.empty(len(ids), dtype=np.int64)
        order[np.lexsort((start + offset, ids))] = np.arange(len(ids))
        text, at = repeated_windows(group, order, offset, table["text"].to_pylist())
        if len(text):
            first = np.flatnonzero(np.concatenate(([True], (text[1:] != text[:-1]) | (at[1:] != at[:-1] + 1))))
            count = np.diff(first, append=len(text))
            begin = start[text[first]] + at[first]
            yield pa.RecordBatch.from_arrays([pa.array(ids[text[first]]), pa.array(begin), pa.array(begin + count - 1 + WINDOW)], names=["doc_id", "start", "stop"])


def _removed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in row_slices(batches):
        sizes, removed, spans, kept, left = [], [], [], [], []
        as_text = batch["carried"].null_count < len(batch)
        for text, marks in zip(text_bytes(batch["text"]), batch["spans"], strict=True):
            joined: list[list[int]] = []
            if marks.is_valid:
                starts, stops = (marks.values.field(k).to_numpy() for k in (0, 1))
                for k in np.argsort(starts, kind="stable").tolist():
                    if joined and starts[k] <= joined[-1][1]:
                        joined[-1][1] = max(joined[-1][1], int(stops[k]))
                    else:
                        joined.append([int(starts[k]), int(stops[k])])
            edges = [0, *(edge for span in joined for edge in span), len(text)]
            pieces = [text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)]
            kept.append(b"".join(pieces))
            # Each piece by itself, so that only characters broken by a cut go.
            left.append("".join(piece.decode("utf-8", "ignore") for piece in pieces) if as_text else None)
            sizes.append(len(text))
            removed.append(len(text) - len(kept[-1]))
            spans.append([{"start": a, "stop": b} for a, b in joined])
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, _SPANS), binary_column(kept), pa.array(left, pa.string()), batch["carried"]],
            names=["doc_id", "n_bytes", "n_removed", "spans", "kept", "kept_text", "carried"],
        )


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))


def remove_repeats(docs: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """(doc_id, n_bytes, n_removed, spans, kept, kept_text, carried) of every row
    of ``docs`` (doc_id, text): the bytes of the text, how many were removed, where,
    and the bytes left.  A null text is empty, and texts under 100 bytes are kept
    whole.  Of equal texts the one with the smallest doc_id stays.  Rows that share
    a doc_id are documents of their own, in the order of their texts: of a row that
    stands twice, one keeps its text.

    ``carried`` holds the columns named in ``carry``, which saves a join with
    ``docs``; only then is ``kept_text`` filled, without characters that a cut broke."""
    carried = F.struct(*carry) if carry else F.lit(None).cast("string")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", carried.alias("carried"))
    if texts.groupBy("doc_id").count().where("count > 1").isEmpty():
        return _without_repeats(texts)
    # Ids that rise with doc_id, one for each row; saved, since a lost task would number anew.
    numbered = materialize(
        texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").select(
            F.monotonically_increasing_id().alias("row"), "text", F.struct("doc_id", "carried").alias("both")
        )
    )
    found = _without_repeats(numbered.select(F.col("row").alias("doc_id"), "text", F.col("both").alias("carried")))
    return found.select("carried.doc_id", *found.columns[1:-1], "carried.carried")


def _without_repeats(texts: DataFrame) -> DataFrame:
    """``remove_repeats`` for rows (doc_id, text, carried) whose ids are unique."""
    contexts = texts.select("doc_id", "text").mapInArrow(_contexts, "anchor long, context long, doc_id long, place long")
    marks = materialize(
        contexts.repartition("anchor")
        .sortWithinPartitions("anchor", "context", "doc_id", "place")
        .mapInArrow(_repeated, "anchor long, doc_id long, place long, whole boolean")
    )
    asked = marks.where("not whole").groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "place")).alias("marks"))
    # Both joins with the texts are left joins over the same columns, so that
    # Spark shuffles the texts once and reads that shuffle twice.
    compared = (
        texts.join(asked, "doc_id", "left")
        .mapInArrow(_context_texts, "anchor long, doc_id long, place long, text binary")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_compared, "doc_id long, start long, stop long")
    )
    start = F.shiftright("place", 14)
    copies = marks.where("whole").select("doc_id", start.alias("start"), (start + F.col("place").bitwiseAND(F.lit(127)) + WINDOW - 1).alias("stop"))
    spans = copies.unionByName(compared).groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    schema = T.StructType.fromDDL("doc_id long, n_bytes long, n_removed long, spans array<struct<start: long, stop: long>>, kept binary, kept_text string")
    return texts.join(spans, "doc_id", "left").mapInArrow(_removed, schema.add("carried", texts.schema["carried"].dataType))

