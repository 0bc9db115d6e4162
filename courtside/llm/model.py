"""Scoring of texts by a language model trained on the corpus itself.

A token's probability is that of its class, which the attention network predicts
from what came before, times that of the token among its class, counted over the
whole corpus for each class that may stand before it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from courtside.llm.attention import EPOCHS, Attention, in_blocks
from courtside.llm.batches import binary_column, row_slices, text_bytes
from courtside.llm.tokens import pack, task_encoder, unpack
from courtside.operators.commands import materialize

CLASSES = 128
#: The most frequent tokens have a class of their own; the others are grouped by what stands before them.
OWN_CLASS = 96
#: So many tokens look different to the network; the others look like their class.
OWN_INPUT = 4096
#: A task trains the network on about this many tokens at least; a small corpus has few tasks.
TASK_TOKENS = 1_500_000
#: Tokens whose runs are put in random order together.
MIXED_TOKENS = 500_000
#: Tasks' parameters are added up as whole multiples of 1 / SCALE, so their order doesn't matter.
SCALE = 1 << 40
#: Words whose counts every task holds; rarer ones are looked up by a join.
FREQUENT_WORDS = 200_000
#: Tokens whose neighbours are counted together.
COUNTED_TOKENS = 200_000
#: Tokens scored together.
SCORED_TOKENS = 6_000


@dataclass
class ClassStatistics:
    classes: np.ndarray  # of each token
    inputs: np.ndarray  # of each token: its row in the network's table
    after: np.ndarray  # frequency of each class after each class
    within: np.ndarray  # log-probability of each token in its class, after each class


def token_classes(counts: np.ndarray, before: np.ndarray, token: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """A class for every token: its own if it is frequent, else by k-means over
    how often each frequent token stands before it."""
    order = np.argsort(-counts, kind="stable")
    classes = np.full(len(counts), OWN_CLASS, dtype=np.int64)
    classes[order[:OWN_CLASS]] = np.arange(min(OWN_CLASS, len(order)))
    rare = order[OWN_CLASS:][counts[order[OWN_CLASS:]] > 0]
    if not len(rare):
        return classes
    row = np.full(len(counts), -1)
    row[rare] = np.arange(len(rare))
    chosen = row[token] >= 0
    shares = np.zeros((len(rare), OWN_CLASS + 1), dtype=np.float32)
    np.add.at(shares, (row[token[chosen]], classes[before[chosen]]), pairs[chosen])
    shares = np.sqrt(shares / np.maximum(shares.sum(axis=1, keepdims=True), 1))
    groups = CLASSES - OWN_CLASS
    centres = shares[: groups]
    for _ in range(15):
        nearest = np.argmin((centres**2).sum(axis=1) - 2 * shares @ centres.T, axis=1)
        weight = np.sqrt(counts[rare])
        total = np.stack([np.bincount(nearest, column * weight, minlength=len(centres)) for column in shares.T], axis=1)
        size = np.bincount(nearest, weight, minlength=len(centres))[:, None]
        centres = np.where(size > 0, total / np.maximum(size, 1e-9), centres)
    classes[rare] = OWN_CLASS + nearest
    return classes


def class_statistics(counts: np.ndarray, classes: np.ndarray, before: np.ndarray, token: np.ndarray, pairs: np.ndarray) -> ClassStatistics:
    """From token counts and from how often each ``token`` follows each class ``before``."""
    after = np.zeros((CLASSES, CLASSES))
    np.add.at(after, (before, classes[token]), pairs)
    overall = (after.sum(axis=0) + 0.1) / (after.sum() + 0.1 * CLASSES)
    smooth = (after + 5 * overall) / (after.sum(axis=1, keepdims=True) + 5)
    single = (counts + 0.1) / np.bincount(classes, counts + 0.1, minlength=CLASSES)[classes]
    within = np.broadcast_to(20 * single, (CLASSES, len(counts))).astype(np.float32)
    np.add.at(within, (before, token), pairs)
    within /= (after + 20)[:, classes]
    rank = np.argsort(np.argsort(-counts, kind="stable"), kind="stable")
    return ClassStatistics(classes, np.where(rank < OWN_INPUT, rank, OWN_INPUT + classes), smooth, np.log(within))


def score_texts(texts: list[np.ndarray], stats: ClassStatistics, network: Attention) -> np.ndarray:
    """log10-probability of each text: ids between two end tokens."""
    scores = np.zeros(len(texts))
    ends = np.cumsum([len(t) for t in texts])
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + SCORED_TOKENS)))
        tokens, targets, first, real = in_blocks(texts[at:to])
        owner = np.cumsum(first) - 1
        for some in range(0, len(tokens), 512):  # a very long text goes in several parts
            since = max(some - 1, 0)
            part, new = slice(since, some + 512), some - since
            before = stats.classes[tokens[part]]
            start = first[part].copy()
            start[0] = True
            found = network.log_probabilities(stats.inputs[tokens[part]], before, start, stats.classes[targets[part]])
            found = (found + stats.within[before, targets[part]])[new:] * real[some : some + 512]
            scores[at:to] += np.bincount(owner[some : some + 512], found.sum(axis=1, dtype=float), minlength=to - at)
        at = to
    return scores / np.log(10)


def _texts(packed: pa.Array, lengths: pa.Array, width: int, end: int) -> list[np.ndarray]:
    """Ids of each text between two end tokens."""
    edge = np.array([end], dtype=np.uint32)
    pairs = zip(packed.to_pylist(), lengths.to_pylist(), strict=True)
    return [np.concatenate((edge, unpack(ids, width, 0, n), edge)) for ids, n in pairs]


def _groups(texts: list[np.ndarray], size: int) -> Iterator[list[np.ndarray]]:
    """Neighbouring texts with about ``size`` ids together."""
    group = np.cumsum([len(t) for t in texts]) // size
    for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(group)) + 1):
        yield [texts[i] for i in part]


def fit_network(learned: DataFrame, stats: ClassStatistics, counts: np.ndarray, width: int, end: int) -> Attention:
    """Train on every text of ``learned`` (length, ids), EPOCHS times.

    In each pass every task trains a copy of the network on its own texts, and
    the copies are averaged.  A copy counts by the tokens it saw, and for what a
    token looks like by how often it saw that token, so that tokens which only
    few tasks meet are learned as well."""
    network = Attention.new(OWN_INPUT + CLASSES, stats.after)
    inputs, classes = stats.inputs, stats.classes
    total = np.bincount(inputs, counts, minlength=OWN_INPUT + CLASSES)
    most = max(1, int(counts.sum()) // TASK_TOKENS)

    def one_pass(start: Attention, finished: int) -> DataFrame:
        def trained(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            def groups() -> Iterator[tuple[np.ndarray, ...]]:
                for batch in row_slices(batches):
                    for texts in _groups(_texts(batch["ids"], batch["length"], width, end), MIXED_TOKENS):
                        tokens, targets, first, real = in_blocks(texts)
                        yield inputs[tokens], classes[tokens], first, classes[targets], real

            seen = start.train(groups(), finished)
            if seen.any():
                share = np.full(len(start.values()), seen.sum() / total.sum())
                share[: start.parts["embed"].size] = np.repeat(seen / np.maximum(total, 1), start.parts["embed"].shape[1])
                place = np.flatnonzero(share)
                value = np.rint(start.values()[place] * share[place] * SCALE).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(value)], names=["place", "value"])

        return learned.select("length", "ids").coalesce(most).mapInArrow(trained, "place long, value long")

    for finished in range(EPOCHS):
        rows = one_pass(network, finished).groupBy("place").agg(F.sum("value").alias("value")).toArrow()
        values = network.values()
        values[rows["place"].to_numpy()] = rows["value"].to_numpy() / SCALE
        network = network.with_values(values)
    return network


def _sums(table: DataFrame, *columns: str) -> tuple[np.ndarray, ...]:
    """The grouped counts of ``table`` as arrays, in a fixed order."""
    rows = table.groupBy(*columns).agg(F.sum("n").alias("n")).toArrow().sort_by([(c, "ascending") for c in columns])
    return tuple(rows[c].to_numpy() for c in (*columns, "n"))


def model_scores(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """(doc_id, score): log10-probability of every text of ``docs`` (doc_id,
    text, learn), learned from those marked ``learn``.  A null text is empty.

    Both the counts of which token follows which and the network come from all
    texts to learn from.  What reaches the driver is bounded by the vocabulary
    and the size of the network."""
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    end = Tokenizer.from_str(definition).get_vocab_size()
    width = end.bit_length()

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with task_encoder(definition) as encoder:
            for batch in row_slices(batches):
                ids = [np.frombuffer(encoder.encode(text), "<u4") for text in batch["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], batch["learn"], pa.array([len(i) for i in ids], pa.int64()), binary_column([pack(i, width) for i in ids])],
                    names=["doc_id", "learn", "length", "ids"],
                )

    def pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches):
            for texts in _groups(_texts(batch["ids"], batch["length"], width, end), COUNTED_TOKENS):
                pair, n = np.unique(np.concatenate([t[:-1].astype(np.int64) * (end + 1) + t[1:] for t in texts]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pair // (end + 1)), pa.array(pair % (end + 1)), pa.array(n)], names=["before", "token", "n"])

    saved = materialize(docs.mapInArrow(encoded, "doc_id long, learn boolean, length long, ids binary"))
    learned = saved.where("learn")
    counted = learned.mapInArrow(pairs, "before long, token long, n long")
    followed = materialize(counted.groupBy("before", "token").agg(F.sum("n").alias("n")))
    token, n = _sums(followed, "token")
    counts = np.zeros(end + 1)
    counts[token] = n
    frequent = np.argsort(-counts, kind="stable")[:OWN_CLASS].tolist()
    other = int(np.argsort(-counts, kind="stable")[-1])  # stands for all tokens without a class of their own
    classes = token_classes(counts, *_sums(followed.withColumn("before", F.when(F.col("before").isin(frequent), F.col("before")).otherwise(other)), "before", "token"))
    class_of = docs.sparkSession.createDataFrame(pa.table({"before": np.arange(end + 1), "class": classes}))
    stats = class_statistics(counts, classes, *_sums(followed.join(F.broadcast(class_of), "before"), "class", "token"))
    network = fit_network(learned, stats, counts, width, end)

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches):
            scores = score_texts(_texts(batch["ids"], batch["length"], width, end), stats, network)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores)], names=["doc_id", "score"])

    return saved.select("doc_id", "length", "ids").mapInArrow(scored, "doc_id long, score double")


def _word_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()

    def flush() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([binary_column(list(counts)), pa.array(counts.values(), pa.int64())], names=["word", "n"])

    for batch in batches:
        for text in text_bytes(batch["text"]):
            counts.update(text.lower().split())
        if len(counts) > 500_000:
            yield flush()
            counts.clear()
    yield flush()


def word_scores(docs: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score) of every text of
    ``docs`` (doc_id, text, learn) by word frequencies alone.

    Tokens are words between ASCII white space, A-Z lower-cased, and one end for
    each text.  A token's probability is (c + 0.1) / (N + 0.1 (V + 1)) with its
    count c, N tokens and V different ones in the texts marked ``learn``.  Tasks
    hold the counts of frequent words; the few rare ones of a text meet theirs
    in a join."""
    learned = docs.where("learn")
    counts = materialize(learned.select("text").mapInArrow(_word_counts, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")))
    ends = learned.count()
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    tokens, different = total["n"] + ends, total["v"] + (ends > 0)
    scale = float(np.log10(tokens + 0.1 * (different + 1)))
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow()
    logs = np.log10(top["n"].to_numpy() + 0.1)
    known = dict(zip(top["word"].to_pylist(), logs.tolist(), strict=True))
    end_log = float(np.log10(ends + 0.1))

    def looked_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each text with what its frequent words give, and one for
        each rare word, whose logarithm is still open."""
        for batch in batches:
            ids, keys, sums, found, sizes = [], [], [], [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), text_bytes(batch["text"]), strict=True):
                words = text.lower().split()
                values = [v for w in words if (v := known.get(w)) is not None]
                rare = [w for w in words if w not in known] if len(values) < len(words) else []
                ids += [doc_id] * (len(rare) + 1)
                keys += [None, *(xxhash.xxh64_intdigest(w, 42) for w in rare)]
                sums += [sum(values) + end_log, *[0.0] * len(rare)]
                found += [len(values) + (ends > 0), *[0] * len(rare)]
                sizes += [len(words) + 1, *[0] * len(rare)]
            signed = pa.array(np.array([k or 0 for k in keys], dtype=np.uint64).view(np.int64), mask=np.array([k is None for k in keys]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), signed, pa.array(sums, pa.float64()), pa.array(found, pa.int64()), pa.array(sizes, pa.int64())],
                names=["doc_id", "key", "logs", "found", "size"],
            )

    schema = "doc_id long, key long, logs double, found long, size long"
    rows = materialize(docs.select("doc_id", "text").mapInArrow(looked_up, schema))
    rare = rows.where("key is not null").select("doc_id", "key").join(counts.select(F.xxhash64("word").alias("key"), "n"), "key", "left")
    opened = rare.select("doc_id", F.log10(F.coalesce("n", F.lit(0)) + 0.1).alias("logs"), F.col("n").isNotNull().cast("long").alias("found"), F.lit(0).cast("long").alias("size"))
    parts = rows.where("key is null").drop("key").unionByName(opened)
    return parts.groupBy("doc_id").agg(
        F.sum("size").alias("n_tokens"), F.sum("found").alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (F.sum("logs") - F.sum("size") * scale).alias("base_score"),
    )


def score_texts_of(docs: DataFrame, learn: Column, tokenizer_file: str) -> DataFrame:
    """Both scores of every row of ``docs`` (doc_id, text), learned from the
    rows that ``learn`` selects."""
    marked = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(learn, F.lit(False)).alias("learn"))
    return word_scores(marked).join(model_scores(marked, tokenizer_file), "doc_id")
