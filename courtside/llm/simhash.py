"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Fingerprints within ``max_distance`` bits are found by a generalised pigeonhole
search: the 64 bits are dealt into parts that keep correlated bits together,
each part gets its own threshold, and if the thresholds plus one add up to
``max_distance`` plus one, any two fingerprints that close agree within the
threshold on at least one part (Qin et al., GPH, 2018).  The thresholds are
those with the fewest estimated candidates.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.batches import row_slices, text_bytes, whole_groups
from courtside.llm.components import connected_components
from courtside.operators.commands import materialize

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
#: Buckets with more fingerprints are compared in pairs of blocks of this size.
BLOCK = 8_000


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """SimHash of the text's word shingles, repeats included; 0 without words."""
    tokens = text.lower().split()
    if not tokens:
        return 0
    columns = [tokens[i:] for i in range(words)]
    shingles = list(map(b" ".join, zip(*columns, strict=False))) or [b" ".join(tokens)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), dtype="<u8", count=len(shingles))
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(shingles), bitorder="little").view("<u8")[0])


def simhash_fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint long) of every row of ``docs`` (doc_id, text); the
    64 bits are kept as a signed integer.  A null or blank text gives 0."""

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches):
            prints = np.array([fingerprint(t, words) for t in text_bytes(batch["text"])], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints.view(np.int64))], names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(hashed, "doc_id long, fingerprint long")


def bit_correlation(prints: DataFrame) -> np.ndarray:
    """Absolute correlation of every two bits over all rows of ``prints``."""

    def together(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        rows = 0
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            total += bits.T @ bits
            rows += len(values)
        if rows:
            sums = np.append(total.ravel(), rows).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(sums)], names=["cell", "n"])

    cells = prints.select("fingerprint").mapInArrow(together, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    sums = np.zeros(BITS * BITS + 1)
    for row in cells.collect():
        sums[row["cell"]] = row["n"]
    rows = max(sums[-1], 1)
    joint = sums[:-1].reshape(BITS, BITS) / rows
    mean = np.diag(joint)
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-9))
    return np.abs((joint - np.outer(mean, mean)) / np.outer(spread, spread))


def correlated_parts(correlation: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the bits into parts of nearly equal size; each part starts at the
    lowest free bit and takes the free bits most correlated with it so far."""
    free = list(range(len(correlation)))
    found = []
    for k in range(parts):
        part = [free.pop(0)]
        while len(part) < (len(correlation) + k) // parts:
            part.append(free.pop(int(np.argmax(correlation[np.ix_(part, free)].sum(axis=0)))))
        found.append(sorted(part))
    return found


def allocate_thresholds(costs: list[dict[int, float]], max_distance: int) -> list[int]:
    """The cheapest threshold for each part such that thresholds plus one add up
    to ``max_distance`` plus one; -1 leaves a part out.  Solved part by part,
    keeping the best choice for every sum."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for cost in costs:
        after: dict[int, tuple[float, list[int]]] = {}
        for used, (total, chosen) in best.items():
            for threshold, more in {-1: 0.0, **cost}.items():
                key, value = used + threshold + 1, total + more
                if key <= max_distance + 1 and (key not in after or value < after[key][0]):
                    after[key] = (value, [*chosen, threshold])
        best = after
    return best[max_distance + 1][1]


def _projection(part: list[int]) -> Column:
    """The bits of ``part``, as one integer."""
    shifted = [F.shiftleft(F.shiftrightunsigned("fingerprint", bit).bitwiseAND(F.lit(1)), place) for place, bit in enumerate(part)]
    whole = shifted[0]
    for one in shifted[1:]:
        whole = whole.bitwiseOR(one)
    return whole.cast("long")


def _with_flips(value: Column, width: int) -> Column:
    """``value`` and every value one bit away from it."""
    return F.concat(F.array(value), F.array(*(value.bitwiseXOR(F.lit(1 << bit).cast("long")) for bit in range(width))))


def _candidate_costs(prints: DataFrame, parts: list[list[int]]) -> list[dict[int, float]]:
    """For each part, the number of candidates at threshold 0 and 1, counted
    over all fingerprints from how many share each projection."""
    keyed = F.explode(F.array(*(F.struct(F.lit(k).alias("part"), _projection(p).alias("value")) for k, p in enumerate(parts))))
    counts = materialize(prints.select(keyed.alias("k")).groupBy("k.part", "k.value").agg(F.count("*").alias("n")))
    width = max(map(len, parts))
    near = counts.select("part", F.explode(_with_flips(F.col("value"), width)).alias("value"), F.col("n").alias("m"))
    found = (
        counts.groupBy("part").agg(F.sum(F.col("n").cast("double") * F.col("n")).alias("same"))
        .join(counts.join(near, ["part", "value"]).groupBy("part").agg(F.sum(F.col("n").cast("double") * F.col("m")).alias("near")), "part")
    )
    costs: list[dict[int, float]] = [{0: 0.0, 1: 0.0} for _ in parts]
    for row in found.collect():
        costs[row["part"]] = {0: row["same"], 1: row["near"]}
    return costs


def link_groups(table: pa.Table, keys: list[str], max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Compare all fingerprints within each group of ``table`` and return links
    that connect what is within ``max_distance`` bits: from each fingerprint to
    one other of its cluster, never all pairs."""
    prints = table["fingerprint"].to_numpy()
    new = np.zeros(len(prints), dtype=bool)
    new[0] = True
    for key in keys:
        values = table[key].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    group = np.cumsum(new)
    root = np.arange(len(prints))
    left = root[:-1]
    step = 1
    while True:
        left = left[left + step < len(prints)]
        left = left[group[left] == group[left + step]]
        if not len(left):
            break
        open_ = left[root[left] != root[left + step]]
        near = open_[np.bitwise_count((prints[open_] ^ prints[open_ + step]).view(np.uint64)) <= max_distance]
        a, b = near, near + step
        while len(a):
            high, low = np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            np.minimum.at(root, high, low)
            while (root[root] != root).any():
                root = root[root]
            apart = root[a] != root[b]
            a, b = a[apart], b[apart]
        step += 1
    moved = np.flatnonzero(root != np.arange(len(root)))
    return prints[moved], prints[root[moved]]


def near_links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values within
    ``max_distance`` bits of each other."""
    rows = prints.count()
    # Wider parts keep buckets small when there are more fingerprints.
    count = min(max_distance + 1, 4 if rows < 1 << 24 else 3 if rows < 1 << 31 else 2)
    parts = correlated_parts(bit_correlation(prints), count)
    thresholds = allocate_thresholds(_candidate_costs(prints, parts), max_distance) if max_distance else [0]
    keys = []
    for k, (part, threshold) in enumerate(zip(parts, thresholds, strict=True)):
        if threshold >= 0:
            value = _projection(part)
            values = _with_flips(value, len(part)) if threshold else F.array(value)
            keys.append(F.transform(values, lambda v, k=k: F.struct(F.lit(k).cast("long").alias("part"), v.alias("value"))))
    probes = prints.select("fingerprint", F.explode(F.concat(*keys)).alias("k")).select("fingerprint", "k.part", "k.value")
    sizes = probes.groupBy("part", "value").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("long")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    paired = (
        probes.join(sizes, ["part", "value"])
        .withColumn("blocks", blocks)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("part", "value", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "fingerprint")
    )
    group = ["part", "value", "low", "high"]

    def compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, group):
            a, b = link_groups(table, group, max_distance)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return paired.repartition(*group).sortWithinPartitions(*group).mapInArrow(compared, "a long, b long")


def simhash_groups(docs: DataFrame, words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(doc_id, fingerprint as 16 hex digits, component_id) of every row of
    ``docs`` (doc_id, text).

    Documents whose fingerprints differ in at most ``max_distance`` bits are
    linked; component_id is the smallest doc_id reachable.  Texts without words
    share fingerprint 0 and are linked like any other.  Equal fingerprints are
    searched once, so thousands of copies cost as much as one."""
    prints = materialize(simhash_fingerprints(docs, words))
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")))
    roots = connected_components(near_links(distinct.select("fingerprint"), max_distance))
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_doc", F.coalesce("root", "fingerprint").alias("root")
    )
    least = rooted.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    member = rooted.join(least, "root").select("fingerprint", "component_id")
    return prints.join(member, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
