"""Documents that contain benchmark passages, even with some words replaced.

A mask such as 1101100011 looks at some of ten words in a row and ignores the
others, so a replaced word often goes unseen (Ma et al., PatternHunter, 2002).
Documents and benchmark items that share a masked hash are compared word by word
around it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MASKS = ("11101001", "11010011", "10110101")
#: A passage counts if some run of WINDOW words (or the whole item, if shorter) has this share in common.
WINDOW, SHARE = 13, 0.8
#: Benchmark hashes are sent to every task up to this many (16 bytes each) and joined by shuffle beyond.
BROADCAST_HASHES = 2_000_000


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits; none for null."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _seeds(hashes: Column, count: Column) -> Column:
    """The masked hashes of every position, one mask after the other."""
    last = count - len(MASKS[0])

    def seeds(mask: str) -> Column:
        places = [k for k, bit in enumerate(mask) if bit == "1"]
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(F.lit(mask), *(F.get(hashes, i + k) for k in places)))

    return F.when(last >= 0, F.concat(*map(seeds, MASKS))).otherwise(F.array().cast("array<long>"))


def _seeded(texts: DataFrame, key: str) -> DataFrame:
    """(key, at, seed): every masked hash with the position of its first word."""
    split = texts.select(key, F.transform(words(F.col("text")), lambda w: F.xxhash64(w)).alias("hashes"))
    sized = split.select(key, "hashes", F.size("hashes").alias("count"))
    rows = sized.select(key, "count", F.posexplode(_seeds(F.col("hashes"), F.col("count"))).alias("at", "seed"))
    return rows.select(key, (F.col("at") % (F.col("count") - len(MASKS[0]) + 1)).alias("at"), "seed")


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_ids, words_shared) of every document of ``docs`` (doc_id,
    text) that holds a passage of ``benchmark`` (item_id, text).

    A passage is a run of 13 words of an item, or all of a shorter item, of
    which the document repeats 80% in place.  words_shared is the most words
    shared with one item.  Items of fewer than eight words have no masked hash
    and match nothing; neither does a null or empty text."""
    items = benchmark.select("item_id", "text").where("text is not null").distinct()
    seeds = _seeded(items, "item_id").withColumnRenamed("at", "item_at")
    if seeds.count() <= BROADCAST_HASHES:
        seeds = F.broadcast(seeds)
    hits = (
        _seeded(docs.select("doc_id", "text"), "doc_id")
        .join(seeds, "seed")
        .select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift"))
        .distinct()
        .join(items.select("item_id", words(F.col("text")).alias("item")), "item_id")
    )
    # One place in a document may fit several items, but no more than it has words.
    by_doc = hits.groupBy("doc_id").agg(F.collect_list(F.struct("item_id", "shift", "item")).alias("hits"))
    found = docs.select("doc_id", words(F.col("text")).alias("words")).join(by_doc, "doc_id")
    shared = F.transform("hits", lambda h: F.struct(h["item_id"].alias("item_id"), _same(F.col("words"), h["item"], h["shift"]).alias("same")))
    passages = F.filter(F.transform(shared, lambda s: F.struct(s["item_id"].alias("item_id"), _total(s["same"]).alias("n"), _densest(s["same"]).alias("share"))), lambda s: s["share"] >= SHARE)
    return (
        found.select("doc_id", passages.alias("passages"))
        .where(F.size("passages") > 0)
        .select("doc_id", F.array_sort(F.array_distinct("passages.item_id")).alias("item_ids"), F.array_max("passages.n").alias("words_shared"))
    )


def _same(doc: Column, item: Column, shift: Column) -> Column:
    """For each word of the item, 1 if the document has it in the same place."""
    return F.transform(item, lambda w, i: F.when((shift + i >= 0) & (F.get(doc, F.greatest(shift + i, F.lit(0))) == w), 1).otherwise(0))


def _total(flags: Column) -> Column:
    return F.aggregate(flags, F.lit(0), lambda a, f: a + f)


def _densest(flags: Column) -> Column:
    """The largest share of ones in any window."""
    width = F.least(F.size(flags), F.lit(WINDOW))
    sums = F.transform(F.sequence(F.lit(1), F.size(flags) - width + 1), lambda i: _total(F.slice(flags, i, width)))
    return F.array_max(sums) / width
