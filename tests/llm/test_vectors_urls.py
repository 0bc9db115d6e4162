"""Neighbour search and URL filtering on small made-up rows."""

import numpy as np
from pyspark.sql import functions as F

from courtside.llm import neighbours, urls


def test_neighbours_agree_with_comparing_all(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "TREE_ROWS", 300)
    rng = np.random.default_rng(6)
    vectors = np.concatenate((rng.normal(size=(900, 12)), np.repeat(rng.normal(size=(1, 12)), 400, axis=0)))
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(2000, None, "x"), (2100, [0.0] * 12, "x"), (2200, [float("nan")] * 12, "x"), (2300, [1.0, 2.0], "x"), (2400, [None] * 12, "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score string")
    found: dict[int, list] = {}
    for r in neighbours.nearest_neighbours(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    assert sorted(found) == list(range(0, 1300, 50))
    hits = 0
    for query, ids in found.items():
        away = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        away[query] = np.inf
        hits += len(set(np.lexsort((np.arange(len(away)), away))[:10].tolist()) & set(ids))
    assert hits >= 0.9 * 10 * len(found)
    assert neighbours.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_longest_rule_wins_and_hosts_have_a_reputation(spark):
    rules = spark.createDataFrame([("com/", "allow"), ("a.com/en/", "block"), ("www.a.com/en/", "allow"), ("bad.net/x/", "block")], "rule string, verdict string")
    pages = [
        (1, "http://WWW.a.com/en/1?q"), (2, "https://b.a.com/en/"), (3, "http://a.com#x"), (4, "http://xa.com/en/"), (5, None), (6, "no url"),
        (7, "http://good.org/y"), (8, "http://bad.net/y"), (8, "http://bad.net/y"), *((100 + i, "http://bad.net/x/1") for i in range(30)), *((200 + i, "http://c.com/") for i in range(30)),
    ]
    rows = urls.filter_urls(spark.createDataFrame(pages, "page_id long, url string").withColumn("host", F.lit("clash")), rules).collect()
    assert len(rows) == len(pages)
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in rows}
    assert found[1] == ("www.a.com", "/en/1", "www.a.com/en/", "allow")
    assert found[2] == ("b.a.com", "/en/", "a.com/en/", "block")
    assert found[3] == ("a.com", "", None, "allow")
    assert found[4] == ("xa.com", "/en/", "com/", "allow")
    assert found[5] == found[6] == ("", "", None, "allow")
    assert found[7][2:] == (None, "allow") and found[8][2:] == (None, "block")
