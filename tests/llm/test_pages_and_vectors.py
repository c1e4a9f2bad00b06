"""Web archives, URL rules and nearest neighbours, against brute force. All rows are made up."""

from __future__ import annotations

import base64
import hashlib

import numpy as np
from pyspark.sql import functions as F

from vitalflow.llm import url_filter, vector_tree, warc


def test_archives_return_every_page(spark, scratch):
    html = [None, "", "<p>a</p>", "<p>a</p>", "x\r\n\r\ny", "é\n", "<p>a</p>", "WARC/1.1\r\n\r\n"]
    pages = spark.createDataFrame([(i, f"http://e.org/{i}\r\nX: y", h, "x") for i, h in enumerate(html)],
                                  "page_id long, url string, html string, digest string")
    warc.write_archives(warc.resolve_revisits(pages), scratch + "/archives")
    first, expected = {}, {}
    for i, text in enumerate(html):
        data = (text or "").encode()
        to = first.setdefault(data, i)
        expected[i] = ("response" if to == i else "revisit", None if to == i else to, len(data),
                       base64.b32encode(hashlib.sha1(data).digest()).decode())
    got = {r["page_id"]: tuple(r)[1:] for r in warc.read_archives(spark, scratch + "/archives").collect()}
    assert got == expected
    short = warc.resolve_revisits(pages, min_bytes=5).where("refers_to is not null")
    assert {r["page_id"] for r in short.collect()} == {3, 6}


def test_url_rules_and_classifier(spark):
    urls = ["http://A.net/x", "https://m.example.net/en/1?q", "http://example.net", "http://free-casino-bets.example.org/en/1",
            "http://evening-news.example.org/en/1", None, "no url", "http://fr.org/fr/#a/b", "http://notexample.com/de/1"]
    rules = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    judged = url_filter.judge(pages, rules, url_filter.train(url_filter.labelled_urls(spark))).orderBy("page_id").collect()
    assert [r["rule"] for r in judged] == ["net/", "example.net/en/", None, None, None, None, None, "org/fr/", None]
    assert [r["verdict"] for r in judged][:2] == ["block", "allow"]
    assert [r["verdict"] for r in judged][3:8] == ["block", "allow", "allow", "allow", "allow"]
    assert (judged[0]["host"], judged[0]["path"], judged[5]["host"], judged[7]["path"]) == ("a.net", "/x", "", "/fr/")


def test_neighbours_reach_the_recall_and_break_ties_by_id(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(20, 8))
    vectors = centres[rng.integers(0, 20, 1500)] + 0.3 * rng.normal(size=(1500, 8))
    vectors[100:400] = vectors[100]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(1500, None), (1501, [0.0] * 8), (1502, [float("nan")] * 8), (1503, [None] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = vector_tree.nearest_neighbours(table, F.col("vec_id") % 50 == 0, k=10).toPandas()
    hits = 0
    for query, own in got.groupby("query_id"):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores.round(9), kind="stable")[:10]) & set(own["vec_id"]))
        assert sorted(own["rank"]) == list(range(1, 11))
    assert got["query_id"].nunique() == 30 and hits >= 0.9 * 300
    assert vector_tree.nearest_neighbours(table.where("false"), F.lit(True)).count() == 0


def test_queries_among_tiny_leaves_get_all_neighbours(spark, monkeypatch):
    monkeypatch.setattr(vector_tree, "LEAF_SAMPLE", 5)
    monkeypatch.setattr(vector_tree, "_calibrated_visits", lambda *_: 1)
    vectors = np.random.default_rng(4).normal(size=(200, 4))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = vector_tree.nearest_neighbours(table, F.col("vec_id") % 10 == 0, k=20).groupBy("query_id").count().collect()
    assert [r["count"] for r in got] == [20] * 20


def test_hosts_outside_the_training_table_are_judged_well(spark):
    # Made up for the test; none is in the training table.
    unwanted = ["casinoroyal", "pokerroom", "jackpot-city", "payday-loans-now", "escort-girls", "nude-webcams", "torrentz",
                "keygen-download", "xxxvideos", "viagra-shop", "sportsbetting", "adserver7", "popup-net", "fast-cialis"]
    ordinary = ["maple-orchard", "jazz-cellar", "atlas-server", "townhall", "evening-herald", "oldbridge", "greenwood-school",
                "thandering", "ounationly", "violin-lessons", "stargazing", "meteorology", "carpentry", "kindergarten"]
    rows = [(i, f"http://{name}.example.org/en/7") for i, name in enumerate(unwanted + ordinary)] + [(99, None)]
    train = url_filter.labelled_urls(spark)
    assert not train.where(F.split("host", r"\.")[0].isin(unwanted + ordinary)).count()
    judged = url_filter.judge(spark.createDataFrame(rows, "page_id long, url string"), [], url_filter.train(train))
    verdict = {r["page_id"]: r["verdict"] for r in judged.collect()}
    right = [verdict[i] == ("block" if i < len(unwanted) else "allow") for i in range(len(rows) - 1)]
    assert sum(right) / len(right) >= 0.9, [name for name, ok in zip(unwanted + ordinary, right) if not ok]
    assert verdict[99] == "allow"
