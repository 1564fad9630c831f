"""Neighbour search, components and URL verdicts on small made-up inputs."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchday.llm.components import components
from matchday.llm.link_trust import judge_urls, spread
from matchday.llm.neighbours import nearest_neighbours


def test_neighbours_of_clustered_vectors_with_odd_rows(spark):
    rng = np.random.default_rng(5)
    vectors = np.repeat(rng.normal(size=(40, 16)), 30, axis=0) + 0.1 * rng.normal(size=(1200, 16))
    vectors[100:160] = vectors[100]  # equal vectors: ties go to smaller ids
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [None] * 16), (5003, [float("nan")] * 16), (5004, [1.0]), (None, [1.0] * 16)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = nearest_neighbours(frame, F.col("vec_id") % 50 == 0, k=10, shard_rows=500).toPandas()
    exact = np.array(frame.where("vec_id < 5000").orderBy("vec_id").toPandas().embedding.tolist(), float)
    hits = 0
    for query in range(0, 1200, 50):
        apart = np.sqrt(((exact - exact[query]) ** 2).sum(1))
        apart[query] = np.inf
        own = found[found.query_id == query].sort_values("rank")
        best = np.lexsort((np.arange(1200), apart))[:10]
        hits += len(set(best) & set(own.vec_id))
        assert np.allclose(own.score, apart[own.vec_id])
        assert list(own["rank"]) == list(range(1, 11))
    assert hits >= 0.9 * 240
    assert list(found[found.query_id == 100].vec_id)[:5] == [101, 102, 103, 104, 105]
    assert nearest_neighbours(frame.where("false"), F.lit(True)).count() == 0


def test_components_of_a_chain_a_star_and_no_links(spark):
    names = list(range(500))
    random.Random(1).shuffle(names)
    links = [(names[i], names[i + 1]) for i in range(299)] + [(names[i], names[300]) for i in range(301, 400)] + [(7000, 7000)]
    found = components(spark.createDataFrame(links, "one long, two long")).collect()
    assert {r.node: r.component for r in found} == {
        n: min(names[:300] if i < 300 else names[300:400]) for i, n in enumerate(names[:400])}
    assert components(spark.createDataFrame([], "one long, two long")).count() == 0


def test_rules_and_links_decide_verdicts(spark):
    link = lambda *urls: "".join(f'<a href="{u}">x</a>' for u in urls)
    pages = [
        (1, "http://WWW.Example.com/en/1?x", link("/own")), (2, "http://shop.example.com/en/2", None), (3, "http://a.com/x#y", ""),
        (4, "http://bad.org/1", link("/own")), (5, "http://farm.net/1", link("http://bad.org/1", "https://bad.org/2")),
        (6, "http://good.net/1", link("http://a.com/")), (7, None, link("http://bad.org")), (8, "no scheme", None),
    ]
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "bad.org/": "block"}
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("rank", F.lit(1))
    found = {r.page_id: r for r in judge_urls(frame, rules).collect()}
    assert (found[1].host, found[1].path, found[1].rule) == ("www.example.com", "/en/1", "www.example.com/en/")
    assert [found[i].verdict for i in range(1, 9)] == ["allow", "block", "allow", "block", "block", "allow", "allow", "allow"]
    assert (found[7].host, found[7].path, found[8].host) == ("", "", "")
    assert judge_urls(frame.where("false"), rules).count() == 0


def test_every_host_of_a_link_farm_is_blocked(spark):
    link = lambda *urls: "".join(f'<a href="{u}">x</a>' for u in urls)
    pages = [(0, "http://bad.org/", link("http://a.net/"))]
    pages += [(i, f"http://farm{i}.net/", link("http://bad.org/1", "/own", "/other")) for i in range(1, 21)]
    pages += [(30, "http://far.net/", link("http://farm1.net/", "http://farm2.net/"))]
    pages += [(31, "http://news.net/", link("http://bad.org/", *[f"http://site{i}.net/" for i in range(9)]))]
    found = judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), {"bad.org/": "block"})
    assert {r.page_id for r in found.collect() if r.verdict == "allow"} == {31}


def test_a_repeated_id_takes_one_place_among_the_neighbours(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(900, 8))
    vectors[600:] = vectors[0] + 0.01 * rng.normal(size=(300, 8))
    ids = np.append(np.arange(600), np.full(300, 7000))
    rows = [(int(i), v.tolist()) for i, v in zip(ids, vectors)]
    found = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0).collect()
    apart = np.sqrt(((vectors[1:600] - vectors[0]) ** 2).sum(1))
    best = {7000, *(np.argsort(apart)[:9] + 1).tolist()}
    assert len(found) == 10 and len(best & {r.vec_id for r in found}) >= 9


@pytest.mark.parametrize("size", [2, 5, 12, 20, 100])
def test_small_tables_give_every_neighbour(spark, size):
    vectors = np.random.default_rng(size).normal(size=(size, 6))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {}
    for row in nearest_neighbours(frame, F.lit(True), k=10).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append(row.vec_id)
    apart = np.sqrt(((vectors[:, None] - vectors) ** 2).sum(2)) + np.diag(np.full(size, np.inf))
    assert found == {i: np.argsort(apart[i])[:min(10, size - 1)].tolist() for i in range(size)}


def test_trust_settles_where_a_plain_pagerank_does(spark):
    rng = np.random.default_rng(2)
    links = rng.integers(0, 4, (12, 12)) * (rng.random((12, 12)) < 0.3)
    links[3] = 0  # no links leave this host
    rows = [(f"h{i}", f"h{k}", int(links[i, k])) for i, k in zip(*np.nonzero(links))]
    trusted, blocked = rng.random(12), np.eye(12)[5]
    seeds = spark.createDataFrame([(f"h{i}", float(trusted[i]), float(blocked[i])) for i in range(12)], "host string, trust double, distrust double")
    found = spread(spark.createDataFrame(rows, "source string, target string, links long"), seeds, 0.85, 1e-5).collect()
    moves = links / np.maximum(links.sum(1, keepdims=True), 1) + np.diag(links.sum(1) == 0)
    outside = links * (1 - np.eye(12, dtype=int))
    outside = outside / np.maximum(outside.sum(1, keepdims=True), 1)
    trust, distrust = trusted, blocked
    for _ in range(300):
        trust = 0.15 * trusted + 0.85 * trust @ moves
        distrust = blocked + (1 - blocked) * 0.85 * (outside @ distrust)
    for row in found:
        assert (row.trust, row.distrust) == pytest.approx((trust[int(row.host[1:])], distrust[int(row.host[1:])]), abs=1e-3)


def test_a_farm_that_mostly_links_to_itself_is_blocked_too(spark):
    hosts = 10
    link = lambda urls: "".join(f'<a href="{u}">x</a>' for u in urls)
    pages = [(0, "http://bad.org/", "")]
    for i in range(hosts):
        others = [f"http://farm{(i + 1 + k % (hosts - 1)) % hosts}.net/{k}" for k in range(81)]
        pages.append((i + 1, f"http://farm{i}.net/", link([f"http://bad.org/{k}" for k in range(19)] + others)))
    found = judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), {"bad.org/": "block"})
    assert {r.verdict for r in found.collect()} == {"block"}
