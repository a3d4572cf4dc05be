"""Ranked search and clustering against brute force, and the URL filter on names made up for the test."""

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest

from failwatch.llm import clustering, ranked_search, url_filter

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranking(docs, items, top):
    """Every document scored for every item, one by one."""
    bags = [(i, Counter(terms(t))) for i, t in docs]
    n_docs = sum(bool(b) for _, b in bags)
    n_terms = sum(sum(b.values()) for _, b in bags)
    held_by = Counter(t for _, b in bags for t in b)
    out = []
    for item, text in items:
        scores = []
        for doc, bag in bags:
            m = 75 + 25 * sum(bag.values()) * n_docs // max(1, n_terms)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held_by[t] + 1))) * (10 ** 9 * bag[t] // (1000 * bag[t] + 12 * m))
                        for t in terms(text) if t in bag)
            scores.append((-score, doc))
        out += [(item, r + 1, d, -s) for r, (s, d) in enumerate(sorted(x for x in scores if x[0] < 0)[:top])]
    return sorted(out)


@pytest.fixture(scope="module")
def corpus():
    rng = np.random.default_rng(3)
    words = ["alpha", "Beta", "gamma", "été", "x1", "δ", "foo_bar", "don't", "zeta"]
    texts = [" ".join(rng.choice(words, rng.integers(1, 30))) for _ in range(60)]
    texts += ["alpha beta"] * 30 + [None, "", " ,;", "alpha " * 3000]
    return list(enumerate(texts))


def test_search_matches_brute_force(spark, corpus):
    items = [(7, "Alpha beta beta"), (3, "ÉTÉ été x1"), (9, None), (1, "nowhere"), (2, "foo bar don't δ"), (5, "alpha")]
    docs = spark.createDataFrame([(i, t, "a", 1) for i, t in corpus], "doc_id long, text string, terms string, item int").repartition(5)
    asked = spark.createDataFrame(items + [items[0]], "item_id long, text string")
    want = ranking(corpus, items, 20)
    got = ranked_search.search_documents(docs, asked)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == want
    in_passes = ranked_search.search_documents(docs, asked, items_at_once=2)
    assert sorted(map(tuple, in_passes.collect())) == want


def test_search_without_rows(spark, corpus):
    docs = spark.createDataFrame(corpus, "doc_id long, text string")
    items = spark.createDataFrame([(1, "alpha")], "item_id long, text string")
    assert ranked_search.search_documents(docs.limit(0), items).collect() == []
    assert ranked_search.search_documents(docs, items.limit(0)).collect() == []


def k_means(rows, k, rounds):
    points = np.array([[math.floor(64 * float(np.float32(x))) for x in v] for _, v in rows], np.int64)
    first = sorted(range(len(rows)), key=lambda j: hashlib.sha256(f"1:{rows[j][0]}".encode()).hexdigest())[:k]
    centroids = points[first].copy()
    for step in range(rounds + 1):
        far = ((points[:, None] - centroids[None]) ** 2).sum(2)
        best = far.argmin(1)
        for c in range(len(centroids) if step < rounds else 0):
            if (best == c).any():
                centroids[c] = points[best == c].sum(0) // (best == c).sum()
    distance = far[np.arange(len(rows)), best]
    return sorted((i, int(c), int(d), int(distance[best == c].sum()), int(distance.sum()),
                   hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest()) for (i, _), c, d in zip(rows, best, distance))


@pytest.mark.parametrize("k,rounds", [(5, 6), (1, 2), (400, 1)])
def test_clusters_match_a_full_scan(spark, k, rounds):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 64))
    rows = [(i, (centres[i % 6] + rng.normal(size=64) * 0.4).astype(np.float32).tolist()) for i in range(200)]
    rows += [(1000 + i, rows[3][1]) for i in range(40)]  # copies, so some starting centroids may be equal
    bad = [(500, None), (501, []), (502, [1.0] * 63), (503, [1.0] * 63 + [None]), (504, [float("nan")] * 64), (505, [float("inf")] * 64)]
    table = spark.createDataFrame([(*r, 1) for r in rows + bad], "vec_id long, embedding array<float>, cluster int").repartition(4)
    assert sorted(map(tuple, clustering.cluster_vectors(table, k, rounds).collect())) == k_means(rows, k, rounds)
    assert clustering.cluster_vectors(table.where("vec_id >= 500 and vec_id < 600"), k, rounds).collect() == []


def test_huge_components_count_as_the_largest(spark):
    table = spark.createDataFrame([(1, [3e38] * 64), (2, [-3e38] * 64), (3, [0.0] * 64)], "vec_id long, embedding array<float>")
    got = {r.vec_id: r for r in clustering.cluster_vectors(table, clusters=1, rounds=1).collect()}
    assert got[1].distance == 64 * clustering.LARGEST ** 2 and got[3].distance == 0


def test_bounds_hold_and_save_comparisons():
    rng = np.random.default_rng(8)
    saved = 0
    for _ in range(60):
        k, dimensions = int(rng.integers(2, 9)), int(rng.integers(2, 6))
        points = rng.integers(-300, 300, (400, dimensions))
        old = rng.integers(-300, 300, (k, dimensions))
        new = old + rng.integers(-60, 60, (k, dimensions))
        none = np.zeros(k)
        start = np.zeros(len(points), int), np.full(len(points), np.inf), np.zeros(len(points))
        cluster, upper, lower, _ = clustering.reassign(points, *start, old, none, none)
        radius = np.array([upper[cluster == c].max(initial=0) for c in range(k)])
        moved = np.linalg.norm(new - old, axis=1)
        closer = clustering.closing_in(old.astype(float), new.astype(float), radius)
        others = np.array([max(np.delete(moved, c)) for c in range(k)])
        assert (closer <= others + 1e-9).all()
        far = np.sqrt(((points[:, None] - new[None]) ** 2).sum(2))
        rivals = np.where(np.arange(k) == cluster[:, None], np.inf, far).min(1)
        assert (lower - closer[cluster] <= rivals + 1e-6).all()
        again, _, _, compared = clustering.reassign(points, cluster, upper, lower, new, moved, closer)
        assert (again == far.argmin(1)).all()
        saved += clustering.reassign(points, cluster, upper, lower, new, moved, others)[3] - compared
    assert saved > 0  # the geometric bound settles more points than the longest move does


def pages_of(spark, urls, html="<p>free win online store the weather report of the day</p>"):
    return spark.createDataFrame([(i, u, html, "x") for i, u in enumerate(urls)], "page_id long, url string, html string, host string")


def test_rules_decide_by_longest_match(spark):
    urls = {"http://a.example.net/en/x?q": ("net/", "a.example.net", "/en/x"), "https://Sub.Example.NET/en/1#y": None, "ftp://x.example.com/de/": None,
            "http://x.org/fr/1": None, "http://badexample.net": None, "http://net/": None, "http://x.example.net?/en/": None}
    want = [("example.net/en/", "allow"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"), (None, "allow"), ("net/", "block"), (None, "allow")]
    got = url_filter.judge_urls(pages_of(spark, list(urls))).orderBy("page_id").collect()
    assert [(r.rule, r.verdict) for r in got] == want
    assert (got[0].host, got[0].path) == ("a.example.net", "/en/x") and (got[1].host, got[1].path) == ("sub.example.net", "/en/1")


def test_joined_words_give_unwanted_hosts_away(spark):
    ordinary = [f"http://{n}.com/en/{i}" for i in range(3) for n in ("weather", "daystore", "reportoftheday", "www.onlineweather", "news", "store")]
    unwanted = ["http://free-casino.com/en/1", "http://winfreecasino.com/en/2"]
    unseen = ["http://onlinecasinoday.com/en/7", "http://unknown.com/casino/slots"]
    odd = [None, "", "no host", "http://", "http://" + "a" * 5000 + ".com/", "http://weather.com/en/\n"]
    got = url_filter.judge_urls(pages_of(spark, ordinary + unwanted + unseen + odd + ordinary[:1])).orderBy("page_id").collect()
    verdicts = [r.verdict for r in got]
    a, b = len(ordinary), len(ordinary + unwanted + unseen)
    assert verdicts == ["allow"] * a + ["block"] * (b - a) + ["allow"] * (len(odd) + 1)
    assert got[a + 1].host_words == ["win", "free", "casino", "com"]
    assert [(r.host, r.path) for r in got[b:b + 4]] == [("", "")] * 4


def test_filter_without_rows_or_text(spark):
    pages = pages_of(spark, ["http://weather.com/1"], None)
    assert url_filter.judge_urls(pages.limit(0)).collect() == []
    assert [r.verdict for r in url_filter.judge_urls(pages).collect()] == ["allow"]
    assert url_filter.split_words("thedaystore", {"the": 9, "day": 3, "store": 2, "a": 5, "days": 1}, 100) == ["the", "day", "store"]
