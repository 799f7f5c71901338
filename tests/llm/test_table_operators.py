"""URL rules, vector links, graph components and mixing, against brute-force versions on made-up rows."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from ledgerline.llm import common, mixing, url_rules, vector_links


def test_url_rules(spark):
    urls = ["http://a.net/", "https://EXAMPLE.net/en/x?q", "http://example.net/fr/", "http://x.example.com/de/1#t", "http://net",
            "http://notexample.com/de/", "http://b.org/fr/y", "ftp://org/fr/", "nothing", None, "", "http://a.net?x/", "x://y://z/"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    out = {r.page_id: (r.host, r.path, r.rule, r.verdict)
           for r in url_rules.judge_urls(pages, url_rules.rules_table(spark)).collect()}
    rules = url_rules.DEFAULT_RULES
    for i, url in enumerate(urls):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        cut = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
        host, path = rest[:cut].lower(), rest[cut:].split("?")[0].split("#")[0]
        fits = [(len(h + p), h + p, v) for v, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        assert out[i] == (host, path, *(max(fits)[1:] if fits else (None, "allow"))), url
    assert url_rules.judge_urls(pages, url_rules.rules_table(spark).limit(0)).filter("verdict = 'allow'").count() == len(urls)


def test_components(spark):
    rng, edges = random.Random(1), [(i, i + 1) for i in range(40)]
    edges += [(100 + rng.randrange(60), 100 + rng.randrange(60)) for _ in range(45)] + [(7, 7)]
    parent = {n: n for e in edges for n in e}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in edges:
        x, y = sorted((root(a), root(b)))
        parent[y] = x
    found = common.connected_components(spark.createDataFrame(edges, "a long, b long"))
    linked = {n for a, b in edges if a != b for n in (a, b)}
    assert {r.node: r.component for r in found.collect()} == {n: root(n) for n in linked}


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 16))
    vectors = [(centres[k % 6] + rng.normal(size=16) * 0.22).tolist() for k in range(90)]
    vectors += [vectors[3], vectors[3], [0.0] * 16, None, [math.nan] * 16, [None] + [1.0] * 15, [], [1.0, 2.0]]
    rows = [(i, v, 0) for i, v in enumerate(vectors)]
    out = vector_links.vector_links(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), block=25)
    sound = {i: np.array(v, np.float32).astype(float) for i, v, _ in rows[:92]}
    links = {i: {j for j, y in sound.items() if j != i and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.95}
             for i, x in sound.items()}
    for r in out.collect():
        reached, todo = {r.vec_id}, [r.vec_id]
        while todo:
            new = links.get(todo.pop(), set()) - reached
            reached |= new
            todo += new
        assert (r.n_links, r.component_id, r.kept) == (len(links.get(r.vec_id, ())), min(reached), r.vec_id == min(reached))
    assert out.count() == len(rows)


def test_rates_meet_their_targets(spark):
    rng = random.Random(3)
    rows = [(i, rng.randrange(1, 500), p := rng.random(), 1 - p) for i in range(500)] + [(500, 0, 0.5, 0.5)]
    scored = spark.createDataFrame(rows, "doc_id long, n_tokens long, p double, q double").select(
        "doc_id", "n_tokens", F.array("p", "q").alias("posterior"))
    rate = mixing.fit_rates(scored, [0.7, 0.3])
    got = scored.withColumn("r", rate).agg(
        F.min("r"), *[F.sum(F.col("r") * F.col("n_tokens") * F.col("posterior")[k]) for k in (0, 1)]).first()
    assert got[0] >= 0 and abs(got[1] / (got[1] + got[2]) - 0.7) < 2e-3


def test_mixing_loses_no_document(spark):
    docs = spark.createDataFrame([(i, "word and word. " * 9 if i % 5 else "X%% | Y%% | " * 9, i) for i in range(200)]
                                 + [(200, None, 0), (201, "", 0)], "doc_id long, text string, posterior int")
    labels = docs.filter("doc_id < 150").select("doc_id", F.when(F.col("doc_id") % 5 == 0, 0).otherwise(1).alias("quality"))
    out = mixing.mix_documents(docs, labels, {"high": 0.5, "low": 0.5})
    counts = {r.doc_id: r["count"] for r in out.groupBy("doc_id").count().collect()}
    assert out.columns == docs.columns and set(counts) == set(range(202))
    assert sum(counts[i] for i in range(0, 200, 5)) > 80


def test_default_targets_repeat_little_of_a_mostly_good_corpus(spark):
    docs = spark.createDataFrame([(i, "word and word. " * 9 if i % 10 else "X%% | Y%% | " * 9) for i in range(400)],
                                 "doc_id long, text string")  # 13 % of the words are in low-quality texts
    labels = docs.select("doc_id", F.when(F.col("doc_id") % 10 == 0, 0).otherwise(1).alias("quality"))
    assert 400 < mixing.mix_documents(docs, labels).count() < 600


def test_mixing_without_labels_and_with_clashing_names(spark):
    kind = "doc_id long, text string, n_tokens int, posterior int, _shapes int, copy int"
    docs = spark.createDataFrame([(i, "word and word. " * 9 if i % 5 else "X%% | Y%% | " * 9, i, -i, 3, 4) for i in range(100)], kind)
    none = spark.createDataFrame([(1, None), (None, 1), (999, 0)], "doc_id long, quality int")
    assert sorted(mixing.mix_documents(docs, none).collect()) == sorted(docs.collect())
    labels = docs.select("doc_id", F.when(F.col("doc_id") % 5 == 0, 0).otherwise(1).alias("quality"))
    assert mixing.mix_documents(docs.limit(0), labels).count() == 0
    assert set(mixing.mix_documents(docs, labels).collect()) == set(docs.collect())


def test_url_rules_keep_columns_of_any_name(spark):
    pages = spark.createDataFrame([("http://a.net/", 1, 2, 3)], "url string, _at int, prefixes int, best int")
    row = url_rules.judge_urls(pages, url_rules.rules_table(spark)).first()
    assert (row._at, row.prefixes, row.best, row.verdict) == (1, 2, 3, "block")
