"""What sites with few documents are taken for.  All rows are made up for the tests."""

import math

from pyspark.sql import functions as F

from streamviews.llm.quality_classifier import rate_quality, site_priors

GLOBAL, WEIGHT = 0.6, 50.0


def test_priors_equal_a_plain_count(spark):
    rows = [("big", "big/a", 0.9)] * 400 + [("big", "big/b", 0.1)] * 3 + [("small", "small/a", 0.1)] * 2 + [(None, None, 0.2)] * 10
    got = {(r.host, r.path): r.path_prior for r in site_priors(
        spark.createDataFrame(rows, "host string, path string, own double"), GLOBAL, WEIGHT).collect()}

    shrunk = lambda values, towards: (sum(values) + WEIGHT * towards) / (len(values) + WEIGHT)
    hosts = {h: shrunk([own for host, _, own in rows if host == h], GLOBAL) for h in {r[0] for r in rows}}
    want = {(h, p): shrunk([own for host, path, own in rows if (host, path) == (h, p)], hosts[h]) for h, p, _ in set(rows)}
    assert got.keys() == want.keys()
    assert all(math.isclose(got[k], want[k], rel_tol=1e-9) for k in want)

    # Three bad documents hardly move a path away from its good host, nor two a host from the whole corpus.
    assert got["big", "big/b"] > 0.8
    assert abs(got["small", "small/a"] - GLOBAL) < 0.05


def test_equal_texts_are_rated_by_their_site(spark):
    """One text on a site of bad documents, on one of good documents, and on
    a site of its own: the lone site's prior is close to the corpus's."""
    good, bad, between = "The river was calm and the boats came home early, she wrote.", "$$$ WIN $$$ 999 <<< CLICK >>> $$$", "Read this: WIN 20 boats, calm river"
    texts = [(i, good, "good") for i in range(300)] + [(i, bad, "bad") for i in range(300, 600)]
    probes = [(1000, between, "good"), (1001, between, "bad"), (1002, between, "lone")]
    docs = spark.createDataFrame(texts + probes, "doc_id long, text string, site string")
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(600)], "doc_id long, quality int")
    rated = rate_quality(docs, labels, docs["site"], F.concat("site", F.lit("/x")))
    rows = {r.doc_id: r for r in rated.filter("doc_id >= 1000").collect()}
    assert len({round(r.own, 9) for r in rows.values()}) == 1
    assert rows[1000].quality > rows[1002].quality > rows[1001].quality
    assert abs(rows[1002].path_prior - 0.5) < 0.05
    assert rows[1000].path_prior > 0.9 and rows[1001].path_prior < 0.1
