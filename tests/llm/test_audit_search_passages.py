"""The filter audit, ranked search and repeated passages against brute force."""

import hashlib
import math
import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from streamviews.llm import filter_audit, lexical_search, repeated_passages

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
WORD = re.compile("[^\x20\x09-\x0d]+")


def unique_rows(rows):
    """The first row of each id; rows with a NULL id go."""
    return {r[0]: r for r in reversed(rows) if r[0] is not None}


def test_scan_counts_over_block_borders(monkeypatch):
    text = "Ä b  ÄÄ\tb#x\n" * 5 + "Zwölf\x1fAB"
    monkeypatch.setattr(filter_audit, "BLOCK", 7)
    words = WORD.findall(text)
    want = len(words), len(set(words)), len(re.findall("[A-Z]", text)), len(text), len(re.findall("[#$%&*|]", text))
    assert filter_audit.scan(text.encode()) == want
    assert filter_audit.scan(b"") == (0, 0, 0, 0, 0)


def test_audit_equals_applying_every_order(spark, corpus, corpus_rows):
    labels = spark.createDataFrame([(i, i % 3 == 0, i % 5 == 0) for i in range(0, 40, 2)], "doc_id long, q boolean, t boolean").selectExpr(
        "doc_id", "int(q) quality", "int(t) toxic"
    )
    firsts, docs = {}, []
    for i, text, _, part, *_ in sorted(corpus_rows, key=lambda r: -1 if r[0] is None else r[0]):
        text, words = text or "", WORD.findall(text or "")
        fails = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search("[#$%&*|]", text)), "E": text in firsts,
        }
        firsts.setdefault(text, i)
        labelled = i is not None and i < 40 and i % 2 == 0
        docs.append((part or "", {f for f in fails if fails[f]}, labelled and i % 3 == 0, labelled and i % 5 == 0))
    want, total = {}, Counter()
    for order in map("".join, permutations("ABCDE")):
        for part in {d[0] for d in docs}:
            left = [d for d in docs if d[0] == part]
            for step, f in enumerate(order, 1):
                out = [d for d in left if f in d[1]]
                left = [d for d in left if f not in d[1]]
                failing = [d for d in docs if d[0] == part and f in d[1]]
                total[part, f] += len(out)
                want[part, order, step] = (
                    len(left), len(out), len(failing) - len(out), sum(d[1] == {f} for d in failing), sum(d[2] for d in out), sum(d[3] for d in out),
                )
    got = {tuple(r)[:3]: tuple(r)[3:] for r in filter_audit.filter_audit(corpus, labels).collect()}
    assert got == {k: (*v, total[k[0], k[1][k[2] - 1]]) for k, v in want.items()}


def ranked(docs, query, k):
    """Brute-force ranking of ``docs`` (id, text) for one query."""
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    held = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    total = sum(sum(c.values()) for _, c in held)
    scores = []
    for i, c in held:
        length = 25 + 75 * sum(c.values()) * len(held) // total
        score = 0
        for t in terms(query):
            weight = math.floor(1000 * math.log((2 * len(held) + 2) / (2 * sum(t in d for _, d in held) + 1)))
            score += weight * (10**9 * c[t] // (1000 * c[t] + 8 * length))
        if score:
            scores.append((-score, i))
    return [(n, i, -s) for n, (s, i) in enumerate(sorted(scores)[:k], 1)]


@pytest.mark.parametrize("segment", [4, 2**15])
def test_search_equals_full_ranking(spark, corpus, corpus_rows, monkeypatch, segment):
    monkeypatch.setattr(lexical_search, "SEGMENT_DOCS", segment)
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 400)
    items = [(i, " ".join((corpus_rows[i][1] or "").split()[:25])) for i in (0, 2, 6, 8, 43)]
    items += [(90, None), (91, ""), (92, "absentword"), (93, "the THE the of"), (None, "mit license")]
    rows = [(i, t) for i, t, *_ in corpus_rows if i is not None]
    got = {}
    for r in lexical_search.search(corpus, spark.createDataFrame(items, "item_id long, text string"), k=3).collect():
        got.setdefault(r.item_id, []).append((r["rank"], r.doc_id, r.score))
    assert {i: sorted(g) for i, g in got.items()} == {i: w for i, q in items if (w := ranked(rows, q, 3))}


def test_accumulators_stop_only_when_no_new_document_can_enter():
    draw = np.random.default_rng(5)
    for _ in range(200):
        postings = []
        for _ in range(draw.integers(1, 6)):
            places = np.flatnonzero(draw.random(30) < 0.3)
            postings.append((places, draw.integers(1, 50, len(places))))
        postings = [p for p in postings if len(p[0])]
        full = np.zeros(30, np.int64)
        for places, adds in postings:
            full[places] += adds
        best = np.sort(full)[-4:]
        got = lexical_search.best(postings, 30, 1, 4)
        assert (np.sort(got)[-4:] == best).all() and (got[full >= best[0]] == full[full >= best[0]]).all()


def cut(texts):
    """Brute force: what is left of (id, text) rows, in order of ids."""
    seen, out = set(), {}
    for i, text in texts:
        words = WORD.findall(text or "")
        gone = set()
        for s in range(len(words) - 19):
            window = tuple(words[s : s + 20])
            gone |= set(range(s, s + 20)) if window in seen else set()
            seen.add(window)
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        out[i] = len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()
    return out


@pytest.mark.parametrize("held", [50, 10**6])
def test_repeated_passages_equal_brute_force(spark, corpus, corpus_rows, monkeypatch, held):
    monkeypatch.setattr(repeated_passages, "HELD", held)
    rows = unique_rows(corpus_rows)
    got = {r.doc_id: tuple(r)[1:] for r in repeated_passages.repeated_passage_report(corpus).collect() if r.doc_id is not None}
    assert got == cut((i, rows[i][1]) for i in sorted(rows))

    draw = random.Random(3)
    words = lambda n: [draw.choice("abcdefghij") * draw.randint(1, 9) for _ in range(n)]
    passage, period = words(31), words(3)
    texts = [" ".join([*words(draw.randint(0, 40)), *passage[draw.randint(0, 12) :], *words(draw.randint(0, 30))]) for _ in range(60)]
    texts += [" ".join(period * 40), "x " * 500, " ".join(passage[:19]), " ".join(passage[:20]), " ".join(passage * 3), *texts[:9]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r.doc_id: tuple(r)[1:] for r in repeated_passages.repeated_passage_report(docs).collect()}
    assert got == cut(enumerate(texts))


def test_rows_that_repeat_an_id_count_as_one(spark):
    long = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(1, long), (1, long), (2, long), (2, "short"), (2, None), (3, long[:90])], "doc_id long, text string")
    got = sorted(tuple(r)[:3] for r in repeated_passages.repeated_passage_report(docs).collect())
    assert got == [(1, 60, 0), (1, 60, 0), (2, 0, 0), (2, 1, 1), (2, 60, 60), (3, 25, 25)]


def test_empty_tables(spark, empty, corpus):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.filter_audit(empty, labels).count() == 0
    assert lexical_search.search(empty, spark.createDataFrame([(1, "a")], "item_id long, text string")).count() == 0
    assert lexical_search.search(corpus, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert repeated_passages.repeated_passage_report(empty).count() == 0
