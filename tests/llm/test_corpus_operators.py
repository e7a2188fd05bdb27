"""Operators over documents against brute force, round trips and known texts."""

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from streamviews.llm import (
    fingerprints,
    languages,
    licenses,
    line_dedup,
    mixing,
    ngram_join,
    packing,
    quality_classifier,
    quality_rules,
    token_counts,
)
from streamviews.llm.components import components, merged
from streamviews.llm.corpus import tokenizer_file

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def test_shared_lines_stay_once(corpus, corpus_rows):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    holders = defaultdict(set)
    for i, text, *_ in corpus_rows:
        for line in (text or "").split("\n") if i is not None else ():
            holders[key(line)].add(i)
    kept = lambda i, line: i is None or len(key(line)) < 10 or min(holders[key(line)]) == i
    want = Counter((i, t if t is None else "\n".join(x for x in t.split("\n") if kept(i, x)), w) for i, t, _, _, _, w in corpus_rows)
    got = line_dedup.drop_shared_lines(corpus)
    assert got.columns == corpus.columns
    assert Counter((r.doc_id, r.text, r.words) for r in got.collect()) == want


def test_perfect_hash_gives_each_key_its_own_place():
    keys = np.unique(np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 5000))
    assert sorted(line_dedup.PerfectHash.of(keys).index(keys)) == list(range(len(keys)))


def test_near_duplicates_equal_all_pairs(corpus, corpus_rows):
    sets = {}
    for i, text, *_ in corpus_rows:
        w = [x.translate(LOWER) for x in re.findall("[^\x20\x09-\x0d]+", text or "")]
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets if i is not None}
    for _ in sets:
        for i in group:
            for j in group:
                if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                    group[i] = group[j] = min(group[i], group[j])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(corpus).collect() if r.doc_id is not None}
    assert got == {i: (len(sets[i]), group[i]) for i in group}


def test_pairs_with_much_in_common_are_compared_once(spark, monkeypatch):
    passage = " ".join(f"shared{i}" for i in range(2500))
    docs = spark.createDataFrame([(d, passage + "".join(f" own{d}x{i}" for i in range(500))) for d in range(8)], "doc_id long, text string")
    counts, paired = [], ngram_join.paired

    def counted(pairs):
        found = paired(pairs)
        counts.append((found.count(), found.distinct().count()))
        return found

    monkeypatch.setattr(ngram_join, "paired", counted)
    assert {r.component_id for r in ngram_join.near_duplicates(docs).collect()} == set(range(8))
    assert counts[-1][1] == 28 and counts[-1][0] <= 2 * 28


def test_ngrams_shared_by_the_same_texts_are_listed_once(spark, monkeypatch):
    passage = " ".join(f"shared{i}" for i in range(2500))
    docs = spark.createDataFrame([(d, passage + "".join(f" own{d}x{i}" for i in range(500))) for d in range(8)], "doc_id long, text string")
    listed, across = [], ngram_join.across_groups

    def counted(lists):
        listed.append(lists.count())
        return across(lists)

    monkeypatch.setattr(ngram_join, "across_groups", counted)
    assert {r.component_id for r in ngram_join.near_duplicates(docs).collect()} == set(range(8))
    assert 8 <= listed[0] <= 8 * 20


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 99), (99, 99)], "a long, b long")
    got = {r.node: r.component for r in components(links).collect()}
    assert got == {**{i: 0 for i in range(1, 61)}, 100: 99}


@pytest.mark.parametrize("later", [0, 1, 25])
def test_further_links_join_groups(spark, later):
    draw = random.Random(later)
    links = [(draw.randrange(120), draw.randrange(120)) for _ in range(70)]
    smallest = {n: n for link in links for n in link}
    for _ in smallest:
        for a, b in links:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    first, more = (spark.createDataFrame(part, "a long, b long") for part in (links[later:], links[:later]))
    got = [tuple(r) for r in merged(components(first), more).collect()]
    assert sorted(got) == sorted((n, s) for n, s in smallest.items() if n != s)


def test_licence_expressions():
    assert licenses.evaluate("MIT OR GPL-2.0-only") == ({"mit", "gpl"}, 0.9)
    assert licenses.evaluate("MIT AND (GPL-2.0-only WITH Classpath-exception-2.0)") == ({"mit", "gpl"}, 0.5)
    assert licenses.to_postfix("A OR B AND C") == ["A", "B", "C", "and", "or"]
    assert licenses.evaluate("(MIT") == ({"mit"}, 0.9) and licenses.evaluate("and or )") is None
    assert licenses.evaluate("EPL-2.0 OR Zlib") == ({"epl", "zlib"}, 0.0)
    words, base, first, last, labels, more, score = licenses.scan("See MIT license, mit License.\nSPDX-License-Identifier: ISC")
    assert (words, base, first, last, labels, more, score) == (9, 2, 1, 3, "mit", "isc,mit", 0.9)


def test_licence_notices_equal_a_search_of_the_words(corpus, corpus_rows):
    phrases = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    own = "x GNU General Public License, MIT license mit  LICENSE\nApache-License apache licenses mit license"

    def want(text):
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        at = [(k, name) for k in range(len(w)) for p, name in phrases.items() if tuple(w[k : k + len(p)]) == p]
        places = [k for k, _ in at]
        return len(w), len(at), min(places, default=None), max(places, default=None), ",".join(sorted({n for _, n in at}))

    for text in (own, own * 40, "mit license " * 500):
        assert licenses.scan(text)[:5] == want(text)
    got = Counter(tuple(r)[:6] for r in licenses.scan_licenses(corpus).collect())
    assert got == Counter((i, *want(t)) for i, t, *_ in corpus_rows)


def test_packing_is_gapless_and_whole(corpus, corpus_rows):
    tokenizer = tokenizer_file("byte_bpe_50k.json")
    exact = Tokenizer.from_file(tokenizer)
    texts = {i: t for i, t, *_ in corpus_rows}
    pieces = packing.pack_documents(corpus, tokenizer).collect()
    of_doc, of_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        of_doc[p.doc_id].append(p)
        of_sequence[p.sequence_id].append((p.offset, p.length))
    for i, own in of_doc.items():
        ids = np.array([*exact.encode(texts[i] or "", add_special_tokens=False).ids, 1], "<u4")
        times = sum(r[0] == i for r in corpus_rows)
        assert sum(p.length for p in own) == len(ids) * times
        assert all(p.ids_crc32 == zlib.crc32(ids[p.start : p.start + p.length]) for p in own)
    for placed in of_sequence.values():
        ends = np.cumsum([length for _, length in sorted(placed)])
        assert [o for o, _ in sorted(placed)] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert set(of_doc) == set(texts)


def test_latin_texts_encode_alike():
    encoder = packing.Encoder(tokenizer_file("byte_bpe_50k.json"))
    for text in (bytes(range(256)).decode("latin-1"), "a\x85b\xa0 c²³ ½\x1c\x1fx  \n\n y", "don't  I'LL   ", "a" + " \n" * 600_000 + "b"):
        assert encoder.encode(text).tolist() == encoder.exact.encode(text, add_special_tokens=False).ids


def test_token_counts_equal_the_tokenizer(corpus, corpus_rows):
    path = tokenizer_file("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    got = Counter((r.doc_id, r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(corpus, path).collect())
    assert got == Counter((i, len((t or "").encode()), len(model.encode(t or ""))) for i, t, *_ in corpus_rows)
    counter = token_counts.TokenCounter(path, {})
    for text in ("\n", " a", "a \nb", "a\n b ", "\n\n", "x\ty\r\nz", " ", "a \u2581 b", "\u2581 ", "a " + "日本語" * 40 + " b a"):
        assert counter.count(text) == len(model.encode(text)), repr(text)


def test_fingerprints_follow_edits(corpus, corpus_rows):
    got = fingerprints.edit_robustness(corpus).collect()
    assert len(got) == len(corpus_rows)
    assert all(0 <= r.near_next <= 1 and 0 <= r.near_edited <= 1 for r in got)
    long = [r for r in got if r.n_chars > 400 and r.doc_id not in (6, 7)]
    assert sum(r.near_edited > r.near_next for r in long) >= 0.95 * len(long)
    by_id = {r.doc_id: r for r in got}
    assert by_id[6].fingerprint == by_id[7].fingerprint and by_id[6].near_next == 1


def test_rules_count_like_python(corpus, corpus_rows):
    want = Counter()
    for i, text, *_ in corpus_rows:
        w = re.findall("[^\x20\x09-\x0d]+", text or "")
        times = Counter(zip(w, w[1:], w[2:]))
        covered = {k + d for k in range(len(w) - 2) if times[tuple(w[k : k + 3])] > 1 for d in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search("[^\x20\x09-\x0d]", x)]
        want[i, len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)] += 1
    got = quality_rules.apply_rules(corpus)
    columns = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert Counter(tuple(r[c] for c in columns) for r in got.collect()) == want


@pytest.fixture(scope="module")
def stored(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_held_out_languages(spark, stored):
    found = languages.document_languages(spark, stored).filter("held_out")
    truth = spark.read.parquet(f"{stored}/documents.parquet").select("doc_id", "lang")
    assert found.join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_texts_without_letters_have_no_language(spark, corpus):
    model = languages.fit_languages(corpus)
    texts = ["½ ² Ⅷ 12", "", None, "_ - 3", "ª"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.lang_pred for r in languages.predict_languages(docs, model).collect()}
    assert [got[i] == "und" for i in range(4)] == [True] * 4 and got[4] is not None


def test_quality_agrees_with_labels(spark, stored):
    """The style model sees labels of even ids only and is judged on the others."""
    docs, labels = (spark.read.parquet(f"{stored}/{t}.parquet") for t in ("documents", "labels"))
    rated = quality_classifier.rate_quality(docs, labels.filter("doc_id % 2 = 0"), *quality_classifier.document_site(docs))
    truth = labels.filter("doc_id % 2 = 1").select("doc_id", (F.col("quality") == 1).alias("good"))
    agrees = F.avg((F.col("kept") == F.col("good")).cast("int")).alias("right")
    right = {r.good: r.right for r in rated.join(truth, "doc_id").groupBy("good").agg(agrees).collect()}
    assert right[1] > 0.97 and right[0] > 0.7


def test_mixture_reaches_its_targets(spark, stored):
    docs, labels = (spark.read.parquet(f"{stored}/{t}.parquet") for t in ("documents", "labels"))
    targets = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}
    mixture, members = mixing.fit_mixture(docs, mixing.labelled_domains(docs, labels), targets)
    rows = members.collect()
    p = np.array([r.memberships for r in rows])
    tokens = np.array([r.tokens for r in rows]) * mixture.rates(p)
    shares = dict(zip(mixture.domains, tokens @ p / tokens.sum(), strict=True))
    assert all(abs(shares[d] - t) < 0.03 for d, t in targets.items())
    assert mixture.rates(p).min() >= 1


def test_a_far_target_is_reached_and_reported(spark, stored):
    docs, labels = (spark.read.parquet(f"{stored}/{t}.parquet") for t in ("documents", "labels"))
    targets = {"en": 0.05, "de": 0.8, "fr": 0.1, "es": 0.05}
    mixture, _ = mixing.fit_mixture(docs, mixing.labelled_domains(docs, labels), targets)
    assert mixture.targets.tolist() == pytest.approx([targets[d] for d in mixture.domains])
    assert np.abs(mixture.reached - mixture.targets).max() < 0.03


def test_odd_and_empty_tables(corpus, empty):
    """Every operator takes NULLs, clashing columns and tables without rows."""
    tokenizer, pieces = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    labels = corpus.select("doc_id", F.lit(1).alias("quality"))
    runs = {
        "lines": line_dedup.drop_shared_lines, "report": line_dedup.line_dedup_report, "copies": ngram_join.keep_one_of_each,
        "licences": licenses.scan_licenses, "packing": lambda d: packing.pack_documents(d, tokenizer),
        "languages": lambda d: languages.predict_languages(d, languages.fit_languages(d)),
        "mix": lambda d: mixing.mix(d, labels), "tokens": lambda d: token_counts.count_tokens(d, pieces),
        "prints": fingerprints.edit_robustness, "rules": quality_rules.apply_rules,
        "quality": lambda d: quality_classifier.rate_quality(d, labels, *quality_classifier.document_site(d)),
    }
    for name, run in runs.items():
        assert run(empty).count() == 0, name
        assert run(corpus).count() >= corpus.count() - 3, name
