"""Licence statements in documents.

An Aho-Corasick automaton finds notice phrases ("mit license") and identifier
tags in one pass over a text's words.  The licence expression behind a tag
("MIT OR (GPL-2.0-only WITH Classpath-exception-2.0)") is parsed with a
shunting-yard parser and evaluated to how freely it lets a text be used.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from streamviews.llm.corpus import read_corpus

BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# Further notices, as sequences of words, and the label of each.
PHRASES = {
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "bsd license": "bsd",
    "isc license": "isc",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "cc by 4 0": "cc-by",
    "cc0 1 0": "cc0",
    "public domain": "public-domain",
    "all rights reserved": "proprietary",
}
TAG = "spdx license identifier"
# How freely a text under a licence may be used, from 0 to 1.
OPENNESS = {
    "cc0": 1.0, "public-domain": 1.0, "mit": 0.9, "isc": 0.9, "bsd": 0.9, "apache": 0.9, "cc-by": 0.8,
    "mpl": 0.6, "lgpl": 0.5, "cc-by-sa": 0.5, "gpl": 0.3, "agpl": 0.2, "cc-by-nc": 0.1, "proprietary": 0.0,
}
# Starts of licence identifiers, the longest that fits counts.
IDENTIFIERS = {
    "mit": "mit", "isc": "isc", "bsd": "bsd", "0bsd": "bsd", "apache": "apache", "mpl": "mpl", "gpl": "gpl",
    "lgpl": "lgpl", "agpl": "agpl", "cc0": "cc0", "unlicense": "public-domain", "cc-by-nc": "cc-by-nc",
    "cc-by-sa": "cc-by-sa", "cc-by": "cc-by",
}
PRECEDENCE = {"or": 1, "and": 2, "with": 3}
EXCEPTION_BONUS = 0.2  # what an exception opens up

_EXPRESSION = re.compile(r"spdx-license-identifier[ \t]*:?[ \t]*([^\r\n]*)", re.IGNORECASE)
_VERSION = re.compile(r"-v?\d[\d.]*(-only|-or-later)?\+?$")
_TOKEN = re.compile(r"[()]|[A-Za-z0-9][A-Za-z0-9.+-]*")
_WORDS_ONLY = bytes(c if 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A or c >= 0x80 else 0x20 for c in range(256))


def identifier_label(name: str) -> str:
    """The licence family of an identifier: one of the known labels, or for
    any other licence its identifier without the version."""
    name = name.lower()
    fits = [k for k in IDENTIFIERS if name == k or name.startswith((k + "-", k + "v"))]
    return IDENTIFIERS[max(fits, key=len)] if fits else _VERSION.sub("", name)


def to_postfix(expression: str) -> list[str]:
    """Shunting-yard: the expression's operands and operators in postfix
    order.  Reading stops where the text no longer continues an expression,
    so prose behind an identifier does no harm."""
    out: list[str] = []
    operators: list[str] = []
    operand_next = True
    for token in _TOKEN.findall(expression):
        word = token.lower()
        if word in PRECEDENCE:
            if operand_next:
                break
            while operators and operators[-1] != "(" and PRECEDENCE[operators[-1]] >= PRECEDENCE[word]:
                out.append(operators.pop())
            operators.append(word)
            operand_next = True
        elif token == "(":
            if not operand_next:
                break
            operators.append(token)
        elif token == ")":
            if operand_next or "(" not in operators:
                break
            while operators[-1] != "(":
                out.append(operators.pop())
            operators.pop()
        else:
            if not operand_next:
                break
            out.append(token)
            operand_next = False
    if operand_next:  # an operator without its right side
        while operators and operators[-1] == "(":
            operators.pop()
        if operators:
            operators.pop()
    return out + [o for o in reversed(operators) if o != "("]


def evaluate(expression: str) -> tuple[set[str], float] | None:
    """Labels in an expression, and its openness: of alternatives the best,
    of joint terms the worst, of a licence with an exception a little more.
    None for an expression without a licence."""
    found: list[tuple[set[str], float]] = []
    for token in to_postfix(expression):
        if token in PRECEDENCE:
            if len(found) < 2:
                break
            (more, right), (labels, left) = found.pop(), found.pop()
            if token == "with":  # what follows names an exception, not a licence
                found.append((labels, min(1.0, left + EXCEPTION_BONUS)))
            else:
                found.append((labels | more, max(left, right) if token == "or" else min(left, right)))
        else:
            label = identifier_label(token)
            found.append(({label}, OPENNESS.get(label, 0.0)))
    return found[-1] if found else None


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in [*BASE_PHRASES, *PHRASES, TAG]:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan(text: str) -> tuple[int, int, int | None, int | None, str, str, float]:
    """n_words, n_base, first_word, last_word, base_labels, labels, score."""
    words = text.encode().lower().translate(_WORDS_ONLY).split()
    line = f" {b' '.join(words).decode()} "
    starts: list[int] = []
    base: set[str] = set()
    labels: set[str] = set()
    open_to: list[float] = []
    tagged, counted, word = False, 0, 0
    for end, phrase in _automaton().iter(line):
        if phrase == TAG:
            tagged = True
            continue
        label = BASE_PHRASES.get(phrase)
        if label:
            begin = end - len(phrase) - 1
            # Notices come by their ends; one may begin before the last one counted.
            word += line.count(" ", counted, begin) if begin >= counted else -line.count(" ", begin, counted)
            counted = begin
            starts.append(word)
            base.add(label)
        labels.add(label or PHRASES[phrase])
        open_to.append(OPENNESS[label or PHRASES[phrase]])
    for expression in _EXPRESSION.findall(text) if tagged else ():
        if result := evaluate(expression):
            labels |= result[0]
            open_to.append(result[1])
    return (
        len(words), len(starts), min(starts, default=None), max(starts, default=None),
        ",".join(sorted(base)), ",".join(sorted(labels)), min(open_to, default=0.0),
    )


def scan_licenses(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Licence statements of every row.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` cover the
    notices of the MIT, Apache and general public licences; ``labels`` adds
    other notices and identifier tags.  ``score`` is the openness of the
    strictest statement, 0 without one.  NULL texts have no words.
    """
    schema = (
        "doc_id long, n_words long, n_base long, first_word long, last_word long, "
        "base_labels string, labels string, score double"
    )
    types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [scan(t or "") for t in batch.column(1).to_pylist()]
            columns = zip(*rows, strict=True) if rows else [[]] * len(types)
            arrays = [pa.array(list(c), t) for c, t in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], names=names)

    return docs.select(F.col(id).cast("long").alias("doc_id"), text).mapInArrow(run, schema)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence statements of every document."""
    return scan_licenses(read_corpus(spark, root))
