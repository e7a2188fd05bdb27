"""A small corpus with odd rows.  All texts are made up for the tests."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, words string"


@pytest.fixture(scope="session")
def corpus_rows():
    """Texts with shared lines, exact and near copies, licence notices, very
    long and very short ones, repeated rows, and NULLs in every column.  The
    column ``words`` clashes with names used inside the operators."""
    draw = random.Random(7)
    vocabulary = ["the", "of", "and", "to", *("".join(draw.choices("abcdefghiklmnoprstu", k=draw.randint(2, 8))) for _ in range(900))]
    line = lambda n: " ".join(draw.choices(vocabulary, k=n)).capitalize() + "."
    texts = ["\n".join(line(draw.randint(5, 20)) for _ in range(draw.randint(3, 9))) for _ in range(40)]
    texts[3] = texts[3] + "\nReleased under the MIT License."
    texts[4] = "\n  SHARED passage of a footer \n" + texts[4]
    texts[5] = texts[5] + "\nshared passage of a footer\nshared passage of a footer"
    texts[7] = texts[6]
    words = " ".join(line(30) for _ in range(6)).split()
    texts[8], texts[9] = " ".join(words), " ".join([*words[:90], "changed", *words[91:]])
    texts[10] = " ".join(line(12) for _ in range(900))
    texts += ["", " \t\n", "a", "Zwölf Boxkämpfer jagen Виктор 日本語 🎉  <|endoftext|>", "one two three\r\nfour", "### $$$ " * 80, None, None]
    rows = [(i, t, ["en", "de", None][i % 3], "s1" if i % 4 else None, None if t is None else len(t), "x") for i, t in enumerate(texts)]
    return [*rows, rows[2], (None, texts[11], None, None, None, None)]


@pytest.fixture(scope="session")
def corpus(spark, corpus_rows):
    return spark.createDataFrame(corpus_rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
