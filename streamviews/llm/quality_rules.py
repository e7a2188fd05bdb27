"""Rules on the shape of texts, in Spark SQL functions only.

Besides fixed rules (too few words, too much repetition), a text's histogram
of character classes and its histogram of common words are compared with
those of all texts in its language by Jensen-Shannon distance.  A text that
lies too far off, and is long enough to tell, is not kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from streamviews.llm.corpus import read_corpus, store

SPACES = " \t\n\x0b\x0c\r"
SPACE_CLASS = r"[ \t-\r]"
SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 50
MOST_REPEATED = 0.5  # share of words in repeated 3-word windows
CLASSES_APART = 0.25  # distance of character classes beyond which a text fails
WORDS_APART = 0.75  # distance of common words beyond which a text fails
MIN_CHARS = 400  # characters from which the class histogram counts
MIN_COMMON = 40  # common words from which their histogram counts

# Frequent function words of English, German, French and Spanish.
COMMON_WORDS = (
    "the of and to in that is for "
    "der die und den das mit ist ein "
    "de la le et les des est pour "
    "el en los y del las un se"
).split()


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words_of(text: Column) -> Column:
    """The text's words, split at ASCII white space."""
    inner = F.trim(text, F.lit(SPACES))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, SPACE_CLASS + "+"))


def repeated_window_words(words: Column) -> Column:
    """Words that lie in a 3-word window found at least twice in the text.

    Windows are sorted by their hashes, so equal ones are neighbours; the
    places of those are sorted again and the words they cover counted once.
    """

    def count(words: Column) -> Column:
        def window(first: Column, i: Column) -> Column:
            return F.struct(F.xxhash64(first, F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("at"))

        def repeated(ordered: Column) -> Column:
            same = lambda x, i: F.get(ordered, i)["hash"] == x["hash"]
            return F.filter(ordered, lambda x, i: same(x, i + 1) | same(x, i - 1))

        def covered(at: Column) -> Column:
            steps = F.transform(at, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - p, F.lit(3))))
            return F.aggregate(steps, F.lit(0).cast("long"), lambda total, s: total + s)

        windows = F.sort_array(F.transform(F.slice(words, F.lit(1), F.size(words) - 2), window))
        return _let(windows, lambda n: _let(F.sort_array(F.transform(repeated(n), lambda x: x["at"])), covered))

    return _let(words, lambda w: F.when(F.size(w) < 4, F.lit(0).cast("long")).otherwise(count(w)))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(r"[^ \t-\r]"))
    return _let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))


def common_word_counts(words: Column) -> Column:
    """How often each of ``COMMON_WORDS`` occurs, in their order."""
    found = F.filter(words, lambda w: (F.length(w) <= 4) & F.lower(w).isin(COMMON_WORDS))
    line = F.concat(F.lit(" "), F.lower(F.array_join(found, "  ")), F.lit(" "))
    count = lambda s, w: (
        (F.length(s) - F.length(F.replace(s, F.lit(f" {w} "), F.lit("")))) / (len(w) + 2)
    ).cast("long")
    return _let(line, lambda s: F.array(*(count(s, w) for w in COMMON_WORDS)))


def measure(docs: DataFrame, id: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """Word, symbol and repetition counts of every row, and its histograms of
    character classes and common words.  A NULL text counts as empty."""
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    many = lambda pattern: F.regexp_count(F.col("body"), F.lit(pattern)).cast("long")
    rows = docs.select(F.col(id).cast("long").alias("doc_id"), F.col(lang).cast("string").alias("lang"), body.alias("body"))
    counted = rows.select(
        "doc_id", "lang",
        F.length("body").cast("long").alias("n_chars"),
        many(SPACE_CLASS).alias("n_spaces"),
        many(SYMBOLS).alias("n_symbols"),
        many("[A-Z]").alias("n_upper"),
        many("[0-9]").alias("n_digits"),
        many(r"[.,;:!?'\"()-]").alias("n_marks"),
        repeated_lines(F.col("body")).alias("n_dup_lines"),
        _let(
            words_of(F.col("body")),
            lambda w: F.struct(
                F.size(w).cast("long").alias("n_words"),
                repeated_window_words(w).alias("n_repeat_words"),
                common_word_counts(w).alias("common"),
            ),
        ).alias("words"),
    )
    others = F.col("n_chars") - F.col("n_spaces") - F.col("n_symbols") - F.col("n_upper") - F.col("n_digits") - F.col("n_marks")
    return counted.select(
        "doc_id", "lang", "n_chars", "words.n_words", (F.col("n_chars") - F.col("n_spaces")).alias("word_chars"),
        "n_symbols", "n_dup_lines", "words.n_repeat_words", "words.common",
        F.array("n_spaces", "n_symbols", "n_upper", "n_digits", "n_marks", others).alias("classes"),
    )


def language_references(measured: DataFrame) -> DataFrame:
    """Per language, the summed histograms of all its texts."""
    sums = lambda name, n: F.array(*(F.sum(F.get(F.col(name), F.lit(i))) for i in range(n)))
    return measured.groupBy(F.col("lang").alias("of_lang")).agg(
        sums("classes", 6).alias("all_classes"), sums("common", len(COMMON_WORDS)).alias("all_common")
    )


def distance(counts: Column, reference: Column) -> Column:
    """Jensen-Shannon distance (base 2, 0 to 1) of two histograms; 0 if one
    of them is empty."""
    total = lambda a: F.aggregate(a, F.lit(0).cast("double"), lambda t, x: t + x)
    part = lambda p, m: F.when(p > 0, p * F.log2(p / m)).otherwise(F.lit(0.0))

    def of(sizes: Column) -> Column:
        def term(a: Column, b: Column) -> Column:
            return _let(
                F.struct((a / sizes["a"]).alias("p"), (b / sizes["b"]).alias("q")),
                lambda s: (part(s["p"], (s["p"] + s["q"]) / 2) + part(s["q"], (s["p"] + s["q"]) / 2)) / 2,
            )

        return F.when((sizes["a"] > 0) & (sizes["b"] > 0), F.sqrt(F.greatest(F.lit(0.0), total(F.zip_with(counts, reference, term)))))

    return F.coalesce(_let(F.struct(total(counts).alias("a"), total(reference).alias("b")), of), F.lit(0.0))


def apply_rules(docs: DataFrame, id: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """Counts, distances and verdict of every row.

    ``base_failed``: fewer than 50 words, or over half of the words repeated.
    ``kept``: not failed, and neither histogram too far from its language's.
    Texts without a language are compared with each other.  Repeated rows are
    judged one by one; an empty table gives an empty result.
    """
    measured = store(measure(docs, id, text, lang), "quality-rules")
    references = language_references(measured)
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    common = F.aggregate("common", F.lit(0).cast("long"), lambda t, x: t + x)
    off = ((F.col("n_chars") >= MIN_CHARS) & (F.col("classes_apart") > CLASSES_APART)) | (
        (common >= MIN_COMMON) & (F.col("words_apart") > WORDS_APART)
    )
    return (
        measured.join(references, F.col("lang").eqNullSafe(F.col("of_lang")))
        .withColumn("classes_apart", distance(F.col("classes"), F.col("all_classes")))
        .withColumn("words_apart", distance(F.col("common"), F.col("all_common")))
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            failed.alias("base_failed"), (~failed & ~off).alias("kept"), "classes_apart", "words_apart",
        )
    )


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Quality rules applied to every document."""
    return apply_rules(read_corpus(spark, root))
