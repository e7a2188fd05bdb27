import datetime as dt
import json

from pyspark.sql import functions as F

from streamviews.functions.ints import is_valid_int32, strict_int32
from streamviews.functions.json import json_object
from streamviews.functions.rows import record_text, stable_row_id
from streamviews.functions.times import elapsed_seconds, floor_to_width, utc_date


def test_row_ids_of_known_keys(spark):
    df = spark.createDataFrame(
        [("4580077b-c0e1-56db-8e9c-ea47a8330d87", "process"), ("4580077b-c0e1-56db-8e9c-ea47a8330d87", "operator")],
        "m string, t string",
    )
    got = [r[0] for r in df.select(stable_row_id(F.col("m"), F.col("t"))).collect()]
    assert got == ["f3b18d5ff77a9d263bc62b8e3569d82f", "974ebcd339d9847a5662a7dc19628069"]


def test_record_text_quoting(spark):
    rows = [
        ("a b", None, '("a b",)'),
        ("", "x,y", '("","x,y")'),
        ('q"t', "b\\s", '("q""t","b\\\\s")'),
        ("(p)", "tab\there", '("(p)","tab\there")'),
        ("plain", "ÄÖ", "(plain,ÄÖ)"),
    ]
    df = spark.createDataFrame([(a, b) for a, b, _ in rows], "a string, b string")
    got = [r[0] for r in df.select(record_text(F.col("a"), F.col("b"))).collect()]
    assert got == [want for _, _, want in rows]


def test_null_and_empty_keys_differ(spark):
    df = spark.createDataFrame([(None, "x"), ("", "x"), (None, "x")], "a string, b string")
    ids = [r[0] for r in df.select(stable_row_id(F.col("a"), F.col("b"))).collect()]
    assert ids[0] == ids[2] and ids[0] != ids[1]


def test_strict_int32(spark):
    # made-up sign-in ids, valid and invalid, for the test
    cases = {
        " 42": 42, "0042": 42, "+17": 17, "42\n": 42, "-2147483648": -(2**31), "2147483647": 2**31 - 1,
        "x": "bad", "": "bad", "12a": "bad", "4 2": "bad", "7.0": "bad", "3000000000": "bad",
        "٤٢": "bad", "99999999999999999999999": "bad", None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "u string")
    got = {r[0]: (r[2] if r[1] else "bad") for r in
           df.select("u", is_valid_int32(F.col("u")), strict_int32(F.col("u"))).collect()}
    assert got == cases


def test_time_helpers(spark):
    df = spark.createDataFrame([(dt.datetime(2019, 1, 1, 0, 0, 7, 500), dt.datetime(2019, 1, 1, 0, 5))],
                               "a timestamp, b timestamp")
    r = df.select(
        floor_to_width(F.col("a"), "5 seconds").alias("f"),
        elapsed_seconds(F.col("a"), F.col("b")).alias("e"),
        utc_date(F.col("a")).alias("d"),
    ).collect()[0]
    assert r.f == dt.datetime(2019, 1, 1, 0, 0, 5)
    assert abs(r.e - (300 - 7.0005)) < 1e-9
    assert r.d == dt.date(2019, 1, 1)


def test_json_keeps_nulls_and_microseconds(spark):
    df = spark.createDataFrame([("p", None, dt.datetime(2019, 1, 1, 0, 0, 4))], "k string, n bigint, t timestamp")
    doc = json.loads(df.select(json_object(F.col("k"), F.col("n"), F.col("t"))).collect()[0][0])
    assert doc == {"k": "p", "n": None, "t": "2019-01-01T00:00:04.000000+00:00"}


def test_record_text_matches_plain_python_on_random_keys(spark):
    import random

    def field(v):
        if v is None:
            return ""
        if v == "" or any(c in v for c in ' \t\n\x0b\f\r,()"\\'):
            return '"' + v.replace("\\", "\\\\").replace('"', '""') + '"'
        return v

    rnd = random.Random(11)
    alphabet = ['a', 'Z', '0', ' ', '\t', '\n', ',', '(', ')', '"', '\\', 'é', ' ', "'"]

    def word():
        if rnd.random() < 0.1:
            return None
        return "".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 6)))

    pairs = [(word(), word()) for _ in range(500)]
    df = spark.createDataFrame(pairs, "a string, b string")
    got = [r[0] for r in df.select(record_text(F.col("a"), F.col("b"))).collect()]
    assert got == ["(" + field(a) + "," + field(b) + ")" for a, b in pairs]
