"""Golden cases for each text-analysis stage."""

import pytest
from pyspark.sql import functions as F

from sentiframe.functions import text as T
from sentiframe.functions.labels import parse_label


def _one(spark, expr, value, schema="x string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("x")).alias("y")).first().y


TOKENS = [
    ("The Director's cut", ["the", "director", "cut"]),
    ("don't re-watch", ["don't", "re", "watch"]),
    ("8.5/10, 1,000 times", ["8.5", "10", "1,000", "times"]),
    ("bad.Really<br />bad", ["bad.really", "br", "bad"]),
    ("Café a_b ___ x.1", ["café", "a_b", "x", "1"]),
    ("İSTANBUL ΟΔΟΣ", ["istanbul", "οδοσ"]),
    ("映画は面白かった", ["映", "画", "は", "面", "白", "か", "っ", "た"]),
    ("great 👍 film…really", ["great", "film", "really"]),
    ("JOHN’S and MARY＇S", ["john", "and", "mary"]),
    ("a1b2 x:y 3;4 5:6", ["a1b2", "x:y", "3;4", "5", "6"]),
    (None, []),
    ("   ", []),
]


@pytest.mark.parametrize("text,expected", TOKENS)
def test_tokenize(spark, text, expected):
    assert _one(spark, T.tokenize, text) == expected


def test_long_words_are_cut_into_pieces(spark):
    rows = spark.createDataFrame([("a1" * 50000,), ("a." * 50000,), ("1," * 50000,)], "x string")
    out = rows.select(T.tokenize(F.col("x")).alias("t")).collect()
    for row in out:
        assert all(len(w) <= 255 for w in row.t)
        assert len(row.t) >= 390
    assert "".join(out[0].t) == "a1" * 50000


def test_stopwords_keep_positions(spark):
    df = spark.createDataFrame([(["the", "film", "is", "not", "good"],)], "x array<string>")
    got = df.select(T.remove_stopwords(F.col("x")).alias("y")).first().y
    assert got == [None, "film", None, None, "good"]


STEMS = [
    ("caresses", "caress"), ("ponies", "poni"), ("movies", "movi"), ("feed", "feed"),
    ("agreed", "agre"), ("hopping", "hop"), ("filing", "file"), ("happy", "happi"),
    ("relational", "relat"), ("generalizations", "gener"), ("controlling", "control"),
    ("house", "hous"), ("please", "plea"), ("worse", "wor"), ("us", "us"), ("ay", "ay"),
    ("ties", "ti"), ("sky", "sky"), ("bus", "bu"), ("falling", "fall"), ("hissing", "hiss"),
    ("fizzed", "fizz"), ("failing", "fail"), ("conflated", "conflat"), ("troubled", "troubl"),
    ("sized", "size"), ("rational", "ration"), ("electrical", "electr"), ("adoption", "adopt"),
    ("sensational", "sensat"), ("triplicate", "triplic"), ("hopefulness", "hope"),
    ("probate", "probat"), ("rate", "rate"), ("cease", "cea"), ("controll", "control"),
    ("roll", "roll"), ("syzygy", "syzygi"), ("sayyid", "sayyid"), ("bowdlerize", "bowdler"),
    ("1,000", "1,000"), ("café", "café"),
]


@pytest.mark.parametrize("word,expected", STEMS)
def test_stem(spark, word, expected):
    df = spark.createDataFrame([([word, None],)], "x array<string>")
    assert df.select(T.stem(F.col("x")).alias("y")).first().y == [expected, None]


SHINGLES = [
    (["good", "film"], ["good", "good film", "film"]),
    ([None, "good"], ["_ good", "good"]),
    (["good", None, None], ["good", "good _", "good _ _"]),
    ([None, "film", None, None, "good"],
     ["_ film", "_ film _", "_ film _ _", "film", "film _", "film _ _", "film _ _ good",
      "_ _ good", "_ good", "good"]),
    ([None, None], []),
    ([], []),
    # A slot holding "_" itself is a real term, unlike a gap.
    ([None, "_"], ["_ _", "_"]),
    (["_", None, None], ["_", "_ _", "_ _ _"]),
    (["a", "b", "c", "d", "e"],
     ["a", "a b", "a b c", "a b c d", "b", "b c", "b c d", "b c d e", "c", "c d", "c d e", "d", "d e", "e"]),
]


@pytest.mark.parametrize("stems,expected", SHINGLES)
def test_shingle(spark, stems, expected):
    df = spark.createDataFrame([(stems,)], "x array<string>")
    assert df.select(T.shingle(F.col("x")).alias("y")).first().y == expected


ANALYZED = [
    ("good film", ["good", "good film", "film"]),
    ("not good", ["_ good", "good"]),
    ("good it is", ["good", "good _", "good _ _"]),
    ("the film is not good",
     ["_ film", "_ film _", "_ film _ _", "film", "film _", "film _ _", "film _ _ good",
      "_ _ good", "_ good", "good"]),
    ("good it is not the film",
     ["good", "good _", "good _ _", "good _ _ _", "_ _ _ film", "_ _ film", "_ film", "film"]),
    ("It's worse", ["_ wor", "wor"]),
    ("it is the", []),
    ("?!", []),
    (None, []),
]


@pytest.mark.parametrize("text,expected", ANALYZED)
def test_analyze(spark, text, expected):
    assert _one(spark, T.analyze, text) == expected


def test_term_counts(spark):
    df = spark.createDataFrame([(["b", "a", "b", "c", "b"],), ([],)], "x array<string>")
    rows = df.select(T.term_counts(F.col("x")).alias("y")).collect()
    assert [(r.term, r.n) for r in rows[0].y] == [("a", 1), ("b", 3), ("c", 1)]
    assert rows[1].y == []


LABELS = [
    ("1", 1.0), ("0", 0.0), ("1.0", 1.0), ("0.0", 0.0), ("1.00", 1.0), (" 1", 1.0),
    ("1 ", 1.0), (" 0 ", 0.0), ("1\t", 1.0), ("pos", None), ("neg", None),
    ("positive", None), ("2", None), ("-1", None), ("NaN", None), ("O", None), ("", None),
    (None, None), ("1\n", None),
]


@pytest.mark.parametrize("raw,expected", LABELS)
def test_parse_label(spark, raw, expected):
    assert _one(spark, parse_label, raw) == expected


def test_katakana_and_format_characters(spark):
    texts = ["スーパー ストーリー", "soft\u00adhyphen", "a\u200db", "zero\u200bwidth"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[0] for r in df.orderBy("i").select(T.tokenize(F.col("t"))).collect()]
    assert got == [["スーパー", "ストーリー"], ["soft\u00adhyphen"], ["a\u200db"], ["zero", "width"]]
