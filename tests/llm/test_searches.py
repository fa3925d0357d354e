"""Hard negatives, spelling variants and language-model scores against brute-force versions, on made-up rows."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sentiframe.llm import hard_negatives, language_model, spelling_variants

VECTORS = "vec_id long, label int, embedding array<float>, row string"


def expected_negatives(rows, is_anchor, positives, negatives, window):
    best = {}
    for vec_id, label, vector, _ in rows:
        if None in (vec_id, label, vector) or any(x is None or not math.isfinite(x) for x in vector):
            continue
        entry = (label, [math.floor(256 * float(np.float32(x))) for x in vector])
        best[vec_id] = min(best.get(vec_id, entry), entry)

    def score(a, b):
        return sum(x * y for x, y in zip(best[a][1], best[b][1]))

    found = set()
    for a in filter(is_anchor, best):
        ranked = sorted((i for i in best if i != a), key=lambda i: (-score(a, i), i))
        for p in [i for i in ranked if best[i][0] == best[a][0]][:positives]:
            near = [i for i in ranked if best[i][0] != best[a][0] and window[0] * score(a, p) <= 100 * score(a, i) <= window[1] * score(a, p)]
            found |= {(a, p, rank, i, score(a, p), score(a, i)) for rank, i in enumerate(near[:negatives], 1)}
    return found


def test_hard_negatives(spark, monkeypatch):
    """Several blocks, ties, repeated rows, shorter vectors and rows that take no part."""
    monkeypatch.setattr(hard_negatives, "VECTOR_BLOCK", 60)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 10)
    draw = np.random.default_rng(3)
    rows = [(i, int(draw.integers(0, 3)), [float(x) for x in draw.integers(-3, 4, 5) / 8], "x") for i in range(-20, 280)]
    rows += rows[:9] + [(7, 0, [1.0] * 5, "x"), (500, None, [1.0] * 5, "x"), (None, 1, [1.0] * 5, None), (510, 1, None, "x"),
                        (520, 1, [1.0, None], "x"), (530, 1, [1.0, float("nan")], "x"), (540, 1, [float("inf")], "x"), (550, 1, [0.5, 0.5], "x"), (560, 2, [], "x")]
    vectors = hard_negatives.prepare(spark.createDataFrame(rows, VECTORS))
    got = {tuple(r) for r in hard_negatives.mine(vectors, F.col("vec_id") % 10 == 0, 3, 4).collect()}
    assert got == expected_negatives(rows, lambda i: i % 10 == 0, 3, 4, (30, 90)) and len(got) > 100
    empty = hard_negatives.prepare(spark.createDataFrame([], VECTORS))
    assert hard_negatives.mine(empty, F.col("vec_id") % 10 == 0).count() == 0


def one_edit_apart(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("cell", [8192, 20])
def test_spelling_variants(spark, monkeypatch, cell):
    """Also with cells so small that most searches cross them."""
    monkeypatch.setattr(spelling_variants, "CELL", cell)
    monkeypatch.setattr(spelling_variants, "LEAF", 4)
    draw = np.random.default_rng(4)
    words = {"".join(draw.choice(list("abcé"), int(draw.integers(6, 9)))) for _ in range(300)} | {"a" * 300, "a" * 299, "b" * 150 + "a" * 150}
    counts = {word: int(draw.choice([1, 5, 6, 30, 200, 2000])) for word in sorted(words)}
    table = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(4)
    got = {r.word: tuple(r)[1:] for r in spelling_variants.group_variants(table).collect()}
    forms = {}
    for word in counts:
        near = [other for other in counts if one_edit_apart(word, other)]
        best = min(near, key=lambda other: (-counts[other], other), default=None)
        if best and counts[best] >= 5 * counts[word]:
            forms[word] = best
        assert (got[word][0], got[word][3]) == (forms.get(word), len(near))
        assert (got[word][2], got[word][4]) == (counts[word], counts.get(forms.get(word)))
    for word in counts:
        root = word
        while root in forms:
            root = forms[root]
        assert got[word][1] == root
    assert len(got) == len(counts) and len(forms) > 20


def test_word_counts(spark):
    texts = [(1, "Lettre, LETTRE lettre's été-lettre x" * 2), (2, None), (3, ""), (4, "ÉTUDES études Études"), (5, "études " * 5)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    words = docs.select(F.explode(spelling_variants.letter_runs(F.col("text"))).alias("word"))
    assert {tuple(r) for r in spelling_variants.count_words(words).collect()} == {("lettre", 7), ("études", 6)}
    assert spelling_variants.group_variants(spelling_variants.count_words(words.limit(0))).count() == 0


@pytest.mark.parametrize("order", [1, 2, 3])
def test_language_model(spark, monkeypatch, order):
    """Several blocks and shards; a score is the sum over tokens of smoothed probabilities."""
    monkeypatch.setattr(language_model, "BLOCK_TOKENS", 150)
    monkeypatch.setattr(language_model, "SHARD_GRAMS", 400)
    draw = np.random.default_rng(6)
    texts = [" ".join(f"w{i}" for i in draw.zipf(1.5, int(draw.integers(1, 60))) % 40) for _ in range(80)]
    texts += [None, "", " \n\t ", "A b", "a B", "a b É é", "w1 " * 700, texts[0], texts[0]]
    rows = [(i, text, "old") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(3)
    got = {r.doc_id: r for r in language_model.score_texts(docs, F.col("doc_id") % 4 == 0, order=order, prior=2.0).collect()}

    tokens = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None] for t in texts]
    learned = [t for i, t in enumerate(tokens) if i % 4]
    counts = Counter(tuple(t[i : i + n]) for t in learned for n in range(1, order + 1) for i in range(len(t) - n + 1))
    total, distinct = sum(map(len, learned)), sum(len(g) == 1 for g in counts)

    def chance(gram):
        if len(gram) == 1:
            return (counts[gram] + 1) / (total + distinct + 1)
        return (counts[gram] + 2.0 * chance(gram[1:])) / (counts[gram[:-1]] + 2.0)

    for i, t in enumerate(tokens):
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i % 4 == 0, len(t), sum(counts[(w,)] > 0 for w in t), total)
        assert r.base_score == pytest.approx(sum(math.log10(chance((w,))) for w in t))
        assert r.score == pytest.approx(sum(math.log10(chance(tuple(t[max(0, k + 1 - order) : k + 1]))) for k in range(len(t))))
    assert language_model.score_texts(docs.limit(0), F.lit(False)).count() == 0
