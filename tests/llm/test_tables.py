"""The corpus operators on small made-up tables with odd rows, against brute-force versions."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sentiframe.llm import (
    exact_dedup, html_extraction, line_dedup, mixing, near_dedup, packing, quality_classifier, quality_rules, toxicity,
    warc,
)
from sentiframe.sources.storage import new_folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed, n, size=400):
    return [f"w{i}" for i in np.random.default_rng(seed).integers(0, size, n)]


def changed(text, places):
    parts = text.split(" ")
    for place in places:
        parts[place] = f"new{place}"
    return " ".join(parts)


BASE = " ".join(words(1, 300, 10**6))
TEXTS = [
    None, "", " \n\t", "one", "one two  three\n\none two three one two three", BASE, BASE.replace(" ", "\n"),
    changed(BASE, [10]), changed(BASE, [10, 150]), " ".join(words(2, 60)), "a b c\nd e f\na b c\n" * 20, "x" * 5000,
    "é$ %% *** && | <b>", " ".join(words(3, 5000)), "Ab cd ef gh ij", "aB cd ef gh ij", "lone \x1f sep\x85arator",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None, ["s1", "s2", None][i % 3], len(t or "")) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_measurements(docs, empty):
    clashing = docs.withColumn("n_words", F.lit("old"))
    book = {r.doc_id: r for r in quality_rules.ledger(clashing).collect()}
    for i, text in enumerate(TEXTS):
        found = WORD.findall(text or "")
        windows = list(zip(found, found[1:], found[2:]))
        counts = Counter(windows)
        covered = {at + k for at, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        expected = (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")),
                    len(lines) - len(set(lines)), len(covered))
        r = book[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
    assert quality_rules.ledger(empty).count() == 0


def test_policies_and_ablations(docs):
    book = quality_rules.ledger(docs)
    for version, rules in quality_rules.POLICIES.items():
        rows = quality_rules.apply_policy(book, version).collect()
        bits = [r.failed_rules & quality_rules.policy_mask(rules) for r in rows]
        assert [r.kept for r in rows] == [b == 0 for b in bits]
        for r in quality_rules.ablations(book, version).collect():
            bit = quality_rules.policy_mask([r.rule])
            assert (r.n_failed, r.n_only_this_rule) == (sum(b & bit > 0 for b in bits), bits.count(bit))


@pytest.mark.parametrize("weak", [False, True])
def test_exact_duplicates(docs, weak):
    """Also with a digest so weak that most different texts share it."""
    digest = F.length(exact_dedup.normalized(F.col("text"))) % 3 if weak else None
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_duplicates(docs, digest=digest).collect()}
    bodies = [re.sub(r"[\x20\x09-\x0D]", "", t or "") for t in TEXTS]
    for i, body in enumerate(bodies):
        group = [k for k, other in enumerate(bodies) if other == body]
        keep = min(group, key=lambda k: (-len(TEXTS[k] or ""), k))
        assert got[i] == (keep, len(group), keep == i)


def test_exact_duplicates_across_runs(spark, docs):
    store = new_folder(spark, "digests")
    exact_dedup.exact_duplicates(docs.where("doc_id = 5"), store=store).collect()
    later = exact_dedup.exact_duplicates(docs.where("doc_id = 6"), store=store).first()
    assert (later.keep_id, later.group_size, later.kept) == (5, 2, False)


def test_repeated_lines(spark, empty):
    lines = [" ".join(words(i, 30, 60)) for i in range(20)]
    lines += [changed(line, [3]) for line in lines] + [changed(line, [3, 7, 9, 11]) for line in lines] + ["a b", "b a", "A b"]
    order = np.random.default_rng(5).permutation(len(lines))
    texts = ["\n".join(lines[i] for i in order[at : at + 7]) + "\n \n" for at in range(0, len(lines), 7)] + [None, ""]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("n_removed", F.lit("old"))
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(table).collect()}
    earlier = []
    for i, text in enumerate(texts):
        left = []
        for line in (text or "").split("\n"):
            found = set(WORD.findall(line))
            if not found or not any(5 * len(found & other) >= 4 * len(found | other) for other in earlier):
                left.append(line)
            if found:
                earlier.append(found)
        assert got[i] == (None if text is None else "\n".join(left))
    assert line_dedup.remove_repeated_lines(empty).count() == 0


def test_near_duplicates(docs, empty):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.similar_components(docs, similarity=85).collect()}
    sets = []
    for text in TEXTS:
        found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set())
    roots = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for k, b in enumerate(sets):
                if a and 100 * len(a & b) >= 85 * len(a | b):
                    roots[i] = min(roots[i], roots[k])
    assert got == {i: (len(s), roots[i]) for i, s in enumerate(sets)}
    assert near_dedup.similar_components(empty).count() == 0


def test_near_duplicates_within_a_crowd(spark, monkeypatch):
    """Made-up copies of one text, all 0.816 similar to each other; only texts 2n and 2n + 1 are more so, at 0.873."""
    monkeypatch.setattr(near_dedup, "BLOCK", 100)
    rows = []
    for i in range(400):
        parts = BASE.split(" ")
        for slot in range(6):
            parts[20 + 40 * slot] = f"pair{i // 2}" if slot < 2 else f"own{i}"
        rows.append((i, " ".join(parts)))
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    got = {r.doc_id: r.component_id for r in near_dedup.similar_components(table, similarity=85).collect()}
    assert got == {i: i - i % 2 for i in range(400)}


def test_corpus_keeps_one_of_two_near_copies(spark):
    """Six changed words leave the texts 0.816 similar."""
    table = spark.createDataFrame([(1, BASE), (2, changed(BASE, range(20, 260, 40)))], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.drop_near_copies(spark, table, "").collect()] == [1]


def test_mixing(spark, docs, empty):
    sizes = spark.createDataFrame([("a", 100), ("b", 10), ("c", 1000), (None, 50)], "source string, size long")
    targets = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # b and the null source stop at three times their size; a and c share the rest 1 : 3, and a stops too.
    assert targets == {"a": pytest.approx(245), "b": 30, "c": pytest.approx(735), None: pytest.approx(150)}
    mixed = mixing.mix(docs)
    assert mixed.schema == docs.schema
    assert sorted(map(str, mixed.collect())) == sorted(map(str, mixing.mix(docs).collect()))
    assert mixing.mix(empty).count() == 0


def test_packing(docs, empty):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    placed = packing.pack(docs, file)
    rows = placed.collect()
    ids = [tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for t in TEXTS]
    sequences = {r.sequence_id: r.input_ids for r in packing.sequences(docs, placed, file).collect()}
    covered = Counter()
    for r in rows:
        piece = ids[r.doc_id][r.start : r.start + r.length]
        assert sequences[r.sequence_id][r.offset : r.offset + r.length] == piece
        covered[r.doc_id] += r.length
    assert covered == {i: len(t) for i, t in enumerate(ids)}
    assert sum(map(len, sequences.values())) == sum(map(len, ids)) and max(map(len, sequences.values())) <= 2048
    assert packing.pack(empty, file).count() == 0


def test_packing_copies_and_special_tokens(spark):
    """A mix repeats rows; the text of a special token counts as that token."""
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = {1: "one two", 2: "a <|endoftext|> b<|endoftext|>", 3: "<|endoftext|>"}
    docs = spark.createDataFrame([(i, texts[i]) for i in (1, 1, 2, 3, 3, 3)], "doc_id long, text string").repartition(2)
    ids = {i: Tokenizer.from_file(file).encode(t, add_special_tokens=False).ids + [0] for i, t in texts.items()}
    assert ids[3] == [50256, 0]
    placed = packing.pack(docs, file)
    (tokens,) = [r.input_ids for r in packing.sequences(docs, placed, file).collect()]
    assert len(tokens) == sum(len(ids[i]) for i in (1, 1, 2, 3, 3, 3))
    for r in placed.collect():
        assert tokens[r.offset : r.offset + r.length] == ids[r.doc_id]


def test_toxic_filter_leaves_other_columns_alone(spark):
    """Large whole numbers beside nulls stay exact."""
    model = toxicity.Model(np.array(sorted(toxicity.word_features("gromflick")), dtype=np.uint32), np.ones(len(toxicity.word_features("gromflick"))), -3.0)
    rows = [(9007199254740993, "fine words", None), (None, None, 9007199254740993), (3, "a gromflick", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score long").coalesce(1)
    assert [tuple(r) for r in toxicity.remove_toxic(docs, None, model).collect()] == rows[:2]


def test_archives(spark):
    html = ["<p>é</p>" * 50, None, "", "short", "short", "<p>é</p>" * 50, "\r\n\r\n" * 40]
    pages = spark.createDataFrame([(i - 2, None if i % 2 else "http://a/ü b\n", h) for i, h in enumerate(html)],
                                  "page_id long, url string, html string")
    rows = {r.page_id + 2: r for r in warc.read_archives(warc.write_archives(pages, new_folder(spark, "warc"))).collect()}
    for i, text in enumerate(html):
        data, r = (text or "").encode(), rows[i]
        assert (r.payload_bytes, r.payload_digest, r.intact) == (len(data), hashlib.sha256(data).hexdigest(), True)
        assert (r.record_type, r.refers_to) == (("revisit", -2) if i == 5 else ("response", None))
        assert bytes(r.payload) == (b"" if i == 5 else data)
    assert warc.read_archives(warc.write_archives(pages.limit(0), new_folder(spark, "warc"))).count() == 0


def test_main_text():
    model = html_extraction.train(html_extraction.labelled_pages())
    right = total = 0
    for page, labels in html_extraction.labelled_pages(100, seed=99):
        texts = [b.text for b in html_extraction.blocks(page)]
        total += 1
        right += html_extraction.main_text(page, model) == " ".join(t for t, keep in zip(texts, labels) if keep)
    assert right / total > 0.9
    page = '<nav><a href="/">Home</a></nav><article><h1>A&amp;B</h1><p>One <b>t</b>wo<br>three.<script>"</p>"</script></article>'
    assert html_extraction.main_text(page, model) == "A&B One two three."
    assert html_extraction.main_text(None, model) == html_extraction.main_text("<p", model) .replace("<p", "") == ""


def test_formulas_and_unclosed_drawings_keep_the_text():
    page = "<p>If <math><mi>x</mi><mo>=</mo><mn>2</mn></math> then<svg><path d='M0'> so.</p><object>Else</object><script>no"
    assert [b.text for b in html_extraction.blocks(page)] == ["If x=2 then", "so.", "Else"]


def test_share_of_letters_at_every_length():
    for times in (10, 1000):
        assert quality_classifier.content_view("ab\tc\r\n\u00a0d. " * times)[1] == pytest.approx(0.4)


def test_classifiers_on_held_out_documents(spark):
    """Made-up documents: toxic ones hold an invented swear word, poor ones are full of symbols."""
    rows, labels = [], []
    for i in range(600):
        toxic, good = i % 7 == 0, i % 3 > 0
        found = words(i, 60, 3000) + ["gromflick"] * toxic
        rows.append((i, " ".join(found if good else [w + "###" for w in found]), None, "s", 0))
        labels.append((i, int(good), int(toxic)))
    rows.append((600, None, None, None, None))
    table, known = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score(table, toxicity.fit(*toxicity.sample(table, known))).collect()}
    held = [r.doc_id for r in table.where(toxicity.held_out(F.col("doc_id"))).where("doc_id < 600").collect()]
    toxic, clean = [scores[i] for i in held if i % 7 == 0 and i % 3], [scores[i] for i in held if i % 7]
    assert np.mean([t > c for t in toxic for c in clean]) > 0.95 and 0 <= scores[600] < 0.5
    models, prior = quality_classifier.train(table, known)
    part = quality_classifier.views(table).toPandas()
    views = {view: np.array(part[view].tolist()) for view in quality_classifier.VIEWS}
    quality = dict(zip(part["doc_id"], quality_classifier.combined(models, views, prior)))
    assert np.mean([(quality[i] >= 0.5) == (i % 3 > 0) for i in held]) > 0.95
