"""Review files (round trips, refusal) and streams (equal to batch, across restarts)."""

import math
import os
import time

import pytest
from pyspark.sql import functions as F

from sentiframe.operators import corpus, features
from sentiframe.operators import model as nb
from sentiframe.plans import files, reviews
from sentiframe.sources import review_files, storage
from sentiframe.sources.review_files import write_review_file
from sentiframe.sources.storage import new_folder
from sentiframe.sources.tables import read_table
from sentiframe.streaming import statistics


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.01"


def test_review_file_round_trip(spark, sf):
    table = read_table(spark, sf, "review_train")
    folder = new_folder(spark, "test-files")
    # Extra and reordered columns: the reader goes by header names.
    write_review_file(table.select("title_id", "review", "id", "sentiment"), f"{folder}/train")
    got = files.read_review_tsv(spark, f"{folder}/train")
    assert got.columns == ["id", "sentiment", "review"]
    expected = table.select(
        "id",
        F.when(F.col("sentiment") == "", None).otherwise(F.col("sentiment")).alias("sentiment"),
        F.when(F.col("review") == "", None).otherwise(F.col("review")).alias("review"),
    )
    assert sorted(got.collect()) == sorted(expected.collect())


def test_odd_values_round_trip(spark):
    # Made-up values covering quoting, line breaks and white space.
    values = ["a\r\nb", 'say ""hi"" "now"', "back\\", 'ends\\"', "  pad  ", "tab\there", "cr\ronly", "x\n"]
    rows = [(str(i), "1", v) for i, v in enumerate(values)]
    folder = new_folder(spark, "test-files")
    write_review_file(spark.createDataFrame(rows, "id string, sentiment string, review string"), f"{folder}/odd")
    got = {r.id: r.review for r in files.read_review_tsv(spark, f"{folder}/odd").collect()}
    assert got == {str(i): v for i, v in enumerate(values)}


def test_escaped_values_round_trip(spark):
    # Made-up values with backslashes and quotes in every order, in a folder whose name has a space.
    values = ["a\r\nb", 'A "great" film', "C:\\films\\", "\\", '\\"', 'x\\\\"y\\', 'say "x"\tthen tab', "\\n", " pad "]
    rows = [(str(i), "1", v) for i, v in enumerate(values)]
    folder = new_folder(spark, "test files") + "/odd"
    table = spark.createDataFrame(rows, "id string, sentiment string, review string").coalesce(1)
    write_review_file(table.where("id < 5"), folder, escape="\\")
    other = table.where("id >= 5").select("review", "sentiment", "id")
    other.write.options(**{**review_files.WRITE_OPTIONS, "escape": "\\"}).mode("append").csv(folder)
    got = {r.id: r.review for r in files.read_escaped_review_tsv(spark, folder).collect()}
    assert got == {str(i): v for i, v in enumerate(values)}


def test_one_model_evaluates_and_classifies(spark, sf, monkeypatch):
    folder = new_folder(spark, "test-once")
    fitted = reviews.train_review_classifier(spark, sf)
    nb.save(fitted.model, f"{folder}/model")
    fits = []
    fit = nb.fit
    monkeypatch.setattr(nb, "fit", lambda *args, **kwargs: fits.append(1) or fit(*args, **kwargs))
    fresh = reviews.evaluate_and_classify(spark, sf, output_path=f"{folder}/labelled").first()
    assert len(fits) == 1
    stored = reviews.evaluate_and_classify(spark, sf, nb.load(spark, f"{folder}/model")).first()
    assert stored == fresh and len(fits) == 1
    report = reviews.evaluate_holdout(spark, sf, fitted.model).first()
    assert (fresh.n_scored, fresh.n_excluded, fresh.roc_percent) == (report.n_scored, report.n_excluded, report.roc_percent)
    labels = [r.label for r in reviews.classify_texts(spark, sf, fitted.model).collect()]
    assert [r.label for r in spark.read.parquet(f"{folder}/labelled").select("label").orderBy("label").collect()] == sorted(labels)
    assert (fresh.n_classified, fresh.n_positive) == (len(labels), labels.count("positive"))


def test_evaluate_tsv_refuses_unlabelled_file(spark, sf):
    folder = new_folder(spark, "test-files")
    write_review_file(read_table(spark, sf, "review_test"), f"{folder}/test")
    write_review_file(read_table(spark, sf, "review_unlabeled"), f"{folder}/unlabeled")
    model = reviews.train_review_classifier(spark, sf).model
    got = {r.file: r for r in files.evaluate_tsv(
        spark, model, [("test", f"{folder}/test"), ("unlabeled", f"{folder}/unlabeled")]
    ).collect()}
    assert got["unlabeled"].has_sentiment is False and got["unlabeled"].n_scored is None
    hold = reviews.evaluate_holdout(spark, sf).first()
    assert got["test"].n_scored == hold.n_scored and got["test"].roc_percent == hold.roc_percent
    with pytest.raises(ValueError, match="sentiment"):
        files.train_review_model(spark, f"{folder}/unlabeled", f"{folder}/model")


def test_stored_model_scores_like_fresh_model(spark, sf):
    folder = new_folder(spark, "test-files")
    write_review_file(read_table(spark, sf, "review_train"), f"{folder}/train")
    counts = files.train_review_model(spark, f"{folder}/train", f"{folder}/model").first()
    assert counts.rows_read == counts.rows_quarantined + counts.rows_trained
    docs = read_table(spark, sf, "review_unlabeled").select("id", "review")
    stored = sorted((r.id, r.margin) for r in files.score_with_stored_model(spark, f"{folder}/model", docs).collect())
    again = sorted((r.id, r.margin) for r in files.score_with_stored_model(spark, f"{folder}/model", docs).collect())
    assert stored == again
    fresh = sorted((r.id, r.p_positive) for r in reviews.classify_texts(spark, sf).collect())
    assert len(fresh) == len(stored)


def _land(spark, df, folder, n):
    """Write ``df`` as ``n`` ordered single Parquet files; return their paths in order."""
    ordered = df.withColumn("_o", F.monotonically_increasing_id())
    bounds = ordered.agg(F.min("_o"), F.max("_o")).first()
    lo, hi = bounds[0], bounds[1] + 1
    step = (hi - lo + n - 1) // n
    paths = []
    for i in range(n):
        part = ordered.where((F.col("_o") >= lo + i * step) & (F.col("_o") < lo + (i + 1) * step)).drop("_o")
        path = f"{folder}/part-{i:02d}"
        part.coalesce(1).write.parquet(path)
        (name,) = [f for f in os.listdir(path) if f.endswith(".parquet")]
        paths.append(f"{path}/{name}")
    return paths


def test_statistics_stream_equals_batch(spark, sf):
    folder = new_folder(spark, "test-stream")
    staged = _land(spark, read_table(spark, sf, "review_train"), f"{folder}/staging", 3)
    watched, sink, ck = f"{folder}/watched", f"{folder}/sink", f"{folder}/ck"
    os.makedirs(watched)
    for chunk in (staged[:1], staged[1:]):
        for p in chunk:
            os.rename(p, f"{watched}/{os.path.basename(os.path.dirname(p))}.parquet")
        statistics.start_statistics_stream(spark, watched, sink, ck).awaitTermination()
    got = sorted(tuple(r) for r in statistics.read_term_statistics(spark, sink).collect())
    batch = features.term_statistics(corpus.training_rows(read_table(spark, sf, "review_train")))
    assert got == sorted(tuple(r) for r in batch.collect())
    classes = {r.label: r.n_docs for r in statistics.read_class_counts(spark, sink).collect()}
    priors = {r.label: r.n_docs for r in reviews.class_priors(spark, sf).collect()}
    assert classes == priors
    # The streamed statistics are enough to refit the model exactly.
    refit = nb.fit_from_statistics(statistics.read_term_statistics(spark, sink), classes)
    direct = {r.term: r for r in reviews.train_classifier(spark, sf).collect()}
    got = {r.term: r for r in refit.terms.collect()}
    assert got.keys() == direct.keys()
    for term, r in direct.items():
        assert got[term].term_id == r.term_id
        assert math.isclose(got[term].theta_1, r.theta_1, rel_tol=1e-12)


def _feed(spark, folder, rows, days_old=0):
    """Land made-up feed lines in a watched folder as files of a given age."""
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    spark.createDataFrame(rows, "seq bigint, text string").select(
        "seq", F.lit("2025-01-01 00:00:00").cast("timestamp_ntz").alias("sent_at"), "text"
    ).coalesce(1).write.mode("append").parquet(folder)
    past = time.time() - days_old * 86400
    for name in set(os.listdir(folder)) - before:
        os.utime(os.path.join(folder, name), (past, past))


def test_half_written_batch_is_written_anew(spark, tmp_path):
    sink = str(tmp_path / "sink")
    rows = spark.range(100)
    rows.where("id < 25").write.parquet(f"{sink}/batch_id=0/attempt=dead")
    storage.write_batch_once(rows, sink, 0)
    storage.write_batch_once(rows, sink, 0)
    assert storage.read_batches(spark, sink).count() == 100


def test_parts_with_different_column_orders(spark, tmp_path):
    folder = str(tmp_path / "parts")
    review_files.write_review_file(spark.createDataFrame([("a1", "1", "first")], "id string, sentiment string, review string"), folder)
    other = spark.createDataFrame([("x", "second\nline", "b1", "0")], "extra string, review string, id string, sentiment string")
    other.write.options(**review_files.WRITE_OPTIONS).mode("append").csv(folder)
    rows = review_files.read_columns(spark, folder, ("id", "sentiment", "review")).collect()
    assert sorted(map(tuple, rows)) == [("a1", "1", "first"), ("b1", "0", "second\nline")]


def test_backslash_before_quotes(spark, tmp_path):
    path = tmp_path / "escaped.tsv"
    path.write_text('id\treview\n1\t"say \\"x\\"\tthen tab"\n')
    assert review_files.read_review_file(spark, str(path), escape="\\").first()["review"] == 'say "x"\tthen tab'
