"""Jobs over the review tables.

Each function takes a SparkSession and the folder holding the review tables
(``review_train``, ``review_test``, ``review_unlabeled``) and returns a
DataFrame.  Training jobs fit on the rows of ``review_train`` with a valid
label, repeats counted each time; held-out jobs score the rows of
``review_test`` with a valid label.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentiframe.functions.labels import SQL_LABEL_VALUE, SQL_VALID_LABEL, is_valid_label, parse_label
from sentiframe.functions.text import (
    analyze, remove_stopwords, shingle, stem, stem_word, tokenize,
)
from sentiframe.operators import corpus, evaluation, features, model as nb, scoring
from sentiframe.operators.approx import approximate_top_terms
from sentiframe.operators.incremental import TermStatisticsStore
from sentiframe.sources.storage import materialize, new_folder
from sentiframe.sources.tables import REVIEW_TABLES, deal_out, read_table, with_row_key
from sentiframe.streaming.feed import QUIT_COMMAND, classify_lines

SMOOTHING_SWEEP = (0.1, 0.5, 0.84, 1.0, 2.0)

# DuckDB statements of what some jobs return, over the tables registered as views
# under their own names; tests run them against the jobs of the same name.
REPEATED_REVIEW_IDS_SQL = """
SELECT id,
       count(*) AS n_rows,
       count(DISTINCT (id, sentiment, review, title_id, posted_at)) AS n_distinct
FROM review_train
GROUP BY id
HAVING count(*) > 1
"""

VALIDATE_REVIEW_ROWS_SQL = f"""
WITH rows AS (
    SELECT 'review_train' AS source, id, sentiment, review FROM review_train
    UNION ALL
    SELECT 'review_test' AS source, id, sentiment, review FROM review_test
), checked AS (
    SELECT source, id, sentiment, review,
           list_filter([
               CASE WHEN NOT {SQL_VALID_LABEL} THEN 'invalid_label' END,
               CASE WHEN review IS NULL OR NOT regexp_matches(review, '[^ \\t\\r\\n]')
                    THEN 'missing_text' END
           ], lambda x: x IS NOT NULL) AS problems
    FROM rows
)
SELECT source, id, sentiment, review, problems FROM checked WHERE len(problems) > 0
"""

CLASS_PRIORS_SQL = f"""
WITH labels AS (
    SELECT CAST({SQL_LABEL_VALUE} AS DOUBLE) AS label FROM review_train WHERE {SQL_VALID_LABEL}
), counts AS (
    SELECT label, count(*) AS n_docs FROM labels GROUP BY label
)
SELECT label, n_docs,
       ln((n_docs + 0.84::DOUBLE) / (sum(n_docs) OVER () + 1.68::DOUBLE)) AS log_prior
FROM counts
"""


def _reviews(spark: SparkSession, data_dir: str, table: str = "review_train") -> DataFrame:
    return deal_out(read_table(spark, data_dir, table))


def keyed_reviews(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """The table's rows with a key ``_row``, dealt out by it."""
    return deal_out(with_row_key(read_table(spark, data_dir, table)), "_row")


def train_review_classifier(spark: SparkSession, data_dir: str, smoothing: float = nb.SMOOTHING) -> nb.TrainingSummary:
    """Fit the model on the valid rows of ``review_train``."""
    return nb.fit(corpus.training_rows(_reviews(spark, data_dir)), smoothing=smoothing)


def valid_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed ``review_test`` rows with a valid label; invalid rows are dropped at the scan."""
    rows = read_table(spark, data_dir, "review_test").where(is_valid_label(F.col("sentiment")))
    keyed = deal_out(with_row_key(rows), "_row")
    return keyed.withColumn("label", parse_label(F.col("sentiment")))


# --- text analysis stages ---------------------------------------------------

def tokenize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reviews(spark, data_dir).select("id", tokenize(F.col("review")).alias("tokens"))


def remove_stopwords_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reviews(spark, data_dir).select(
        "id", remove_stopwords(tokenize(F.col("review"))).alias("tokens")
    )


def stem_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reviews(spark, data_dir).select(
        "id", stem(remove_stopwords(tokenize(F.col("review")))).alias("stems")
    )


def shingle_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reviews(spark, data_dir).select(
        "id", shingle(stem(remove_stopwords(tokenize(F.col("review"))))).alias("terms")
    )


def analyze_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [
        _reviews(spark, data_dir, t).select(
            F.lit(t).alias("source"), "id", analyze(F.col("review")).alias("terms")
        )
        for t in REVIEW_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def token_stem_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-stop tokens with their stem and occurrences.

    Tokens are counted first (partial aggregation before the shuffle), so
    each distinct token is stemmed once.
    """
    tokens = _reviews(spark, data_dir).select(
        F.explode_outer(remove_stopwords(tokenize(F.col("review")))).alias("token")
    ).where(F.col("token").isNotNull())
    counted = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("occurrences"))
    return counted.select("token", stem_word(F.col("token")).alias("stem"), "occurrences")


def review_terms_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per term occurrence (``id, pos, term``), written as a table."""
    analysed = _reviews(spark, data_dir).select("id", analyze(F.col("review")).alias("terms"))
    return materialize(corpus.term_occurrences(analysed, "terms", ("id",)), "review-terms")


def parse_labeled_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.labeled_reviews(_reviews(spark, data_dir))


def parse_unlabeled_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.unlabeled_reviews(_reviews(spark, data_dir, "review_unlabeled"))


# --- data quality -------------------------------------------------------------

def validate_review_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows unfit for training or evaluation, written to a quarantine table."""
    parts = []
    for t in ("review_train", "review_test"):
        rows = read_table(spark, data_dir, t).select(
            F.lit(t).alias("source"), "id", "sentiment", "review"
        )
        parts.append(corpus.review_problems(rows).where(F.size("problems") > 0))
    bad = parts[0].unionByName(parts[1])
    return materialize(bad, "quarantine")


def repeated_review_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.repeated_ids(read_table(spark, data_dir, "review_train"))


# --- features and model -----------------------------------------------------

def term_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.term_statistics(corpus.training_rows(_reviews(spark, data_dir)))


def review_vocabulary(spark: SparkSession, data_dir: str) -> nb.Vocabulary:
    return nb.fit_vocabulary(corpus.training_rows(_reviews(spark, data_dir)))


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    fitted = review_vocabulary(spark, data_dir)
    return fitted.vocabulary.select("term", "term_id", "occurrences")


def fit_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    fitted = review_vocabulary(spark, data_dir)
    return fitted.vocabulary.select("term", "term_id", "df", "idf")


def _training_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """``_row, id, sentiment, term_ids, weights`` for every valid training row.

    Unknown terms are dropped before the rows are put together again, all but the
    first of each row, which keeps rows without any known term.
    """
    fitted = review_vocabulary(spark, data_dir)
    rows = corpus.training_rows(keyed_reviews(spark, data_dir, "review_train"), keep=("_row", "id"))
    vocab = nb.broadcast_if_small(fitted.vocabulary.select("term", "term_id", "idf"))
    exploded = rows.select(
        "_row", "id", "label", F.posexplode_outer(F.array_distinct("terms")).alias("_pos", "term")
    )
    needed = exploded.join(vocab, "term", "left").where(
        F.col("term_id").isNotNull() | (F.coalesce("_pos", F.lit(0)) == 0)
    )
    per_row = needed.groupBy("_row", "id", "label").agg(
        F.array_sort(
            F.array_compact(
                F.collect_list(F.when(F.col("term_id").isNotNull(), F.struct("term_id", "idf")))
            )
        ).alias("_pairs")
    )
    return per_row.select(
        "_row", "id", F.col("label").alias("sentiment"),
        F.transform("_pairs", lambda p: p["term_id"]).alias("term_ids"),
        F.transform("_pairs", lambda p: p["idf"]).alias("weights"),
    )


def binary_term_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return _training_vectors(spark, data_dir).select("id", "sentiment", "term_ids")


def tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return _training_vectors(spark, data_dir).select("id", "sentiment", "term_ids", "weights")


def training_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return _training_vectors(spark, data_dir).select(
        F.col("sentiment").alias("label"), "term_ids", "weights"
    )


def class_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = corpus.training_rows(_reviews(spark, data_dir))
    counts = features.class_counts(rows)
    nb.require_both_classes(counts)
    return nb.class_table(spark, counts, nb.SMOOTHING)


def fit_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_review_classifier(spark, data_dir).model.terms.select("term", "term_id", "theta_0", "theta_1")


def train_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_review_classifier(spark, data_dir).model.terms


def model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    fitted = review_vocabulary(spark, data_dir)
    counts = fitted.counts
    n = counts[0.0] + counts[1.0]
    vocab = fitted.vocabulary.agg(
        F.count(F.lit(1)).alias("vocabulary_size"),
        F.count_if(F.col("df") == n).alias("zero_idf_terms"),
        F.min("occurrences").alias("min_occurrences"),
    )
    distinct = fitted.statistics.agg(F.count(F.lit(1)).alias("distinct_terms"))
    row_v = vocab.first()
    row_d = distinct.first()
    return spark.createDataFrame(
        [(n, counts[0.0], counts[1.0], row_d["distinct_terms"], row_v["vocabulary_size"],
          row_v["zero_idf_terms"], row_v["min_occurrences"])],
        "n_train bigint, n_0 bigint, n_1 bigint, distinct_terms bigint, vocabulary_size bigint, "
        "zero_idf_terms bigint, min_occurrences bigint",
    )


def indicative_terms(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    terms = train_review_classifier(spark, data_dir).model.terms
    parts = []
    for label, ratio in ((0.0, F.col("theta_0") - F.col("theta_1")), (1.0, F.col("theta_1") - F.col("theta_0"))):
        ranked = terms.select("term", ratio.alias("log_ratio")).orderBy(
            F.desc("log_ratio"), F.asc("term")
        ).limit(top)
        rank = F.row_number().over(Window.orderBy(F.desc("log_ratio"), F.asc("term")))
        parts.append(ranked.select(F.lit(label).alias("label"), rank.cast("int").alias("rank"), "term", "log_ratio"))
    return parts[0].unionByName(parts[1])


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    vocab = nb.broadcast_if_small(review_vocabulary(spark, data_dir).vocabulary.select("term", F.lit(True).alias("_known")))
    parts = []
    for t in REVIEW_TABLES:
        docs = keyed_reviews(spark, data_dir, t).select("_row", analyze(F.col("review")).alias("terms"))
        joined = docs.select("_row", F.explode_outer("terms").alias("term")).join(vocab, "term", "left")
        per_doc = joined.groupBy("_row").agg(
            F.count("term").alias("_all"), F.count("_known").alias("_known_n")
        )
        parts.append(per_doc.agg(
            F.lit(t).alias("source"),
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("_known_n") == 0).alias("rows_without_known_term"),
            F.sum("_all").cast("long").alias("term_occurrences"),
            F.sum("_known_n").cast("long").alias("known_occurrences"),
        ))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# --- held-out scoring and evaluation ----------------------------------------

def _model(spark: SparkSession, data_dir: str, model: nb.NaiveBayesModel | None) -> nb.NaiveBayesModel:
    """The given model, or one fitted on the training reviews."""
    return model or train_review_classifier(spark, data_dir).model


def _holdout(
    spark: SparkSession, data_dir: str, carry=("id", "label"), attach=(), model: nb.NaiveBayesModel | None = None
) -> tuple[DataFrame, DataFrame]:
    test = valid_test_rows(spark, data_dir)
    scored = scoring.predict_text(_model(spark, data_dir, model), test, "review", "_row", carry=carry, attach=attach)
    return scored, read_table(spark, data_dir, "review_test")


def predict_reviews(spark: SparkSession, data_dir: str, model: nb.NaiveBayesModel | None = None) -> DataFrame:
    scored, _ = _holdout(spark, data_dir, model=model)
    return scored.select("id", "label", *scoring.SCORE_COLUMNS)


def _excluded(test_raw: DataFrame) -> int:
    return test_raw.where(~is_valid_label(F.col("sentiment"))).count()


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    scored, raw = _holdout(spark, data_dir)
    excluded = _excluded(raw)
    return evaluation.confusion_counts(materialize(scored, "holdout-scores")).select(
        "tp", "fp", "fn", "tn", F.lit(excluded).cast("long").alias("n_excluded")
    )


def _areas(spark: SparkSession, data_dir: str) -> DataFrame:
    scored, _ = _holdout(spark, data_dir)
    return evaluation.with_areas(evaluation.confusion_counts(scored))


def area_under_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    return _areas(spark, data_dir).select("area_under_roc")


def area_under_pr(spark: SparkSession, data_dir: str) -> DataFrame:
    return _areas(spark, data_dir).select("area_under_pr")


def area_under_pr_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    return _areas(spark, data_dir).select("area_under_pr_legacy")


def evaluate_holdout(spark: SparkSession, data_dir: str, model: nb.NaiveBayesModel | None = None) -> DataFrame:
    scored, raw = _holdout(spark, data_dir, model=model)
    return evaluation.holdout_report(scored, F.lit(_excluded(raw)))


def misclassified_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    scored, _ = _holdout(spark, data_dir, attach=("review",))
    return scored.where(F.col("prediction") != F.col("label")).select(
        "id", "review", "label", "prediction", "p_positive", "margin"
    )


def area_under_roc_by_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    scored, _ = _holdout(spark, data_dir)
    scored = materialize(scored.select("label", "margin"), "holdout-margins")
    counts = scored.agg(
        F.count_if(F.col("label") == 1.0).alias("n_pos"), F.count_if(F.col("label") == 0.0).alias("n_neg")
    ).first()
    auc = evaluation.ranking_auc(scored)
    return spark.createDataFrame([(auc, counts["n_pos"], counts["n_neg"])], "auc double, n_pos bigint, n_neg bigint")


def classify_texts(spark: SparkSession, data_dir: str, model: nb.NaiveBayesModel | None = None) -> DataFrame:
    docs = keyed_reviews(spark, data_dir, "review_unlabeled")
    scored = scoring.predict_text(_model(spark, data_dir, model), docs, "review", "_row", carry=("id",))
    return scored.select("id", *label_columns())


def evaluate_and_classify(
    spark: SparkSession, data_dir: str, model: nb.NaiveBayesModel | None = None, output_path: str | None = None
) -> DataFrame:
    """One row on one model's work: its held-out results, and how it labels the unlabelled reviews.

    The model is fitted once, or not at all when one is given, such as a stored
    one from ``operators.model.load``.  The labelled reviews are written as a
    Parquet table to ``output_path``, which must not exist yet.
    """
    model = _model(spark, data_dir, model)
    output_path = output_path or new_folder(spark, "classified-reviews")
    classify_texts(spark, data_dir, model).write.mode("errorifexists").parquet(output_path)
    labels = spark.read.parquet(output_path).agg(
        F.count("*").alias("n_classified"),
        F.count_if(F.col("label") == "positive").alias("n_positive"),
        F.count_if(F.col("label") == "negative").alias("n_negative"),
    ).first()
    report = evaluate_holdout(spark, data_dir, model).select("n_scored", "n_excluded", "pr_percent", "roc_percent")
    return report.select("*", *[F.lit(n).cast("long").alias(name) for name, n in labels.asDict().items()])


def label_columns():
    return [
        F.when(F.col("prediction") == 1.0, F.lit("positive")).otherwise(F.lit("negative")).alias("label"),
        "p_negative", "p_positive", "prediction",
    ]


def smoothing_sweep(spark: SparkSession, data_dir: str, alphas=SMOOTHING_SWEEP) -> DataFrame:
    """Held-out areas for several smoothing values.

    Vocabulary and idf do not depend on the smoothing, so the held-out text is
    analysed and joined to the vocabulary once; one aggregation computes the
    scores of every smoothing value side by side.
    """
    fitted = train_review_classifier(spark, data_dir)
    counts = fitted.counts
    n = counts[0.0] + counts[1.0]
    vocab = fitted.vocabulary
    totals = vocab.agg(
        F.sum(F.col("df_0") * F.col("idf")).alias("s0"),
        F.sum(F.col("df_1") * F.col("idf")).alias("s1"),
        F.count(F.lit(1)).alias("v"),
    ).first()
    v = int(totals["v"])
    weights = [F.col("term")]
    for i, a in enumerate(alphas):
        for c, s in ((0, totals["s0"]), (1, totals["s1"])):
            theta = F.log((F.col(f"df_{c}") * F.col("idf") + F.lit(a)) / F.lit(float(s) + a * v))
            weights.append((F.col("idf") * theta).alias(f"_w{c}_{i}"))
    weight_table = vocab.select(*weights)
    if fitted.model.broadcastable:
        weight_table = F.broadcast(weight_table)
    test = valid_test_rows(spark, data_dir).select("_row", "label", analyze(F.col("review")).alias("terms"))
    exploded = test.select("_row", "label", F.explode_outer(F.array_distinct("terms")).alias("term"))
    sums = exploded.join(weight_table, "term", "left").groupBy("_row", "label").agg(
        *[F.coalesce(F.sum(f"_w{c}_{i}"), F.lit(0.0)).alias(f"_s{c}_{i}")
          for i in range(len(alphas)) for c in (0, 1)]
    )
    per_doc = materialize(sums, "sweep-sums")
    rows = []
    for i, a in enumerate(alphas):
        lp0 = math.log((counts[0.0] + a) / (n + 2 * a))
        lp1 = math.log((counts[1.0] + a) / (n + 2 * a))
        s0 = F.lit(lp0) + F.col(f"_s0_{i}")
        s1 = F.lit(lp1) + F.col(f"_s1_{i}")
        scored = per_doc.select(
            "label", (s1 - s0).alias("margin"),
            F.when(s1 > s0, F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"),
        )
        areas = evaluation.with_areas(evaluation.confusion_counts(scored)).first()
        rows.append((float(a), areas["area_under_pr"], areas["area_under_pr_legacy"],
                     areas["area_under_roc"], evaluation.ranking_auc(scored)))
    return spark.createDataFrame(
        rows, "alpha double, area_under_pr double, area_under_pr_legacy double, area_under_roc double, auc double"
    )


# --- approximate sizing -------------------------------------------------------

def approx_distinct_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct terms (1% relative error) and exact occurrences.

    One pass: partial sketches per partition, merged after a one-row shuffle.
    """
    docs = _reviews(spark, data_dir).select(analyze(F.col("review")).alias("terms"))
    return docs.select(F.explode_outer("terms").alias("term")).agg(
        F.approx_count_distinct("term", 0.01).cast("double").alias("distinct_terms"),
        F.count("term").cast("long").alias("occurrences"),
    )


def approx_vocabulary(spark: SparkSession, data_dir: str, size: int = features.VOCABULARY_SIZE,
                      epsilon: float = 1e-4) -> DataFrame:
    train = corpus.training_rows(_reviews(spark, data_dir))
    return approximate_top_terms(train.select("terms"), "terms", size, epsilon)


# --- incremental model --------------------------------------------------------

def refresh_model_with_new_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store term statistics from ``review_train``, merge ``review_test`` as a new batch, refit."""
    store = TermStatisticsStore(new_folder(spark, "term-store"))
    store.merge(spark, "review_train", corpus.training_rows(_reviews(spark, data_dir)))
    store.merge(spark, "review_test", corpus.training_rows(_reviews(spark, data_dir, "review_test")))
    return store.refit(spark).terms


# --- reporting --------------------------------------------------------------------

def title_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reviewed title: unlabelled reviews scored and the share predicted positive.

    Scores every ``review_unlabeled`` row with the ``review_train`` model and
    groups by ``title_id``.  One title can hold a large share of all reviews;
    the aggregation is partial on every partition before the shuffle, so that
    title arrives at its reducer as one partial row per partition.
    """
    model = train_review_classifier(spark, data_dir).model
    docs = keyed_reviews(spark, data_dir, "review_unlabeled")
    scored = scoring.predict_text(model, docs, "review", "_row", carry=("title_id",))
    return scored.groupBy("title_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_if(F.col("prediction") == 1.0).alias("n_positive"),
        F.avg("p_positive").alias("mean_p_positive"),
    ).withColumn("share_positive", F.col("n_positive") / F.col("n_reviews"))


def _holdout_metrics_by(spark: SparkSession, data_dir: str, column: str, group) -> DataFrame:
    scored, _ = _holdout(spark, data_dir, carry=("id", "label", column))
    label, pred = F.col("label"), F.col("prediction")
    counts = scored.groupBy(group).agg(
        F.count_if((label == 1.0) & (pred == 1.0)).alias("tp"),
        F.count_if((label == 0.0) & (pred == 1.0)).alias("fp"),
        F.count_if((label == 1.0) & (pred == 0.0)).alias("fn"),
        F.count_if((label == 0.0) & (pred == 0.0)).alias("tn"),
    )
    return evaluation.with_areas(counts)


def holdout_metrics_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out confusion counts and areas per posting year of ``review_test``.

    Rows without a posting time form the year-null group.  Shows whether the
    model, fitted on all training years, holds up across years.
    """
    return _holdout_metrics_by(spark, data_dir, "posted_at", F.year("posted_at").alias("year"))


def title_holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out confusion counts and areas per reviewed title of ``review_test``.

    One title may hold a large share of the reviews; its counts show whether it
    dominates the overall areas.  The per-title counts are partial aggregates
    on every partition before the shuffle, so that title never lands whole on
    one task.
    """
    return _holdout_metrics_by(spark, data_dir, "title_id", F.col("title_id"))


def feed_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of ``sent_at``: classified feed lines and the share labelled positive.

    The lines are those the feed classifier scores (non-empty, not the quit
    command, one per seq), scored with the ``review_train`` model; late lines
    count on the day their sender stamped.
    """
    model = train_review_classifier(spark, data_dir).model
    lines = (
        read_table(spark, data_dir, "review_feed")
        .where((F.col("text") != "") & (F.col("text") != QUIT_COMMAND))
        .dropDuplicates(["seq"])
    )
    classified = classify_lines(model, lines)
    return classified.groupBy(F.to_date("sent_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("label") == "positive").alias("n_positive"),
        F.avg("p_positive").alias("mean_p_positive"),
    ).withColumn("share_positive", F.col("n_positive") / F.col("n_lines"))
