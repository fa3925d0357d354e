"""Jobs that watch the review model: drift, bias, ageing and reasons.

They answer whether reviewers write differently than they did in the training
reviews, whether a title's lean shifts its predictions, how the model would have
done year by year, which terms decide a prediction, and whether the model's own
labels improve it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentiframe.functions.labels import is_valid_label, parse_label
from sentiframe.functions.text import analyze
from sentiframe.operators import corpus, evaluation, features, scoring
from sentiframe.operators import model as nb
from sentiframe.plans.reviews import keyed_reviews, review_vocabulary, train_review_classifier, valid_test_rows
from sentiframe.sources.storage import materialize, new_folder
from sentiframe.sources.tables import deal_out, read_table

#: Terms named as the reasons of one prediction.
REASONS = 5
METRICS = ("tp", "fp", "fn", "tn", "area_under_pr", "area_under_roc")


def vocabulary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary terms ranked by how much their document frequency changed.

    Compares the share of ``review_unlabeled`` rows that hold a term with its
    share of the training rows.  Equal differences are told from unequal ones in
    whole numbers, not in rounded shares.  The ranking sorts the vocabulary only,
    which has a fixed largest size.
    """
    fitted = review_vocabulary(spark, data_dir)
    new = read_table(spark, data_dir, "review_unlabeled")
    n_train, n_new = sum(fitted.counts.values()), new.count()
    vocabulary = fitted.vocabulary.select("term", F.col("df").alias("train_df"))
    found = deal_out(new).select(F.explode(F.array_distinct(analyze(F.col("review")))).alias("term"))
    seen = found.join(nb.broadcast_if_small(vocabulary.select("term")), "term", "left_semi").groupBy("term").agg(F.count("*").alias("unlabeled_df"))

    def times(count: str, n: int) -> Column:
        return F.col(count).cast("decimal(19,0)") * F.lit(max(n, 1)).cast("decimal(18,0)")

    shares = vocabulary.join(seen, "term", "left").fillna(0, ["unlabeled_df"]).select(
        "term", "train_df", (F.col("train_df") / n_train).alias("train_share"),
        "unlabeled_df", (F.col("unlabeled_df") / max(n_new, 1)).alias("unlabeled_share"),
        F.abs(times("unlabeled_df", n_train) - times("train_df", n_new)).alias("gap"),
    )
    return shares.select(
        "term", "train_df", "train_share", "unlabeled_df", "unlabeled_share",
        (F.col("unlabeled_share") - F.col("train_share")).alias("difference"),
        F.row_number().over(Window.orderBy(F.desc("gap"), "term")).alias("rank"),
    )


def title_prior_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per title, the mean held-out margin beside the share of positive labels.

    The margins are also averaged within each label, so that a lean of the
    predictions can be told from a lean of the labels.
    """
    model = train_review_classifier(spark, data_dir).model
    scored = scoring.predict_text(
        model, valid_test_rows(spark, data_dir), "review", "_row", carry=("label", "title_id")
    )
    held_out = scored.groupBy("title_id").agg(
        F.count("*").alias("n_test"),
        F.avg("label").alias("test_positive_share"),
        F.avg("margin").alias("mean_margin"),
        *[F.avg(F.when(F.col("label") == label, F.col("margin"))).alias(f"mean_margin_{label}") for label in (0, 1)],
    )
    train = (
        read_table(spark, data_dir, "review_train").where(is_valid_label(F.col("sentiment")))
        .groupBy(F.col("title_id").alias("_title"))
        .agg(F.count("*").alias("_n"), F.avg(parse_label(F.col("sentiment"))).alias("train_positive_share"))
    )
    return held_out.join(train, F.col("title_id").eqNullSafe(F.col("_title")), "left").select(
        "title_id", F.coalesce("_n", F.lit(0)).cast("long").alias("n_train"), "train_positive_share",
        "n_test", "test_positive_share", "mean_margin", "mean_margin_0", "mean_margin_1",
    )


def drifting_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles ranked by how far their unlabelled reviews' predictions lie from their training labels.

    The size of a difference is one division of whole numbers, so titles with equal
    differences tie exactly and are ranked by id.  The ranking sorts one row per
    title.
    """
    model = train_review_classifier(spark, data_dir).model
    scored = scoring.predict_text(
        model, keyed_reviews(spark, data_dir, "review_unlabeled"), "review", "_row", carry=("title_id",)
    )
    predicted = scored.groupBy("title_id").agg(
        F.count("*").alias("n_unlabeled"), F.count_if(F.col("prediction") == 1.0).alias("_new")
    )
    labelled = (
        read_table(spark, data_dir, "review_train").where(is_valid_label(F.col("sentiment"))).groupBy("title_id")
        .agg(F.count("*").alias("n_train"), F.count_if(parse_label(F.col("sentiment")) == 1.0).alias("_old"))
    )
    both = labelled.join(predicted, "title_id").withColumn(
        "_gap", F.abs(F.col("_new") * F.col("n_train") - F.col("_old") * F.col("n_unlabeled"))
    ).withColumn("_size", F.col("_gap") / (F.col("n_train") * F.col("n_unlabeled")))
    shares = both.withColumn("train_positive_share", F.col("_old") / F.col("n_train")).withColumn(
        "unlabeled_positive_share", F.col("_new") / F.col("n_unlabeled")
    )
    return shares.select(
        "title_id", "n_train", "train_positive_share", "n_unlabeled", "unlabeled_positive_share",
        (F.col("unlabeled_positive_share") - F.col("train_positive_share")).alias("difference"),
        F.row_number().over(Window.orderBy(F.desc("_size"), "title_id")).alias("rank"),
    )


def backtest_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each year, how a model of all earlier reviews does on that year's.

    Term statistics add up, so every training text is analysed once: each year's
    statistics join the sum of the years before.
    """
    dated = keyed_reviews(spark, data_dir, "review_train").where(
        is_valid_label(F.col("sentiment")) & F.col("posted_at").isNotNull()
    ).withColumn("year", F.year("posted_at")).withColumn("label", parse_label(F.col("sentiment")))
    sizes: dict[int, dict[float, int]] = {}
    for row in dated.groupBy("year", "label").count().collect():
        sizes.setdefault(row["year"], {0.0: 0, 1.0: 0})[row["label"]] = row["count"]

    results, seen, statistics = [], {0.0: 0, 1.0: 0}, None
    for year in sorted(sizes):
        rows = dated.where(F.col("year") == year)
        metrics = (None,) * len(METRICS)
        if all(seen.values()):
            model = nb.fit_from_statistics(statistics, seen)
            scored = scoring.predict_text(model, rows, "review", "_row", carry=("label",))
            metrics = tuple(evaluation.with_areas(evaluation.confusion_counts(scored)).select(*METRICS).first())
        results.append((year, sum(seen.values()), sum(sizes[year].values()), *metrics))
        if year != max(sizes):
            of_year = features.term_statistics(corpus.training_rows(rows))
            known = of_year if statistics is None else features.added_statistics(statistics, of_year)
            statistics = materialize(known, "statistics-until-year")
        seen = {label: n + sizes[year][label] for label, n in seen.items()}
    return spark.createDataFrame(
        results,
        "year int, n_train bigint, n_test bigint, tp bigint, fp bigint, fn bigint, tn bigint, "
        "area_under_pr double, area_under_roc double",
    )


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every unlabelled review, the terms that push hardest towards its predicted label.

    A term pushes by what it adds to the margin between the two class scores.
    """
    model = train_review_classifier(spark, data_dir).model
    weights = model.terms.select(
        "term", (F.col("idf") * F.col("theta_0")).alias("_w0"), (F.col("idf") * F.col("theta_1")).alias("_w1"),
        (F.col("idf") * (F.col("theta_1") - F.col("theta_0"))).alias("_push"),
    )
    terms = keyed_reviews(spark, data_dir, "review_unlabeled").select(
        "_row", "id", F.explode_outer(F.array_distinct(analyze(F.col("review")))).alias("term")
    )
    known = terms.join(F.broadcast(weights) if model.broadcastable else weights, "term", "left")
    per_review = known.groupBy("_row", "id").agg(
        (F.lit(model.log_prior_0) + F.coalesce(F.sum("_w0"), F.lit(0.0))).alias("score_0"),
        (F.lit(model.log_prior_1) + F.coalesce(F.sum("_w1"), F.lit(0.0))).alias("score_1"),
        F.collect_list(F.when(F.col("_push") != 0, F.struct("_push", "term"))).alias("_pushes"),
    )
    towards = F.when(F.col("score_1") > F.col("score_0"), F.lit(1.0)).otherwise(F.lit(-1.0))
    signed = per_review.withColumn("_towards", towards)
    agreeing = F.filter("_pushes", lambda p: p["_push"] * F.col("_towards") > 0)
    hardest = F.slice(F.array_sort(F.transform(
        agreeing, lambda p: F.struct((-F.abs(p["_push"])).alias("order"), p["term"].alias("term"))
    )), 1, REASONS)
    return signed.withColumn("_hardest", hardest).select(
        "id", F.when(F.col("_towards") > 0, "positive").otherwise("negative").alias("label"),
        F.transform("_hardest", lambda p: p["term"]).alias("terms"),
        F.transform("_hardest", lambda p: -p["order"] * F.col("_towards")).alias("weights"),
    )


def self_train_with_unlabeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out results of the model before and after it learns from its own labels.

    The second model is fitted on the training reviews and on all unlabelled
    reviews with the labels that the first one predicts; it is stored.  Term
    statistics add up, so the training reviews are not analysed again.
    """
    labeled = train_review_classifier(spark, data_dir)
    unlabeled = keyed_reviews(spark, data_dir, "review_unlabeled")
    predicted = materialize(
        scoring.predict_text(labeled.model, unlabeled, "review", "_row", attach=("review",))
        .select(F.col("prediction").alias("label"), "review"),
        "predicted-labels",
    )
    own = deal_out(predicted).select("label", analyze(F.col("review")).alias("terms"))
    extended = nb.fit_more(labeled, own)
    nb.save(extended.model, new_folder(spark, "extended-model"))

    parts = []
    for name, fitted in (("labeled", labeled), ("extended", extended)):
        test = valid_test_rows(spark, data_dir)
        scored = scoring.predict_text(fitted.model, test, "review", "_row", carry=("label",))
        parts.append(evaluation.with_areas(evaluation.confusion_counts(scored)).select(
            F.lit(name).alias("model"), F.lit(fitted.counts[0.0]).cast("long").alias("docs_0"),
            F.lit(fitted.counts[1.0]).cast("long").alias("docs_1"), *METRICS,
        ))
    return parts[0].unionByName(parts[1])
