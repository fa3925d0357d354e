"""Document quality by co-training two views.

One classifier sees only the text's content, the other only metadata of the
page: source, language and layout.  Over several rounds each labels the
unlabelled documents it is surest about and hands them to the other as extra
training rows.  In the end both are calibrated on labelled documents and their
log-odds are added to score every document.

Odd input: null and empty texts have all-zero content; an unknown or null
source or language is a category of its own; documents without a label are
unlabelled; with labels of one class only, that class is predicted; repeated
rows are scored each on its own; other columns are ignored.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiframe.llm.toxicity import held_out
from sentiframe.sources.tables import read_table, spread

#: Documents used for fitting, at most.
LABELLED_SAMPLE = 20_000
UNLABELLED_SAMPLE = 20_000
ROUNDS = 5
#: Rows of each class that a view hands over per round, as a share of the unlabelled sample.
HANDED_OVER = 0.02
CATEGORIES = 64
VIEWS = ("content", "metadata")


def content_view(text: str) -> list[float]:
    """What the text says of itself: characters, words and their repetition."""
    words = text.split()
    n, chars = max(len(words), 1), max(len(text), 1)
    counted = Counter(words)
    letters = sum(map(str.isalpha, text)) if len(text) < 2000 else chars - sum(map(text.count, _marks(text)))
    pairs = len(set(zip(words, words[1:]))) if len(words) > 1 else 1
    return [
        np.log1p(len(words)), letters / chars, sum(map(text.count, "#*$%&|<>")) / n, text.count("!") / n,
        len(counted) / n, (counted.most_common(1)[0][1] if words else 0) / n, pairs / max(len(words) - 1, 1),
        len(text) / n / 10, sum(map(str.isupper, words)) / n, sum(map(str.istitle, words)) / n, float(len(words) < 50),
    ]


def _marks(text: str) -> set[str]:
    """The distinct characters of a text that are not letters, white space included."""
    return {c for c in set(text) if not c.isalpha()}


def metadata_view(text: str, source: str | None, lang: str | None) -> list[float]:
    """Where the text comes from and how it is laid out, without its words."""
    lengths = np.array([len(line) for line in text.split("\n")], dtype=float)
    category = np.zeros(CATEGORIES)
    for name in (f"source={source}", f"lang={lang}"):
        category[zlib.crc32(name.encode("utf-8", "surrogatepass")) % CATEGORIES] = 1
    return [np.log1p(len(text)), np.log1p(len(lengths)), np.log1p(lengths.mean()), np.log1p(lengths.std()),
            float((lengths == 0).mean()), *category]


def _views(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = [text or "" for text in batch["text"]]
        yield pd.DataFrame({
            "doc_id": batch["doc_id"],
            "content": [content_view(text) for text in texts],
            "metadata": [metadata_view(*row) for row in zip(texts, batch["source"], batch["lang"])],
        })


def views(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, content, metadata): both views of every whole text."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "source", "lang")
    return rows.mapInPandas(_views, "doc_id long, content array<double>, metadata array<double>")


class Linear(NamedTuple):
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def logit(self, x: np.ndarray) -> np.ndarray:
        return ((x - self.mean) / self.scale).clip(-8, 8) @ self.weights[:-1] + self.weights[-1]


def fit_linear(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> Linear:
    """Logistic regression on standardised columns by Newton steps."""
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
    rows = np.column_stack([((x - mean) / scale).clip(-8, 8), np.ones(len(x))])
    weights, ridge = np.zeros(rows.shape[1]), np.full(rows.shape[1], penalty)
    for _ in range(25):
        prob = 1 / (1 + np.exp(-(rows @ weights).clip(-30, 30)))
        curve = (rows * (prob * (1 - prob))[:, None]).T @ rows + np.diag(ridge)
        step = np.linalg.solve(curve, rows.T @ (y - prob) - ridge * weights)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    return Linear(mean, scale, weights)


def co_train(labelled: dict[str, np.ndarray], y: np.ndarray, unlabelled: dict[str, np.ndarray]) -> dict[str, tuple[Linear, Linear]]:
    """A classifier and its calibration per view."""
    extra = {view: ([], []) for view in VIEWS}  # rows of the unlabelled sample and their pseudo-labels
    n = len(unlabelled["content"])
    handed = {view: np.zeros(n, dtype=bool) for view in VIEWS}
    k = int(n * HANDED_OVER)
    models: dict[str, Linear] = {}
    for _ in range(ROUNDS + 1):
        for view in VIEWS:
            rows, guessed = extra[view]
            x = np.concatenate([labelled[view], unlabelled[view][rows]]) if rows else labelled[view]
            models[view] = fit_linear(x, np.concatenate([y, guessed]) if rows else y)
        for view, other in zip(VIEWS, reversed(VIEWS)):
            logit = np.where(handed[other], 0.0, models[view].logit(unlabelled[view])) if n else np.zeros(0)
            order = np.argsort(logit, kind="stable")
            for chosen, label in ((order[:k], 0.0), (order[n - k :], 1.0)):
                sure = [int(i) for i in chosen if (logit[i] > 2) == bool(label) and abs(logit[i]) > 2]
                extra[other][0].extend(sure)
                extra[other][1].extend([label] * len(sure))
                handed[other][sure] = True
    return {view: (models[view], fit_linear(models[view].logit(labelled[view])[:, None], y)) for view in VIEWS}


def combined(models: dict[str, tuple[Linear, Linear]], rows: dict[str, np.ndarray], prior: float) -> np.ndarray:
    """Probability of good quality: both views' calibrated log-odds, the prior counted once."""
    total = sum(calibration.logit(model.logit(rows[view])[:, None]) for view, (model, calibration) in models.items())
    return 1 / (1 + np.exp(-(total - np.log(prior / (1 - prior))).clip(-500, 500)))


def train(docs: DataFrame, labels: DataFrame) -> tuple[dict[str, tuple[Linear, Linear]], float]:
    """Fit on bounded samples of labelled and unlabelled documents; held-out documents are never used."""
    usable = ~held_out(F.col("doc_id"))
    known = labels.where(usable & F.col("quality").isNotNull()).select("doc_id", F.col("quality").cast("double").alias("quality"))
    order = F.xxhash64("doc_id")
    chosen = known.orderBy(order, "doc_id").limit(LABELLED_SAMPLE)
    free = docs.select("doc_id").where(usable).join(known, "doc_id", "left_anti").orderBy(order, "doc_id").limit(UNLABELLED_SAMPLE)
    # Both samples are bounded, so they are small enough to broadcast.
    both = F.broadcast(chosen.unionByName(free.withColumn("quality", F.lit(None).cast("double"))))
    rows = views(docs.join(both.select("doc_id"), "doc_id")).join(both, "doc_id").toPandas().sort_values("doc_id")

    def split(part: pd.DataFrame) -> dict[str, np.ndarray]:
        widths = {"content": len(content_view("")), "metadata": len(metadata_view("", None, None))}
        return {view: np.array(part[view].tolist(), dtype=float).reshape(len(part), widths[view]) for view in VIEWS}

    labelled = rows[rows["quality"].notna()]
    y = labelled["quality"].to_numpy(dtype=float)
    prior = (y.sum() + 1) / (len(y) + 2)
    if not len(y):
        return {}, 0.5
    return co_train(split(labelled), y, split(rows[rows["quality"].isna()])), float(prior)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality; those of one half or more are kept."""
    docs = spread(read_table(spark, data_dir, "documents").select("doc_id", "text", "source", "lang"))
    models, prior = train(docs, read_table(spark, data_dir, "labels"))

    def scored(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in _views(batches):
            rows = {view: np.array(part[view].tolist(), dtype=float) for view in VIEWS}
            yield pd.DataFrame({"doc_id": part["doc_id"], "score": combined(models, rows, prior) if len(part) else []})

    columns = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "source", "lang")
    return columns.mapInPandas(scored, "doc_id long, score double").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), (F.col("score") >= 0.5).alias("kept"),
    )
