"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before kept, is written as
Parquet and read again by the next.  Stages keep the columns of ``documents``,
except the last, which returns the packed pieces.

Stages accept what their operators accept: null and empty texts, repeated texts
and empty tables; see the operators' own notes.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiframe.llm import line_dedup, mixing, near_dedup, packing, toxicity
from sentiframe.sources.storage import materialize
from sentiframe.sources.tables import read_table, spread


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier accepts."""
    return toxicity.remove_toxic(spread(docs), read_table(spark, sf_dir, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that repeat earlier ones; those with no words left are dropped."""
    cut = line_dedup.remove_repeated_lines(docs)
    emptied = (F.col("n_removed") > 0) & ~F.col("text").rlike(r"[^ \t-\r]")
    length = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return cut.where(~emptied).withColumn("n_chars", length).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    groups = near_dedup.similar_components(docs)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target weights."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    return reduce(
        lambda docs, stage: materialize(stage[1](spark, docs, sf_dir), f"stage-{stage[0]}"),
        STAGES, read_table(spark, sf_dir, "documents"),
    )
