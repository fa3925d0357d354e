"""Exact deduplication with keyed streaming state.

Documents become fingerprints: digest of the text without white space, id,
length and the place of the content.  A stream over the fingerprints keeps one
entry per digest on disk, without expiry, so later runs over the same store
meet every text seen before.  Whenever a digest occurs again the full texts are
compared, so two texts that merely share a digest are never merged.

Odd input: a null text counts as empty, and empty texts are copies of each
other; of copies with equally long originals the smallest id stays; an empty
table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiframe.sources.storage import materialize, new_folder
from sentiframe.sources.tables import read_table, spread

#: State lies in RocksDB.  A run takes few, large batches, so executors close each
#: store after its batch instead of holding all of them open on their disks.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}
#: Fingerprints taken into the state per micro-batch.
BATCH_BYTES = 64 << 30
#: Parts into which the rows of one digest are dealt while texts are fetched.
PARTS = 16


def normalized(text: Column) -> Column:
    """The text without ASCII white space."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t-\r]+", "")


def text_digest(text: Column) -> Column:
    return F.sha2(normalized(text).cast("binary"), 256)


def fingerprints(docs: DataFrame, digest: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (digest, doc_id, n_chars, locator); ``locator`` names the file when the rows come from files."""
    return docs.select(
        digest.cast("string").alias("digest"),
        F.col(doc_id).cast("long").alias("doc_id"),
        F.length(F.coalesce(F.col(text), F.lit(""))).alias("n_chars"),
        F.input_file_name().alias("locator"),
    )


@contextmanager
def disk_state(spark: SparkSession) -> Iterator[None]:
    """Let streams started inside keep their state in RocksDB."""
    before = {name: spark.conf.get(name) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def register(spark: SparkSession, store: str) -> None:
    """Take the fingerprint files that are new in ``store`` into the state kept there.

    The state holds, per digest, the document that stays and the number of
    copies.  A batch that is written twice after a failure does no harm,
    because readers take the entry with the highest count.
    """
    best = F.max(F.struct("n_chars", (-F.col("doc_id")).alias("order"), "doc_id", "locator"))
    rows = (
        spark.readStream.schema("digest string, doc_id long, n_chars int, locator string")
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", "36500d")
        .option("maxBytesPerTrigger", BATCH_BYTES)
        .parquet(f"{store}/fingerprints")
    )
    counted = rows.groupBy("digest").agg(best.alias("best"), F.count("*").alias("group_size"))
    with disk_state(spark):
        query = (
            counted.writeStream.outputMode("update")
            .option("checkpointLocation", f"{store}/state")
            .trigger(availableNow=True)
            .foreachBatch(lambda batch, _: batch.write.mode("append").parquet(f"{store}/entries"))
            .start()
        )
    query.awaitTermination()


def read_register(spark: SparkSession, store: str) -> DataFrame:
    """The current entry of every digest: keep_id, locator and group_size."""
    entries = spark.read.parquet(f"{store}/entries")
    latest = entries.groupBy("digest").agg(F.max(F.struct("group_size", "best")).alias("e"))
    return latest.select("digest", F.col("e.best.doc_id").alias("keep_id"), "e.best.locator", "e.group_size")


def texts_by_digest(docs: DataFrame, digests: DataFrame, digest: Column, doc_id: str, text: str) -> DataFrame:
    """Rows (digest, doc_id, n_chars, body) of the documents whose digest is listed.

    A digest with very many copies is dealt into parts, so no task fetches all of them.
    """
    part = F.pmod(F.xxhash64(doc_id), F.lit(PARTS))
    wanted = digests.select("digest", F.explode(F.array(*[F.lit(part).cast("long") for part in range(PARTS)])).alias("part"))
    rows = docs.select(
        digest.alias("digest"), part.alias("part"), F.col(doc_id).alias("doc_id"),
        F.length(F.coalesce(F.col(text), F.lit(""))).alias("n_chars"), normalized(F.col(text)).alias("body"),
    )
    return rows.join(wanted, ["digest", "part"], "left_semi").drop("part")


def exact_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", digest: Column | None = None, store: str | None = None
) -> DataFrame:
    """One row per document: digest, keep_id, group_size and whether it stays.

    ``store`` is a shared folder whose state earlier runs filled; without one
    the state starts empty.  The texts of ``docs`` are compared with each other
    in full; documents of earlier runs, whose texts are not at hand, are matched
    by their digest, and their locators tell where to find them.
    """
    spark = docs.sparkSession
    key = text_digest(F.col(text)) if digest is None else digest.cast("string")
    store = store or new_folder(spark, "digests")
    landed = f"{store}/fingerprints/{uuid.uuid4().hex}"
    fingerprints(docs, key, doc_id, text).write.parquet(landed)
    prints = spark.read.parquet(landed)
    register(spark, store)
    entries = read_register(spark, store)
    joined = prints.join(entries.drop("locator"), "digest")

    repeated = entries.where("group_size > 1")
    bodies = texts_by_digest(docs, repeated, key, doc_id, text)
    different = bodies.groupBy("digest", "body").agg(F.count("*").alias("n")).groupBy("digest").count()
    shared = materialize(different.where("count > 1").select("digest"), "shared-digests")
    if not shared.isEmpty():
        # Different texts behind one digest: group these documents by the text itself.
        bodies = materialize(texts_by_digest(docs, shared, key, doc_id, text), "shared-bodies")
        best = F.max(F.struct("n_chars", (-F.col("doc_id")).alias("order"), "doc_id"))["doc_id"]
        groups = bodies.groupBy("digest", "body").agg(best.alias("keep_id"), F.count("*").alias("group_size"))
        apart = bodies.join(groups, ["digest", "body"]).drop("body")
        joined = joined.join(shared, "digest", "left_anti").drop("locator").unionByName(apart)
    return joined.select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "digest"
    )


def deduplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the copy that stays in its place."""
    docs = spread(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return exact_duplicates(docs).withColumnRenamed("digest", "text_sha256")
