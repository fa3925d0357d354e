"""Near-duplicate documents with an LSH forest.

A document is its set of five-word shingles.  MinHash values are laid out as
several signature orders (trees); within each order the documents are sorted
and neighbours with a long enough common prefix become candidates.  Where many
documents share a prefix, sorting compares further values by itself, so each
region is as deep as it needs to be and no group of documents is ever expanded
into all its pairs.  Candidates are confirmed on the full shingle sets.

Only membership in a component matters, so only each document's most promising
candidate is confirmed at once.  Then all documents that share a band of
signature values and are still in different components are compared, however
many there are, if enough of their signature values agree.  That work grows
with the square of a region's size where its documents are alike but not similar
enough to be linked; large regions are split among tasks.

Odd input: null, empty and blank texts have no shingles and are linked with
nothing; texts under five words are one shingle; equal sets are linked without
comparing; an empty table gives an empty result; other columns are ignored.
Document ids must be unique integers.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiframe.llm.components import components
from sentiframe.sources.storage import materialize
from sentiframe.sources.tables import read_table, spread

SHINGLE_WORDS = 5
#: Two documents are linked when 100 * common >= similarity * all shingles.
SIMILARITY = 80
#: The stricter similarity of the report on all documents.
REPORT_SIMILARITY = 85
TREES = 16
DEPTH = 8
#: Leading values that neighbours must share. At similarity 0.85 all 16 trees miss a pair once in 4 million.
MIN_PREFIX = 3
#: How many following documents each document is paired with in every order.
NEIGHBOURS = 2

#: A document is also paired with the most typical document of its crowded regions when they meet in this many trees.
MIN_MEETINGS = 6

#: Signature values per band. At similarity 0.8 two documents share none of the 32 bands once in 20 million.
BAND = 4
#: Documents of one region that a task compares with as many others.
BLOCK = 4096
#: What names one comparison of two blocks.
TASK = ["band", "place", "i", "k"]

#: Tables of ids are broadcast up to so many rows, some 60 bytes each; larger ones are joined by a shuffle.
SMALL_ROWS = 1_000_000

SET_SCHEMA = "doc_id long, n_shingles long, set_key binary, signature binary"
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def small(table: DataFrame) -> DataFrame:
    """A written table, broadcast if it is small."""
    return F.broadcast(table) if table.count() <= SMALL_ROWS else table


@lru_cache(maxsize=1)
def _constants() -> dict[str, np.ndarray]:
    """Random odd multipliers; the same on every worker."""
    draw = np.random.default_rng(20240101)

    def odd(n: int) -> np.ndarray:
        return draw.integers(0, 1 << 63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    return {"bytes": odd(256), "words": odd(SHINGLE_WORDS), "signature": odd(TREES * DEPTH), "key": odd(2)}


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2^64."""
    base = 0x9E3779B97F4A7C15
    with np.errstate(over="ignore"):
        up = np.cumprod(np.full(size, base, dtype=np.uint64))
        down = np.cumprod(np.full(size, pow(base, -1, 1 << 64), dtype=np.uint64))
    return up, down


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def hashed_words(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words between ASCII white space, and where each word starts."""
    codes = np.frombuffer(data + b" ", dtype=np.uint8)
    space = IS_SPACE[codes]
    edges = np.flatnonzero(np.diff(space, prepend=True))
    starts, ends = edges[::2], edges[1::2]
    up, down = _powers(1 << max(16, int(len(codes)).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_constants()["bytes"][codes] * up[: len(codes)])])
    return _mix((sums[ends] - sums[starts]) * down[starts]), starts


def word_hashes(text: str) -> np.ndarray:
    """Hashes of a text's words, A-Z in lower case."""
    return hashed_words(text.encode("utf-8", "surrogatepass").lower())[0]


def shingles(text: str | None) -> np.ndarray:
    """The sorted distinct shingle hashes of a text."""
    words = word_hashes(text or "")
    if not len(words):
        return words
    weights, size = _constants()["words"], min(SHINGLE_WORDS, len(words))
    joined = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for place in range(size):
        joined += words[place : len(words) - size + 1 + place] * weights[place]
    return np.unique(_mix(joined))


def signature(items: np.ndarray) -> bytes:
    """MinHash values, high 32 bits each, one tree after another."""
    factors, least = _constants()["signature"], None
    for start in range(0, len(items), 2048):
        part = (items[start : start + 2048, None] * factors).min(axis=0)
        least = part if least is None else np.minimum(least, part)
    return (least >> np.uint64(32)).astype(">u4").tobytes()


def _describe(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text in batch.itertuples(index=False, name=None):
            items = shingles(text)
            if len(items):
                key = np.array([_mix(items * factor).sum() for factor in _constants()["key"]]).tobytes()
                rows.append((doc_id, len(items), key, signature(items)))
            else:
                rows.append((doc_id, 0, None, None))
        yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_key", "signature"])


def _neighbours(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs of near rows in a sorted partition, and the partition's outer rows to pair them across partitions."""
    columns = ["tree", "prefix", "doc_id"]
    first = last = None
    for batch in batches:
        rows = batch[columns] if last is None else pd.concat([last, batch[columns]], ignore_index=True)
        if first is None:
            first = batch[columns].head(NEIGHBOURS)
        known = 0 if last is None else len(last)
        yield _pairs(rows, known)
        last = rows.tail(NEIGHBOURS)
    if first is not None:
        outer = pd.concat([first, last]).drop_duplicates(["tree", "doc_id"])
        yield outer.rename(columns={"doc_id": "a"}).assign(b=None, common=0)[["a", "b", "common", "tree", "prefix"]]


def _pairs(rows: pd.DataFrame, known: int) -> pd.DataFrame:
    """Pairs (a, b, common) of rows up to NEIGHBOURS apart; pairs within the first ``known`` rows are left out."""
    prefix = np.frombuffer(b"".join(rows["prefix"]), dtype=">u4").reshape(len(rows), DEPTH)
    tree, ids = rows["tree"].to_numpy(), rows["doc_id"].to_numpy()
    found = []
    for step in range(1, NEIGHBOURS + 1):
        start = max(0, known - step)
        x, y = slice(start, len(rows) - step), slice(start + step, len(rows))
        if len(rows) - step <= start:
            continue
        common = np.cumprod(prefix[x] == prefix[y], axis=1).sum(axis=1)
        near = (common >= MIN_PREFIX) & (tree[x] == tree[y])
        found.append(pd.DataFrame({"a": ids[x][near], "b": ids[y][near], "common": common[near]}))
    out = pd.concat(found) if found else pd.DataFrame({"a": [], "b": [], "common": []})
    return out.assign(tree=None, prefix=None)


def typical_partners(entries: DataFrame) -> DataFrame:
    """Rows (a, b, common) pairing documents with the most typical ones of regions too crowded for neighbours.

    In a large group of near copies a heavily edited one may be similar to few
    others; it is most similar to the document that shares most with all.
    """
    first = entries.select("tree", F.substring("prefix", 1, 4).alias("value"), "doc_id")
    sizes = first.groupBy("tree", "value").agg(F.count("*").alias("n")).where(F.col("n") > 2 * NEIGHBOURS + 1)
    crowd = materialize(first.join(sizes, ["tree", "value"]), "crowded-regions")
    popular = crowd.groupBy("doc_id").agg(F.sum("n").alias("popularity"))
    typical = crowd.join(popular, "doc_id").groupBy("tree", "value").agg(
        F.max(F.struct("popularity", (-F.col("doc_id")).alias("other"))).alias("best")
    )
    pairs = crowd.join(typical, ["tree", "value"]).select("doc_id", (-F.col("best.other")).alias("typical"))
    return (
        pairs.where("doc_id <> typical")
        .groupBy(F.least("doc_id", "typical").alias("a"), F.greatest("doc_id", "typical").alias("b"))
        .agg(F.count("*").alias("common")).where(F.col("common") >= MIN_MEETINGS)
    )


def candidates(sets: DataFrame) -> DataFrame:
    """Rows (a, b, common), a < b, from distinct sets (doc_id, signature); ``common`` sums the shared prefixes."""
    width = 4 * DEPTH
    trees = sets.select("doc_id", "signature", F.explode(F.array(*[F.lit(t) for t in range(TREES)])).alias("tree"))
    entries = trees.select("tree", F.expr(f"substring(signature, tree * {width} + 1, {width})").alias("prefix"), "doc_id")
    order = ["tree", "prefix", "doc_id"]
    found = materialize(
        entries.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(
            _neighbours, "a long, b long, common long, tree int, prefix binary"
        ),
        "forest",
    )
    # The outer rows of all partitions, a few per partition, in one order again.
    outer = found.where("b IS NULL").select("tree", "prefix", F.col("a").alias("doc_id"))
    across = outer.coalesce(1).sortWithinPartitions(*order).mapInPandas(
        _neighbours, "a long, b long, common long, tree int, prefix binary"
    )
    pairs = found.where("b IS NOT NULL").unionByName(across.where("b IS NOT NULL")).select("a", "b", "common")
    pairs = pairs.unionByName(typical_partners(entries))
    return pairs.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.sum("common").alias("common"))


def similar(items: np.ndarray, other: np.ndarray, similarity: int) -> bool:
    common = len(np.intersect1d(items, other, assume_unique=True))
    return 100 * common >= similarity * (len(items) + len(other) - common)


def _confirm(batches: Iterable[pd.DataFrame], similarity: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        keep, last, items = [], None, None
        for a, text_a, text_b in zip(batch["u"], batch["text_u"], batch["text_v"]):
            if a != last:
                last, items = a, shingles(text_a)
            other = shingles(text_b)
            keep.append(similar(items, other, similarity))
        yield batch.loc[keep, ["u", "v"]]


def confirm(pairs: DataFrame, texts: DataFrame, similarity: int) -> DataFrame:
    """The pairs (u, v) whose full shingle sets are similar enough."""
    u = texts.select(F.col("doc_id").alias("u"), F.col("text").alias("text_u"))
    v = texts.select(F.col("doc_id").alias("v"), F.col("text").alias("text_v"))
    return pairs.join(v, "v").join(u, "u").mapInPandas(lambda batches: _confirm(batches, similarity), "u long, v long")


@lru_cache
def least_matches(similarity: int) -> int:
    """How many signature values similar documents share, but for one pair in ten million."""
    values, share, missed = TREES * DEPTH, similarity / 100, 0.0
    for matches in range(values):
        missed += comb(values, matches) * share**matches * (1 - share) ** (values - matches)
        if missed > 1e-7:
            return matches
    return values


def _open_places(rows: pd.DataFrame, similarity: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each place in a pair of blocks with the later places to compare it with.

    These are in another component, agree in enough signature values, and share
    no earlier band, in which they are compared already.
    """
    values = np.frombuffer(b"".join(rows["signature"]), dtype=">u4").astype(np.uint32).reshape(len(rows), -1)
    roots, blocks, band = rows["root"].to_numpy(), rows["block"].to_numpy(), rows["band"].iloc[0]
    second = 0 if blocks[0] == blocks[-1] else int(np.searchsorted(blocks, blocks[-1]))
    for x in range(second or len(rows)):
        start = max(x + 1, second)
        others = start + np.flatnonzero(roots[start:] != roots[x])
        equal = values[others] == values[x]
        near = equal.sum(axis=1) >= least_matches(similarity)
        bands = equal[near].reshape(-1, values.shape[1] // BAND, BAND).all(axis=2)
        yield x, others[near][bands[:, band] & ~bands[:, :band].any(axis=1)]


def _block_pairs(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of each comparison, from a partition sorted by TASK and block."""
    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        keys = rows[TASK].to_numpy()
        edges = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1)]
        for start, end in zip(edges, edges[1:]):
            yield rows.iloc[start:end]
        rest = rows.iloc[edges[-1] :]
    if rest is not None:
        yield rest


def _open_documents(batches: Iterable[pd.DataFrame], similarity: int) -> Iterator[pd.DataFrame]:
    """The rows that have something to be compared with."""
    for rows in _block_pairs(batches):
        wanted = np.zeros(len(rows), dtype=bool)
        for x, others in _open_places(rows, similarity):
            wanted[others] = True
            wanted[x] |= len(others) > 0
        if wanted.any():
            yield rows[wanted]


def _compare_blocks(batches: Iterable[pd.DataFrame], similarity: int) -> Iterator[pd.DataFrame]:
    """The links (u, v) between different components."""
    for rows in _block_pairs(batches):
        sets, ids = [shingles(text) for text in rows["text"]], rows["doc_id"].to_numpy()
        found = [(ids[x], ids[y]) for x, others in _open_places(rows, similarity) for y in others if similar(sets[x], sets[y], similarity)]
        if found:
            yield pd.DataFrame(found, columns=["u", "v"])


def remaining_links(sets: DataFrame, texts: DataFrame, similarity: int) -> DataFrame:
    """All links (u, v) between different components, from distinct sets (doc_id, signature, root)."""
    width, region = 4 * BAND, ["band", "place"]
    bands = sets.select("doc_id", "root", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(TREES * DEPTH // BAND - 1)),
        lambda band: F.xxhash64(F.substring("signature", band * width + 1, F.lit(width))),
    )).alias("band", "place"))
    mixed = bands.groupBy(region).agg(F.count("*").alias("n"), F.min("root").alias("least"), F.max("root").alias("most"))
    mixed = mixed.where("least < most").select(*region, F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    members = bands.join(mixed, region).withColumn("block", F.expr("cast(pmod(xxhash64(doc_id), blocks) as int)"))
    dealt = members.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).select(
        *region, "doc_id", "root", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("k")
    )

    def in_order(rows: DataFrame) -> DataFrame:
        return rows.repartition(*TASK).sortWithinPartitions(*TASK, "block", "doc_id")

    signed = dealt.join(sets.select("doc_id", "signature"), "doc_id")
    wanted = materialize(in_order(signed).mapInPandas(lambda batches: _open_documents(batches, similarity), signed.schema), "open-documents")
    asked = small(materialize(wanted.select("doc_id").distinct(), "open-ids"))
    texts = texts.join(asked, "doc_id", "left_semi")
    return in_order(wanted.join(texts, "doc_id")).mapInPandas(lambda batches: _compare_blocks(batches, similarity), "u long, v long")


def similar_components(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: int = SIMILARITY
) -> DataFrame:
    """Rows (doc_id, n_shingles, component_id) for all documents."""
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    described = materialize(docs.mapInPandas(_describe, SET_SCHEMA), "shingle-sets")
    distinct = materialize(
        described.where("n_shingles > 0").groupBy("set_key")
        .agg(F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature")),
        "distinct-sets",
    )
    pairs = materialize(candidates(distinct), "candidates")
    ends = pairs.select("common", F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p"))
    best = ends.groupBy("p.a").agg(F.max(F.struct("common", (-F.col("p.b")).alias("order")))["order"].alias("other"))
    promising = best.select(F.greatest(F.col("a"), -F.col("other")).alias("u"), F.least(F.col("a"), -F.col("other")).alias("v")).distinct()
    promising = materialize(promising, "promising-pairs")
    ids = materialize(promising.select(F.explode(F.array("u", "v")).alias("doc_id")).distinct(), "paired-ids")
    texts = materialize(docs.join(small(ids), "doc_id", "left_semi"), "candidate-texts")
    links = components(confirm(promising, texts, similarity))

    def with_roots() -> DataFrame:
        return distinct.join(links.withColumnRenamed("u", "doc_id"), "doc_id", "left").withColumn("root", F.coalesce("root", "doc_id"))

    rest = materialize(remaining_links(with_roots(), docs, similarity), "remaining-links")
    if not rest.isEmpty():
        ends = with_roots().select("doc_id", "root")
        joined = rest.join(ends.toDF("u", "root_u"), "u").join(ends.toDF("v", "root_v"), "v")
        links = components(links.withColumnRenamed("root", "v").unionByName(joined.select(F.col("root_u").alias("u"), F.col("root_v").alias("v"))))

    roots = with_roots().select("set_key", F.col("root").alias("component_id"))
    return described.select("doc_id", "n_shingles", "set_key").join(roots, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near copies; the smallest id of a group stays."""
    docs = spread(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return similar_components(docs, similarity=REPORT_SIMILARITY).withColumn("kept", F.col("doc_id") == F.col("component_id"))
