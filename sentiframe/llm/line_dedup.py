"""Removing lines that repeat earlier lines, by an exact set-similarity join.

A line is the set of its words.  It is removed when an earlier line, in order
of document id and line number, has a Jaccard similarity of 0.8 or more.  Words
are ordered by rarity over the whole corpus.  Similar lines must share one of
their rarest words (prefix filter), be about as long (length filter), leave room
for enough common words (positional filter) and agree in most bits of a parity
bitmap.  What remains is verified on the full word sets.

The rarest common word of two similar lines lies in the prefix of both, and their
second rarest at most one word behind it.  So where the first is a word of many
lines, lines meet by the pair of both words instead, which far fewer lines share.

Lines with equal word sets are joined as one.  Each line first asks, per key, for
the nearest earlier line that passes all filters.  Only lines that found some, none
of them similar, ask for all others.

Keys travel in packed arrays, cut into shards by ranges of their hashes, so a
shuffled key costs a few bytes.  All lines that share one key meet in one task.

Odd input: null and empty texts and lines without a word are left as they are;
of repeated lines in one document the first stays; an empty table stays empty;
all columns of the input are kept.  Document ids must be unique integers; rows
without one are left as they are.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiframe.llm.near_dedup import hashed_words, small
from sentiframe.sources.storage import materialize
from sentiframe.sources.tables import read_table, spread

#: Similarity from which a later line is removed, as a fraction.
SIMILAR = (4, 5)
#: Words are counted in this many hash buckets to order them by rarity.
BUCKETS = 1 << 16
#: Bytes of text taken apart at once, and keys per shard, about.
CHUNK_BYTES = 1 << 20
SHARD_KEYS = 1_000_000
#: A word bucket with more words than this is frequent: its lines meet by pairs of words.
FREQUENT = 2_000
#: Lines of fewer words are only ever similar to lines with the same words.
SMALLEST = 4
#: Lines up to the second size meet by pairs, lines from the first size on by single words among themselves.
#: Similar lines are so close in size that both always have one of the two in common.
LONG = (80, 125)
#: When few lines ask for all others, keys that none of them has are left out by a bitmap of this many bits.
ASKED_BITS = 1 << 22

LINE_SCHEMA = "doc_id long, line_no int, key_a long, key_b long, size int, bits long, more_bits long, n_rare int, rare binary, words binary"
PLACE = ["doc_id", "line_no"]
#: One key of one line: hash, the line, its size, the place of the key's first word in it, the line's bitmap,
#: and whether the line still asks for earlier ones.  Keys that share a hash only cost a look at more pairs.
ENTRY = np.dtype([
    ("key", "<u8"), ("doc_id", "<i8"), ("line_no", "<i4"), ("size", "<i4"), ("at", "<i4"), ("bits", "<u8"), ("more_bits", "<u8"), ("asks", "?"),
])
#: Bytes kept of a rare word's hash.
RARE_BYTES = 5


def pack(rows: np.ndarray) -> bytes:
    """Byte by byte across all rows, which compresses well."""
    return zlib.compress(rows.view(np.uint8).reshape(len(rows), ENTRY.itemsize).T.tobytes(), 1)


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(data), dtype=np.uint8).reshape(ENTRY.itemsize, -1)
    return np.ascontiguousarray(planes.T).view(ENTRY).ravel()


def _chunks(batches: Iterable[pd.DataFrame]) -> Iterator[list[tuple[int, bytes]]]:
    """Documents (id, text) in lists of bounded size; a longer text stands alone."""
    chunk, size = [], 0
    for batch in batches:
        for doc_id, text in batch.itertuples(index=False, name=None):
            data = text.encode("utf-8", "surrogatepass")
            if chunk and size + len(data) > CHUNK_BYTES:
                yield chunk
                chunk, size = [], 0
            chunk.append((doc_id, data))
            size += len(data)
    if chunk:
        yield chunk


def _count_buckets(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many words of the partition fall into each bucket."""
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for chunk in _chunks(batches):
        words, _ = hashed_words(b"\n".join(data for _, data in chunk))
        counts += np.bincount((words & np.uint64(BUCKETS - 1)).astype(np.int64), minlength=BUCKETS)
    yield pd.DataFrame({"bucket": np.flatnonzero(counts), "n": counts[counts > 0]})


def rarity_order(texts: DataFrame) -> tuple[np.ndarray, int]:
    """For each hash bucket its place from rare to frequent, and the first place of a frequent bucket.

    The driver sees one number per bucket, whatever the size of the corpus.
    """
    found = texts.mapInPandas(_count_buckets, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(BUCKETS, dtype=np.int64)
    counts[found["bucket"].to_numpy(dtype=int)] = found["n"]
    return np.argsort(np.argsort(counts, kind="stable"), kind="stable").astype(np.uint64), int((counts <= FREQUENT).sum())


def needed(size_x: np.ndarray, size_y: np.ndarray) -> np.ndarray:
    """Common words that two sets of these sizes need."""
    up, down = SIMILAR
    return -(-(size_x + size_y) * up // (up + down))


def _sketch(batches: Iterable[pd.DataFrame], order: np.ndarray, frequent: int) -> Iterator[pd.DataFrame]:
    """One row per line with a word: its rarest words, all its words and what filters need.

    The rarest words are the prefix and one more; ``n_rare`` of them are not frequent.
    """
    for chunk in _chunks(batches):
        data = b"\n".join(text for _, text in chunk)
        words, starts = hashed_words(data)
        if not len(words):
            continue
        breaks = np.flatnonzero(np.frombuffer(data, dtype=np.uint8) == 10)
        line = np.searchsorted(breaks, starts)
        first_byte = np.cumsum([0] + [len(text) + 1 for _, text in chunk[:-1]])
        first_line = np.searchsorted(breaks, first_byte)
        # Equal words have equal numbers, and small numbers are rare words.
        ranked = order[(words & np.uint64(BUCKETS - 1)).astype(np.int64)] << np.uint64(48) | words >> np.uint64(16)
        by_line = np.lexsort((ranked, line))
        ranked, line = ranked[by_line], line[by_line]
        new = np.append(True, (np.diff(line) > 0) | (ranked[1:] != ranked[:-1]))
        ranked, line = ranked[new], line[new]
        start = np.flatnonzero(np.append(True, np.diff(line) > 0))
        size = np.diff(np.append(start, len(line)))
        mixed = (ranked ^ ranked >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
        # A bitmap of 128 bits; each bit tells whether an odd number of words fall on it.
        bit, upper = np.uint64(1) << (mixed >> np.uint64(58)), (mixed >> np.uint64(57) & np.uint64(1)) == 1
        bits, more_bits = (np.bitwise_xor.reduceat(np.where(half, bit, np.uint64(0)), start) for half in (upper, ~upper))
        doc = np.searchsorted(first_line, line[start], side="right") - 1
        rare = np.where(size < SMALLEST, 0, size - -(-size * SIMILAR[0] // SIMILAR[1]) + 2)
        n_rare = np.add.reduceat(ranked >> np.uint64(48) < frequent, start, dtype=int)
        short = (mixed >> np.uint64(26)).astype("<u4")
        hashed = mixed.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 8 - RARE_BYTES :]
        ids = np.array([doc_id for doc_id, _ in chunk])
        yield pd.DataFrame({
            "doc_id": ids[doc], "line_no": line[start] - first_line[doc],
            "key_a": np.add.reduceat(mixed, start).view(np.int64),
            "key_b": np.add.reduceat(mixed * (mixed | np.uint64(1)), start).view(np.int64),
            "size": size, "n_rare": n_rare, "bits": bits.view(np.int64), "more_bits": more_bits.view(np.int64),
            "rare": [hashed[at : at + n].tobytes() for at, n in zip(start, rare)],
            "words": [np.sort(short[at : at + n]).tobytes() for at, n in zip(start, size)],
        })


def _keys(words: np.ndarray, counts: np.ndarray, sizes: np.ndarray, n_rare: np.ndarray) -> tuple[np.ndarray, ...]:
    """Keys of lines, the line of each and the place of its first word in the line.

    ``words`` holds the rarest words of all lines one after another, ``counts`` how many each has.
    """
    first = np.cumsum(counts) - counts
    line = np.repeat(np.arange(len(counts)), counts)
    at = np.arange(len(words)) - first[line]
    in_prefix = at < counts[line] - 1
    rare = at < n_rare[line]
    single = np.flatnonzero(in_prefix & rare)
    long = np.flatnonzero(in_prefix & ~rare & (sizes[line] >= LONG[0]))
    keys, places = [words[single], ~words[long]], [single, long]
    left = np.flatnonzero(in_prefix & ~rare & (sizes[line] <= LONG[1]))
    step = 1
    while len(left):
        keys.append((words[left] * np.uint64(0x9E3779B97F4A7C15)) ^ words[left + step])
        places.append(left)
        step += 1
        left = left[at[left] + step < counts[line[left]]]
    place = np.concatenate(places)
    return np.concatenate(keys), line[place], at[place]


def _line_keys(lines: pd.DataFrame) -> tuple[np.ndarray, ...]:
    wide = np.zeros((sum(map(len, lines["rare"])) // RARE_BYTES, 8), dtype=np.uint8)
    wide[:, :RARE_BYTES] = np.frombuffer(b"".join(lines["rare"]), dtype=np.uint8).reshape(-1, RARE_BYTES)
    counts = lines["rare"].str.len().to_numpy() // RARE_BYTES
    return _keys(wide.view("<u8").ravel(), counts, lines["size"].to_numpy(), lines["n_rare"].to_numpy())


def _mixed(keys: np.ndarray) -> np.ndarray:
    return keys * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(32)


def _asked_bits(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if len(batch):
            yield pd.DataFrame({"bit": np.unique(_mixed(_line_keys(batch)[0]) % np.uint64(ASKED_BITS)).astype(int)})


def _entries(batches: Iterable[pd.DataFrame], shards: int, asked: np.ndarray | None) -> Iterator[pd.DataFrame]:
    """The keys of all lines of a batch, cut by shard; with ``asked`` only keys whose bit is set."""
    for batch in batches:
        if not len(batch):
            continue
        keys, line, at = _line_keys(batch)
        if asked is not None:
            wanted = asked[(_mixed(keys) % np.uint64(ASKED_BITS)).astype(int)]
            keys, line, at = keys[wanted], line[wanted], at[wanted]
        rows = np.zeros(len(keys), dtype=ENTRY)
        rows["key"], rows["at"] = keys, at
        for column in ("doc_id", "line_no", "size", "asks"):
            rows[column] = batch[column].to_numpy()[line]
        for column in ("bits", "more_bits"):
            rows[column] = batch[column].to_numpy().view(np.uint64)[line]
        shard = (_mixed(keys) * np.uint64(shards) >> np.uint64(32)).astype(int)
        order = np.argsort(shard, kind="stable")
        edges = np.searchsorted(shard[order], np.arange(shards + 1))
        parts = [(s, rows[order[x:y]]) for s, (x, y) in enumerate(zip(edges, edges[1:])) if y > x]
        yield pd.DataFrame({"shard": [s for s, _ in parts], "entries": [pack(part) for _, part in parts]})


def _fitting(rows: dict[str, np.ndarray], late: np.ndarray, early: np.ndarray) -> np.ndarray:
    """Which pairs of places pass all filters."""
    size_x, size_y = rows["size"][late], rows["size"][early]
    at_x, at_y = rows["at"][late], rows["at"][early]
    least = needed(size_x, size_y)
    odd = sum(np.bitwise_count(rows[bits][late] ^ rows[bits][early]).astype(int) for bits in ("bits", "more_bits"))
    room = np.minimum(at_x, at_y) + np.minimum(size_x - at_x, size_y - at_y)
    up, down = SIMILAR
    alike = (size_x * down >= size_y * up) & (size_y * down >= size_x * up)
    return alike & (room >= least) & (size_x + size_y - odd >= 2 * least)


def _pairs(rows: dict[str, np.ndarray], nearest: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Fitting pairs (late, early) of places in rows sorted by key and line: the nearest per late one, or all.

    Only lines that still ask are late ones.
    """
    n = len(rows["key"])
    first = np.flatnonzero(np.append(True, rows["key"][1:] != rows["key"][:-1]))
    place = np.arange(n) - np.repeat(first, np.diff(np.append(first, n)))
    late, step = np.flatnonzero(rows["asks"] & (place > 0)), 1
    # All late lines look one line further back at a time, until going through them one by one takes fewer turns.
    while len(late) and len(late) >= place[late].max() - step:
        fits = _fitting(rows, late, late - step)
        yield late[fits], late[fits] - step
        step += 1
        late = late[(place[late] >= step) & ~(fits & nearest)]
    for x in late:
        early = np.arange(x - place[x], x - step + 1)
        early = early[_fitting(rows, np.array([x]), early)]
        early = early[-1:] if nearest else early
        yield np.repeat(x, len(early)), early


def _candidates(packed: pd.DataFrame, nearest: bool) -> pd.DataFrame:
    """Pairs of lines of one shard that pass all filters."""
    entries = np.concatenate([unpack(data) for data in packed["entries"]])
    entries = entries[np.lexsort((entries["line_no"], entries["doc_id"], entries["key"]))]
    rows = {name: np.ascontiguousarray(entries[name]) for name in ENTRY.names}
    late, early = [np.concatenate(part) for part in zip(*_pairs(rows, nearest))] or [np.zeros(0, dtype=int)] * 2
    pairs = pd.DataFrame({
        "doc_id": rows["doc_id"][late], "line_no": rows["line_no"][late],
        "early_doc": rows["doc_id"][early], "early_line": rows["line_no"][early],
    })
    return pairs.drop_duplicates()


def _similar(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        keep = []
        for x, y in zip(batch["words"], batch["early_words"]):
            x, y = np.frombuffer(x, dtype="<u4"), np.frombuffer(y, dtype="<u4")
            common = len(np.intersect1d(x, y, assume_unique=True))
            keep.append(common * SIMILAR[1] >= (len(x) + len(y) - common) * SIMILAR[0])
        yield batch.loc[keep, PLACE]


def verify(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """Places of the later lines of pairs whose full word sets are similar."""
    pairs = materialize(pairs.distinct(), "line-pairs")
    early = ["early_doc", "early_line"]
    asked = pairs.select(*PLACE).union(pairs.select(*early)).distinct()
    words = materialize(
        lines.select(*PLACE, "words").join(small(materialize(asked, "paired-places")), PLACE, "left_semi"), "paired-lines"
    )
    both = pairs.join(words, PLACE).join(words.toDF(*early, "early_words"), early)
    return both.select(*PLACE, "words", "early_words").mapInPandas(_similar, "doc_id long, line_no int").distinct()


def similar_lines(lines: DataFrame, copies: DataFrame) -> DataFrame:
    """Places of the lines that have an earlier similar line with another word set; ``copies`` take no part."""
    rows = lines.where(F.col("size") >= SMALLEST).select(*PLACE, "size", "bits", "more_bits", "n_rare", "rare")
    rows = rows.join(small(copies), PLACE, "left_anti")
    in_prefix = F.length("rare") / RARE_BYTES - 1
    pairs = F.when(F.col("size") <= LONG[1], in_prefix * (in_prefix + 1) / 2).otherwise(in_prefix)
    shards = 1 + int(rows.agg(F.sum(pairs)).first()[0] or 0) // SHARD_KEYS

    def candidates(asking: DataFrame, nearest: bool, asked: np.ndarray | None = None) -> DataFrame:
        entries = asking.mapInPandas(lambda batches: _entries(batches, shards, asked), "shard int, entries binary")
        return entries.groupBy("shard").applyInPandas(
            lambda packed: _candidates(packed, nearest), "doc_id long, line_no int, early_doc long, early_line int"
        )

    nearest = materialize(candidates(rows.withColumn("asks", F.lit(True)), True), "nearest-lines")
    settled = materialize(verify(nearest, lines), "lines-settled")
    open_ = materialize(nearest.select(*PLACE).distinct().join(settled, PLACE, "left_anti"), "lines-open")
    marked = rows.join(small(open_.withColumn("asks", F.lit(True))), PLACE, "left").fillna(False, ["asks"])
    bits = marked.where("asks").mapInPandas(_asked_bits, "bit int").distinct().toPandas()["bit"].to_numpy(dtype=int)
    asked = np.zeros(ASKED_BITS, dtype=bool)
    asked[bits] = True
    return settled.union(verify(candidates(marked, False, asked), lines))


def repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (doc_id, line_no) of all lines to remove."""
    usable = F.col(doc_id).isNotNull() & F.col(text).isNotNull()
    texts = docs.where(usable).select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    order, frequent = rarity_order(texts)
    lines = materialize(texts.mapInPandas(lambda batches: _sketch(batches, order, frequent), LINE_SCHEMA), "lines")
    keys = ["key_a", "key_b"]
    groups = lines.groupBy(*keys).agg(F.min(F.struct(*PLACE)).alias("first"), F.count("*").alias("n")).where("n > 1")
    repeated = materialize(groups, "repeated-sets")
    copies = materialize(
        lines.select(*PLACE, *keys).join(small(repeated), keys).where(F.struct(*PLACE) != F.col("first")).select(*PLACE), "copied-lines"
    )
    return copies.union(similar_lines(lines, copies))


def remove_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without their repeated lines, and ``n_removed``, how many that were."""
    removed = materialize(repeated_lines(docs, doc_id, text), "lines-removed")
    by_doc = small(materialize(
        removed.groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_list("line_no").alias("_lines")), "lines-by-document"
    ))
    rest = F.array_join(
        F.filter(F.split(text, "\n"), lambda line, at: ~F.coalesce(F.array_contains("_lines", at), F.lit(False))), "\n"
    )
    kept = [F.when(F.col("_lines").isNull(), F.col(c)).otherwise(rest).alias(c) if c == text else F.col(c)
            for c in docs.columns if c != "n_removed"]
    count = F.when(F.col("_lines").isNull(), 0).otherwise(F.size("_lines")).cast("int")
    return docs.join(by_doc, F.col(doc_id) == F.col("_doc"), "left").select(*kept, count.alias("n_removed"))


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the lines that no earlier line repeats."""
    docs = spread(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return remove_repeated_lines(docs)
