"""Scoring texts with an n-gram language model, run as a weighted backoff automaton.

The states of the automaton are n-grams that were seen in training.  Reading a
word follows the arc to the longest n-gram that ends with it; where a state has
no such arc, its failure arc leads, at a cost, to the state without the oldest
word.  One pass from left to right carries the state and adds up the weights,
which are log-probabilities.

Counts are smoothed with Dirichlet priors: with history h, shorter history h'
and prior strength m, p(w | h) = (c(hw) + m p(w | h')) / (c(h) + m).  Words
alone are smoothed by adding one.

The model of a large corpus fits no single machine, so it is never gathered.
Texts are taken in blocks of bounded size.  Every block sends its distinct
n-grams with their training counts to shards, ranges of hash values; a shard
adds the counts up over all blocks and answers each block in the order asked.
A block thus gets exactly the states and arcs that its own texts pass through.

Odd input: null, empty and blank texts consist of the end of text alone;
repeated rows are learned from and scored each on its own; rows without an id
are scored, not learned from; an empty table gives an empty result; other
columns are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiframe.llm.near_dedup import word_hashes
from sentiframe.sources.storage import materialize
from sentiframe.sources.tables import read_table, spread

#: Words of the longest n-grams.
ORDER = 3
#: Strength of the prior from the shorter history, in counts.
PRIOR = 20.0
#: Tokens per block of texts, about, and n-grams per shard, about.
BLOCK_TOKENS = 1_000_000
SHARD_GRAMS = 4_000_000
#: Hashes are as long as the corpus needs for an n-gram to share its hash with another once in 2^20 cases.
SPARE_BITS = 20

END = np.uint64(0x6A09E667F3BCC908)
STEP = np.uint64(0x9E3779B97F4A7C15)
BLOCK_SCHEMA = (
    "block long, doc_ids array<long>, held_out array<boolean>, lengths array<int>, words binary, tokens binary, "
    "n_train long, n_tokens long"
)


def _planes(values: np.ndarray) -> np.ndarray:
    """First all lowest bytes, then all second ones and so on, which compress well apart."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T


def _values(planes: np.ndarray, kind: str) -> np.ndarray:
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _packed(values: np.ndarray) -> bytes:
    return zlib.compress(_planes(values.astype("<u4")).tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    return _values(np.frombuffer(zlib.decompress(data), dtype=np.uint8).reshape(4, -1), "<u4").astype(np.int64)


def pack_hashes(hashes: np.ndarray) -> bytes:
    """Sorted distinct hashes as differences; their low bytes are random and stay uncompressed."""
    steps = _planes(np.diff(hashes, prepend=np.uint64(0)).astype("<u8"))
    low = int(np.median(_values(steps, "<u8"))).bit_length() // 8
    return bytes([low]) + steps.shape[1].to_bytes(8, "little") + steps[:low].tobytes() + zlib.compress(steps[low:].tobytes(), 1)


def unpack_hashes(data: bytes) -> np.ndarray:
    low, size = data[0], int.from_bytes(data[1:9], "little")
    planes = data[9 : 9 + low * size] + zlib.decompress(data[9 + low * size :])
    return np.cumsum(_values(np.frombuffer(planes, dtype=np.uint8).reshape(8, size), "<u8"), dtype=np.uint64)


def _blocks(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts as token numbers, one row per block."""
    number, rows, size = TaskContext.get().partitionId() << 32, [], 0
    for batch in batches:
        for doc_id, held_out, text in batch.itertuples(index=False, name=None):
            rows.append((doc_id, held_out, np.append(word_hashes(text or ""), END)))
            size += len(rows[-1][2])
            if size >= BLOCK_TOKENS:
                yield _block(number, rows)
                number, rows, size = number + 1, [], 0
    if rows:
        yield _block(number, rows)


def _block(number: int, rows: list[tuple]) -> pd.DataFrame:
    words, tokens, counts = np.unique(np.concatenate([row[2] for row in rows]), return_inverse=True, return_counts=True)
    frequent = np.argsort(-counts, kind="stable")  # small numbers for frequent words
    number_of = np.argsort(frequent)
    lengths = [len(row[2]) for row in rows]
    return pd.DataFrame({
        "block": [number], "doc_ids": [[None if pd.isna(row[0]) else int(row[0]) for row in rows]],
        "held_out": [[bool(row[1]) for row in rows]], "lengths": [lengths],
        "words": [words[frequent].tobytes()], "tokens": [_packed(number_of[tokens])],
        "n_train": [sum(n for n, row in zip(lengths, rows) if not row[1])], "n_tokens": [sum(lengths)],
    })


def grams(words: bytes, tokens: bytes, lengths: np.ndarray, order: int, bits: int) -> np.ndarray:
    """Per n-gram length, the hash of ``bits`` bits of the n-gram that ends at each token.

    Near the start of a text, where no such n-gram exists, the longest there is stands in.
    The lowest bit marks single words.
    """
    hashes = np.frombuffer(words, dtype=np.uint64)[_unpacked(tokens)]
    place = np.arange(len(hashes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    shift, mark = np.uint64(64 - bits), np.uint64(1)
    out, joined = [hashes >> shift | mark], hashes
    for n in range(1, order):
        longer = joined.copy()
        longer[1:] = (joined[:-1] ^ (joined[:-1] >> np.uint64(29))) * STEP + hashes[1:]
        longer ^= longer << np.uint64(32)
        joined = np.where(place >= n, longer, joined)
        out.append(np.where(place >= n, joined >> shift & ~mark, out[-1]))
    return np.stack(out)


def _shard_edges(shards: int, bits: int) -> np.ndarray:
    return np.array([(s << bits) // shards for s in range(1, shards)], dtype=np.uint64)


def _ask(batches: Iterable[pd.DataFrame], order: int, bits: int, shards: int) -> Iterator[pd.DataFrame]:
    """Every block's distinct n-grams with their counts in its training texts, cut by shard."""
    for batch in batches:
        for row in batch.itertuples(index=False):
            lengths = np.array(row.lengths)
            learned = np.repeat(~np.array(row.held_out, dtype=bool), lengths)
            place = np.arange(len(learned)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            found = grams(row.words, row.tokens, lengths, order, bits)
            counted = np.concatenate([learned & (place >= n) for n in range(order)])
            distinct, at = np.unique(found.ravel(), return_inverse=True)
            counts = np.bincount(at[counted], minlength=len(distinct))
            edges = [0, *np.searchsorted(distinct, _shard_edges(shards, bits)), len(distinct)]
            parts = [(s, slice(x, y)) for s, (x, y) in enumerate(zip(edges, edges[1:])) if y > x]
            yield pd.DataFrame({
                "shard": [s for s, _ in parts], "block": row.block,
                "hashes": [pack_hashes(distinct[part]) for _, part in parts], "counts": [_packed(counts[part]) for _, part in parts],
            })


def _answer(asked: pd.DataFrame) -> pd.DataFrame:
    """One shard's total counts for each block, and how many distinct training words lie in it."""
    hashes = [unpack_hashes(data) for data in asked["hashes"]]
    distinct, at = np.unique(np.concatenate(hashes), return_inverse=True)
    counts = np.concatenate([_unpacked(data) for data in asked["counts"]])
    totals = np.bincount(at, weights=counts).astype(np.int64)
    n_words = int(((distinct & np.uint64(1) == 1) & (totals > 0)).sum())
    parts = np.split(totals[at], np.cumsum([len(part) for part in hashes])[:-1])
    return pd.DataFrame({
        "shard": asked["shard"], "block": asked["block"], "totals": [_packed(part) for part in parts],
        "n_words": [n_words] + [0] * (len(parts) - 1),
    })


def walk(lengths: list[int], arcs: list[np.ndarray], failures: list[np.ndarray]) -> list[float]:
    """Sum of weights per text.

    ``arcs[n][i]`` is the weight of reading token i from a state of n words, or
    not a number without such an arc; ``failures[n][i]`` is what leaving the state of
    n + 1 words that ends at token i costs.  States grow up to the longest.
    """
    scores, start, longest = [], 0, len(arcs) - 1
    for length in lengths:
        text, total, state = slice(start, start + length), 0.0, 0
        weights, costs = ([values[text].tolist() for values in part] for part in (arcs, failures))
        for i in range(length):
            while (weight := weights[state][i]) != weight:
                state -= 1
                total += costs[state][i - 1]
            total += weight
            if state < longest:
                state += 1
        scores.append(total)
        start += length
    return scores


def _score(
    batches: Iterable[pd.DataFrame], order: int, bits: int, prior: float, n_train: int, n_words: int
) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for row in batch.itertuples(index=False):
            lengths = np.array(row.lengths)
            found = grams(row.words, row.tokens, lengths, order, bits)
            totals = np.concatenate([_unpacked(data) for data in row.answers])
            _, at = np.unique(found.ravel(), return_inverse=True)
            counts = totals[at].reshape(order, -1)
            place = np.arange(counts.shape[1]) - np.repeat(np.cumsum(lengths) - lengths, lengths)

            chance = (counts[0] + 1) / (n_train + n_words + 1)
            base = np.log10(chance)
            arcs, failures = [base], []
            for n in range(1, order):
                history = counts[n - 1]
                before = np.append(0, history[:-1])
                chance = (counts[n] + prior * chance) / (before + prior)
                known = (counts[n] > 0) & (place >= n)
                arcs.append(np.where(known, np.log10(chance), np.nan))
                failures.append(np.log10(prior / (history + prior)))
            starts = np.cumsum(lengths) - lengths
            yield pd.DataFrame({
                "doc_id": pd.array(row.doc_ids, dtype="Int64"), "held_out": np.array(row.held_out, dtype=bool), "n_tokens": lengths,
                "n_known": np.add.reduceat((counts[0] > 0).astype(np.int64), starts), "train_tokens": n_train,
                "base_score": np.add.reduceat(base, starts), "score": walk(lengths.tolist(), arcs, failures),
            })


def score_texts(
    docs: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text", order: int = ORDER, prior: float = PRIOR
) -> DataFrame:
    """Rows (doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) for all documents.

    The model learns from the texts that are not held out.  ``base_score`` is
    what single words alone give; scores are log10 probabilities of whole texts.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(held_out, F.lit(True)).alias("held_out"), F.col(text).alias("text"))
    blocks = materialize(rows.mapInPandas(_blocks, BLOCK_SCHEMA), "text-blocks")
    n_train, n_tokens = blocks.agg(F.sum("n_train"), F.sum("n_tokens")).first()
    size = order * (n_tokens or 0)
    shards, bits = 1 + size // SHARD_GRAMS, min(63, size.bit_length() + SPARE_BITS)

    asked = blocks.select("block", "held_out", "lengths", "words", "tokens").mapInPandas(
        lambda batches: _ask(batches, order, bits, shards), "shard int, block long, hashes binary, counts binary"
    )
    answers = materialize(
        asked.groupBy("shard").applyInPandas(_answer, "shard int, block long, totals binary, n_words long"), "n-gram-counts"
    )
    n_words = answers.agg(F.sum("n_words")).first()[0]
    by_block = answers.groupBy("block").agg(F.transform(
        F.sort_array(F.collect_list(F.struct("shard", "totals"))), lambda answer: answer["totals"]
    ).alias("answers"))
    return blocks.join(by_block, "block").mapInPandas(
        lambda batches: _score(batches, order, bits, prior, n_train or 0, n_words or 0),
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )


def held_out_seventh(doc_id: Column) -> Column:
    """One document in seven is never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model of six sevenths of them."""
    docs = spread(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return score_texts(docs, held_out_seventh(F.col("doc_id")))
