"""Packing tokenized documents into training sequences of fixed length.

Sum-of-squares packing: a piece goes to the open sequence, or a new one, for
which the sum of squared counts of open sequences per remaining gap becomes
smallest.  The rule works online, so each task packs its documents while it
tokenizes them and keeps only the open sequences in memory.  What is still open
at the end of the tasks is packed once more by the same rule.

Odd input: a null or empty text is the end token alone; repeated rows are
packed each on its own; an empty table gives no sequences; other columns are
ignored.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiframe.sources.storage import materialize
from sentiframe.sources.tables import read_table, spread

SEQUENCE_TOKENS = 2048
END_TOKEN = 0
#: Word pieces remembered per worker; beyond it the memory is emptied and filled anew.
REMEMBERED = 800_000
#: Pieces of open sequences that one task packs again at the end.
REPACK_ROWS = 500_000
#: White space other than spaces and line breaks.
OTHER_SPACE = re.compile(r"[^\S \n]")

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


class WordTokenizer:
    """Token ids as little-endian unsigned 32-bit bytes, with remembered words.

    The byte-level split never joins characters across a single white-space
    character (a space opens the next word, a line break stands alone) nor a
    letter with the stops behind it.  So texts without white-space runs or
    special tokens are encoded word by word; others whole.
    """

    def __init__(self, description: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(description)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.line_break = self._encode("\n")
        self.known: dict[str, bytes] = {}

    def _encode(self, text: str) -> bytes:
        encoded = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return array("I", encoded[0].ids).tobytes()

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode words without line breaks in one call, one word per line."""
        encoded = self._encode("\n".join(words))
        breaks = np.flatnonzero(np.frombuffer(encoded, "<u4") == np.frombuffer(self.line_break, "<u4")) * 4
        ends = [*breaks.tolist(), len(encoded)]
        return [encoded[start:end] for start, end in zip([0, *(end + 4 for end in ends)], ends)]

    def _learn(self, words: set[str]) -> None:
        known, parts = self.known, {}
        known["\n"] = self.line_break
        for word in words - {"\n"}:
            stem = word.rstrip(".,")
            parts[word] = (stem, word[len(stem) :]) if stem[-1:].isalpha() else (word, "")
        new = [part for part in {part for pair in parts.values() for part in pair} if part and part not in known]
        if new:
            known.update(zip(new, self._encode_words(new), strict=True))
        known.update((word, known[stem] + known[stops]) for word, (stem, stops) in parts.items() if stops)

    def __call__(self, text: str) -> bytes:
        if "\0" in text or any(token in text for token in self.special):
            return self._encode(text)
        words = text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")
        try:
            return b"".join(map(self.known.__getitem__, words))
        except KeyError:
            if len(self.known) > REMEMBERED:
                self.known.clear()
        new = set(words).difference(self.known)
        if not new.isdisjoint(("", " ")) or any(map(OTHER_SPACE.search, new)):
            return self._encode(text)
        self._learn(new)
        return b"".join(map(self.known.__getitem__, words))


@lru_cache(maxsize=1)
def _tokenizer(description: str) -> WordTokenizer:
    return WordTokenizer(description)


class SumOfSquares:
    """Online packing of pieces into bins of one capacity."""

    def __init__(self, capacity: int, first_bin: int = 0):
        self.capacity, self.next_bin = capacity, first_bin
        self.open: list[list[int]] = [[] for _ in range(capacity)]  # bins by remaining gap
        self.count = np.zeros(capacity, dtype=np.int64)

    def place(self, size: int) -> tuple[int, int]:
        """The bin and the offset for a piece of 1 to ``capacity`` tokens."""
        capacity, count = self.capacity, self.count
        if size == capacity:
            self.next_bin += 1
            return self.next_bin - 1, 0
        # Change of the sum of squares when a bin of gap g becomes one of gap g - size; full bins do not count.
        leave = 1 - 2 * count[size:]
        enter = 2 * count[: capacity - size] + 1
        enter[0] = 0
        change = np.where(count[size:] > 0, leave + enter, np.iinfo(np.int64).max)
        best = int(change.argmin()) if len(change) else 0
        if len(change) and change[best] <= 2 * count[capacity - size] + 1:
            gap = best + size
            chosen = self.open[gap].pop()
            count[gap] -= 1
        else:
            gap, chosen = capacity, self.next_bin
            self.next_bin += 1
        if gap > size:
            self.open[gap - size].append(chosen)
            count[gap - size] += 1
        return chosen, capacity - gap


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: full ones, and a shorter one first if needed."""
    first = (length - 1) % capacity + 1
    return [(0, first)] + [(start, capacity) for start in range(first, length, capacity)]


def _pack_partition(batches: Iterable[pd.DataFrame], description: str, capacity: int) -> Iterator[pd.DataFrame]:
    encode, end = _tokenizer(description), np.uint32(END_TOKEN).tobytes()
    bins = SumOfSquares(capacity, TaskContext.get().partitionId() << 40)
    names = [field.split()[0] for field in PIECE_SCHEMA.split(",")]
    for batch in batches:
        rows = []
        for doc_id, text in batch.itertuples(index=False, name=None):
            ids = encode(text or "") + end
            for number, (start, length) in enumerate(cut(len(ids) // 4, capacity)):
                crc = zlib.crc32(ids[4 * start : 4 * (start + length)])
                rows.append((doc_id, number, start, length, crc, *bins.place(length)))
        yield pd.DataFrame(rows, columns=names)


def _repack(batches: Iterable[pd.DataFrame], capacity: int) -> Iterator[pd.DataFrame]:
    """Pack pieces left in open sequences anew; new numbers lie above those of the first packing."""
    bins = SumOfSquares(capacity, (1 << 62) + (TaskContext.get().partitionId() << 40))
    for batch in batches:
        places = [bins.place(length) for length in batch["length"]]
        yield batch[["sequence_id", "offset"]].assign(
            new_id=[place[0] for place in places], new_offset=[place[1] for place in places]
        )


def pack(
    docs: DataFrame, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text", capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Place every document's pieces: one row per piece with its sequence and offset.

    Texts are read and tokenized once and never shuffled.  The driver reads the
    tokenizer file and ships its contents, so workers need no copy of it.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        description = file.read()
    pieces = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInPandas(
        lambda it: _pack_partition(it, description, capacity), PIECE_SCHEMA
    )
    placed = materialize(pieces, "packed")
    open_ids = placed.groupBy("sequence_id").agg(F.sum("length").alias("filled")).where(F.col("filled") < capacity)
    loose = materialize(
        placed.select("sequence_id", "offset", "length").join(open_ids, "sequence_id", "left_semi"), "packed-open"
    )
    tasks = 1 + loose.count() // REPACK_ROWS
    moved = loose.repartition(tasks).sortWithinPartitions(F.desc("length"), "sequence_id", "offset").mapInPandas(
        lambda it: _repack(it, capacity), "sequence_id long, offset long, new_id long, new_offset long"
    )
    return placed.join(materialize(moved, "packed-again"), ["sequence_id", "offset"], "left").select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        F.coalesce("new_id", "sequence_id").alias("sequence_id"),
        F.coalesce("new_offset", "offset").alias("offset"),
    )


def _token_pieces(batches: Iterable[pd.DataFrame], description: str) -> Iterator[pd.DataFrame]:
    encode, end = _tokenizer(description), [END_TOKEN]
    for batch in batches:
        ids = [[*np.frombuffer(encode(text or ""), dtype="<u4").tolist(), *end] for text in batch["text"]]
        yield pd.DataFrame({"doc_id": batch["doc_id"], "ids": ids})


def sequences(docs: DataFrame, placed: DataFrame, tokenizer_file: str) -> DataFrame:
    """The packed sequences themselves, (sequence_id, input_ids), from ``pack``'s placement.

    Rows of ``docs`` with the same id must hold the same text, as copies made by a
    mix do; one of them is read.  A sequence holds at most its capacity in tokens,
    so grouping never gathers an unbounded number of rows.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        description = file.read()
    tokens = docs.select("doc_id", "text").dropDuplicates(["doc_id"]).mapInPandas(
        lambda it: _token_pieces(it, description), "doc_id long, ids array<int>"
    )
    pieces = placed.join(tokens, "doc_id").select(
        "sequence_id", "offset", F.slice("ids", F.col("start").cast("int") + 1, F.col("length").cast("int")).alias("ids")
    )
    ordered = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(F.flatten(F.transform(ordered, lambda p: p["ids"])).alias("input_ids"))


def pack_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack every document into sequences of 2,048 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spread(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return pack(docs, os.path.join(folder, "byte_bpe_50k.json"))
