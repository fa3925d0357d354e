"""Grouping spelling variants: words that one edit turns into each other.

A word is a point: how often each letter occurs in it.  One inserted, deleted or
replaced letter moves the point by at most two in L1 distance, one step up and
one down at most.  So the words near a given one are found by range searches in
k-d trees, one search among the words of the same length and one among those a
letter longer, skipping every box that lies too far away.  What is found is
verified on the order of the letters.

The upper part of each tree is fitted on a bounded sample of the vocabulary and
only says how words are dealt into cells; every word is then placed and searched
for in all cells that it can reach, and each cell builds the rest of its tree.
Results do not depend on the sample.

A word's form is its most frequent near word, if that is clearly more frequent.
Following forms leads to the root, the spelling a group of variants shares.

Odd input: null and empty texts have no words; words may be of any length;
repeated texts count each time; an empty table gives an empty result; other
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentiframe.sources.storage import materialize

#: Runs of Latin letters.
LETTERS = "A-Za-zÀ-ÿ"
MIN_LENGTH = 6
MIN_COUNT = 5
#: How many times as frequent as a word its form is, at least.
FORM_RATIO = 5
#: Letters are counted in this many places; letters that share one are told apart by the verification.
PLACES = 32
#: Words on which the upper part of the trees is fitted, at most.
SAMPLE = 200_000
#: Words per cell, about, and words in a leaf of a cell's own tree.
CELL = 8192
LEAF = 64
#: Pairs tested at once.
CHUNK = 1 << 21

ROW_SCHEMA = "length int, cell int, home boolean, word string, n long"
ROW_COLUMNS = ["length", "cell", "home", "word", "n"]
FOUND_SCHEMA = "word string, n_near long, form_n long, form string"


def letter_runs(text: Column) -> Column:
    """The letter runs of a text, with A-Z in lower case."""
    runs = F.array_remove(F.split(text, f"[^{LETTERS}]+"), "")
    return F.transform(runs, lambda run: F.translate(run, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def count_words(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """Rows (word, n) of the long and frequent words, from one row per occurrence."""
    counted = words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    return materialize(counted.where(F.col("n") >= min_count), "word-counts")


def _codes(words: np.ndarray, length: int) -> np.ndarray:
    """One row of code points per word."""
    joined = "".join(words).encode("utf-32-le", "surrogatepass")
    return np.frombuffer(joined, dtype="<u4").reshape(len(words), length)


def points(codes: np.ndarray) -> np.ndarray:
    """Letter counts; counts above 127 are read as 127, which never moves points apart."""
    places = (codes % PLACES + np.arange(len(codes))[:, None] * PLACES).ravel()
    counts = np.bincount(places, minlength=len(codes) * PLACES).reshape(len(codes), PLACES)
    return np.minimum(counts, 127).astype(np.int8)


def _in_reach(asked: np.ndarray, low: np.ndarray, high: np.ndarray, longer: bool) -> np.ndarray:
    """Which points come into the box [low, high] by one step up and, among words of equal length, one down."""
    up = np.maximum(low - asked, 0).sum(axis=1, dtype=np.int32)
    down = np.maximum(asked - high, 0).sum(axis=1, dtype=np.int32)
    return (up <= 1) & (down <= (0 if longer else 1))


def _split(rows: np.ndarray) -> tuple[int, int] | None:
    """The letter with the most varied counts and the count up to which words go left."""
    place = int(np.argmax(rows.var(axis=0)))
    values = rows[:, place]
    if values.min() == values.max():
        return None
    return place, min(int(np.median(values)), int(values.max()) - 1)


def plant(rows: np.ndarray, per_cell: float, cells: list[int]) -> tuple | int:
    """The upper part of a tree: (place, limit, left, right), or a cell number; ``cells`` counts them."""
    split = _split(rows) if len(rows) > per_cell and len(rows) > 1 else None
    if split is None:
        cells.append(len(cells))
        return cells[-1]
    left = rows[:, split[0]] <= split[1]
    return (*split, plant(rows[left], per_cell, cells), plant(rows[~left], per_cell, cells))


def visit(tree: tuple | int, asked: np.ndarray, longer: bool | None) -> Iterator[tuple[int, np.ndarray]]:
    """Each cell with the places of the points that reach it; with ``longer`` None, that lie in it."""
    full = np.full(PLACES, 127, dtype=np.int8)
    open_parts = [(tree, np.arange(len(asked)), np.zeros(PLACES, dtype=np.int8), full)]
    while open_parts:
        node, rows, low, high = open_parts.pop()
        if not len(rows):
            continue
        if isinstance(node, int):
            yield node, rows
            continue
        place, limit, left, right = node
        below, above = high.copy(), low.copy()
        below[place], above[place] = limit, limit + 1
        for child, lower, upper in ((left, low, below), (right, above, high)):
            values = asked[rows, place]
            near = _in_reach(asked[rows], lower, upper, longer) if longer is not None else (values >= lower[place]) & (values <= upper[place])
            open_parts.append((child, rows[near], lower, upper))


def _texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The words of a column and their lengths."""
    return column.to_numpy(zero_copy_only=False), pc.utf8_length(column).to_numpy(zero_copy_only=False)


def _deal(batches: Iterable[pa.RecordBatch], trees: dict[int, tuple | int]) -> Iterator[pa.RecordBatch]:
    """Every word in its home cell and as a guest in the others it can reach."""
    for batch in batches:
        words, lengths = _texts(batch["word"])
        for length in np.unique(lengths):
            places = np.flatnonzero(lengths == length)
            asked, home = points(_codes(words[places], int(length))), np.zeros(len(places), dtype=int)
            for at, longer in ((length, None), (length, False), (length + 1, True)):
                for cell, rows in visit(trees.get(int(at), 0), asked, longer):
                    if longer is None:
                        home[rows] = cell
                    elif not longer:
                        rows = rows[home[rows] != cell]
                    chosen = batch.take(pa.array(places[rows]))
                    where = [pa.repeat(pa.scalar(int(at), pa.int32()), len(rows)), pa.repeat(pa.scalar(cell, pa.int32()), len(rows))]
                    home_here = pa.repeat(pa.scalar(longer is None), len(rows))
                    yield pa.RecordBatch.from_arrays([*where, home_here, chosen["word"], chosen["n"]], ROW_COLUMNS)


def _unary(rows: np.ndarray) -> np.ndarray:
    """Letter counts up to four as bits, so that differing bits never exceed the L1 distance."""
    bits = (rows[:, :, None] > np.arange(4)).reshape(len(rows), -1)
    return np.packbits(bits, axis=1).view(np.uint64)


def near_pairs(members: np.ndarray, asked: np.ndarray, longer: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places (asked, member) of points that one edit can join, by a k-d tree over the members."""
    member_bits, asked_bits = _unary(members), _unary(asked)
    open_parts = [(np.arange(len(members)), np.arange(len(asked)))]
    while open_parts:
        rows, guests = open_parts.pop()
        if not len(rows) or not len(guests):
            continue
        inside = members[rows]
        guests = guests[_in_reach(asked[guests], inside.min(axis=0), inside.max(axis=0), longer)]
        split = _split(inside) if len(rows) > LEAF else None
        if split is not None:
            left = inside[:, split[0]] <= split[1]
            open_parts += [(rows[left], guests), (rows[~left], guests)]
            continue
        step = max(1, CHUNK // len(rows))
        for start in range(0, len(guests), step):
            part = guests[start : start + step]
            apart = sum(np.bitwise_count(asked_bits[part, None, half] ^ member_bits[None, rows, half]) for half in (0, 1))
            x, y = np.nonzero(apart <= (1 if longer else 2))
            yield part[x], rows[y]


def one_edit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Which rows of code points differ by one replaced letter or, where ``y`` is longer, one inserted letter."""
    if x.shape[1] == y.shape[1]:
        return (x != y).sum(axis=1) == 1
    head = np.cumprod(x == y[:, :-1], axis=1, dtype=np.int8).sum(axis=1)
    tail = np.cumprod((x == y[:, 1:])[:, ::-1], axis=1, dtype=np.int8).sum(axis=1)
    return head + tail >= x.shape[1]


def _summary(words: np.ndarray, others: np.ndarray, counts: np.ndarray) -> pa.Table:
    """Per word: how many near words, and the most frequent of them, ties by code-point order."""
    found = pd.DataFrame({"word": words, "form": others, "form_n": counts})
    found = found.sort_values(["word", "form_n", "form"], ascending=[True, False, True], kind="stable")
    first = found.drop_duplicates("word")
    sizes = np.diff(np.append(np.flatnonzero(~found["word"].duplicated().to_numpy()), len(found)))
    return pa.table({
        "word": pa.array(first["word"].to_numpy(), pa.string()), "n_near": pa.array(sizes, pa.int64()),
        "form_n": pa.array(first["form_n"].to_numpy(), pa.int64()), "form": pa.array(first["form"].to_numpy(), pa.string()),
    })


def _search_cell(key: tuple, rows: pa.Table) -> pa.Table:
    """The near words that members and guests of one cell find among its members."""
    length = key[0].as_py()
    words, sizes = _texts(rows["word"].combine_chunks())
    counts, members = rows["n"].to_numpy(), np.flatnonzero(rows["home"].to_numpy())
    parts = [(np.zeros(0, dtype=int),) * 2]
    for asked, longer in ((np.flatnonzero(sizes == length), False), (np.flatnonzero(sizes < length), True)):
        if not len(members) or not len(asked):
            continue
        own, other = _codes(words[members], length), _codes(words[asked], length - longer)
        for x, y in near_pairs(points(own), points(other), longer):
            right = one_edit(other[x], own[y])
            short, long = asked[x[right]], members[y[right]]
            parts.append((short, long))
            if longer:
                parts.append((long, short))
    x, y = (np.concatenate(side) for side in zip(*parts))
    return _summary(words[x], words[y], counts[y])


def plant_trees(words: DataFrame) -> dict[int, tuple | int]:
    """The upper part of one tree per word length, from a sample of at most ``SAMPLE`` words."""
    total = words.count()
    sample = words.select("word").orderBy(F.xxhash64("word"), "word").limit(SAMPLE).toPandas()["word"]
    per_cell = max(1.0, CELL * min(1.0, SAMPLE / max(total, 1)))
    return {
        int(length): plant(points(_codes(part.to_numpy(), int(length))), per_cell, [])
        for length, part in sample.groupby(sample.str.len())
    }


def near_words(words: DataFrame) -> DataFrame:
    """Rows (word, n_near, form_n, form) for the words (word, n) that have near words."""
    trees = plant_trees(words)
    dealt = words.select("word", "n").mapInArrow(lambda batches: _deal(batches, trees), ROW_SCHEMA)
    found = dealt.groupBy("length", "cell").applyInArrow(_search_cell, FOUND_SCHEMA)
    best = F.min(F.struct((-F.col("form_n")).alias("order"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", (-F.col("best.order")).alias("form_n"), "best.form"
    )


def roots(forms: DataFrame) -> DataFrame:
    """Rows (word, root) from rows (word, form), by following twice as many forms in every step.

    Counts grow at every form, so there are no rings.
    """
    reached = materialize(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = reached.select(F.col("word").alias("_word"), F.col("root").alias("_root"))
        joined = reached.join(onward, F.col("root") == F.col("_word"), "left")
        step = materialize(
            joined.select("word", F.coalesce("_root", "root").alias("root"), F.col("_root").isNotNull().alias("moved")), "forms"
        )
        reached = step.drop("moved")
        if step.where("moved").isEmpty():
            return reached


def group_variants(words: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """Rows (word, form, root, n, n_near, form_n) for all words (word, n)."""
    near = words.join(near_words(words), "word", "left")
    clear = F.col("form_n") >= ratio * F.col("n")
    named = materialize(
        near.select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(clear, F.col("form")).alias("form"), F.when(clear, F.col("form_n")).alias("form_n"),
        ),
        "near-words",
    )
    return named.join(roots(named.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
