"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger stores what was
measured and one bit per failed rule, so a new policy (a set of rules) or the
effect of dropping a rule is a bitwise operation on the ledger and never reads
the texts again.

Odd input: a null or empty text has zero words and fails the rules that need
words; repeated rows are measured each on its own; other columns are carried
along unless they share a name with a ledger column, which then replaces them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiframe.sources.tables import read_table, spread

SPACE = r"[ \t-\r]+"
SYMBOLS = r"[#*$%&|<>]"

#: Each rule fails a document when its condition holds; a rule's bit is its place here.
#: New rules are appended, so stored bits keep their meaning.
RULES: dict[str, str] = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "exclamations": "5 * n_exclamations > n_words",
}

#: Policies by version: the rules whose failure rejects a document.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("too_few_words", "repeated_phrases"),
    "2024-1": ("too_few_words", "repeated_phrases", "symbols", "repeated_lines"),
    "2024-2": tuple(RULES),
}
CURRENT_POLICY = "2024-2"

MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_exclamations", "n_lines", "n_dup_lines", "n_repeat_words",
)


def policy_mask(rules: Sequence[str]) -> int:
    """The bits of the named rules."""
    places = list(RULES)
    return sum(1 << places.index(rule) for rule in set(rules))


def _count(array: Column) -> Column:
    return F.coalesce(F.size(array), F.lit(0)).cast("long")


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measurements of each whole text and drop the text.

    ``n_repeat_words`` counts the words covered by three-word windows that
    occur twice or more in the text.  Windows are compared by 64-bit hash and
    only texts with a repeated window are sorted by it.
    """
    kept = [c for c in docs.columns if c != text and c not in MEASURES]
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    words = docs.select(
        *kept,
        F.array_remove(F.split(whole, SPACE), "").alias("_words"),
        lines.alias("_lines"),
        F.regexp_count(whole, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.length(whole) - F.length(F.replace(whole, F.lit("!"), F.lit("")))).cast("long").alias("n_exclamations"),
    )
    counted = words.select(
        *kept, "n_symbols", "n_exclamations",
        _count(F.col("_words")).alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        _count(F.col("_lines")).alias("n_lines"),
        (_count(F.col("_lines")) - _count(F.array_distinct("_lines"))).alias("n_dup_lines"),
        F.slice(
            F.transform(
                "_words",
                lambda word, i: F.xxhash64(word, F.get("_words", i + 1), F.get("_words", i + 2)),
            ),
            F.lit(1),
            F.greatest(F.size("_words") - 2, F.lit(0)),
        ).alias("_windows"),
    )
    placed = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    ordered = counted.withColumn(
        "_ordered", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), placed)
    ).drop("_windows")
    repeated = ordered.withColumn(
        "_at",
        F.transform(
            F.filter(
                "_ordered",
                lambda x, j: F.coalesce(x["h"] == F.get("_ordered", j - 1)["h"], F.lit(False))
                | F.coalesce(x["h"] == F.get("_ordered", j + 1)["h"], F.lit(False)),
            ),
            lambda x: x["i"],
        ),
    ).drop("_ordered")
    covered = F.array_union(
        F.array_union("_at", F.transform("_at", lambda i: i + 1)), F.transform("_at", lambda i: i + 2)
    )
    return repeated.select(
        *kept, *[c for c in MEASURES if c != "n_repeat_words"],
        F.when(F.col("_at").isNull(), F.lit(0)).otherwise(F.size(covered)).cast("long").alias("n_repeat_words"),
    )


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row per document: its other columns, the measurements and ``failed_rules`` bits."""
    bits = sum(
        (F.when(F.expr(condition), F.lit(1 << place)).otherwise(F.lit(0)) for place, condition in enumerate(RULES.values())),
        F.lit(0),
    )
    return measure(docs, text).withColumn("failed_rules", bits.cast("int"))


def apply_policy(book: DataFrame, version: str = CURRENT_POLICY, name: str = "kept") -> DataFrame:
    """Mark the documents that fail none of the policy's rules."""
    mask = policy_mask(POLICIES[version])
    return book.withColumn(name, F.col("failed_rules").bitwiseAND(F.lit(mask)) == 0)


def ablations(book: DataFrame, version: str = CURRENT_POLICY) -> DataFrame:
    """For each rule of a policy: documents it fails, and documents only it rejects.

    The ledger shrinks to one row per distinct bit pattern before any rule is
    looked at, whatever the number of documents.
    """
    mask = policy_mask(POLICIES[version])
    patterns = book.groupBy(F.col("failed_rules").bitwiseAND(F.lit(mask)).alias("bits")).agg(F.count("*").alias("n"))
    rules = F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.lit(policy_mask([rule])).alias("bit")) for rule in POLICIES[version]
    ])
    return (
        patterns.select("bits", "n", F.explode(rules).alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_only_this_rule"),
        )
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    docs = spread(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    book = apply_policy(apply_policy(ledger(docs)), "base", "_base")
    return book.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~F.col("_base")).alias("base_failed"), "kept", "failed_rules", "n_lines", "n_exclamations",
    )
