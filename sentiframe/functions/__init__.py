"""Column expressions: text analysis and label parsing."""

from sentiframe.functions.labels import is_valid_label, parse_label
from sentiframe.functions.text import (
    ENGLISH_STOP_WORDS,
    analyze,
    remove_stopwords,
    shingle,
    stem,
    stem_word,
    term_counts,
    tokenize,
)

__all__ = [
    "ENGLISH_STOP_WORDS", "analyze", "remove_stopwords", "shingle", "stem",
    "stem_word", "term_counts", "tokenize", "is_valid_label", "parse_label",
]
