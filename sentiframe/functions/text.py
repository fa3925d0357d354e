"""Text analysis as Spark column expressions.

A review becomes an ordered array of terms in four steps, each a pure
column-to-column function so that Catalyst keeps the whole chain inside one
projection, next to the scan, with no shuffle and no Python worker:

1. ``tokenize``: split at Unicode word boundaries, drop a final possessive
   ``'s`` and lower-case every character one-to-one.
2. ``remove_stopwords``: replace English stop words by nulls ("gaps") so that
   every other token keeps its position.
3. ``stem``: Porter stemming followed by a minimal plural rule.
4. ``shingle``: all one- to four-word terms, a gap written as ``_``.

``analyze`` chains the four.  Every function takes and returns a ``Column``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 33 English stop words of the classic analyzer, alphabetical.  "no" and
# "not" are among them, so "not good" and "is good" give the same terms.
ENGLISH_STOP_WORDS = (
    "a", "an", "and", "are", "as", "at", "be", "but", "by", "for", "if", "in",
    "into", "is", "it", "no", "not", "of", "on", "or", "such", "that", "the",
    "their", "then", "there", "these", "they", "this", "to", "was", "will",
    "with",
)

MAX_TOKEN_LENGTH = 255
MAX_SHINGLE_SIZE = 4
GAP_TOKEN = "_"

# Word boundaries after Unicode UAX #29.  Letters exclude the scripts that
# are not written with spaces; Han and Hiragana characters are one word each
# and a Katakana run is one word.  Inside a word, MidLetter characters join
# letters, MidNum characters join digits, both only when the same kind
# follows; connector punctuation such as "_" joins anything.  Letters and
# digits join directly ("a1").  Possessive quantifiers keep the regex engine
# from recursing on very long words.  ASCII letters lead their classes and ASCII
# characters skip the alternatives of other scripts, as looking up a character's
# script is slow.
# Katakana includes the prolonged sound mark, voiced sound marks and repeat marks.
_KATAKANA = r"\p{IsKatakana}\u3031-\u3035\u309b\u309c\u30a0\u30fc\uff70"
_NO_SPACE_SCRIPTS = r"\p{IsHan}\p{IsHiragana}" + _KATAKANA
# Marks and format characters (soft hyphen, joiners) continue a word; the zero-width space ends it.
_EXTEND = r"[\p{M}\p{Cf}&&[^\u200b]]"
_LETTER = r"[a-z[\p{L}&&[^" + _NO_SPACE_SCRIPTS + r"]]]"
_LETTER_OR_MARK = r"[a-z[[\p{L}\p{M}\p{Cf}]&&[^\u200b" + _NO_SPACE_SCRIPTS + r"]]]"
# UAX #29 MidLetter, MidNumLet and Single_Quote characters: ' . : and the
# middle dots, quotation marks, one-dot leader, hyphenation point and their
# small and full-width forms.
_MID_LETTER = (
    "['.:\u00b7\u0387\u05f4\u2018\u2019\u2024\u2027"
    "\ufe13\ufe52\ufe55\uff07\uff0e\uff1a]"
)
# UAX #29 MidNum, MidNumLet and Single_Quote characters: ' . , ; and the
# Greek, Armenian, Arabic, NKo comma and semicolon forms, the fraction slash
# and the small and full-width forms.
_MID_NUMBER = (
    "['.,;\u037e\u0589\u060c\u060d\u066c\u07f8\u2018\u2019\u2024\u2044"
    "\ufe10\ufe14\ufe50\ufe52\ufe54\uff07\uff0c\uff0e\uff1b]"
)
_CONNECTOR = r"\p{Pc}"
_LETTER_RUN = _LETTER + _LETTER_OR_MARK + "*+(?:" + _MID_LETTER + _LETTER + _LETTER_OR_MARK + "*+)*+"
_DIGIT = r"\p{Nd}[\p{Nd}\p{M}\p{Cf}&&[^\u200b]]*+"
_DIGIT_RUN = _DIGIT + "(?:" + _MID_NUMBER + _DIGIT + ")*+"
WORD_PATTERN = (
    r"(?![\x00-\x2f\x3a-\x40])(?:(?:" + _CONNECTOR + "*+(?:" + _LETTER_RUN + "|" + _DIGIT_RUN + ")" + _CONNECTOR + "*+)++"
    + r"|(?![\x00-\x7f])(?:[" + _KATAKANA + "](?:[" + _KATAKANA + "]|" + _EXTEND + ")*+"
    + r"|[\p{IsHan}\p{IsHiragana}]" + _EXTEND + "*+))"
)

# A final possessive: apostrophe (ASCII, right single quote or full-width)
# followed by s (the text is already lower-case).
_POSSESSIVE = "['’＇]s$"

# Characters whose ordinary lower-casing is not one-to-one: dotted capital I
# (to "i") and capital sigma (to the non-final form).
_ONE_TO_ONE_FROM = "İΣ"
_ONE_TO_ONE_TO = "iσ"


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Array lambdas have no common-subexpression elimination, so an expression
    referenced twice inside a lambda is computed twice.  Binding it once avoids
    that.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def _pieces(word: Column) -> Column:
    count = F.floor((F.length(word) - 1) / MAX_TOKEN_LENGTH).cast("int")
    return F.transform(
        F.sequence(F.lit(0), count),
        lambda i: word.substr(i * MAX_TOKEN_LENGTH + 1, F.lit(MAX_TOKEN_LENGTH)),
    )


def tokenize(text: Column) -> Column:
    """Words of ``text`` in order, possessives dropped, lower-cased.

    Null, empty or blank text gives an empty array.  A word longer than 255
    characters becomes 255-character pieces.  The text is lower-cased once,
    before splitting: after mapping the two characters whose lower case is not
    one-to-one, lower-casing keeps every character's length and word-boundary
    class, so it gives the same words as lower-casing each word.
    """
    lowered = F.lower(F.translate(F.coalesce(text, F.lit("")), _ONE_TO_ONE_FROM, _ONE_TO_ONE_TO))
    raw = F.regexp_extract_all(lowered, F.lit(WORD_PATTERN), 0)
    words = let(
        raw,
        lambda ws: F.when(
            F.exists(ws, lambda w: F.length(w) > MAX_TOKEN_LENGTH),
            F.flatten(F.transform(ws, _pieces)),
        ).otherwise(ws),
    )
    return F.transform(
        words, lambda w: F.when(w.endswith("s"), F.regexp_replace(w, _POSSESSIVE, "")).otherwise(w)
    )


def remove_stopwords(tokens: Column, stop_words=ENGLISH_STOP_WORDS) -> Column:
    """Replace stop words by nulls; the array length never changes."""
    stop = list(stop_words)
    return F.transform(
        tokens, lambda t: F.when(t.isin(stop), F.lit(None).cast("string")).otherwise(t)
    )


# ---------------------------------------------------------------------------
# Porter stemming (Porter, "An algorithm for suffix stripping", 1980, with the
# later bli->ble and logi->log rules).
#
# Words are first rewritten so that a consonant "y" becomes "Y"; then vowels
# are exactly [aeiouy] and every other character is a consonant, so the
# measure m of a stem ([C](VC)^m[V]) is the number of places where a vowel is
# followed by a consonant.  Words shorter than three characters are not
# stemmed: they get a trailing \u0001, which no suffix rule matches, and lose
# it again at the end.
# ---------------------------------------------------------------------------
_SHORT = "\u0001"
_HAS_VOWEL = "[aeiouy]"
_M_GT_0 = "[aeiouy][^aeiouy]"
_M_GT_1 = "(?s)[aeiouy][^aeiouy].*[aeiouy][^aeiouy]"
_ENDS_CVC = "[^aeiouy][aeiouy][^aeiouywxY]$"
_ENDS_DOUBLE_CONSONANT = "([^aeiouy])\\1$"

# Suffix tables of steps 2, 3 and 4, (suffix, replacement).
_STEP2 = (
    ("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"),
    ("izer", "ize"), ("bli", "ble"), ("alli", "al"), ("entli", "ent"),
    ("eli", "e"), ("ousli", "ous"), ("ization", "ize"), ("ation", "ate"),
    ("ator", "ate"), ("alism", "al"), ("iveness", "ive"), ("fulness", "ful"),
    ("ousness", "ous"), ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble"),
    ("logi", "log"),
)
_STEP3 = (
    ("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"),
    ("ical", "ic"), ("ful", ""), ("ness", ""),
)
_STEP4 = (
    "al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment",
    "ent", "ion", "ou", "ism", "ate", "iti", "ous", "ive", "ize",
)


def _drop(s: Column, n: int) -> Column:
    return s.substr(F.lit(1), F.length(s) - n)


def _mark(t: Column) -> Column:
    marked = F.regexp_replace(F.regexp_replace(t, "^y", "Y"), "([aeiouy])y", "$1Y")
    return (
        F.when(F.length(t) < 3, F.concat(t, F.lit(_SHORT)))
        .when(t.contains("y"), marked)
        .otherwise(t)
    )


def _step1a(s: Column) -> Column:
    return (
        F.when(s.endswith("sses") | s.endswith("ies"), _drop(s, 2))
        .when(s.endswith("s") & ~s.endswith("ss"), _drop(s, 1))
        .otherwise(s)
    )


def _repair(t: Column) -> Column:
    return (
        F.when(t.endswith("at") | t.endswith("bl") | t.endswith("iz"), F.concat(t, F.lit("e")))
        .when(t.rlike(_ENDS_DOUBLE_CONSONANT),
              F.when(t.rlike("[lsz]$"), t).otherwise(_drop(t, 1)))
        .when(t.rlike(_M_GT_0) & ~t.rlike(_M_GT_1) & t.rlike(_ENDS_CVC), F.concat(t, F.lit("e")))
        .otherwise(t)
    )


def _step1b(s: Column) -> Column:
    return (
        F.when(s.endswith("eed"), F.when(_drop(s, 3).rlike(_M_GT_0), _drop(s, 1)).otherwise(s))
        .when(s.endswith("ed") & _drop(s, 2).rlike(_HAS_VOWEL), let(_drop(s, 2), _repair))
        .when(s.endswith("ing") & _drop(s, 3).rlike(_HAS_VOWEL), let(_drop(s, 3), _repair))
        .otherwise(s)
    )


def _step1c(s: Column) -> Column:
    stem = _drop(s, 1)
    return F.when(
        (s.endswith("y") | s.endswith("Y")) & stem.rlike(_HAS_VOWEL), F.concat(stem, F.lit("i"))
    ).otherwise(s)


def _longest_suffix(s: Column, rules, condition) -> Column:
    """Apply the rule of the longest matching suffix if its stem meets ``condition``.

    Rules are grouped by their last character, so a word is tested against
    the few suffixes that can match it instead of the whole table.
    """
    groups: dict[str, list] = {}
    for suffix, replacement in sorted(rules, key=lambda r: -len(r[0])):
        groups.setdefault(suffix[-1], []).append((suffix, replacement))
    outer = None
    for last, members in groups.items():
        inner = None
        for suffix, replacement in members:
            stem = _drop(s, len(suffix))
            branch = F.when(condition(stem, suffix), F.concat(stem, F.lit(replacement))).otherwise(s)
            inner = (F.when if inner is None else inner.when)(s.endswith(suffix), branch)
        inner = inner.otherwise(s)
        outer = (F.when if outer is None else outer.when)(s.endswith(last), inner)
    return outer.otherwise(s)


def _m_gt_0(stem: Column, suffix: str) -> Column:
    return stem.rlike(_M_GT_0)


def _step4_condition(stem: Column, suffix: str) -> Column:
    cond = stem.rlike(_M_GT_1)
    return cond & stem.rlike("[st]$") if suffix == "ion" else cond


def _step5(s: Column) -> Column:
    stem = _drop(s, 1)
    drop_e = s.endswith("e") & (s.rlike(_M_GT_1) | (s.rlike(_M_GT_0) & ~stem.rlike(_ENDS_CVC)))
    return F.when(drop_e, stem).otherwise(s)


def _step5b(s: Column) -> Column:
    return F.when(s.endswith("ll") & s.rlike(_M_GT_1), _drop(s, 1)).otherwise(s)


def _unmark(s: Column) -> Column:
    return F.translate(s, "Y" + _SHORT, "y")


def plural_stem(s: Column) -> Column:
    """Minimal English plural rule, applied after Porter stemming."""
    return (
        F.when((F.length(s) < 3) | ~s.endswith("s") | s.endswith("us") | s.endswith("ss"), s)
        .when(s.rlike("[^ae]ies$"), F.concat(_drop(s, 3), F.lit("y")))
        .when(s.rlike("[iaoe]es$"), s)
        .otherwise(_drop(s, 1))
    )


_STEM_STEPS = (
    _mark,
    _step1a,
    _step1b,
    _step1c,
    lambda s: _longest_suffix(s, _STEP2, _m_gt_0),
    lambda s: _longest_suffix(s, _STEP3, _m_gt_0),
    lambda s: _longest_suffix(s, [(x, "") for x in _STEP4], _step4_condition),
    _step5,
    _step5b,
    _unmark,
    plural_stem,
)


def stem_word(word: Column) -> Column:
    """Stem of one word (a scalar column); null stays null."""
    out = word
    for step in _STEM_STEPS:
        out = let(out, step)
    return out


def stem(tokens: Column) -> Column:
    """Stem every token of an array; nulls (gaps) stay null."""
    out = tokens
    for step in _STEM_STEPS:
        out = F.transform(out, step)
    return out


def shingle(stems: Column, max_size: int = MAX_SHINGLE_SIZE) -> Column:
    """All one- to ``max_size``-word terms, by position then size.

    A null slot is written as ``_``; windows made only of nulls are skipped.
    Each window is one ``concat`` over elements of a gap-filled copy of the
    array; ``concat`` is null when the window runs past the end.  Only when
    the text reads like a window of gaps (``_ _``, ``_ _ _``, ...) or is null
    are the slots themselves checked, so the common path is a single concat.
    """

    def body(arr: Column) -> Column:
        n = F.size(arr)

        def windows(filled: Column, i: Column) -> Column:
            out = [F.get(arr, i)]
            for k in range(2, max_size + 1):
                parts = [F.get(filled, i)]
                for j in range(1, k):
                    parts += [F.lit(" "), F.get(filled, i + j)]
                gaps = F.lit(" ".join([GAP_TOKEN] * k))
                present = F.get(arr, i).isNotNull()
                for j in range(1, k):
                    present = present | F.get(arr, i + j).isNotNull()
                out.append(F.coalesce(F.nullif(F.concat(*parts), gaps), F.when((i + k <= n) & present, gaps)))
            return F.array(*out)

        grams = let(
            F.transform(arr, lambda x: F.coalesce(x, F.lit(GAP_TOKEN))),
            lambda filled: F.flatten(F.transform(F.sequence(F.lit(0), n - 1), lambda i: windows(filled, i))),
        )
        return F.when(n > 0, F.filter(grams, lambda t: t.isNotNull())).otherwise(
            F.array().cast("array<string>")
        )

    return let(stems, body)


def analyze(text: Column, max_size: int = MAX_SHINGLE_SIZE, stop_words=ENGLISH_STOP_WORDS) -> Column:
    """Ordered stemmed one- to four-word terms of ``text``."""
    return shingle(stem(remove_stopwords(tokenize(text), stop_words)), max_size)


def term_counts(terms: Column) -> Column:
    """Distinct terms of an array with their counts, as ``array<struct<term, n>>``.

    Sorting inside the row and counting runs keeps the work per document;
    nothing is shuffled.
    """

    def body(sorted_terms: Column) -> Column:
        n = F.size(sorted_terms)
        starts = F.filter(
            F.sequence(F.lit(0), n - 1),
            lambda i: (i == 0) | (F.get(sorted_terms, i) != F.get(sorted_terms, i - 1)),
        )

        def runs(st: Column) -> Column:
            ends = F.concat(F.slice(st, 2, n), F.array(n))
            return F.zip_with(
                st, ends,
                lambda a, b: F.struct(F.get(sorted_terms, a).alias("term"), (b - a).cast("long").alias("n")),
            )

        return F.when(n > 0, let(starts, runs)).otherwise(
            F.array().cast("array<struct<term:string,n:bigint>>")
        )

    return let(F.sort_array(terms), body)
