"""Plain-Python versions of the analysis, model and metrics, for cross-checks.

Written from the rules directly (a character scanner, the textbook Porter
steps, explicit loops), independent of the Spark column expressions, and
slow; the tests run them on small tables only.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter

STOP = set(
    "a an and are as at be but by for if in into is it no not of on or such that the their "
    "then there these they this to was will with".split()
)
MID_LETTER = set(
    "'.:\u00b7\u0387\u05f4\u2018\u2019\u2024\u2027\ufe13\ufe52\ufe55\uff07\uff0e\uff1a"
)
MID_NUM = set(
    "'.,;\u037e\u0589\u060c\u060d\u066c\u07f8\u2018\u2019\u2024\u2044"
    "\ufe10\ufe14\ufe50\ufe52\ufe54\uff07\uff0c\uff0e\uff1b"
)


def _cls(ch: str) -> str:
    name = unicodedata.name(ch, "")
    cat = unicodedata.category(ch)
    if name.startswith("CJK UNIFIED") or name.startswith("HIRAGANA"):
        return "H"
    if name.startswith("KATAKANA"):
        return "K"
    if cat.startswith("L"):
        return "A"
    if cat == "Nd":
        return "D"
    if cat.startswith("M"):
        return "X"
    if cat == "Pc":
        return "U"
    return "O"


def words(text: str | None) -> list[str]:
    if not text:
        return []
    cls = [_cls(c) for c in text]
    n = len(text)
    out = []
    i = 0

    def run(k: int, kind: str, mids: set) -> int:
        k += 1
        while k < n and cls[k] in (kind, "X"):
            k += 1
        while k + 1 < n and text[k] in mids and cls[k + 1] == kind:
            k += 2
            while k < n and cls[k] in (kind, "X"):
                k += 1
        return k

    while i < n:
        c = cls[i]
        if c == "H":
            j = i + 1
            while j < n and cls[j] == "X":
                j += 1
            out.append(text[i:j])
            i = j
            continue
        if c == "K":
            j = i + 1
            while j < n and cls[j] in ("K", "X"):
                j += 1
            out.append(text[i:j])
            i = j
            continue
        j = i
        found = False
        while True:
            k = j
            while k < n and cls[k] == "U":
                k += 1
            if k < n and cls[k] == "A":
                k = run(k, "A", MID_LETTER)
            elif k < n and cls[k] == "D":
                k = run(k, "D", MID_NUM)
            else:
                break
            while k < n and cls[k] == "U":
                k += 1
            j = k
            found = True
        if found:
            out.append(text[i:j])
            i = j
        else:
            i += 1
    return out


def tokens(text: str | None) -> list[str]:
    out = []
    for w in words(text):
        for start in range(0, len(w), 255):
            piece = w[start:start + 255]
            if len(piece) >= 2 and piece[-2] in "'’＇" and piece[-1] in "sS":
                piece = piece[:-2]
            out.append("".join("i" if ch == "İ" else ch.lower() for ch in piece))
    return out


def gaps(toks: list[str]) -> list[str | None]:
    return [None if t in STOP else t for t in toks]


# --- Porter, textbook form -----------------------------------------------------

def _cons(w: str, i: int) -> bool:
    ch = w[i]
    if ch in "aeiou":
        return False
    if ch == "y":
        return True if i == 0 else not _cons(w, i - 1)
    return True


def _m(stem: str) -> int:
    m = 0
    prev_vowel = False
    for i in range(len(stem)):
        c = _cons(stem, i)
        if c and prev_vowel:
            m += 1
        prev_vowel = not c
    return m


def _has_vowel(stem: str) -> bool:
    return any(not _cons(stem, i) for i in range(len(stem)))


def _double(w: str) -> bool:
    return len(w) >= 2 and w[-1] == w[-2] and _cons(w, len(w) - 1)


def _cvc(w: str) -> bool:
    n = len(w)
    if n < 3:
        return False
    return _cons(w, n - 1) and not _cons(w, n - 2) and _cons(w, n - 3) and w[-1] not in "wxy"


STEP2 = [("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"), ("izer", "ize"),
         ("bli", "ble"), ("alli", "al"), ("entli", "ent"), ("eli", "e"), ("ousli", "ous"),
         ("ization", "ize"), ("ation", "ate"), ("ator", "ate"), ("alism", "al"), ("iveness", "ive"),
         ("fulness", "ful"), ("ousness", "ous"), ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble"),
         ("logi", "log")]
STEP3 = [("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"), ("ical", "ic"), ("ful", ""),
         ("ness", "")]
STEP4 = ["al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent", "ion", "ou",
         "ism", "ate", "iti", "ous", "ive", "ize"]


def porter(w: str) -> str:
    if len(w) < 3:
        return w
    if w.endswith("sses"):
        w = w[:-2]
    elif w.endswith("ies"):
        w = w[:-2]
    elif w.endswith("s") and not w.endswith("ss"):
        w = w[:-1]
    if w.endswith("eed"):
        if _m(w[:-3]) > 0:
            w = w[:-1]
    else:
        stem = None
        if w.endswith("ed") and _has_vowel(w[:-2]):
            stem = w[:-2]
        elif w.endswith("ing") and _has_vowel(w[:-3]):
            stem = w[:-3]
        if stem is not None:
            w = stem
            if w.endswith(("at", "bl", "iz")):
                w += "e"
            elif _double(w):
                if w[-1] not in "lsz":
                    w = w[:-1]
            elif _m(w) == 1 and _cvc(w):
                w += "e"
    if w.endswith("y") and _has_vowel(w[:-1]):
        w = w[:-1] + "i"
    for table in (STEP2, STEP3):
        for suf, rep in sorted(table, key=lambda r: -len(r[0])):
            if w.endswith(suf):
                if _m(w[: -len(suf)]) > 0:
                    w = w[: -len(suf)] + rep
                break
    for suf in sorted(STEP4, key=len, reverse=True):
        if w.endswith(suf):
            stem = w[: -len(suf)]
            if _m(stem) > 1 and (suf != "ion" or stem[-1:] in ("s", "t")):
                w = stem
            break
    if w.endswith("e"):
        a = _m(w[:-1])
        if a > 1 or (a == 1 and not _cvc(w[:-1])):
            w = w[:-1]
    if w.endswith("ll") and _m(w) > 1:
        w = w[:-1]
    return w


def plural(w: str) -> str:
    if len(w) < 3 or not w.endswith("s") or w.endswith(("us", "ss")):
        return w
    if w.endswith("ies") and len(w) > 3 and w[-4] not in "ae":
        return w[:-3] + "y"
    if w.endswith(("ies", "aes", "oes", "ees")):
        return w
    return w[:-1]


def stem(w: str | None) -> str | None:
    return None if w is None else plural(porter(w))


def shingles(stems: list[str | None], size: int = 4) -> list[str]:
    out = []
    n = len(stems)
    for i in range(n):
        for k in range(1, size + 1):
            if i + k > n:
                break
            window = stems[i:i + k]
            if all(x is None for x in window):
                continue
            out.append(" ".join("_" if x is None else x for x in window))
    return out


def analyze(text: str | None) -> list[str]:
    return shingles([stem(t) for t in gaps(tokens(text))])


# --- model ---------------------------------------------------------------------

def fit(rows: list[tuple[float, list[str]]], cap: int = 1 << 18, alpha: float = 0.84):
    occ = Counter()
    df = {0.0: Counter(), 1.0: Counter()}
    n_c = Counter()
    for label, terms in rows:
        n_c[label] += 1
        occ.update(terms)
        df[label].update(set(terms))
    vocab = sorted(occ, key=lambda t: (-occ[t], t))[:cap]
    n = len(rows)
    idf = {t: math.log((n + 1) / (df[0.0][t] + df[1.0][t] + 1)) for t in vocab}
    totals = {c: sum(df[c][t] * idf[t] for t in vocab) for c in (0.0, 1.0)}
    theta = {
        c: {t: math.log((df[c][t] * idf[t] + alpha) / (totals[c] + alpha * len(vocab))) for t in vocab}
        for c in (0.0, 1.0)
    }
    prior = {c: math.log((n_c[c] + alpha) / (n + 2 * alpha)) for c in (0.0, 1.0)}
    return {"vocab": vocab, "occ": occ, "idf": idf, "theta": theta, "prior": prior}


def score(model, terms: list[str]) -> tuple[float, float]:
    s = dict(model["prior"])
    for t in set(terms):
        if t in model["idf"]:
            for c in (0.0, 1.0):
                s[c] += model["idf"][t] * model["theta"][c][t]
    return s[0.0], s[1.0]


def areas(tp: int, fp: int, fn: int, tn: int):
    pos, neg = tp + fn, fp + tn
    n = pos + neg
    if n == 0:
        return None, None, None
    if neg == 0:
        return 1.0, 1.0, 1.0
    if pos == 0:
        return 0.0, 0.0, 0.0
    b = pos / n
    if tp + fp in (0, n):
        r, p, f = 1.0, b, 1.0
    else:
        r, p, f = tp / pos, tp / (tp + fp), fp / neg
    return (r * p + (1 - r) * (p + b) / 2, r * (1 + p) / 2 + (1 - r) * (p + b) / 2, (1 + r - f) / 2)
