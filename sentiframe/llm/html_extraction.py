"""Main text of web pages with a linear-chain conditional random field.

A page becomes its text blocks in order.  Each block is described by the tags,
classes and ids around it and by its text; the model labels the whole chain of
blocks at once, so a short paragraph between two long ones is kept and a long
notice between menus is not.  It is trained on labelled pages built from common
page layouts and decoded by the Viterbi algorithm.

Odd input: a null or empty page gives an empty text; unclosed and stray tags
are accepted; a page without markup is one block; repeated pages are read each
on its own; other columns are ignored.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiframe.sources.tables import read_table, spread

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^>]*>", re.DOTALL
)
NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
WORD = re.compile(r"[a-z]+")
#: Elements whose content is never text of the page.
UNSEEN = {
    "script", "style", "noscript", "template", "title", "svg", "iframe", "textarea", "annotation", "annotation-xml",
}
#: Of these, the ones that run to the end of the page when not closed.
RAW = {"script", "style", "title", "iframe", "textarea"}
VOID = {"area", "base", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that do not begin a new block.
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
    "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var",
    "object", "math", "semantics", "mi", "mn", "mo", "ms", "mtext", "mspace", "mrow", "mfrac", "msqrt", "mroot", "mstyle",
    "merror", "mpadded", "mphantom", "menclose", "msub", "msup", "msubsup", "munder", "mover", "munderover",
    "mmultiscripts", "mprescripts", "mtable", "mtr", "mtd",
}
#: Elements that end an open one of the same kind.
SELF_CLOSING = {"p", "li", "dt", "dd", "tr", "td", "th", "option", "h1", "h2", "h3", "h4", "h5", "h6"}
TRAINING_PAGES = 400


class Block(NamedTuple):
    path: str
    text: str
    linked: float


class Field(NamedTuple):
    """Feature weights in favour of main text, and transition weights between labels."""

    weights: dict[str, float]
    start: np.ndarray
    change: np.ndarray


def blocks(page: str) -> list[Block]:
    """The text blocks of a page with the elements around them."""
    found: list[Block] = []
    parts: list[str] = []
    stack: list[tuple[str, str]] = []
    unclosed: set[str] = set()
    linked, in_link, at = 0, False, 0

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append(Block(" ".join(names for _, names in stack), text, min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        parts.append(text)
        linked += len(text) * in_link

    while tag := TAG.search(page, at):
        if tag.start() > at:
            add(page[at : tag.start()])
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if name in UNSEEN:
            if not tag[1] and not tag[3].endswith("/") and name not in unclosed:
                end = re.compile(rf"</{name}\b[^>]*>", re.IGNORECASE).search(page, at)
                if end or name in RAW:
                    at = end.end() if end else len(page)
                else:
                    unclosed.add(name)
        elif name == "br":
            parts.append(" ")
        elif name in INLINE:
            in_link = not tag[1] if name == "a" else in_link
        else:
            close()
            if tag[1]:
                places = [i for i, (open_name, _) in enumerate(stack) if open_name == name]
                if places:
                    del stack[places[-1] :]
            elif name not in VOID:
                if name in SELF_CLOSING and stack and stack[-1][0] == name:
                    stack.pop()
                if stack and stack[-1][0] == "p":
                    stack.pop()
                marks = " ".join(a or b or c for a, b, c in NAMES.findall(tag[3])).lower() if tag[3] else ""
                stack.append((name, " ".join([f"<{name}>", *WORD.findall(marks)])))
    add(page[at:])
    close()
    return found


def path_features(path: str) -> list[str]:
    """Every tag and name around a block, and the innermost tag."""
    names = path.split()
    inner = next((name for name in reversed(names) if name[0] == "<"), "<none>")
    return sorted({f"in {name}" for name in names} | {f"inner {inner}"})


def text_features(block: Block) -> list[str]:
    length = min(len(block.text).bit_length(), 10)
    return [f"length {length}", f"linked {round(block.linked * 4)}", f"stop {block.text[-1] in '.!?:;…。'}"]


#: Class and id names by which common layouts mark what is not the article.
SIDE_NAMES = {
    "nav": "nav menu navbar navigation breadcrumb breadcrumbs toc pagination",
    "header": "header masthead banner topbar logo site",
    "footer": "footer copyright legal colophon bottom",
    "aside": "sidebar aside related widget popular recommended trending tags archive",
    "div": "ad ads advert advertisement sponsored promo cookie consent notice alert popup modal newsletter subscribe"
           " share social login",
    "section": "comments comment disqus replies reply discussion reviews",
    "form": "form search signup contact",
}
MAIN_NAMES = "content main article post entry story body text page primary"


def labelled_pages(n: int = TRAINING_PAGES, seed: int = 7) -> list[tuple[str, list[int]]]:
    """Made-up pages in common layouts, each with the label of every block: 1 for main text."""
    draw = np.random.default_rng(seed)

    def pick(names: str) -> str:
        return str(draw.choice(names.split()))

    def text(low: int, high: int) -> str:
        return " ".join("x" * int(size) for size in draw.integers(2, 9, int(draw.integers(low, high))))

    def side() -> tuple[str, int]:
        kind = str(draw.choice(list(SIDE_NAMES)))
        tag = kind if draw.random() < 0.5 else "div"
        marks = f' class="{pick(SIDE_NAMES[kind])}"' if tag == "div" or draw.random() < 0.5 else ""
        count = int(draw.integers(1, 5))
        if kind in ("nav", "aside") and draw.random() < 0.7:
            inner = "<ul>" + "".join(f'<li><a href="/">{text(1, 4)}</a></li>' for _ in range(count)) + "</ul>"
        elif kind in ("section", "div", "aside") and draw.random() < 0.7:
            inner = "".join(f"<p>{text(3, 40)}.</p>" for _ in range(count))
        else:
            inner, count = text(2, 15) + str(draw.choice([".", ""])), 1
        return f"<{tag}{marks}>{inner}</{tag}>", count

    def main() -> tuple[str, int]:
        count = int(draw.integers(1, 9))
        inner = f"<h1>{text(2, 12)}</h1>" if (headed := draw.random() < 0.8) else ""
        for _ in range(count):
            tag = str(draw.choice(["p", "p", "p", "p", "h2", "li", "blockquote", "td", "pre"]))
            inner += f"<{tag}>{text(1, 90)}{draw.choice(['.', '.', '.', ''])}</{tag}>"
        return inner, count + headed

    pages = []
    for _ in range(n):
        parts, labels = [], []

        def sides(most: int) -> None:
            for _ in range(int(draw.integers(0, most))):
                part, count = side()
                parts.append(part)
                labels.extend([0] * count)

        sides(5)
        shape = draw.random()
        tag = "article" if shape < 0.35 else "main" if shape < 0.5 else "div"
        named = tag == "div" and shape < 0.9 or draw.random() < 0.3
        parts.append(f'<{tag} class="{pick(MAIN_NAMES)}">' if named else f"<{tag}>")
        for part in range(int(draw.integers(1, 3))):
            if part:
                sides(3)
            inner, count = main()
            parts.append(inner)
            labels.extend([1] * count)
        if draw.random() < 0.3:
            sides(3)
        parts.append(f"</{tag}>")
        sides(5)
        pages.append((f"<html><body>{''.join(parts)}</body></html>", labels))
    return pages


def train(pages: list[tuple[str, list[int]]], steps: int = 200) -> Field:
    """Maximise the likelihood of the labels; all pages go through the chain side by side."""
    chains = [(blocks(page), labels) for page, labels in pages]
    if any(len(found) != len(labels) for found, labels in chains):
        raise ValueError("a page has another number of blocks than labels")
    described = [[path_features(b.path) + text_features(b) for b in found] for found, _ in chains]
    names = {name: i for i, name in enumerate(sorted({f for chain in described for fs in chain for f in fs}))}
    longest, n = max(len(chain) for chain in described), len(chains)
    x = np.zeros((longest, n, len(names)), dtype=np.float32)
    y, used = np.zeros((longest, n), dtype=int), np.zeros((longest, n), dtype=bool)
    for page, chain in enumerate(described):
        for at, features in enumerate(chain):
            x[at, page, [names[f] for f in features]] = 1
            y[at, page], used[at, page] = chains[page][1][at], True
    flat = x.reshape(-1, len(names))
    w, start, change = np.zeros(len(names)), np.zeros(2), np.zeros((2, 2))
    truth = np.eye(2)[y]
    both = used[1:] & used[:-1]
    seen_change = np.einsum("tpi,tpj,tp->ij", truth[:-1], truth[1:], both)
    memory = [np.full_like(v, 1e-2) for v in (w, start, change)]
    for _ in range(steps):
        score = np.zeros((longest, n, 2))
        score[..., 1] = (flat @ w.astype(np.float32)).reshape(longest, n)
        forward, backward = np.zeros((longest, n, 2)), np.zeros((longest, n, 2))
        forward[0] = start + score[0]
        for t in range(1, longest):
            step = np.logaddexp.reduce(forward[t - 1][:, :, None] + change, axis=1) + score[t]
            forward[t] = np.where(used[t][:, None], step, forward[t - 1])
        for t in range(longest - 2, -1, -1):
            step = np.logaddexp.reduce(change + (score[t + 1] + backward[t + 1])[:, None, :], axis=2)
            backward[t] = np.where(used[t + 1][:, None], step, 0.0)
        whole = np.logaddexp.reduce(forward[-1], axis=1)
        node = np.exp(forward + backward - whole[None, :, None]) * used[..., None]
        edge = np.exp(
            forward[:-1][..., :, None] + change + (score[1:] + backward[1:])[..., None, :] - whole[None, :, None, None]
        ) * both[..., None, None]
        gap = ((y - node[..., 1]) * used).reshape(-1)
        slopes = (gap @ flat - 0.1 * w, truth[0].sum(axis=0) - node[0].sum(axis=0), seen_change - edge.sum(axis=(0, 1)))
        for value, slope, past in zip((w, start, change), slopes, memory):
            past += slope**2
            value += 0.3 * slope / np.sqrt(past)
    return Field({name: float(w[i]) for name, i in names.items()}, start, change)


def decode(scores: list[float], model: Field) -> list[int]:
    """The most likely labels of a chain of blocks, by the Viterbi algorithm."""
    (no, yes), ((nn, ny), (yn, yy)) = model.start.tolist(), model.change.tolist()
    back: list[tuple[int, int]] = []
    for at, score in enumerate(scores):
        if at:
            back.append((int(yes + yn > no + nn), int(yes + yy >= no + ny)))
            no, yes = max(no + nn, yes + yn), max(no + ny, yes + yy)
        yes += score
    labels = [int(yes > no)] if scores else []
    for choice in reversed(back):
        labels.append(choice[labels[-1]])
    return labels[::-1]


def main_text(page: str | None, model: Field, known: dict[str, float] | None = None) -> str:
    """The main blocks of a page, joined by spaces. ``known`` remembers the scores of paths."""
    known = {} if known is None else known
    weights, found, scores = model.weights, blocks(page or ""), []
    for block in found:
        if (score := known.get(block.path)) is None:
            score = known[block.path] = sum(weights.get(f, 0.0) for f in path_features(block.path))
        scores.append(score + sum(weights.get(f, 0.0) for f in text_features(block)))
    return " ".join(block.text for block, label in zip(found, decode(scores, model)) if label)


def extract(pages: DataFrame, model: Field | None = None) -> DataFrame:
    """Rows (page_id, url, text) with the main text of every page."""
    model = model or train(labelled_pages())

    def texts(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, float] = {}
        for batch in batches:
            if len(known) > 100_000:
                known.clear()
            yield batch[["page_id", "url"]].assign(text=[main_text(page, model, known) for page in batch["html"]])

    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInPandas(
        texts, "page_id long, url string, text string"
    )


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = extract(spread(read_table(spark, data_dir, "pages")))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
