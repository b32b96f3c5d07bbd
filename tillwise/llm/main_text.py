"""Main text of web pages: a recurrent network labels every block as article or surroundings.

The network reads a page's blocks in order, each as hashed tags and class names on its path,
hashed words and a few measures, and so sees the whole page from both sides of a block. It learns
from pages of the given table that mark their article with a tag of its own, and from made-up pages
where the table has few of them. The learner redraws
their layouts: other containers around the article, and menus, notices, forms, adverts, side
columns and reader comments around and inside it.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.hashing import slices, words_of
from tillwise.llm.html_blocks import Block, blocks
from tillwise.llm.sequence_labeller import SequenceLabeller

TRAINING_PAGES = 300
_FEW_PAGES = 50
_PATH, _WORDS = 128, 32
_WIDTH = _PATH + _WORDS + 5

# Names that sites give to what holds the article, and to what does not belong to it.
ARTICLE_PLACES = ["<article>", "<main>", "<div> content", "<div> post", "<div> post body", "<div> entry content",
                  "<div> article body", "<section> story", "<div> main text", "<div>", "<section>"]
OTHER_PLACES = ["<nav>", "<header>", "<footer>", "<aside>", "<form>", "<div> menu", "<div> nav", "<div> navigation",
                "<div> header", "<div> top bar", "<div> footer", "<div> copyright", "<div> sidebar", "<div> widget",
                "<div> ad", "<div> ads", "<div> advert", "<div> advertisement", "<div> sponsored", "<div> promo",
                "<div> banner", "<div> notice", "<div> cookie notice", "<div> cookies consent", "<div> alert",
                "<div> newsletter subscribe", "<div> signup", "<div> login", "<div> search", "<div> related",
                "<div> recommended", "<div> share social", "<div> breadcrumb", "<div> tags", "<div> popup modal",
                "<div> comments", "<section> comments", "<div> comment", "<ol> comment list", "<div> comments area",
                "<div> replies", "<div> discussion", "<div> disqus thread"]
_OUTSIDE = {x for place in OTHER_PLACES for x in place.split() if x not in ("<div>", "<section>", "<ol>")}


def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    """Each name of the path sets four of the places, twice as strongly near the leaf."""
    out = np.zeros(_PATH, np.float32)
    for i, name in enumerate(path):
        code = zlib.crc32(name.encode())
        for k in range(4):
            out[(code >> (7 * k)) % _PATH] = max(out[(code >> (7 * k)) % _PATH], 1.0 if i >= len(path) - 2 else 0.5)
    return out


def _vectors(pages: list[list[Block]]) -> list[np.ndarray]:
    flat = [b for page in pages for b in page]
    if not flat:
        return [np.zeros((0, _WIDTH), np.float32) for _ in pages]
    known: dict[tuple[str, ...], np.ndarray] = {}
    out = np.zeros((len(flat), _WIDTH), np.float32)
    for i, b in enumerate(flat):
        if b.path not in known:
            known[b.path] = _path_vector(b.path)
        out[i, :_PATH] = known[b.path]
    words = words_of(pa.array([b.text for b in flat]), fold_case=True)
    n = np.diff(words.first)
    row = np.repeat(np.arange(len(flat)), n)
    places = row * _WORDS + (words.codes % np.uint64(_WORDS)).astype(np.int64)
    counts = np.bincount(places, minlength=len(flat) * _WORDS).reshape(-1, _WORDS)
    out[:, _PATH:_PATH + _WORDS] = counts / np.maximum(n, 1)[:, None]
    out[:, -5] = np.log1p(n) / 5
    out[:, -4] = [b.linked for b in flat]
    out[:, -3] = [b.text[-1] in ".!?" for b in flat]
    ends = np.cumsum([len(p) for p in pages])
    return np.split(out, ends[:-1])


def _labelled(page: list[Block]) -> list[tuple[Block, int]]:
    """Blocks of a page with an article tag: 1 inside it, but not in something named as other."""
    marks = []
    for b in page:
        inside = next((i for i, x in enumerate(b.path) if x in ("<article>", "<main>")), None)
        marks.append((b, int(inside is not None and not _OUTSIDE & set(b.path[inside + 1:]))))
    return marks


def _redrawn(page: list[tuple[Block, int]], texts: list[str], draw: random.Random) -> list[tuple[Block, int]]:
    """The page in another layout: its article's container renamed, other parts put around and into it."""
    def other(above: tuple[str, ...]) -> list[tuple[Block, int]]:
        place = tuple(draw.choice(OTHER_PLACES).split())
        leaf = draw.choice([(), ("<p>",), ("<ul>", "<li>"), ("<div>",), ("<h3>",)])
        linked = draw.choice([0.0, 0.0, 1.0])
        return [(Block(above + place + leaf, draw.choice(texts), linked), 0) for _ in range(draw.randint(1, 4))]

    container = tuple(draw.choice(ARTICLE_PLACES).split())
    out: list[tuple[Block, int]] = []
    shell: tuple[str, ...] = ("<html>", "<body>")
    for _ in range(draw.randint(0, 3)):
        out += other(shell)
    for b, label in page:
        if label:
            at = next(i for i, x in enumerate(b.path) if x in ("<article>", "<main>"))
            out.append((Block(b.path[:at] + container + b.path[at + 1:], b.text, b.linked), 1))
            if draw.random() < 0.08:
                out += other(b.path[:at] + container)
        elif draw.random() < 0.7:
            out.append((b, 0))
    for _ in range(draw.randint(0, 3)):
        out += other(shell + draw.choice([(), container]))
    return out


def _made_up_page(draw: random.Random) -> str:
    """A plain page of invented words with an article, a menu and a footer."""
    def words(n: int) -> str:
        return " ".join("".join(draw.choice("bdfgklmnprst") + draw.choice("aeiou") for _ in range(draw.randint(1, 4))) for _ in range(n)).capitalize()

    menu = "".join(f"<li><a href=/>{words(draw.randint(1, 3))}</a></li>" for _ in range(draw.randint(2, 8)))
    article = "".join(f"<p>{words(draw.randint(8, 80))}.</p>" for _ in range(draw.randint(2, 9)))
    return (f"<html><body><nav><ul>{menu}</ul></nav><article><h1>{words(draw.randint(2, 8))}</h1>{article}</article>"
            f"<footer><p>{words(draw.randint(2, 9))}</p></footer></body></html>")


def learn_labeller(htmls: list[str], copies: int = 3, seed: int = 9, longest: int = 120) -> SequenceLabeller:
    """Fits the network on pages that mark their article, as they are and redrawn. Only for learning,
    sequences over ``longest`` blocks are cut."""
    draw = random.Random(seed)
    pages = [p for p in map(_labelled, map(blocks, htmls)) if any(label for _, label in p)]
    texts = [b.text for p in pages for b, label in p if not label] + [b.text[:draw.randint(20, 300)] for p in pages for b, _ in p]
    rows = [x[:longest] for p in pages for x in (p, *(_redrawn(p, texts, draw) for _ in range(copies)))]
    model = SequenceLabeller(_WIDTH)
    if rows:
        model.fit(_vectors([[b for b, _ in r] for r in rows]), [np.array([y for _, y in r], np.float32) for r in rows])
    return model


def _extract(model: SequenceLabeller):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html", 2 << 20):
            pages = [blocks(x or "") for x in batch.column("html").to_pylist()]
            scores = model.predict(_vectors(pages))
            texts = [" ".join(b.text for b, s in zip(page, score, strict=True) if s >= 0.5)
                     for page, score in zip(pages, scores, strict=True)]
            text = pa.array(texts, pa.string())
            yield pa.record_batch({"page_id": batch.column("page_id"), "url": batch.column("url"), "text": text,
                                   "n_chars": pc.utf8_length(text).cast(pa.int64())})
    return run


def main_texts(pages: DataFrame, training_pages: int = TRAINING_PAGES, seed: int = 9,
               training_chars: int = 500_000) -> DataFrame:
    """The article text of every page: ``page_id``, ``url``, ``text`` and ``n_chars`` (code points).

    Takes these columns and ``html``; other columns are ignored. Blocks that belong to the article are
    joined by one space in page order; a page without any, or with a null html, has an empty text.
    The network learns from about ``training_pages`` pages at most, drawn by a hash of the page id
    from those with an ``article`` or ``main`` tag and at most ``training_chars`` characters; every page is extracted
    whole. If there are fewer than 50 such pages, made-up ones take the place of those missing.
    """
    marked = pages.where(F.col("html").rlike("(?i)<(article|main)[\\s>]") & (F.length("html") <= training_chars))
    draw = F.pmod(F.xxhash64(F.lit(seed), "page_id"), F.lit(1 << 30)) / (1 << 30)
    sample = marked.where(draw < min(1.0, training_pages / max(marked.count(), 1)))
    htmls = [r["html"] for r in sample.select("page_id", "html").orderBy("page_id", "html").collect()]
    invented = random.Random(seed)
    htmls += [_made_up_page(invented) for _ in range(_FEW_PAGES - len(htmls))]
    return pages.select("page_id", "url", "html").mapInArrow(
        _extract(learn_labeller(htmls, seed=seed)), "page_id long, url string, text string, n_chars long")
