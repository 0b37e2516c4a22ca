"""The main text of web pages, chosen block by block by a recurrent labeller.

A page is read as the sequence of its text blocks.  Each has the names, classes
and ids of the elements around it, its words as hashed counts, its length and
its share of link text.  A bidirectional LSTM labels every block with the whole
page in view; the blocks it keeps are joined in page order.

The labeller is trained on a bounded sample of the pages themselves.  Pages that
mark their article and the parts around it by element names are their own
labels.  The same blocks are also set into other usual page layouts, so that
pages without such elements, comments, notices and adverts inside an article
are learnt too.

Null and empty pages have an empty text.  Scripts, styles, comments of the markup
and the page's head are never read as text.  Markup that is never closed ends with the page.
"""

from __future__ import annotations

import html
import re
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricebook.llm.lstm import Labeller, padded
from pricebook.llm.shingles import word_hashes

PATH_SIZE, WORD_SIZE, NUMBERS = 96, 16, 3
HIDDEN = 16
EPOCHS = 14
#: Pages that the labeller is trained on, and how much of them: characters of a block's text, blocks of a page.
#: Labelling always reads whole pages.
SAMPLE_PAGES = 240
SAMPLE_CHARS = 2000
SAMPLE_BLOCKS = 400
#: Blocks labelled at once.
BATCH_BLOCKS = 8192

# In a tag, only a quote behind an equals sign opens a value.  What is never closed goes on to the page's end, so a page is read once.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg\b[^>]*/>|<(script|style|noscript|template|title|svg|select|textarea|iframe|object)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)(?:>|\Z)|([^<]+|<)""", re.I | re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# Elements that stand within a line; all others begin a new block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end when another of their kind begins.
ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
KEEPS_PARAGRAPH_OPEN = INLINE | EMPTY - {"hr"}

# Elements whose names say what their text is.
ARTICLE_NAMES = {"article", "main"}
OTHER_NAMES = {"nav", "header", "footer", "aside", "form", "dialog", "menu"}

# Usual ways to mark an article, and the parts around and within it.
ARTICLES = ["article", "main article", "main", "div.content", "div.post div.post-content", "div.entry-content", "section.story", "div.article-body", "div#main div.text", "div.page div.body"]
ABOVE = ["header", "div.header", "div.top-bar", "nav ul li a", "div.menu ul li a", "div.navigation a", "div.nav ul li", "ul.breadcrumb li", "div.banner", "div.search form", "header nav ul li a"]
WITHIN = ["div.ad", "div.advert", "div.advertisement", "aside", "div.promo", "div.sponsored", "div.share", "form", "div.newsletter form p", "div.notice", "div.related ul li a", "aside.ad p"]
BELOW = ["footer", "div.footer", "footer p", "aside", "div.sidebar", "aside.sidebar ul li", "div.widget", "section.comments div.comment p", "div.comments p", "div#comments ul li", "ol.comment-list li p", "div.replies div.reply",
         "div.cookie-notice p", "div.cookie-banner", "div.consent", "div.notice", "div.copyright", "div.related a", "form p", "div.subscribe form", "div.ad", "div.legal"]


def blocks(page: str) -> list[tuple[str, str, float]]:
    """Text blocks of a page in order: names around it, text with single spaces, share of link text."""
    found: list[tuple[str, str, float]] = []
    open_: list[tuple[str, str]] = []
    text: list[str] = []
    linked = 0
    path = ""

    def close() -> None:
        nonlocal linked
        if text:
            joined = " ".join(html.unescape("".join(text)).split())
            if joined:
                found.append((path, joined, min(1.0, linked / len(joined))))
            text.clear()
            linked = 0

    for m in MARKUP.finditer(page):
        raw, slash, name, attributes, plain = m.groups()
        if plain is not None:
            if not text:
                path = " ".join(names for _, names in open_)
            text.append(plain)
            linked += len(plain) if any(n == "a" for n, _ in open_) else 0
            continue
        if name is None:
            continue
        name = name.lower()
        if name == "br":
            text.append(" ")
        if name not in INLINE:
            close()
        if slash:
            if any(n == name for n, _ in open_):
                while open_.pop()[0] != name:
                    pass
            continue
        ended = ENDS.get(name, set()) | (set() if name in KEEPS_PARAGRAPH_OPEN else {"p"})
        for k in range(len(open_) - 1, max(-1, len(open_) - 8), -1):
            if open_[k][0] in ended:
                del open_[k:]
                break
            if open_[k][0] not in INLINE and open_[k][0] not in ("td", "th"):
                break
        if name not in EMPTY and not attributes.endswith("/"):
            names = " ".join(x for g in NAMES.findall(attributes) for x in g if x) if attributes else ""
            open_.append((name, f"{name}.{names}" if names else name))
    close()
    return found


@lru_cache(maxsize=20_000)
def _path_vector(path: str) -> np.ndarray:
    """Hashed names around a block; the nearest count most, and class names are taken apart into words."""
    out = np.zeros(PATH_SIZE, np.float32)
    steps = path.split(" ")
    for k, step in enumerate(steps):
        for word in re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", step).lower()):
            if word not in ("html", "body", "div"):
                code = zlib.crc32(word.rstrip("s").encode())
                out[code % PATH_SIZE] += 1 if code >> 16 & 1 else -1
    return out


def features(page: list[tuple[str, str, float]]) -> np.ndarray:
    """One row per block."""
    out = np.zeros((len(page), PATH_SIZE + WORD_SIZE + NUMBERS), np.float32)
    for row, (path, _, _) in zip(out, page):
        row[:PATH_SIZE] = _path_vector(path)
    texts = [text.encode("utf-8", "replace") for _, text, _ in page]
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    hashes, starts = word_hashes(np.frombuffer(b"\n".join(texts), np.uint8))
    owner = np.searchsorted(np.cumsum(sizes), starts, side="right")
    words = np.bincount(owner * WORD_SIZE + (hashes % np.uint64(WORD_SIZE)).astype(np.int64), minlength=len(page) * WORD_SIZE).reshape(len(page), WORD_SIZE)
    out[:, PATH_SIZE : PATH_SIZE + WORD_SIZE] = words / np.maximum(words.sum(1, keepdims=True), 1)
    out[:, -3] = np.log(sizes) / 8
    out[:, -2] = [share for _, _, share in page]
    out[:, -1] = 1
    return out


def named_labels(page: list[tuple[str, str, float]]) -> np.ndarray | None:
    """Labels of a page whose article is marked by element names, or None."""
    steps = [[s.partition(".")[0] for s in path.split(" ")] for path, _, _ in page]
    if not any(ARTICLE_NAMES & set(s) for s in steps):
        return None
    plain = lambda path: not re.search(r"\b(ad|ads|advert\w*|comments?|notice|cookie|sidebar|promo|related|share)\b", path)
    return np.array([bool(ARTICLE_NAMES & set(s)) and not OTHER_NAMES & set(s) and plain(path) for s, (path, _, _) in zip(steps, page)], np.float32)


def another_layout(texts: list[str], rng: np.random.Generator) -> tuple[list[tuple[str, str, float]], np.ndarray]:
    """Blocks of text set into a usual page layout, with their labels."""
    around = rng.choice(["html body", "html body div.wrapper", "html body div#page", "html body div.container"])
    some = lambda options, most: [options[k] for k in rng.integers(0, len(options), rng.integers(0, most + 1))]
    pick = lambda: texts[rng.integers(len(texts))]
    page, labels = [], []

    def add(place: str, wanted: bool, short: bool) -> None:
        text = pick()
        page.append((place, text[: rng.integers(3, 60)] if short else text, float("a" in place.split(" "))))
        labels.append(wanted)

    for part in some(ABOVE, 4):
        for _ in range(rng.integers(1, 7)):
            add(f"{around} {part}", False, True)
    article = f"{around} {rng.choice(ARTICLES)}"
    if rng.random() < 0.8:
        add(f"{article} {rng.choice(['h1', 'h2', 'header h1' if 'article' in article else 'h1'])}", True, True)
    for _ in range(rng.integers(1, 14)):
        add(f"{article} {rng.choice(['p', 'p', 'p', 'p', 'p b', 'h2', 'h3', 'ul li', 'blockquote p', 'div', 'pre', 'table tr td'])}", True, rng.random() < 0.25)
        if rng.random() < 0.12:
            add(f"{article} {rng.choice(WITHIN)}", False, rng.random() < 0.6)
    for part in some(BELOW, 4):
        for _ in range(rng.integers(1, 6)):
            add(f"{article if rng.random() < 0.2 else around} {part}", False, rng.random() < 0.6)
    return page, np.array(labels, np.float32)


def fit(pages: DataFrame, content: str = "html", sample: int = SAMPLE_PAGES, seed: int = 0) -> Labeller:
    """Train the labeller on ``sample`` different pages, those with the lowest hashes; only these reach the driver."""
    rows = pages.select(F.col(content).alias("page")).filter("page is not null and page != ''")
    rows = rows.withColumn("hash", F.xxhash64("page"))
    lowest = [r["hash"] for r in rows.select("hash").distinct().orderBy("hash").limit(sample).collect()]
    chosen = rows.filter(F.col("hash").isin(lowest)).groupBy("hash").agg(F.min("page").alias("page")).orderBy("hash").collect()
    read = [b for r in chosen if (b := blocks(r["page"]))]
    texts = [text[:SAMPLE_CHARS] for page in read for _, text, _ in page] or ["text"]
    rng = np.random.default_rng(seed)
    examples = [(page[:SAMPLE_BLOCKS], labels[:SAMPLE_BLOCKS]) for page in read if (labels := named_labels(page)) is not None]
    examples += [another_layout(texts, rng) for _ in range(3 * sample)]
    model = Labeller(PATH_SIZE + WORD_SIZE + NUMBERS, HIDDEN, seed)
    model.fit([features(page) for page, _ in examples], [labels for _, labels in examples], EPOCHS)
    return model


def main_texts(pages: list[str], model: Labeller) -> list[str]:
    """The main text of each page."""
    read = [blocks(page) for page in pages]
    out = [""] * len(pages)
    # Pages of like length are labelled together, so that little is padding.
    order = sorted((i for i, page in enumerate(read) if page), key=lambda i: len(read[i]))
    while order:
        many = max(1, BATCH_BLOCKS // len(read[order[-1]]))
        some, order = order[-many:], order[:-many]
        x, sizes = padded([features(read[i]) for i in some])
        for i, kept in zip(some, model.predict(x, sizes).T > 0.5):
            out[i] = "\n\n".join(text for (_, text, _), k in zip(read[i], kept) if k)
    return out


def extract(df: DataFrame, model: Labeller, content: str = "html", text: str = "text") -> DataFrame:
    """Add ``text``, the main text of every page; a column of that name is replaced, ``content`` is dropped."""
    shared = df.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in df.columns if c not in (content, text)]
    schema = T.StructType([*[f for f in df.schema if f.name in kept], T.StructField(text, T.StringType())])

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                found = main_texts([p or "" for p in part.column(content).to_pylist()], shared.value)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pa.array(found, pa.string())], [*kept, text])

    return df.mapInArrow(run, schema)
