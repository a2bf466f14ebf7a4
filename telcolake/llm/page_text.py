"""Main text of web pages, by a recurrent network over their blocks.

A page is a sequence of blocks: runs of text between block-level tags. Each block has a
vector of its tag path (element names, classes and ids), of its words, and of a few
measures. A bidirectional LSTM reads the sequence both ways and says of each block
whether it belongs to the article.

The network learns from pages made for it: words of a sample of the given pages are laid
out in the usual parts of a page, whose names tell which blocks are article text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html import unescape
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telcolake.llm.text_arrays import span_hashes, split_words

#: Pages whose words the training layouts use: those of the least hashes of their ids.
SAMPLE_PAGES = 400
SAMPLE_CHARACTERS = 20_000
LAYOUTS = 2400
PATH, WORDS, MEASURES, HIDDEN = 128, 32, 4, 16
INPUTS = PATH + WORDS + MEASURES
BLOCKS_AT_ONCE = 20_000
#: Elements whose content is no text of the page.
HIDDEN_ELEMENTS = "script|style|noscript|template|title|svg|iframe|object|textarea|select|canvas|annotation|annotation-xml"
#: Elements that don't begin or end a block.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q "
    "s samp small span strike strong sub sup time tt u var wbr "
    "math semantics mrow mi mn mo ms mtext mspace mstyle mpadded mphantom mfrac msqrt mroot msub msup msubsup "
    "munder mover munderover mmultiscripts mtable mtr mtd".split()
)
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<svg(?=[\s/])[^>]*+(?<=/)>|<({HIDDEN_ELEMENTS})(?=[\s/>])[^>]*+>.*?(?:</\1\s*+>|\Z)|<[!?][^>]*+>"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<(/?)([a-z][^\s/>]*+)([^>]*+)>",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
#: How pages name the parts that hold the article, and those that don't.
ARTICLE_PARTS = [
    "article", "main", "main article", "section.content", "div.content", "div.article-body", "div.post-content",
    "div.entry-content", "div.story", "div.main-text", "article div.body", "div.page main article", "div.text",
]
OTHER_PARTS = [
    "nav", "header", "footer", "aside", "form", "nav.menu", "div.nav", "div.menu", "div.navbar", "ul.breadcrumb",
    "div.header", "div.masthead", "div.footer", "div.copyright", "div.legal", "div.sidebar", "aside.widget", "div.ad",
    "div.ads", "div.advert", "div.sponsored", "div.promo", "div.banner", "div.cookie-notice", "div.notice",
    "div.consent", "div.popup", "div.newsletter", "div.subscribe", "form.login", "form.search", "div.related",
    "div.share", "div.social", "section.comments", "div.comments", "div.comment", "ol.comment-list", "div.reply",
]
#: Elements of blocks within these parts, the usual ones first.
ARTICLE_BLOCKS = [("p",), ("ul", "li"), ("h2",), ("ol", "li"), ("blockquote", "p"), ("div",), ("section", "p"), ("table", "tr", "td"), ("pre",), ()]
OTHER_BLOCKS = [(), ("p",), ("h3",), ("div",), ("ul", "li")]


def path_bits(names: Iterable[str]) -> int:
    """Names of a tag path as a set of `PATH` hashed bits."""
    bits = 0
    for name in names:
        bits |= 1 << crc32(name.encode()) % PATH
    return bits


@dataclass
class Block:
    path: int
    """Names, classes and ids of the elements around the block, see `path_bits`."""
    text: str
    linked: float
    """Share of the text that is in links."""


@dataclass
class _Reader:
    blocks: list[Block] = field(default_factory=list)
    open: list[tuple[str, int]] = field(default_factory=list)
    """Open elements, each with the path down to it."""
    depth: Counter[str] = field(default_factory=Counter)
    """How many elements of each name are open."""
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    links: int = 0

    def add(self, text: str) -> None:
        if text:
            self.parts.append(text)
            if self.links:
                self.linked += len(text)

    def path(self) -> int:
        return self.open[-1][1] if self.open else 0

    def leave(self) -> str:
        name, _ = self.open.pop()
        self.depth[name] -= 1
        return name

    def end_block(self) -> None:
        raw = "".join(self.parts)
        text = " ".join(unescape(raw).split())
        if text:
            self.blocks.append(Block(self.path(), text, self.linked / len(raw)))
        self.parts, self.linked = [], 0

    def tag(self, closing: str, name: str, attributes: str) -> None:
        if name == "br":
            self.parts.append(" ")
        if name not in INLINE:
            self.end_block()
        if name == "a":
            self.links = 0 if closing else 1
        if closing:
            while self.depth[name] and self.leave() != name:
                pass
        elif name not in EMPTY and name not in INLINE:
            if name in ("p", "li") and self.open and self.open[-1][0] == name:  # ends by itself
                self.leave()
            names = [w for value in _NAMES.findall(attributes) for w in re.findall(r"[a-z]+", value.lower())]
            self.open.append((name, self.path() | path_bits((name, *("." + w for w in names)))))
            self.depth[name] += 1


def page_blocks(html: str) -> list[Block]:
    """Blocks of a page in order, with character references decoded and white space joined.

    A tag that the end of the page cuts off is dropped. The time grows with the length of the page,
    whatever is left open in it."""
    reader, at = _Reader(), 0
    for m in _MARKUP.finditer(html + ">"):
        reader.add(html[at : m.start()])
        at = m.end()
        name = m[3] or m[6]
        if name:
            reader.tag(m[2] or m[5] or "", name.lower(), m[4] or m[7] or "")
    reader.add(html[at:])
    reader.end_block()
    return reader.blocks


def block_vectors(blocks: list[Block]) -> np.ndarray:
    texts = [b.text.encode().lower() for b in blocks]
    words = split_words(texts)
    counts = np.maximum(words.per_text, 1)
    owner = np.repeat(np.arange(len(blocks)), words.per_text)
    bucket = (span_hashes(words.data, words.starts, words.ends) % np.uint64(WORDS)).astype(np.int64)
    bags = np.bincount(owner * WORDS + bucket, minlength=len(blocks) * WORDS).reshape(-1, WORDS) / counts[:, None]
    stops = np.array([sum(map(t.count, (b".", b",", b"!", b"?"))) for t in texts])
    measures = np.column_stack(
        (np.log1p(counts) / 4, [b.linked for b in blocks], stops / counts, [t.startswith(b"\xc2\xa9") for t in texts])
    )
    bits = np.frombuffer(b"".join(b.path.to_bytes(PATH // 8, "little") for b in blocks), np.uint8)
    paths = np.unpackbits(bits, bitorder="little").reshape(-1, PATH)
    return np.hstack((paths, bags, measures)).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class BlockLabeller:
    """Weights of the network: for each direction input, recurrent and bias, then the output."""

    weights: dict[str, np.ndarray]

    @classmethod
    def new(cls, seed: int) -> BlockLabeller:
        rng = np.random.default_rng(seed)
        weights = {"out": rng.normal(0, 0.3, 2 * HIDDEN), "out_bias": np.zeros(1)}
        for way in ("on", "back"):
            weights[f"{way}_in"] = rng.normal(0, 0.2, (INPUTS, 4 * HIDDEN))
            weights[f"{way}_again"] = rng.normal(0, 0.2, (HIDDEN, 4 * HIDDEN))
            weights[f"{way}_bias"] = np.repeat([0.0, 1.0, 0.0, 0.0], HIDDEN)
        return cls({k: v.astype(np.float32) for k, v in weights.items()})

    def _run(self, way: str, vectors: np.ndarray, place: np.ndarray, shape: tuple[int, int]) -> tuple:
        """States of one direction by (step, page), and what learning needs of each step."""
        entered = np.zeros((*shape, 4 * HIDDEN), np.float32)
        entered.reshape(-1, 4 * HIDDEN)[place] = vectors @ self.weights[f"{way}_in"] + self.weights[f"{way}_bias"]
        state = cell = np.zeros((shape[1], HIDDEN), np.float32)
        states, steps = np.zeros((*shape, HIDDEN), np.float32), []
        for t in range(shape[0]):
            z = entered[t] + state @ self.weights[f"{way}_again"]
            gates, new = _sigmoid(z[:, : 3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN :])
            write, keep, show = np.split(gates, 3, axis=1)
            before, cell = cell, keep * cell + write * new
            shown = np.tanh(cell)
            steps.append((state, before, write, keep, show, new, shown))
            state = states[t] = show * shown
        return states, steps

    def forward(self, vectors: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, dict]:
        """Probability that each block is article text; `sizes` has the blocks of each page."""
        shape = int(sizes.max()), len(sizes)
        page = np.repeat(np.arange(len(sizes)), sizes)
        step = np.arange(len(page)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        places = {"on": step * shape[1] + page, "back": (sizes[page] - 1 - step) * shape[1] + page}
        runs = {way: self._run(way, vectors, place, shape) for way, place in places.items()}
        both = np.hstack([runs[way][0].reshape(-1, HIDDEN)[places[way]] for way in places])
        return _sigmoid(both @ self.weights["out"] + self.weights["out_bias"]), {"both": both, "runs": runs, "places": places}

    def gradients(self, vectors: np.ndarray, sizes: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the mean log loss."""
        guess, kept = self.forward(vectors, sizes)
        error = ((guess - labels) / len(labels)).astype(np.float32)
        slopes = {"out": error @ kept["both"], "out_bias": error.sum(keepdims=True)}
        for i, (way, place) in enumerate(kept["places"].items()):
            states, steps = kept["runs"][way]
            wanted = np.zeros_like(states)
            wanted.reshape(-1, HIDDEN)[place] = error[:, None] * self.weights["out"][i * HIDDEN : (i + 1) * HIDDEN]
            again = self.weights[f"{way}_again"]
            entered = np.zeros((*states.shape[:2], 4 * HIDDEN), np.float32)
            slopes[f"{way}_again"] = np.zeros_like(again)
            of_state = of_cell = np.zeros(states.shape[1:], np.float32)
            for t in range(len(steps) - 1, -1, -1):
                state, before, write, keep, show, new, shown = steps[t]
                of_state = of_state + wanted[t]
                of_cell = of_cell + of_state * show * (1 - shown**2)
                entered[t] = np.hstack(
                    (
                        of_cell * new * write * (1 - write),
                        of_cell * before * keep * (1 - keep),
                        of_state * shown * show * (1 - show),
                        of_cell * write * (1 - new**2),
                    )
                )
                slopes[f"{way}_again"] += state.T @ entered[t]
                of_state, of_cell = entered[t] @ again.T, of_cell * keep
            own = entered.reshape(-1, 4 * HIDDEN)[place]
            slopes[f"{way}_in"], slopes[f"{way}_bias"] = vectors.T @ own, own.sum(axis=0)
        return slopes


def made_page(words: list[str], rng: np.random.Generator) -> tuple[list[Block], list[bool]]:
    """Blocks of a page laid out for training, and which of them are article text."""
    blocks, labels = [], []

    def part(name: str, outer: tuple[str, ...], article: bool) -> tuple[str, ...]:
        path = outer + tuple(
            x for element in name.split() for tag, *names in [element.split(".")] for x in (tag, *("." + w for n in names for w in n.split("-")))
        )
        links = not article and rng.random() < 0.5
        for i in range(rng.integers(1, 12 if article else 8)):
            size = rng.integers(1, 9) if links else min(400, int(rng.lognormal(3, 1.2)) + 1)
            start = rng.integers(0, max(1, len(words) - size))
            text = " ".join(words[start : start + size])
            if name in ("footer", "div.footer", "div.copyright") and rng.random() < 0.7:
                text = "© " + text
            if links:
                inner = ("ul", "li")
            elif article:
                inner = ("h1",) if not i else ARTICLE_BLOCKS[int(len(ARTICLE_BLOCKS) * rng.random() ** 2)]
            else:
                inner = OTHER_BLOCKS[rng.integers(len(OTHER_BLOCKS))]
            blocks.append(Block(path_bits(path + inner), text, float(links) if rng.random() < 0.95 else rng.random()))
            labels.append(article)
        return path

    body = ("html", "body") + (("div",) if rng.random() < 0.3 else ())
    for _ in range(rng.integers(0, 5)):
        part(rng.choice(OTHER_PARTS), body, False)
    if rng.random() < 0.97:
        inside = part(rng.choice(ARTICLE_PARTS), body, True)
        if rng.random() < 0.3:
            part(rng.choice(OTHER_PARTS), inside, False)
    for _ in range(rng.integers(0, 5)):
        part(rng.choice(OTHER_PARTS), body, False)
    return blocks, labels


def learn_blocks(
    pages: DataFrame, sample: int = SAMPLE_PAGES, characters: int = SAMPLE_CHARACTERS, seed: int = 5
) -> BlockLabeller:
    """Train the network on layouts filled with words of at most `sample` pages, of each its first `characters`.

    The pages are chosen by id before their HTML is read."""
    ids = pages.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(sample).collect()
    place = {r.page_id: i for i, r in enumerate(ids)}
    chosen = pages.where(F.col("page_id").isin(list(place)) & F.col("html").isNotNull())
    rows = chosen.select("page_id", F.substring("html", 1, characters).alias("html")).limit(sample).collect()
    rows.sort(key=lambda r: place[r.page_id])
    words = [w for r in rows for b in page_blocks(r.html) for w in b.text.split()] or ["word"]
    rng, model = np.random.default_rng(seed), BlockLabeller.new(seed)
    made = [p for p in (made_page(words, rng) for _ in range(LAYOUTS)) if p[0]]
    inputs = [(block_vectors(blocks), np.array(labels, np.float32)) for blocks, labels in made]
    mean = {k: np.zeros_like(v) for k, v in model.weights.items()}
    square = {k: np.zeros_like(v) for k, v in model.weights.items()}
    step = 0
    for _ in range(4):
        for start in range(0, len(inputs), 48):
            step += 1
            vectors, labels = zip(*inputs[start : start + 48], strict=True)
            slopes = model.gradients(np.concatenate(vectors), np.array([len(x) for x in labels]), np.concatenate(labels))
            for k, slope in slopes.items():
                mean[k] += 0.1 * (slope - mean[k])
                square[k] += 0.01 * (slope**2 - square[k])
                rate = 0.01 * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
                model.weights[k] -= (rate * mean[k] / (np.sqrt(square[k]) + 1e-8)).astype(np.float32)
    return model


def article_text(pages: list[str], model: BlockLabeller) -> list[str]:
    """Article text of each page, one line for each block."""
    found = [page_blocks(html) for html in pages]
    texts = [""] * len(pages)
    order = sorted((i for i, blocks in enumerate(found) if blocks), key=lambda i: len(found[i]))
    while order:
        # Pages of similar length together, so that few steps are empty.
        n = max(1, min(len(order), BLOCKS_AT_ONCE // len(found[order[-1]])))
        group, order = order[-n:], order[:-n]
        sizes = np.array([len(found[i]) for i in group])
        guess, _ = model.forward(block_vectors([b for i in group for b in found[i]]), sizes)
        for i, end, size in zip(group, np.cumsum(sizes), sizes, strict=True):
            texts[i] = "\n".join(b.text for b, p in zip(found[i], guess[end - size : end], strict=True) if p >= 0.5)
    return texts


def extract_text(pages: DataFrame, model: BlockLabeller) -> DataFrame:
    """Main text of every page.

    `pages` needs `page_id`, `url` and `html`; other columns are ignored. Returns
    `page_id`, `url` and `text`: the article's blocks in page order, one line each. A null
    or empty page, or one without an article, has an empty text. An empty table gives an
    empty result.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = article_text([h or "" for h in part.column(2).to_pylist()], shared.value)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    rows = pages.selectExpr("cast(page_id as long) page_id", "cast(url as string) url", "cast(html as string) html")
    return rows.mapInArrow(extracted, "page_id long, url string, text string")
