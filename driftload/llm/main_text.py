"""The main text of web pages by tag-path ratios.

Every piece of text hangs on a path of tags from the root. Pieces of one path
are mostly of one kind: paragraphs of an article share a path, and so do the
entries of a menu. A path is scored by the text and punctuation that its pieces
hold on average. Scores are smoothed over paths with a common parent and fused
with the score of the container they lie in; the pieces of all paths above the
threshold are the content. Names in class, id and role are one more sign: what they
call a menu or a comment is left out, unless that leaves no text at all.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

#: Comments, raw elements with all they hold, other tags; an unfinished one ends with the page.
MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|title)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)", re.DOTALL | re.IGNORECASE)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr img".split())
CLOSED_BY_BLOCK = frozenset("p h1 h2 h3 h4 h5 h6".split())
#: Elements and words in class, id or role that name what isn't the article.
ASIDE_TAGS = frozenset("nav header footer aside form button select option menu dialog iframe head".split())
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments cookie cookies footer header menu nav "
    "navbar navigation newsletter notice notices popup promo promoted related search share sharing sidebar social sponsor sponsored "
    "subscribe toolbar widget complementary contentinfo".split()
)
#: A name that begins with one of these tells what an element has beside it, not what it is.
LAYOUT_WORDS = frozenset("has with without no is show hide".split())
#: Elements around the article itself: their names count less than those of others, and less than all tags.
AROUND = frozenset("html body main article".split())
NAMED_AROUND, NAMED, ASIDE = 1, 2, 3
CONTAINERS = frozenset("article main section div td body html".split())
PUNCTUATION = re.compile(r"[.,;:!?…。、，！？]")


def _named_aside(attributes: str) -> bool:
    for name in (name for found in NAMES.findall(attributes) for name in "".join(found).lower().split()):
        words = re.findall("[a-z]+", name)
        if words and words[0] not in LAYOUT_WORDS and not ASIDE_WORDS.isdisjoint(words):
            return True
    return False


def _pieces(page: str) -> Iterator[tuple[tuple[str, ...], int, str, int]]:
    """(path, block, text, doubt) of each piece outside boilerplate elements; pieces of one block belong to one line of text.

    ``doubt`` is what names say against the piece: 0, ``NAMED_AROUND`` or ``NAMED``. Articles are numbered in their paths.
    """
    path: list[tuple[str, int]] = []  # tag, and the most that speaks against it and its parents
    numbers: dict[int, int] = {}
    block, at = 0, 0
    for m in [*MARKUP.finditer(page), None]:
        text = page[at : m.start() if m else len(page)]
        doubt = path[-1][1] if path else 0
        if text and doubt < ASIDE:
            yield tuple(tag if tag != "article" else f"article {numbers[i]}" for i, (tag, _) in enumerate(path)), block, html.unescape(text), doubt
        if not m:
            return
        at = m.end()
        if not m[3]:
            continue
        tag = m[3].lower()
        block += tag not in INLINE
        if m[2]:
            known = [i for i, (name, _) in enumerate(path) if name == tag]
            # a stray end of an inline tag doesn't close blocks around it
            if known and not (tag in INLINE and any(name not in INLINE for name, _ in path[known[-1] :])):
                del path[known[-1] :]
        elif tag not in VOID:
            if tag not in INLINE:  # a block ends an open paragraph
                open_ = [i for i, (name, _) in enumerate(path) if name in CLOSED_BY_BLOCK]
                if open_ and all(name in INLINE or name in CLOSED_BY_BLOCK for name, _ in path[open_[-1] :]):
                    del path[open_[-1] :]
            numbers[len(path)] = at
            named = (NAMED_AROUND if tag in AROUND else NAMED) if _named_aside(m[4]) else 0
            path.append((tag, max(path[-1][1] if path else 0, ASIDE if tag in ASIDE_TAGS else named)))


def main_text(page: str, threshold: float = 0.2) -> str:
    """The article of a page: white space inside a block is one space, blocks are joined by one space."""
    found = list(_pieces(page))
    least = min((doubt for _, _, text, doubt in found if text.strip()), default=0)
    pieces = [(path, block, text) for path, block, text, doubt in found if doubt <= least]
    length, marks, count = defaultdict(int), defaultdict(int), defaultdict(int)
    for path, _, text in pieces:
        if size := len(text.strip()):
            length[path] += size
            marks[path] += len(PUNCTUATION.findall(text))
            count[path] += 1
    if not count:
        return ""
    ratio = {p: length[p] / count[p] * (1 + marks[p] / count[p]) for p in count}

    def container(path: tuple[str, ...]) -> tuple[str, ...]:
        while path and path[-1].partition(" ")[0] not in CONTAINERS:
            path = path[:-1]
        return path

    # smooth: half of a path's score is the mean over its parent's paths, weighted by their text
    total, weight = defaultdict(float), defaultdict(int)
    for p in ratio:
        total[container(p)] += ratio[p] * length[p]
        weight[container(p)] += length[p]
    smooth = {p: (ratio[p] + total[container(p)] / weight[container(p)]) / 2 for p in ratio}

    def holder(path: tuple[str, ...]) -> tuple[str, ...]:
        """The article or main element around a path with all its containers, or else the path's own container."""
        for tag in ("article", "main"):
            for i, name in enumerate(path):
                if name.partition(" ")[0] == tag:
                    return path[: i + 1]
        return container(path)

    # fuse: a path inside the container that holds most of the scored text stands or falls with it
    mass = defaultdict(float)
    for p in smooth:
        mass[holder(p)] += smooth[p] * length[p]
    best = max(mass, key=mass.get)
    top = max(smooth[p] for p in smooth if holder(p) == best)
    marked = bool(best) and best[-1].partition(" ")[0] in ("article", "main")
    # a container of short links only is a menu, wherever it stands
    linked = {c: all("a" in p for p in smooth if container(p) == c) for c in {container(p) for p in smooth}}
    menu = {p for p in smooth if linked[container(p)] and container(p) != best and smooth[p] < threshold * top}
    content = {p for p in smooth if p not in menu and (p[: len(best)] == best or (not marked and smooth[p] >= threshold * top))}

    blocks: dict[int, list[str]] = defaultdict(list)
    for path, block, text in pieces:
        if path in content or not text.strip():
            blocks[block].append(text)
    return " ".join(filter(None, (" ".join("".join(parts).split()) for _, parts in sorted(blocks.items()))))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every row of ``pages`` (page_id, url, html, ...).

    The whole page is read. Character references are decoded. A null, empty or
    text-less page gives the empty string; repeated rows give repeated results.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page.as_py() or "") for page in batch.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), texts], names=["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string")
