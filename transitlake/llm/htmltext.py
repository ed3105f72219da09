"""Main text of web pages, found by agreement among the pages of a host.

Pages of one host share a template. Each page scores its containers by how much
plain text they hold outside links and boilerplate, and votes for the path of its
best one, written as tags with their classes, digits generalised. The best one is
first widened to what belongs to it, such as a heading or a lead beside it. Spark counts the
votes per host, and every page is then extracted again by the winning paths, so a
page whose own best guess is wrong follows its siblings.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.llm.batches import column, slices
from transitlake.llm.tables import Workspace, small_enough
from transitlake.sources.tables import read_table

#: A comment, a raw-text element with its content, or a tag.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|iframe|svg|select)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|</?[a-zA-Z!?][^>]*>", re.S | re.I)
ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
CONTAINERS = frozenset("html body div section article main td center form aside nav header footer".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that are never part of an article, by tag and by the words in their class, id or role.
SIDE_TAGS = frozenset("head title nav footer aside form button menu dialog".split())
SIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|newsletter|subscribe|popup|modal|overlay|"
    r"nav\w*|menu\w*|breadcrumbs?|sidebar|widget\w*|related|recommend\w*|share|sharing|social|footer|masthead|site-header|"
    r"comments?|comment-\w+|respond|replies|disqus\w*|complementary|contentinfo|search|login)(?:$|[\s_-])", re.I)
#: Elements that close an open element of the same kind when they start.
SELF_CLOSING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
CLOSES_P = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol pre section table ul".split())
#: The path of an article element.
ARTICLE = re.compile(r"(?:\A|>)article(?:\.[^>]*)?\Z")
#: White space of HTML plus the other spaces of Unicode.
WHITE = re.compile(r"\s+")


class Block:
    """A run of text without a block boundary: its text, the containers around it, and whether it is side matter or a link."""

    __slots__ = ("text", "path", "side", "linked")

    def __init__(self, text: str, path: tuple[int, ...], side: bool, linked: int):
        self.text, self.path, self.side, self.linked = text, path, side, linked


def path_step(tag: str, attributes: str) -> tuple[str, bool]:
    """A container's name for votes, as tag.class with digits generalised, and whether its names mark side matter."""
    found = {name.lower(): a or b or c for name, a, b, c in ATTRIBUTE.findall(attributes)} if "=" in attributes else {}
    names = " ".join(found.values())
    classes = ".".join(sorted(re.sub(r"\d+", "0", found.get("class", "")).lower().split()))
    return f"{tag}.{classes}" if classes else tag, bool(names and SIDE_NAMES.search(names))


def page_blocks(html: str) -> tuple[list[Block], list[str]]:
    """Text blocks of a page in order, and the path of every container by number."""
    blocks: list[Block] = []
    paths: list[str] = []
    #: Open elements: tag, number of the container or -1, whether this is side matter.
    stack: list[tuple[str, int, bool]] = []
    open_containers: list[int] = []
    text: list[str] = []
    link_depth = side_depth = linked = at = 0

    def flush() -> None:
        nonlocal linked
        if text:
            joined = WHITE.sub(" ", unescape("".join(text))).strip()
            if joined:
                blocks.append(Block(joined, tuple(open_containers), side_depth > 0, linked))
            text.clear()
        linked = 0

    def close(depth: int) -> None:
        nonlocal side_depth
        while len(stack) > depth:
            _, number, side = stack.pop()
            side_depth -= side
            if number >= 0:
                open_containers.pop()

    for match in MARKUP.finditer(html):
        if match.start() > at:
            piece = html[at : match.start()]
            text.append(piece)
            linked += len(piece) if link_depth else 0
        at = match.end()
        tag = match[3]
        if not tag:
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "a":
                link_depth = 0 if match[2] else 1
            continue
        flush()
        if match[2]:
            depth = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == tag), None)
            if depth is not None:
                close(depth)
            link_depth = 0
            continue
        if tag in EMPTY or match[4].endswith("/") and tag not in CONTAINERS:
            continue
        ends = {"p"} if tag in CLOSES_P else SELF_CLOSING.get(tag, ())
        if stack and stack[-1][0] in ends:
            close(len(stack) - 1)
        step, side = path_step(tag, match[4])
        side = side and tag not in ("html", "body", "article", "main") or tag in SIDE_TAGS or tag == "header" and (not stack or stack[-1][0] == "body")
        number = -1
        if tag in CONTAINERS:
            number = len(paths)
            paths.append(f"{paths[open_containers[-1]]}>{step}" if open_containers else step)
            open_containers.append(number)
        stack.append((tag, number, side))
        side_depth += side
    rest = html[at:]
    if rest.startswith("<"):  # a tag that the page's end cuts off
        rest = ""
    text.append(re.sub(r"<[/a-zA-Z!][^>]*\Z", "", rest))
    flush()
    return blocks, paths


def widened(best: str, blocks: list[Block], paths: list[str]) -> str:
    """The outermost container path around ``best`` that adds no side matter or links.

    An article element may add some: all its text belongs together, and side
    matter is left out of the text anyway.
    """
    around = [[paths[number] for number in block.path] for block in blocks]
    inside = next(path for path in around if best in path)
    for outer in reversed(inside[: inside.index(best)]):
        added = [block for block, path in zip(blocks, around, strict=True) if outer in path and best not in path]
        if ARTICLE.search(outer) or not any(b.side or 2 * b.linked >= len(b.text) for b in added):
            best = outer
    return best


def best_path(blocks: list[Block], paths: list[str]) -> tuple[str, int] | None:
    """The container path that holds most article text, and how much; outer containers pay for what else they hold."""
    gain: dict[str, float] = {}
    for block in blocks:
        words = len(block.text)
        value = -2.0 * words if block.side else words - 2.0 * min(block.linked, words)
        # a paragraph counts fully for its own container and nearly so for the ones around it
        for distance, number in enumerate(reversed(block.path)):
            gain[paths[number]] = gain.get(paths[number], 0.0) + value * 0.98**distance
    best = max(gain.items(), key=lambda item: (item[1], item[0]), default=None)
    return (widened(best[0], blocks, paths), int(best[1])) if best and best[1] > 0 else None


def article_text(blocks: list[Block], paths: list[str], winner: str | None) -> str:
    """Text of the blocks under ``winner``, or under the page's own best path if it has no such container."""
    if winner not in paths:
        own = best_path(blocks, paths)
        winner = own[0] if own else None
    under = {number for number, path in enumerate(paths) if path == winner}
    return " ".join(b.text for b in blocks if not b.side and (winner is None or not under.isdisjoint(b.path)))


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Main text of every page: id, url, ``text`` and ``n_chars`` (code points), one row per input row.

    A null or empty page has the empty text. Pages without a url vote together,
    as do pages whose url has no host. Ties between paths go to the path with
    more text, then to the alphabetically last. Other columns are ignored.
    """
    work = Workspace(pages.sparkSession, "main-text")
    host = F.lower(F.regexp_extract(F.coalesce(pages[url_col], F.lit("")), r"://([^/?#]*)", 1))
    rows = pages.select(pages[id_col].alias("id"), pages[url_col].alias("url"), host.alias("host"), pages[html_col].alias("html"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [best_path(*page_blocks(html or "")) or (None, 0) for html in column(batch, "html")]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.int64())],
                                             names=["host", "path", "chars"])

    votes = rows.select("host", "html").mapInArrow(vote, "host string, path string, chars long").where("path is not null")
    counted = votes.groupBy("host", "path").agg(F.count("*").alias("votes"), F.sum("chars").alias("chars"))
    winners = counted.groupBy("host").agg(F.max_by("path", F.struct("votes", "chars", "path")).alias("winner"))
    winners = small_enough(work.store(winners, "winning-paths"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [article_text(*page_blocks(html or ""), winner) for html, winner in zip(column(batch, "html"), column(batch, "winner"), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                             names=[id_col, "url", "text", "n_chars"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.join(winners, "host", "left").select("id", "url", "html", "winner").mapInArrow(extract, f"`{id_col}` {kind}, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all pages in ``folder``."""
    return main_text(read_table(spark, folder, "pages"))
