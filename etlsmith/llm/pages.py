"""Main text of web pages, separated from boilerplate by a minimum cut.

A page is a row of text blocks.  A linear rule over tags, names, links and
sentence shape says how much each block looks like content or boilerplate; that
is its capacity to the source or the sink.  Blocks that follow each other, and
more so blocks with the same parent, are tied by edges that cost something to cut.
The maximum flow then gives the labelling of least total cost.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

TAG = re.compile(r"""<(?:(!--)|(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*)>|[!?][^>]*>)""")
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
UNSHOWN = re.compile(r"display\s*:\s*none", re.I)

#: A slash at the end of a tag that belongs to an unquoted value.
SLASH_IN_VALUE = re.compile(r"""=\s*[^\s"'>=]*/$""")

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Formulas stand in the middle of sentences.
MATH = set("""math annotation annotation-xml maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle
msub msubsup msup mtable mtd mtext mtr munder munderover none semantics""".split())
INLINE = MATH | set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br img".split())
UNREAD = set("script style noscript template svg iframe object textarea title select annotation annotation-xml canvas video audio".split())
#: Elements that a slash at the end of the tag closes; in others it means nothing.
SELF_CLOSING = MATH | {"svg"}
NOISE_TAGS = set("nav footer aside form button menu dialog".split())
MAIN_TAGS = {"article", "main"}
NOISE_NAMES = set("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies
dialog disclaimer footer login menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted related replies search share sharing
sidebar signup social sponsor sponsored subscribe widget""".split())

#: Words that say nothing about what an element holds, as in "ad-box".
NEUTRAL_NAMES = set("""area bar block bottom box col column container content div form global inner item items left links list main outer page panel primary
right row secondary section site slot text top unit widget widgets wrap wrapper""".split())
#: Names that only hint at boilerplate, as in "ad-free" or "related-work", weigh less.  A name means nothing on an element
#: that holds an article or so large a part of the page's text.
HINT, LARGE_IF_NAMED, LARGE_IF_HINTED = -3.0, 0.9, 0.5

NOISE, MAIN, OUTSIDE, LINKS, SENTENCE, LENGTH, PRIOR = -12.0, 4.0, -2.0, -3.0, 0.5, 2.0, 0.3
NEXT, SIBLING = 0.3, 0.5


#: Capacities below this are used up.
LEAST = 1e-9


class Open(NamedTuple):
    """An element that is open, with what it passes on to those inside."""

    tag: str
    noise: bool = False
    main: bool = False
    parent: int = 0
    named: int = 0
    hidden: bool = False


class Block:
    """Text between tags that break the line.  ``noise`` is what speaks against it, 0 or less."""

    __slots__ = ("parts", "linked", "noise", "main", "parent", "named")

    def __init__(self, tag: Open):
        self.parts, self.linked, self.noise, self.main, self.parent, self.named = [], 0, NOISE * tag.noise, tag.main, tag.parent, tag.named


def attributes(rest: str) -> dict[str, str]:
    """Values of a tag's attributes, from the text after its name."""
    return {name.lower(): "".join(value) for name, *value in ATTRIBUTE.findall(rest)}


def name_weight(names: str) -> float:
    """What the class, id and role of an element say against its text."""
    weight = 0.0
    for name in names.lower().split():
        words = set(re.findall("[a-z]+", name))
        if words & NOISE_NAMES:
            weight = min(weight, NOISE if words <= NOISE_NAMES | NEUTRAL_NAMES else HINT)
    return weight


class Named:
    """Elements whose names speak against their text, each with the next one around it."""

    def __init__(self):
        self.weight, self.around, self.has_main, self.length = [0.0], [0], [False], [0]

    def add(self, weight: float, around: int) -> int:
        for held, value in ((self.weight, weight), (self.around, around), (self.has_main, False), (self.length, 0)):
            held.append(value)
        return len(self.weight) - 1

    def settle(self) -> list[float]:
        """The weight that counts for text inside each element."""
        for i in range(len(self.weight) - 1, 0, -1):
            self.length[self.around[i]] += self.length[i]
            self.has_main[self.around[i]] |= self.has_main[i]
        for i in range(1, len(self.weight)):
            large = LARGE_IF_NAMED if self.weight[i] == NOISE else LARGE_IF_HINTED
            if self.has_main[i] or self.length[i] > large * self.length[0]:
                self.weight[i] = 0.0
            self.weight[i] = min(self.weight[i], self.weight[self.around[i]])
        return self.weight


def blocks(html: str) -> list[tuple[str, Block]]:
    """Text blocks in page order, white space settled and character references decoded."""
    found: list[Block] = []
    open_tags, named = [Open("")], Named()
    # Where in open_tags each name stands.
    places: dict[str, list[int]] = {}
    links, at, made, fresh, lowered = 0, 0, 0, True, None

    def say(text: str) -> None:
        nonlocal fresh
        if text and not open_tags[-1].hidden:
            if fresh:
                found.append(Block(open_tags[-1]))
                fresh = False
            found[-1].parts.append(text)
            if links:
                found[-1].linked += len(text)

    while m := TAG.search(html, at):
        say(html[at : m.start()])
        at = m.end()
        comment, close, tag, rest = m.groups()
        if comment:
            end = html.find("-->", at)
            at = end + 3 if end >= 0 else len(html)
        if not tag:
            continue
        tag = tag.lower()
        if tag == "br":
            say(" ")
        fresh = fresh or tag not in INLINE
        if tag == "a":
            links = 0 if close else 1
        if close:
            if places.get(tag):
                i = places[tag][-1]
                for inner in open_tags[i:]:
                    places[inner.tag].pop()
                del open_tags[i:]
        elif tag in SELF_CLOSING and rest.endswith("/") and not SLASH_IN_VALUE.search(rest):
            continue
        elif tag in UNREAD:
            lowered = lowered or html.lower() if html.isascii() else lowered or "".join(c.lower() if c < "\x80" else c for c in html)
            end = lowered.find(f"</{tag}", at)
            at = end if end >= 0 else len(html)
        elif tag not in VOID:
            own = attributes(rest) if rest and not rest.isspace() else {}
            hidden = "hidden" in own or own.get("aria-hidden", "").lower() == "true" or bool(UNSHOWN.search(own.get("style", "")))
            if tag in INLINE and not hidden:
                continue
            if tag in ("p", "li") and open_tags[-1].tag == tag:
                open_tags.pop()
                places[tag].pop()
            outer = open_tags[-1]
            weight = name_weight(" ".join(own.get(x, "") for x in ("class", "id", "role"))) if own and tag not in ("html", "body") else 0.0
            inside = named.add(weight, outer.named) if weight else outer.named
            if tag in MAIN_TAGS:
                named.has_main[outer.named] = True
            made += 1
            places.setdefault(tag, []).append(len(open_tags))
            open_tags.append(Open(
                tag, outer.noise or tag in NOISE_TAGS or tag == "header" and not outer.main, outer.main or tag in MAIN_TAGS,
                made if tag not in ("p", "li") and tag[0] != "h" else outer.parent, inside, outer.hidden or hidden,
            ))
    say(html[at:])
    settled = [(" ".join(unescape("".join(b.parts)).split()), b) for b in found]
    for text, block in settled:
        named.length[block.named] += len(text)
    weights = named.settle()
    for _, block in settled:
        block.noise = min(block.noise, weights[block.named])
    return [(text, b) for text, b in settled if text]


def leaning(text: str, block: Block, has_main: bool) -> float:
    """Positive for content, negative for boilerplate."""
    share = min(1.0, block.linked / len(text))
    return (PRIOR + block.noise + (MAIN if block.main else OUTSIDE * has_main) + LINKS * share * (not block.main)
            + SENTENCE * (text[-1] in ".!?…\"”»") + min(LENGTH, len(text) / 100))


def content_side(lean: list[float], edges: list[tuple[int, int, float]]) -> set[int]:
    """Nodes on the source's side of a minimum cut.  ``lean`` is what ties a node to source (positive) or sink."""
    ties: list[dict[int, float]] = [{} for _ in lean]
    for a, b, w in edges:
        ties[a][b] = ties[a].get(b, 0.0) + w
        ties[b][a] = ties[b].get(a, 0.0) + w
    left = list(lean)
    while True:
        # Steps from the nearest node that still has something to give.
        level = {i: 0 for i, x in enumerate(left) if x > LEAST}
        queue, short = list(level), False
        for node in queue:
            short = short or left[node] < -LEAST
            for other, room in ties[node].items():
                if room > LEAST and other not in level:
                    level[other] = level[node] + 1
                    queue.append(other)
        if not short:
            return set(level)
        ways = {node: iter(list(ties[node])) for node in level}
        for start in [i for i in level if left[i] > LEAST]:
            _push(start, left, ties, level, ways)


def _push(start: int, left: list[float], ties: list[dict[int, float]], level: dict[int, int], ways: dict[int, Iterator[int]]) -> None:
    """Send what ``start`` has along rising levels to nodes that lack something, until no way is left."""
    path = [start]
    while path and left[start] > LEAST:
        node = path[-1]
        if left[node] < -LEAST:
            flow = min(left[start], -left[node], *(ties[a][b] for a, b in zip(path, path[1:])))
            left[start] -= flow
            left[node] += flow
            full = None
            for i, (a, b) in enumerate(zip(path, path[1:])):
                ties[a][b] -= flow
                ties[b][a] = ties[b].get(a, 0.0) + flow
                if full is None and ties[a][b] <= LEAST:
                    full = i
            if full is not None:
                del path[full + 1 :]
            continue
        for other in ways[node]:
            if ties[node][other] > LEAST and level.get(other) == level[node] + 1:
                path.append(other)
                break
        else:
            path.pop()


def main_text(html: str | None) -> str:
    """The article's blocks joined by line feeds; empty for null, empty or text-free pages."""
    found = blocks(html or "")
    has_main = any(b.main for _, b in found)
    lean = [leaning(text, b, has_main) for text, b in found]
    if min(lean, default=0) > 0:
        return "\n".join(text for text, _ in found)
    edges, last = [], {}
    for i, (_, b) in enumerate(found):
        if i:
            edges.append((i - 1, i, NEXT))
        if b.parent in last:
            edges.append((last[b.parent], i, SIBLING))
        last[b.parent] = i
    kept = content_side(lean, edges)
    return "\n".join(text for i, (text, _) in enumerate(found) if i in kept)


@F.arrow_udf(StringType())
def _main_texts(pages: pa.Array) -> pa.Array:
    return pa.array([main_text(page.as_py()) for page in pages], pa.string())


def extracted(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """The same rows with the main text of each page in ``text``."""
    return pages.withColumn("text", _main_texts(F.col(f"`{html_column}`")))
