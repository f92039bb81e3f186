"""The main text of web pages, by the distribution of text over blocks of lines.

Markup is stripped so that every block element becomes a line; elements that
only ever hold page furniture leave blank lines behind. The lengths of the
unlinked text of a few neighbouring lines are summed in a sliding window. Where
the sums surge a passage begins, where they dive to next to nothing it ends. The
passage with the most text is the core of the page, and text inside <article> or
<main> counts several times. Passages that belong to the core, or are much like
it in size, are kept with all their lines, short ones included.

A null or empty page has the empty text, as has one that holds only furniture.
The time grows in proportion to the page, however long it is and whatever it
leaves unclosed.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Callable
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Lines of a window; furniture leaves as many blank lines.
WINDOW = 3
#: Characters of unlinked text in a window that count as none, such as the current entry of a menu.
NOTHING = 20
#: How many times text inside <article> or <main> counts.
ARTICLE_BONUS = 10
#: A text apart from the core, such as another article, is kept if it weighs this share of it.
LEAST_SHARE = 0.3
MARKUP = r"<(?:!--(?:.*?-->|.*)|[!?][^>]*>?|(/?)([a-zA-Z][\w:-]*)%s)"
TAG = re.compile(MARKUP % r"((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>", re.S)
#: For the rest of a page that leaves a quote or the last tag open.
LOOSE_TAG = re.compile(MARKUP % r"([^>]*)>?", re.S)
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr img".split())
#: Furniture that stands inside texts; whatever it parts belongs together.
INSETS = frozenset("aside script style noscript template iframe svg button object canvas".split())
FURNITURE = INSETS | frozenset("nav header footer form select textarea dialog menu head".split())
#: Elements whose content isn't markup.
RAW = {name: re.compile(rf"</{name}\b", re.I) for name in "script style textarea iframe noscript template".split()}
#: Words of class, id and role values that name furniture, those of insets as a group.
FURNITURE_NAME = re.compile(
    r"(?:class|id|role)\s*=\s*[\"']?(?:[^\"'>]*[\s_-])?(?:(ads?|advert\w*|banner|newsletter|promo\w*|related|share|sharing|social|sponsor\w*|subscribe|widget)|breadcrumbs?|comments?|complementary"
    r"|contentinfo|cookies?|disqus|footer|header|login|menu|modal|nav|navbar|navigation|notices?|pagination|popup|search|sidebar)(?![a-z0-9])", re.I)
#: What readers wrote doesn't count when a page's text is weighed.
COMMENTS_NAME = re.compile(r"(?:class|id)\s*=\s*[\"']?(?:[^\"'>]*[\s_-])?(?:comments?|disqus)(?![a-z0-9])", re.I)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
ARTICLE = frozenset(("article", "main"))
#: Elements that hold lines together; text outside of them lies directly in the page.
HOLDERS = frozenset("article center div fieldset form main ol section td th ul".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())


class Tag(NamedTuple):
    start: int
    end: int
    closes: bool
    name: str
    attributes: str


class Line(NamedTuple):
    text: str
    #: Characters of it inside links.
    linked: int = 0
    #: Number of the element that holds it, 0 for the page.
    holder: int = 0
    #: Number of the innermost <article> or <main> around it, 0 if there is none.
    article: int = 0
    heading: bool = False
    #: Of blank lines: left by furniture that stands inside texts.
    inset: bool = False

    @property
    def unlinked(self) -> int:
        """Characters outside links; none if most are inside and the rest is no sentence."""
        free = len(self.text) - self.linked
        return free if free > NOTHING or 2 * free >= len(self.text) else 0


class Passage(NamedTuple):
    start: int
    end: int
    dense: bool


def _tags(page: str) -> list[Tag]:
    """The page's tags, comments and declarations, the latter without a name."""
    tags: list[Tag] = []
    pattern, unclosed, at = TAG, set(), 0
    while (at := page.find("<", at)) >= 0:
        found = pattern.match(page, at)
        if not found and pattern is TAG and LOOSE_TAG.match(page, at):
            pattern = LOOSE_TAG
            continue
        if not found:
            at += 1
            continue
        tags.append(Tag(at, found.end(), bool(found[1]), (found[2] or "").lower(), found[3] or ""))
        at = found.end()
        name = tags[-1].name
        if name in RAW and not tags[-1].closes and name not in unclosed:
            end = RAW[name].search(page, at)
            if end:
                at = end.start()
            else:
                unclosed.add(name)
    return tags


def _ends(tags: list[Tag]) -> list[int]:
    """For each opening tag the one that closes it. An element that is never closed ends before the next article, or with the page."""
    ends, following = [0] * len(tags), len(tags)
    for i in range(len(tags) - 1, -1, -1):
        ends[i] = following
        if tags[i].name in ARTICLE and not tags[i].closes:
            following = i
    opened: dict[str, list[int]] = defaultdict(list)
    for i, tag in enumerate(tags):
        if not tag.closes:
            opened[tag.name].append(i)
        elif opened[tag.name]:
            ends[opened[tag.name].pop()] = i
    return ends


def _weights(page: str, tags: list[Tag], ends: list[int]) -> list[int]:
    """Characters of text before each tag, and in the whole page, outside links, readers' comments and elements without text."""
    lengths, skipped, in_link, at = [], 0, False, 0
    for i, tag in enumerate(tags):
        lengths.append(0 if in_link or i <= skipped and i else len("".join(page[at : tag.start].split())))
        at = tag.end
        if tag.name == "a":
            in_link = not tag.closes
        elif not tag.closes and (tag.name in RAW or tag.name == "select" or tag.attributes and COMMENTS_NAME.search(tag.attributes)):
            skipped = max(skipped, ends[i])
    lengths.append(0 if in_link or skipped >= len(tags) > 0 else len("".join(page[at:].split())))
    return list(accumulate(lengths))


def _wrappers(page: str, tags: list[Tag], ends: list[int]) -> Callable[[int], bool]:
    """Tells whether an element that looks like furniture is wrapped around the page's article.

    It is if it holds the first <main> or <article> or most of the page's text, or looks just like one that does.
    Later articles in such elements are comments and teasers.
    """
    firsts = [next((i for i, tag in enumerate(tags) if tag.name == name and not tag.closes), -1) for name in ARTICLE]
    known: set[tuple[str, str]] = set()
    weights: list[int] = []

    def wraps(i: int) -> bool:
        look = tags[i].name, tags[i].attributes
        if look not in known and not any(i < first < ends[i] for first in firsts):
            if COMMENTS_NAME.search(tags[i].attributes):
                return False
            if not weights:
                weights.extend(_weights(page, tags, ends))
            if 2 * (weights[ends[i]] - weights[i]) <= weights[-1]:
                return False
        if tags[i].attributes:
            known.add(look)
        return True

    return wraps


def lines_of(page: str) -> tuple[list[Line], dict[int, int]]:
    """The page's lines, with blank ones for furniture and around articles, and for each article the one around it."""
    tags = _tags(page)
    ends = _ends(tags)
    wraps = _wrappers(page, tags, ends)
    lines: list[Line] = []
    holders: list[tuple[str, int]] = [("", 0)]
    open_holders: dict[str, list[int]] = defaultdict(list)
    articles, around = [0], {}
    parts: list[str] = []
    held = linked = at = i = 0
    in_link = heading = False

    def end_line() -> None:
        nonlocal linked, heading
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            lines.append(Line(text, min(linked, len(text)), holders[-1][1], articles[-1], heading))
        parts.clear()
        linked, heading = 0, False

    while i < len(tags):
        start, end, closes, name, attributes = tags[i]
        if start > at:
            parts.append(page[at:start])
            linked += start - at if in_link else 0
        at = end
        named = FURNITURE_NAME.search(attributes) if attributes and not closes and name not in VOID and name not in ("html", "body", *ARTICLE) else None
        if named or name in FURNITURE and not closes:
            end_line()
            if name != "form" and name in FURNITURE or not wraps(i):
                lines += [Line("", inset=name in INSETS or bool(named and named[1]))] * WINDOW
                in_link = False
                i = ends[i]
                if i < len(tags):
                    ended = tags[i].closes
                    at = tags[i].end if ended else tags[i].start
                    i += ended
                else:
                    at = len(page)
                continue
        if name == "a":
            in_link = not closes
        elif name and name not in INLINE:
            end_line()
            heading = name in HEADINGS and not closes
            if name in HOLDERS and not closes:
                held += 1
                open_holders[name].append(len(holders))
                holders.append((name, held))
                if name in ARTICLE:
                    around[held] = articles[-1]
                    articles.append(held)
            elif name in HOLDERS and open_holders[name]:
                opened = open_holders[name].pop()
                closed = holders[opened:]
                del holders[opened:]
                for other, _ in closed[1:]:
                    open_holders[other].pop()
                while articles[-1] >= closed[0][1]:
                    articles.pop()
            if name in ARTICLE:
                lines += [Line("")] * WINDOW
        i += 1
    if at < len(page):
        parts.append(page[at:])
        linked += len(page) - at if in_link else 0
    end_line()
    return lines, around


def _passages(lines: list[Line]) -> list[Passage]:
    """Where passages begin and end, by the unlinked text in windows of lines.

    A passage ends where the windows over a line fall to next to nothing, and after as many empty lines as a window
    has. Short lines on their own are passages too, though not dense ones, as they may belong to a longer one.
    """
    lengths = [line.unlinked for line in lines]
    sums = [sum(lengths[max(0, i - WINDOW + 1) : i + 1]) for i in range(len(lines) + WINDOW - 1)]
    least = min(NOTHING, LEAST_SHARE * max(sums, default=0))
    passages: list[Passage] = []
    for i in (i for i, length in enumerate(lengths) if length):
        dense = max(sums[i : i + WINDOW]) > least
        if passages and passages[-1].dense == dense and i - passages[-1].end < WINDOW:
            passages[-1] = Passage(passages[-1].start, i + 1, dense)
        else:
            passages.append(Passage(i, i + 1, dense))  # surge or dive
    return passages


def _groups(lines: list[Line], passages: list[Passage]) -> list[int]:
    """For each passage the first one that it belongs with: those in one holder, and those that only insets part.

    Text directly in the page belongs together if nothing but furniture parts it.
    """
    first = list(range(len(passages)))

    def root(p: int) -> int:
        while first[p] != p:
            first[p] = first[first[p]]
            p = first[p]
        return p

    def join(one: int, other: int) -> None:
        one, other = sorted((root(one), root(other)))
        first[other] = one

    held_by: dict[int, int] = {}
    for p, (start, end, _) in enumerate(passages):
        for line in lines[start:end]:
            if line.holder and line.unlinked:
                join(held_by.setdefault(line.holder, p), p)
        between = lines[passages[p - 1].end : start] if p else []
        loose = p and not lines[start].holder and not lines[passages[p - 1].end - 1].holder
        if between and not any(line.text for line in between) and (loose or all(line.inset for line in between)):
            join(p - 1, p)
    return [root(p) for p in range(len(passages))]


def _kept_passages(lines: list[Line], passages: list[Passage], around: dict[int, int]) -> list[Passage]:
    """The core, what belongs to it, and texts that weigh nearly as much."""
    weights = [sum(line.unlinked for line in lines[start:end]) * (ARTICLE_BONUS if lines[start].article else 1) for start, end, _ in passages]
    groups = _groups(lines, passages)
    totals: dict[int, int] = defaultdict(int)
    for group, weight in zip(groups, weights, strict=True):
        totals[group] += weight
    core = max(totals, key=lambda group: totals[group])
    heaviest = max((p for p, group in enumerate(groups) if group == core), key=lambda p: weights[p])
    article, open_articles = lines[passages[heaviest].start].article, set()
    while article:
        open_articles.add(article)
        article = around[article]

    def belongs(passage: Passage) -> bool:
        """Whether it lies in the core's article, or around it in <main>, and isn't an entry of a menu."""
        beside = lines[max(0, passage.start - 1) : passage.start] + lines[passage.end : passage.end + 1]
        return lines[passage.start].article in open_articles and (passage.dense or not any(line.text and not line.unlinked for line in beside))

    return [passage for passage, group in zip(passages, groups, strict=True) if group == core or totals[group] >= LEAST_SHARE * totals[core] or belongs(passage)]


def main_text(page: str) -> str:
    """The page's main text, a line per block; empty if it has none."""
    lines, around = lines_of(page)
    passages = _passages(lines)
    if not passages:
        return ""
    taken = [False] * len(lines)
    chosen = _kept_passages(lines, passages, around)
    dropped = set(passages) - set(chosen)
    before: Passage | None = None
    for passage in passages:
        if passage in dropped:
            before = None
            continue
        start, end, _ = passage
        if before:
            # Links amid a text are part of it.
            held = {line.holder for line in lines[before.start : before.end]} - {0}
            if lines[start].article and lines[start].article == lines[before.start].article or held & {line.holder for line in lines[start:end]}:
                start = before.end
        taken[start:end] = [True] * (end - start)
        before = passage

    # A heading belongs to what follows it.
    following = True
    for i in range(len(lines) - 1, -1, -1):
        if lines[i].text:
            taken[i] = following = taken[i] and (following or not lines[i].heading)
    # A few links at the edge of a text, such as a linked title, are no menu.
    for start, end, _ in chosen:
        for edge, step in ((start, -1), (end - 1, 1)):
            run = [i for i in range(edge + step, edge + step * (WINDOW + 1), step) if 0 <= i < len(lines)]
            near = next((k for k, i in enumerate(run) if taken[i] or not lines[i].text or lines[i].holder != lines[edge].holder), len(run))
            if taken[edge] and lines[edge].holder and near < WINDOW:
                for i in run[:near]:
                    taken[i] = True
    return "\n".join(line.text for line, is_taken in zip(lines, taken, strict=True) if is_taken and line.text)


def article_text(page: str | Column) -> Column:
    """The main text of an html column, as an expression. A null or empty page has the empty text."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py()) for p in pages], pa.string())

    return extract(F.coalesce(page, F.lit("")))
