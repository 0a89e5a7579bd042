"""Extract the main text of web pages by tag-path ratios.

Text under one root-to-leaf tag path tends to be all content or all furniture.
For every path of a page, text length and punctuation per node are taken,
smoothed over neighbouring nodes and multiplied; paths above the page's mean
mark the content. Elements named like furniture score lower, and are left out
unless they hold most of the marked text. The element that holds the marked text
and what belongs to it is the article, and all its blocks are returned, short
ones and headings too.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|title|iframe|svg|select)(?=[\s/>])[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/][^>]*>|<[a-z][^>]*>", re.DOTALL | re.IGNORECASE)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.IGNORECASE)
PUNCTUATION = re.compile(r"[.,;:!?…。、]")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br img".split())
#: Elements that can hold an article, not only a block of its text.
CONTAINERS = frozenset("html body main article section div table tbody tr td center".split())
#: Elements that are never part of an article.
FURNITURE = frozenset("head nav header footer aside button dialog menu".split())
#: Words in an element's class, id or role that hint at the same, as a form does.
FURNITURE_NAMES = frozenset(
    "ad ads adv advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary contentinfo consent "
    "cookie cookies disqus footer header masthead menu nav navbar navigation newsletter notice popup promo related "
    "reply replies respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
#: Elements whose start ends an open one of the same kind.
SELF_ENDING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: What an element named like furniture leaves of the scores inside it.
LOWERED = 0.3


class Element:
    """An open or ended element: its path, whether it or one around it is furniture, and whether its names hint at that."""

    def __init__(self, tag: str, names: str, around: Element | None) -> None:
        words = set(re.split(r"[^a-z]+", names.lower())) if tag not in ("html", "body", "main", "article") else set()
        self.tag, self.around = tag, around
        self.path = hash((around.path if around else 0, tag, names))
        self.in_article = tag == "article" or bool(around and around.in_article)
        # the header of an article holds its headline
        self.furniture = bool(around and around.furniture) or tag in FURNITURE and not (tag == "header" and self.in_article)
        self.suspect = tag == "form" or bool(words & FURNITURE_NAMES)
        self.weight = (around.weight if around else 1.0) * (LOWERED if self.suspect else 1.0)


def text_blocks(page: str) -> list[tuple[Element, str, bool]]:
    """The page's blocks of text in order, each with the block element it is in and whether it is mostly links."""
    root = Element("html", "", None)
    stack, blocks, run, at = [root], [], [], 0
    in_link, linked = False, 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(run)).split())
        if text:
            blocks.append((next(e for e in reversed(stack) if e.tag not in INLINE), text, 2 * linked > len(text)))
        run.clear()
        linked = 0

    for token in TOKEN.finditer(page):
        run.append(page[at:token.start()])
        linked += len(run[-1]) if in_link else 0
        at, tag = token.end(), (token[3] or "").lower()
        if not tag or tag == "html":
            continue
        if tag == "a":
            in_link = not token[2]
        if tag in INLINE:
            run.append(" " if tag in ("br", "img") else "")
        else:
            end_block()
        if token[2]:  # an end tag closes what is open inside its element
            if tag in (e.tag for e in stack[1:]):
                while stack.pop().tag != tag:
                    pass
        elif tag not in VOID and tag not in INLINE:
            ends = SELF_ENDING.get(tag, {"p"})
            if stack[-1].tag in ends:
                stack.pop()
            stack.append(Element(tag, " ".join(filter(None, (a or b or c for a, b, c in NAMES.findall(token[4])))), stack[-1]))
    run.append(page[at:])
    end_block()
    return blocks


def path_scores(blocks: list[tuple[Element, str, bool]]) -> list[float]:
    """The fused and smoothed ratio of each block's tag path, lowered by names of furniture."""
    totals: dict[int, list[int]] = defaultdict(lambda: [0, 0, 0])
    for element, text, _ in blocks:
        total = totals[element.path]
        total[0] += len(text)
        total[1] += len(PUNCTUATION.findall(text))
        total[2] += 1
    ratios = [(t[0] / t[2]) * (1 + t[1]) / t[2] for t in (totals[e.path] for e, _, _ in blocks)]
    padded = [ratios[0], *ratios, ratios[-1]] if ratios else []
    return [(a + 2 * b + c) / 4 * e.weight for a, b, c, (e, _, _) in zip(padded, padded[1:], padded[2:], blocks)]


def around(element: Element | None) -> Iterator[Element]:
    """The element and all that it is in, from the inside out."""
    while element:
        yield element
        element = element.around


def article(blocks: list[tuple[Element, str, bool]], marked: list[bool]) -> Element:
    """The element to go down to without leaving anything of the article behind.

    That is marked text, a headline, text that stands directly in an element
    below the body, and as much other text outside links as a marked block has.
    """
    needed: dict[Element, int] = defaultdict(int)
    plain: dict[Element, int] = defaultdict(int)
    inside: dict[Element, set[Element]] = defaultdict(set)
    direct = set()
    for (element, text, links), mark in zip(blocks, marked):
        direct.add(next((e for e in around(element) if e.tag in CONTAINERS), None))
        for e in around(element):
            needed[e] += mark or element.tag == "h1"
            plain[e] += 0 if links else len(text)
            inside[e.around].add(e)
    typical = sum(len(t) for (_, t, _), mark in zip(blocks, marked) if mark) / max(1, sum(marked))
    (root,) = inside[None]
    while root.tag not in ("article", "main") and (root.tag in ("html", "body") or root not in direct):
        child = next((e for e in inside[root] if e.tag in CONTAINERS and needed[e] == needed[root]), None)
        if not child or plain[root] - plain[child] >= typical:
            break
        root = child
    return root


def main_text(page: str | None) -> str:
    """The article of a page, its blocks joined by an empty line; without text, empty."""
    blocks = [block for block in text_blocks(page or "") if not block[0].furniture]
    if not blocks:
        return ""
    scores = path_scores(blocks)
    bar = 0.5 * sum(scores) / len(scores)
    held: dict[Element, int] = defaultdict(int)
    for (element, text, _), score in zip(blocks, scores):
        for e in around(element):
            held[e] += len(text) if score >= bar else 0
    most = max(held.values()) / 2
    # what stands beside an element that the page itself calls its article is no wrapper of it
    named = {e for e in held if e.tag in ("article", "main")}
    wrappers = {e for n in named for e in around(n)}
    likely = max((e.weight for e in named), default=0)
    dropped = {e for e, n in held.items() if e.suspect and (n <= most or (e.weight < likely and e not in wrappers and named.isdisjoint(around(e))))}
    kept = [(block, score >= bar) for block, score in zip(blocks, scores) if dropped.isdisjoint(around(block[0]))]
    root = article([block for block, _ in kept], [mark for _, mark in kept])
    return "\n\n".join(text for (element, text, _), _ in kept if root in around(element))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: page_id, url, text, n_chars.

    A null or empty page has an empty text. Rows are handled one by one, so
    repeated rows give repeated results; other columns are ignored.
    """
    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(page) for page in batch["html"]]
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts, "n_chars": [len(t) for t in texts]})

    return pages.select("page_id", "url", "html").mapInPandas(extract, "page_id long, url string, text string, n_chars long")
