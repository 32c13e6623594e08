"""Parse web pages into block elements with the features by which main text is told from the rest."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

import numpy as np

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?\]\]>|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*)>|<(?=[a-zA-Z/])[^>]*\Z""", re.S)
ATTRIBUTES = re.compile(r"""\b(?:class|id|role|itemprop|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Elements whose content is never text of the page.
HIDDEN = {"script", "style", "noscript", "template", "iframe", "object", "svg", "canvas", "head", "title",
          "textarea", "select", "button", "audio", "video", "annotation", "annotation-xml"}
RAW = {"script", "style", "textarea", "title", "iframe", "noscript"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var"}
# Start tags that end an open paragraph.  All others, such as pictures, formulas and custom elements, are part of it.
BLOCKS = set("""address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hgroup li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul""".split())
# A start tag of these ends an open element of the set beside it.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}, "body": {"head"}}
LISTS = {"ul", "ol", "dl", "table"}
MAIN_TAGS, SIDE_TAGS = {"article", "main"}, {"nav", "footer", "header", "aside", "form", "menu", "dialog", "address", "fieldset"}
GROUPS = [MAIN_TAGS, SIDE_TAGS, {"h1", "h2", "h3", "h4", "h5", "h6"}, {"p", "blockquote", "pre"}, {"li", "dt", "dd"},
          {"ul", "ol", "dl"}, {"table", "tr", "td", "th", "tbody"}, {"div", "section"}]
# Words in class, id and role names that speak for main text, and against it.
MAIN_WORDS = set("article content post entry story main body text prose page blog news document markdown".split())
SIDE_WORDS = set("""ad ads advert advertisement adverts banner promo promoted sponsor sponsored nav navigation navbar menu
    header masthead footer foot sidebar side aside rail widget cookie cookies consent gdpr notice notices alert popup modal
    overlay newsletter subscribe subscription signup login form search share sharing social related recommended recommendations more
    breadcrumb breadcrumbs crumbs pagination pager tags comment comments respond replies reply disqus discussion copyright
    legal disclaimer toolbar skip complementary contentinfo""".split())


@dataclass(slots=True)
class Block:
    tag: str
    parent: int
    depth: int
    place: int
    names: str
    parts: list = field(default_factory=list)  # its own text and, as numbers, its child blocks, in order
    chars: int = 0
    linked: int = 0
    marks: int = 0


def parse(html: str) -> list[Block]:
    """Block elements in page order, the page itself first; inline elements are part of their block.

    Nothing is required of the page: missing end tags, stray ones and a page that is cut off are all taken as they come.
    """
    blocks, stack, links, at = [Block("", -1, 0, 0, "")], [0], 0, 0
    counts = [0]

    def add(text: str) -> None:
        own = blocks[stack[-1]]
        own.parts.append(text)
        n = len(text) - text.count(" ") - text.count("\n")
        own.chars += n
        own.linked += n if links > 0 else 0
        own.marks += text.count(",") + text.count(".")

    lowered = None
    found = TOKEN.search(html)
    while found:
        if found.start() > at:
            add(unescape(html[at:found.start()]))
        at = found.end()
        tag = found[2]
        if tag:
            tag = tag.lower()
            if found[1]:
                if tag == "a":
                    links = max(0, links - 1)
                elif tag not in INLINE:
                    for k in range(len(stack) - 1, 0, -1):
                        if blocks[stack[k]].tag == tag:
                            del stack[k:]
                            links = 0 if tag in BLOCKS else links
                            break
                        if blocks[stack[k]].tag == "p" and tag not in BLOCKS:
                            break  # it began inside the paragraph, as part of it
            elif tag == "br" or tag == "hr":
                blocks[stack[-1]].parts.append(" ")
            elif tag == "a":
                links = 1
            elif tag not in BLOCKS and tag not in HIDDEN and any(blocks[k].tag == "p" for k in stack):
                pass
            elif tag not in VOID and tag not in INLINE and not (found[3].endswith("/") and tag in ("svg", "script")):
                ends = ENDS.get(tag)
                for k in range(len(stack) - 1, 0, -1) if tag in BLOCKS or ends else ():
                    open_tag = blocks[stack[k]].tag
                    if open_tag == "p" or (ends and open_tag in ends):
                        del stack[k:]
                    elif open_tag in LISTS or open_tag in GROUPS[7] or not ends:
                        break
                parent = stack[-1]
                names = " ".join(a or b or c for a, b, c in ATTRIBUTES.findall(found[3])) if "=" in found[3] else ""
                blocks[parent].parts.append(len(blocks))
                stack.append(len(blocks))
                blocks.append(Block(tag, parent, len(stack) - 1, counts[parent], names))
                counts[parent] += 1
                counts.append(0)
                links = 0 if tag in BLOCKS else links
                if tag in RAW:
                    lowered = html.lower() if lowered is None else lowered
                    end = lowered.find("</" + tag, at)
                    at = len(html) if end < 0 else end
        found = TOKEN.search(html, at)
    if at < len(html):
        add(unescape(html[at:]))
    return blocks


FEATURES = 31


def describe(blocks: list[Block]) -> np.ndarray:
    """One row of features for each block: size, density, links, place, tag, names, and those of its ancestors."""
    n = len(blocks)
    chars, linked, marks, inner, paragraphs, children, hidden = ([0.0] * n for _ in range(7))
    for i in range(n - 1, -1, -1):
        b = blocks[i]
        if b.tag in HIDDEN:
            hidden[i] = 1
            chars[i] = linked[i] = marks[i] = 0
            if b.parent >= 0:
                inner[b.parent] += 1
            continue
        chars[i] += b.chars
        linked[i] += b.linked
        marks[i] += b.marks
        if (p := b.parent) >= 0:
            chars[p] += chars[i]
            linked[p] += linked[i]
            marks[p] += marks[i]
            inner[p] += inner[i] + 1
            paragraphs[p] += paragraphs[i] + (b.tag == "p")
            children[p] += 1
    above = [(0, 0, 0, 0)] * n
    rows, total = [], chars[0] + 1
    before = {}
    for i, b in enumerate(blocks):
        p = max(b.parent, 0)
        words = {w.lower() for w in WORD.findall(b.names)} if b.names else ()
        good, bad = len(MAIN_WORDS.intersection(words)), len(SIDE_WORDS.intersection(words))
        up = above[p]
        above[i] = (up[0] + good, up[1] + bad, up[2] + (b.tag in MAIN_TAGS), up[3] + (b.tag in SIDE_TAGS))
        c = chars[i]
        rows.append((
            b.depth, b.place, children[p], b.place / (children[p] or 1), children[i], np.log1p(c) if c else 0.0, c / total,
            c / (chars[p] + 1), linked[i] / (c + 1), linked[p] / (chars[p] + 1), b.chars / (c + 1), inner[i] / (c + 1) * 100,
            marks[i] / (c + 1) * 100, paragraphs[i], paragraphs[p], c / (inner[i] + 1), before.get(p, 0.0),
            good, bad, *up, *(b.tag in g for g in GROUPS)))
        before[p] = c
    return np.array(rows, np.float32)


def text_of(blocks: list[Block], kept: list[bool]) -> str:
    """Text of the kept blocks in page order; blocks are parted, and white space is reduced, to one space."""
    out: list[str] = []
    stack = [(0, 0)]
    while stack:
        i, k = stack.pop()
        parts = blocks[i].parts
        while k < len(parts):
            part = parts[k]
            k += 1
            if isinstance(part, int) and blocks[part].tag in HIDDEN:
                continue  # an icon or script doesn't part the words around it
            if isinstance(part, int):
                out.append(" ")
                stack.append((i, k))
                stack.append((part, 0))
                break
            if kept[i]:
                out.append(part)
        else:
            out.append(" ")
    return " ".join("".join(out).split())
