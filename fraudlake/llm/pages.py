"""The visible text of web pages, laid out as a browser would lay out its blocks.

Markup is read tag by tag into a stack of open elements.  Missing tags are
implied by the usual rules: a new list item closes the last one, a block closes
an open paragraph, and so on.  Elements that are not shown are skipped with all
that they hold.  When a block closes, its text is laid out and handed to the
block around it, so that deep nesting needs no recursion.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlake.llm.tables import table

MARKUP = re.compile("<(?:[!?]|/?[a-zA-Z])")
TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)>""")
LOOSE_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)([^>]*)>")  # with a quote that is never closed
SPAN = re.compile(r"""(?<![^\s"'/])(col|row)span\s*=\s*["']?\s*(\d{1,5})""", re.I)
ATTRIBUTE = re.compile(r"""([^\s/>][^\s/>=]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"'][^\s>]*)))?""")
MAY_HIDE = re.compile("hidden|style", re.I)
DECLARATION = re.compile(r"""(?:"[^"]*"|'[^']*'|\([^)]*\)|[^;"'(])+""")

# Elements without content, and those whose content is text up to the end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title iframe noembed noframes noscript xmp".split())
# Elements that show nothing.
INVISIBLE = frozenset("head script style template title noscript iframe noembed noframes datalist object audio video canvas".split())

# Drawings and formulas, where a tag may close itself; foreignobject holds ordinary markup again.
FOREIGN = frozenset(["svg", "math"])
FOREIGN_INVISIBLE = frozenset("annotation annotation-xml mphantom desc defs metadata symbol clippath mask marker pattern".split())
FOREIGN_BLOCKS = frozenset(["text", "foreignobject"])

# What may stand in a head; anything else ends it, as its end tag may be left out.
IN_HEAD = frozenset("html head base basefont bgsound link meta title noscript noframes style script template".split())

# Blocks with an empty line around them, and those that only start a new line.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure hr".split())
BLOCKS = SPACED | frozenset(
    "html body div article aside section nav header footer main address li dt dd tr td th caption thead tbody "
    "tfoot form fieldset legend details summary figcaption center option select".split())

# A start tag closes these open elements, up to the given boundary.
LISTS, TABLES = frozenset(["ul", "ol", "menu"]), frozenset(["table"])
CLOSES = {
    "li": (frozenset(["li"]), LISTS),
    "dt": (frozenset(["dt", "dd"]), frozenset(["dl"])),
    "dd": (frozenset(["dt", "dd"]), frozenset(["dl"])),
    "option": (frozenset(["option"]), frozenset(["select"])),
    "td": (frozenset(["td", "th", "caption"]), TABLES),
    "th": (frozenset(["td", "th", "caption"]), TABLES),
    "tr": (frozenset(["tr", "td", "th", "caption"]), TABLES),
    "thead": (frozenset(["thead", "tbody", "tfoot", "tr", "td", "th", "caption"]), TABLES),
    "tbody": (frozenset(["thead", "tbody", "tfoot", "tr", "td", "th", "caption"]), TABLES),
    "tfoot": (frozenset(["thead", "tbody", "tfoot", "tr", "td", "th", "caption"]), TABLES),
    "body": (frozenset(["head"]), frozenset()),
}
SCOPES = frozenset(["table", "td", "th", "caption", "html"])  # end tags do not reach out of these


def hides(attributes: str) -> bool:
    """Whether an element with these attributes is not shown."""
    values: dict[str, str] = {}
    for name, *value in ATTRIBUTE.findall(attributes):
        values.setdefault(name.lower(), "".join(value))  # the first of several counts
    if "hidden" in values:
        return True
    style: dict[str, tuple[bool, str]] = {}
    for declaration in DECLARATION.findall(plain(values.get("style", ""))):
        name, _, value = declaration.lower().partition(":")
        value, mark, _ = value.partition("!")
        name, important = name.strip(), bool(mark)
        if important or not style.get(name, (False, ""))[0]:
            style[name] = important, value.strip()
    return style.get("display", (False, ""))[1] == "none" or style.get("visibility", (False, ""))[1] == "hidden"


def closes_itself(attributes: str) -> bool:
    """Whether a tag ends in a slash that is not part of an unquoted value."""
    return attributes.endswith("/") and all(found.end() < len(attributes) for found in ATTRIBUTE.finditer(attributes))


# Columns are aligned up to this width; the cells after a wider text follow it directly.
WIDEST = 200

Cell = tuple[str, int, int]  # text, and how many columns and rows it spans


class Block:
    """An open block: text of the current line run, and finished blocks inside it."""

    __slots__ = ("tag", "run", "parts", "cells", "items", "span")

    def __init__(self, tag: str, span: tuple[int, int] = (1, 1)):
        self.tag = tag
        self.span = span  # columns and rows that a table cell takes
        self.run: list[str] = []
        # laid-out text, and whether an empty line stands before and after it
        self.parts: list[tuple[str, bool, bool]] = []
        self.cells: list[list[Cell]] = []  # rows of a table, or the one row of a tr
        self.items = 0

    def end_run(self) -> None:
        if self.run:
            text = "".join(self.run)
            self.run = []
            if self.tag == "pre":
                text = text.removeprefix("\n").rstrip()
            else:
                text = "\n".join(" ".join(line.split()) for line in text.split("\0")).strip("\n")
            if text.strip():
                self.parts.append((text.replace("\0", "\n"), False, False))

    def text(self) -> str:
        self.end_run()
        lines: list[str] = []
        for i, (text, before, _) in enumerate(self.parts):
            if i:
                lines.append("\n\n" if before or self.parts[i - 1][2] else "\n")
            lines.append(text)
        return "".join(lines)


def span(attributes: str) -> tuple[int, int]:
    """How many columns and rows a table cell takes."""
    found = {name.lower(): int(value) for name, value in reversed(SPAN.findall(attributes))}
    return min(max(found.get("col", 1), 1), 1000), max(found.get("row", 1), 1)


def align(rows: list[list[Cell]]) -> str:
    """Table rows as lines with aligned columns, two spaces apart.

    A cell over several columns or rows shows its text in the first of them, and the
    others stay free.
    """
    placed: list[list[tuple[int, list[str]]]] = []
    widths: dict[int, int] = {}
    above: dict[int, tuple[int, int]] = {}  # by first column: where a cell from above ends, and before which row
    for number, row in enumerate(rows):
        column, line = 0, []
        for text, across, down in row:
            while above.get(column, (0, 0))[1] > number:
                column = above[column][0]
            lines = text.split("\n")
            line.append((column, lines))
            widths[column] = max(widths.get(column, 0), min(WIDEST, max(map(len, lines))))
            if down > 1:
                above[column] = column + across, number + down
            column += across
        placed.append(line)
    starts, at = {}, 0
    for column in sorted(widths):
        starts[column], at = at, at + widths[column] + 2
    out = []
    for line in placed:
        for k in range(max((len(lines) for _, lines in line), default=0)):
            shown = ""
            for column, lines in line:
                gap = "  " if column else ""
                shown = (shown + gap).ljust(starts[column]) + (lines[k] if k < len(lines) else "")
            out.append(shown.rstrip())
    return "\n".join(out)


class Page:
    """Builds the text of one page from its tags."""

    def __init__(self) -> None:
        self.open: list[tuple[str, bool]] = []  # tag, and whether it is a block
        self.blocks = [Block("html")]
        self.hidden = 0  # number of open elements from the first hidden one on
        self.count: Counter[str] = Counter()  # open elements by tag
        self.foreign = [False]  # whether a drawing or formula is open, for each change of that

    def end_head(self) -> None:
        """Close the head if it is the innermost open element."""
        if self.open and self.open[-1][0] == "head":
            self.pop()

    def start(self, tag: str, attributes: str) -> None:
        if tag not in IN_HEAD:
            self.end_head()
        if tag in CLOSES:
            self.close_open(*CLOSES[tag])
        elif tag in BLOCKS:
            self.close_open(frozenset(["p"]), SCOPES)
        if tag in ("td", "th") and not self.hidden and self.blocks[-1].tag in ("table", "thead", "tbody", "tfoot"):
            self.push("tr", False)
        if tag == "br" and not self.hidden:
            self.blocks[-1].run.append("\0")
        elif tag == "hr" and not self.hidden:
            self.blocks[-1].end_run()
        if tag not in VOID:
            self.push(tag, tag in INVISIBLE or self.foreign[-1] and tag in FOREIGN_INVISIBLE
                      or MAY_HIDE.search(attributes) is not None and hides(attributes), attributes)

    def push(self, tag: str, hide: bool, attributes: str = "") -> None:
        block = (tag in BLOCKS or self.foreign[-1] and tag in FOREIGN_BLOCKS) and not (self.hidden or hide)
        if tag in FOREIGN or tag == "foreignobject":
            self.foreign.append(tag in FOREIGN)
        self.open.append((tag, block))
        self.count[tag] += 1
        if self.hidden or hide:
            self.hidden += 1
        elif block:
            if tag not in ("td", "th", "tr"):
                self.blocks[-1].end_run()
            self.blocks.append(Block(tag, span(attributes) if tag in ("td", "th") else (1, 1)))

    def pop(self) -> None:
        tag, is_block = self.open.pop()
        self.count[tag] -= 1
        if tag in FOREIGN or tag == "foreignobject":
            self.foreign.pop()
        if self.hidden:
            self.hidden -= 1
        elif is_block:
            self.lay_out(self.blocks.pop(), self.blocks[-1])

    def lay_out(self, block: Block, around: Block) -> None:
        """Hand the text of a closed block to the block around it."""
        tag = block.tag
        if tag in ("td", "th") and around.tag == "tr":
            around.cells.append([(block.text(), *block.span)])
            return
        if tag == "tr" and block.cells:
            row = [cell for (cell,) in block.cells]
            loose = block.text()
            around.cells.append(row + [(loose, 1, 1)] if loose else row)
            return
        if tag in ("thead", "tbody", "tfoot"):
            around.cells += block.cells
            text = block.text()
        elif block.cells:
            text = "\n".join(filter(None, [block.text(), align(block.cells)]))
        else:
            text = block.text()
        if tag == "li":
            around.items += 1
            mark = f"{around.items}. " if around.tag == "ol" else "- "
            text = mark + text.replace("\n", "\n" + " " * len(mark)) if text else ""
        elif tag in ("dd", "blockquote") and text:
            text = "  " + text.replace("\n", "\n  ")
        if text:
            tight = tag == "li" or around.tag == "li"
            before, after = (block.parts[0][1], block.parts[-1][2]) if block.parts else (False, False)
            around.parts.append((text, not tight and (tag in SPACED or before), not tight and (tag in SPACED or after)))

    def close_open(self, tags: frozenset[str], boundary: frozenset[str]) -> None:
        """Close the outermost open element of ``tags`` inside the nearest ``boundary``."""
        found = None
        for i in range(len(self.open) - 1, -1, -1) if any(self.count[tag] for tag in tags) else ():
            tag = self.open[i][0]
            if tag in tags:
                found = i
            elif tag in boundary:
                break
        if found is not None:
            while len(self.open) > found:
                self.pop()

    def end(self, tag: str) -> None:
        if tag == "br":
            self.start("br", "")
        for i in range(len(self.open) - 1, -1, -1) if self.count[tag] else ():
            name = self.open[i][0]
            if name == tag:
                while len(self.open) > i:
                    self.pop()
                return
            if name in SCOPES and tag not in SCOPES or name in BLOCKS and tag not in BLOCKS:
                return  # a stray end tag

    def finish(self) -> str:
        while self.open:
            self.pop()
        top = self.blocks[0]
        return "\n".join(filter(None, [top.text(), align(top.cells)]))


def plain(text: str) -> str:
    """Text with its character references resolved."""
    if text.count("&") == text.count("&amp;"):  # the usual case, without a look at each one
        return text.replace("&amp;", "&")
    return unescape(text)


def visible_text(html: str) -> str:
    """The text that a reader of the page sees.

    Every character is looked at a few times at most, also in broken markup: what looks
    like a tag after the page's last ``>`` is text.
    """
    page, at, size, last = Page(), 0, len(html), html.rfind(">")
    while at < size:
        found = MARKUP.search(html, at)
        comment = found is not None and html.startswith("<!--", found.start())
        if found and found.start() > last and not comment:
            rest = html.find("<!--", found.start())  # a comment without an end
            found, end = None, rest if rest >= 0 else size
        else:
            end = found.start() if found else size
        if page.hidden and html[at:end].strip(" \t\n\f\r"):
            page.end_head()
        if end > at and not page.hidden:
            text = html[at:end].replace("\0", "")
            page.blocks[-1].run.append(plain(text))
        if not found:
            break
        if html[end + 1] in "!?":
            stop = html.find("-->", end + 4) if comment else html.find(">", end)
            at = size if stop < 0 else stop + (3 if comment else 1)
            continue
        tag = TAG.match(html, end) or LOOSE_TAG.match(html, end)
        at = tag.end()
        closing, name, attributes = tag.groups()
        name = name.lower()
        if closing:
            page.end(name)
            continue
        closed = (page.foreign[-1] or name in FOREIGN) and name not in VOID and closes_itself(attributes)
        page.start(name, attributes)
        if closed:
            page.pop()
        elif name in RAW:
            stop = re.compile(f"</{re.escape(name)}[^>]*>", re.I).search(html, at)
            if name in ("textarea", "xmp") and not page.hidden:
                page.blocks[-1].run.append(plain(html[at:stop.start() if stop else size]))
            at = stop.end() if stop else size
            page.pop()
    return page.finish()


def render(html: Column) -> Column:
    """The visible text of each page; null for null, empty for a page that shows nothing."""
    def texts(pages: pa.Array) -> pa.Array:
        return pa.array([visible_text(page.as_py()) if page.is_valid else None for page in pages], pa.string())

    return F.arrow_udf(texts, "string")(html)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every crawled page."""
    return table(spark, folder, "pages").select("page_id", "url", render(F.col("html")).alias("text"))
