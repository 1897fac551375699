"""HTML to text as a page shows it: blocks, lists and aligned tables, all visible text."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"""<!--.*?(?:-->|$)|<[!?][^>]*(?:>|$)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)>|[^<]+|<""", re.DOTALL)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
HIDING = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
STYLE, STYLE_END = re.compile(r"<style([^>]*)>", re.IGNORECASE), re.compile(r"</style", re.IGNORECASE)
NAMES = r"(?:[\w-]+|[.#][\w-]+)(?:[.#][\w-]+)*"
SELECTOR = re.compile(rf"{NAMES}(?:\s*>\s*{NAMES}|\s+{NAMES})*")
DISPLAY = re.compile(r"\s*(display|visibility)\s*:\s*([\w-]+)", re.IGNORECASE)
CSS_PART = re.compile(r"([^{};]*)([{};])")
LENGTH = re.compile(r"\(\s*(min|max)-(width|height)\s*:\s*(\d+(?:\.\d+)?|\.\d+)(px|r?em)\s*\)")
DEEPEST_TABLE = 30  # tables further inside others are written row by row, without columns
SCREEN = {"width": 1280, "height": 720}  # pixels of a normal screen

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
RAW = {"script", "style", "textarea", "title", "xmp", "iframe", "noembed", "noframes"}
UNSEEN = {"head", "script", "style", "template", "title", "noscript", "iframe", "noembed", "noframes", "datalist", "object",
          "audio", "video", "canvas",
          # parts of drawings and formulas that are only referred to, or describe the rest
          "defs", "symbol", "clippath", "mask", "marker", "pattern", "desc", "metadata", "annotation", "annotation-xml"}
SPACED = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "table", "blockquote", "pre", "figure", "hr"}
BLOCK = SPACED | {
    "html", "body", "address", "article", "aside", "dd", "details", "div", "dt", "fieldset", "figcaption", "footer", "form",
    "header", "li", "main", "nav", "section", "summary", "tr", "caption", "legend", "optgroup", "option"}
# an opening tag ends these open elements, up to the nearest listed boundary
ENDS = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "thead": ({"thead", "tbody", "tfoot", "caption", "colgroup"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "caption", "colgroup"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "caption", "colgroup"}, {"table"}),
    "option": ({"option"}, {"select", "datalist", "optgroup"}), "optgroup": ({"optgroup"}, {"select"}),
    "body": ({"head"}, {"html"}),
}


@dataclass
class Element:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list = field(default_factory=list)
    hidden: bool = False


def _names(e: Element) -> set[str]:
    """The simple selectors that an element answers to."""
    return {e.tag, "#" + e.attributes.get("id", ""), *("." + c for c in e.attributes.get("class", "").split())}


def _selected(e: Element, above: list[Element], selector: str) -> bool:
    """Whether a selector of several names, such as ``div.ad`` or ``.menu > li``, means this element."""
    *outer, own = re.sub(r"\s*>\s*", " >", selector).split()
    direct, own = own.startswith(">"), own.lstrip(">")
    if not set(re.findall(r"[.#]?[\w-]+", own)) <= _names(e):
        return False
    if not outer:
        return True
    last = len(above) - 1
    return any(_selected(above[i], above[:i], " ".join(outer)) for i in ([last] if direct else range(last, -1, -1)) if i >= 0)


def build_tree(source: str, selectors: set[str] = frozenset()) -> Element:
    """The element tree, with the end tags that HTML lets authors leave out.

    Elements that one of the ``selectors`` means are marked as hidden.
    """
    root = Element("html")
    stack, at, places = [root], 0, defaultdict(list)  # places: where each tag is open in the stack
    last_mark = source.rfind(">")

    def end(tags: set[str], until: set[str]) -> None:
        """Close the innermost of these elements, unless a boundary lies within it."""
        i = max((places[t][-1] for t in tags if places[t]), default=0)
        if i > max((places[t][-1] for t in until if places[t]), default=0):
            for e in stack[i:]:
                places[e.tag].pop()
            del stack[i:]

    while at < len(source):
        if at > last_mark:  # nothing further on can be a whole tag
            stack[-1].children.append(re.split(r"<[!?]", source[at:], maxsplit=1)[0])
            break
        m = TOKEN.match(source, at)
        at = m.end()
        tag = (m[2] or "").lower()
        if not tag:
            if not m[0].startswith(("<!", "<?")):
                stack[-1].children.append(m[0])
        elif m[1]:
            end({tag}, {"table"} - {tag} if tag not in ("table", "body", "html") else set())
        elif tag != "html":
            if tag in BLOCK:
                end({"p"}, {"table", "td", "th", "li", "div", "blockquote", "button"})
            if tag in ENDS:
                end(*ENDS[tag])
            attributes = {k.lower(): html.unescape((v or "").strip("\"'")) for k, v in ATTRIBUTE.findall(m[3])} if m[3] else {}
            element = Element(tag, attributes)
            element.hidden = any(_selected(element, stack, s) for s in selectors)
            stack[-1].children.append(element)
            if m[3].endswith("/") and (tag in ("svg", "math") or places["svg"] or places["math"]):
                continue  # only there does a slash end an element
            if tag in RAW:
                close = re.compile(rf"</{tag}\b[^>]*>", re.IGNORECASE).search(source, at)
                element.children.append(source[at : close.start() if close else len(source)])
                at = close.end() if close else len(source)
            elif tag not in VOID:
                places[tag].append(len(stack))
                stack.append(element)
    return root


def on_screen(media: str) -> bool:
    """Whether a media query list surely applies to a normal screen."""
    for query in media.lower().split(",") if media.strip() else ["all"]:
        negated = re.match(r"\s*not\s+(?!\()", query)
        rest = re.sub(r"^\s*(not|only)\s+(?!\()", "", query)
        sizes = []
        for end, side, number, unit in LENGTH.findall(rest):
            room = SCREEN[side] - float(number) * (1 if unit == "px" else 16)
            sizes.append(room >= 0 if end == "min" else room <= 0)
        words = re.sub(r"\band\b", " ", LENGTH.sub(" ", rest)).split()
        applies = all(sizes) and not {"print", "speech"} & set(words)
        if set(words) <= {"all", "screen", "print", "speech"} and applies != bool(negated):
            return True
    return False


def hidden_selectors(source: str) -> set[str]:
    """Selectors that the page's style sheets hide on a screen: names, alone, joined, or inside one another."""
    hidden, at = set(), 0
    while (opened := STYLE.search(source, at)) and (closed := STYLE_END.search(source, opened.end())):
        attributes, sheet, at = opened[1], source[opened.end() : closed.start()], closed.end()
        media = {k.lower(): v.strip("\"'") for k, v in ATTRIBUTE.findall(attributes)}.get("media", "")
        blocks = [("", on_screen(media))]  # open blocks: selectors, and whether their rules apply
        for text, mark in CSS_PART.findall(re.sub(r"/\*.*?(?:\*/|$)|<!--|-->", "", sheet, flags=re.DOTALL) + "}"):
            if mark == "{":
                rule, applies = re.match(r"\s*(@[\w-]+)?(.*)", text, re.DOTALL), blocks[-1][1]
                kind = (rule[1] or "").lower()
                if kind == "@media":
                    applies = applies and on_screen(rule[2])
                elif kind:
                    applies = applies and kind in ("@supports", "@layer")
                blocks.append(("" if kind or blocks[-1][0] else text, applies))
                continue
            selectors, applies = blocks[-1]
            if applies and (rule := DISPLAY.match(text)):  # a later rule may show again what an earlier one hid
                named = {(rule[1].lower(), s.strip()) for s in selectors.split(",") if SELECTOR.fullmatch(s.strip())}
                hidden = hidden | named if rule[2].lower() in ("none", "hidden") else hidden - named
            if mark == "}" and len(blocks) > 1:
                blocks.pop()
    return {selector for _, selector in hidden}


def _number(e: Element, name: str) -> int:
    """A numeric attribute; 1 if it is absent, no number or beyond nine digits."""
    value = e.attributes.get(name, "")
    return int(value) if re.fullmatch(r"[0-9]{1,9}", value) else 1


class Renderer:
    """Writes elements as lines; ``blank`` and ``fresh`` ask for space before the next text."""

    def __init__(self, hidden: set[str], depth: int = 0):
        self.depth = depth
        self.hidden, self.out, self.line, self.blank, self.indent = hidden, [], "", False, ""

    def visible(self, e: Element) -> bool:
        a = e.attributes
        if e.tag in UNSEEN or "hidden" in a or (e.tag == "input" and a.get("type") == "hidden"):
            return False
        if e.hidden or HIDING.search(a.get("style", "")):
            return False
        return not self.hidden or not _names(e) & self.hidden

    def fresh(self) -> None:
        """End the line, if it has text."""
        if self.line.strip():
            if self.blank and self.out:
                self.out.append("")
            self.out.append(self.line.rstrip())
            self.blank = False
        self.line = ""

    def text(self, value: str, keep: bool) -> None:
        value = html.unescape(value)
        if keep:
            first, *rest = value.split("\n")
            self.line += first
            for x in rest:
                self.fresh()
                self.line = self.indent + x
            return
        value = re.sub(r"[ \t\n\r\f]+", " ", value)
        if not self.line:
            value = value.lstrip(" ")
            self.line = self.indent if value else ""
        elif self.line.endswith(" "):
            value = value.lstrip(" ")
        self.line += value

    def element(self, e: Element, keep: bool = False) -> None:
        """Render an element and all below it; deep trees need no deep recursion."""
        todo = [(e, keep, False)]
        while todo:
            e, keep, done = todo.pop()
            if isinstance(e, str):
                self.text(e, keep)
            elif done:
                self.close(e)
            elif self.visible(e):
                if e.tag == "br":
                    self.fresh()
                elif e.tag == "img" or e.tag == "input":
                    self.text(e.attributes.get("alt" if e.tag == "img" else "value", ""), keep)
                elif e.tag == "table" and self.depth < DEEPEST_TABLE:
                    self.separate(e)
                    self.table(e)
                    self.separate(e)
                elif e.tag == "svg":
                    todo += [(c, keep, False) for c in reversed(self.drawn(e))]
                else:
                    self.open(e)
                    todo.append((e, keep, True))
                    todo += [(c, keep or e.tag in ("pre", "textarea"), False) for c in reversed(e.children)]

    def drawn(self, svg: Element) -> list:
        """What a drawing shows as text: its text elements and embedded HTML, set apart by spaces."""
        found, todo = [], list(reversed(svg.children))
        while todo:
            x = todo.pop()
            if isinstance(x, Element) and self.visible(x):
                if x.tag in ("text", "foreignobject"):
                    found += [" ", x, " "]
                else:
                    todo += reversed(x.children)
        return found

    def open(self, e: Element) -> None:
        if e.tag in ("td", "th"):
            self.text(" ", False)
        if e.tag not in BLOCK:
            return
        if e.tag != "li":
            if not self.line.endswith(("- ", ". ")):  # the first block of a list item stays on its line
                self.separate(e)
        else:
            self.fresh()
            self.line = self.indent + e.attributes.get("marker", "- ")
        if e.tag in ("ul", "ol"):
            self.fresh()
            number = _number(e, "start")
            for item in (c for c in e.children if isinstance(c, Element) and c.tag == "li"):
                item.attributes["marker"] = f"{number}. " if e.tag == "ol" else "- "
                number += 1
            self.indent += "  "

    def separate(self, e: Element) -> None:
        """End the line at a block's edge; a list inside a list has no blank line."""
        if re.fullmatch(r"\s*(-|\d+\.)?\s*", self.line):
            self.line = ""
        self.fresh()
        self.blank = self.blank or (e.tag in SPACED and not (e.tag in ("ul", "ol") and self.indent))

    def close(self, e: Element) -> None:
        if e.tag in BLOCK:
            if e.tag in ("ul", "ol"):
                self.indent = self.indent[:-2]
            self.separate(e)

    def table(self, e: Element) -> None:
        """Cells in columns of even width; a cell's own lines are joined by spaces."""
        rows, todo = [], list(reversed(e.children))
        while todo:
            x = todo.pop()
            if isinstance(x, str) or not self.visible(x):
                if isinstance(x, str) and x.strip():
                    self.text(x, False)
                continue
            if x.tag in ("td", "th"):
                inner = Renderer(self.hidden, self.depth + 1)
                for c in x.children:
                    inner.text(c, False) if isinstance(c, str) else inner.element(c)
                inner.fresh()
                if not rows:
                    rows.append([])
                rows[-1].append(" ".join(line.strip() for line in inner.out if line))
                rows[-1] += [""] * (min(_number(x, "colspan"), 1000) - 1)
            elif x.tag == "caption":
                self.element(x)
            else:
                if x.tag == "tr":
                    rows.append([])
                todo += reversed(x.children)
        self.fresh()
        widths = [max(len(r[i]) for r in rows if i < len(r)) for i in range(max(map(len, rows), default=0))]
        for row in rows:
            self.line = self.indent + "  ".join(c.ljust(w) for c, w in zip(row, widths)) if any(row) else ""
            self.fresh()


def render(source: str | None) -> str:
    """The visible text of a page; an empty one for null."""
    if not source:
        return ""
    hidden = hidden_selectors(source)
    simple = {s for s in hidden if re.fullmatch(r"[.#]?[\w-]+", s)}
    renderer = Renderer(simple)
    renderer.element(build_tree(source, hidden - simple))
    renderer.fresh()
    return "\n".join(renderer.out)


def render_pages(pages: DataFrame, html_col: str = "html", name: str = "text") -> DataFrame:
    """Replace the HTML column by the page's visible text, in one pass without a shuffle.

    Null pages give empty texts, broken mark-up what browsers would show of
    it. An existing column with the new name is replaced; all others stay.
    """
    kept = [c for c in pages.columns if c not in (html_col, name)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([render(t.as_py()) for t in batch.column(len(kept))], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], texts], names=[*kept, name])

    rows = pages.select(*kept, F.col(html_col).cast("string").alias(name))
    return rows.mapInArrow(run, rows.schema)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every page, with its id, address and length."""
    return render_pages(spark.read.parquet(f"{data_dir}/pages.parquet")).withColumn("n_chars", F.length("text"))
