"""Main text of web pages by tree scoring.

Every paragraph gives points for its length and its commas to the elements
around it, less the further up they are. An element's points are discounted
by the share of its text that is links. The best element is the main
container; siblings that look like it are kept with it. On pages without an
article or main element, so is the text beside it that is not mostly links.

Words such as "sidebar" in a class or id are a hint only, and so is a form:
they lower an element's score and leave it out of the main container, unless it holds the
page's article or most of its text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerpanel.llm.common import arrow_schema

#: A quote opens a quoted value only after the equals sign; one that never closes belongs to an unquoted value.
_ATTRIBUTE = r"""([^\s/>][^\s/>=]*)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]*))?"""
ATTRIBUTE = re.compile(_ATTRIBUTE)
TOKEN = re.compile(rf"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[\s/]+|{_ATTRIBUTE})*+)(?:>|\Z)", re.S)
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements whose content is not markup.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "xmp", "noembed", "noframes"}
#: Elements that are never part of the main text.
DROPPED = {"nav", "header", "footer", "aside", "button", "select", "dialog", "menu", "svg", "object", "canvas",
           "audio", "video", "head", *RAW}
#: Elements that can stand in a head; any other element, or text, ends it.
IN_HEAD = {"base", "basefont", "bgsound", "link", "meta", "noframes", "noscript", "script", "style", "template", "title", "head", "html"}
#: Elements that run inside a line; all others start and end blocks of text.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins",
          "kbd", "label", "mark", "q", "ruby", "rt", "rp", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
          "time", "tt", "u", "var", "br", "img", "wbr"}
#: An open element of these kinds ends when another of its group starts.
ENDS_BEFORE = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
               "th": {"td", "th"}, "option": {"option"}}
LISTS = {"ul", "ol", "dl", "table", "tbody"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Words in class, id or role that mark page furniture. After "has-" and the like they tell what stands beside the element.
_START, _END = r"(?:^|(?<!\bhas)(?<!\bwith)(?<!\bno)[\s_-])(?:", r")(?=$|[\s_-])"
FURNITURE = re.compile(
    _START + r"ads?|adverts?|advertisements?|advertising|banners?|breadcrumbs?|comments?|comment-?list|consent|cookies?|"
    r"disqus|footer|gdpr|header|masthead|menus?|modal|nav|navbar|navigation|newsletter|notices?|pager|pagination|popup|promos?|"
    r"promoted|related|recommended|replies|respond|share|sharing|sidebar|signup|social|sponsors?|sponsored|subscribe|toolbar|"
    r"widgets?|alert|complementary|contentinfo|search" + _END, re.I)
#: Those of them that mark what readers wrote, which can be longer than the article.
COMMENTS = re.compile(_START + r"comments?|comment-?list|disqus|replies|respond" + _END, re.I)
SPACE = re.compile(r"\s+")

SHORT_BLOCK = 25
#: Elements nested deeper than this stay beside each other, as in browsers; broken pages can open thousands.
MAX_DEPTH = 512
SIBLING_SHARE = 0.2
#: Text beside the main container can have links in this share of it.
SIBLING_LINKS = 1 / 3
SEMANTIC_BONUS = 25.0
#: Weight of furniture beside other elements, and of comments in the page's text.
LOWERED = 0.1
#: Furniture in an article with this lowered score, that of several paragraphs, is part of the text.
LEAST_SCORE = 1.0


@dataclass(eq=False, slots=True)
class Element:
    tag: str
    parent: Element | None
    dropped: bool
    depth: int = 0
    furniture: bool = False
    comments: bool = False
    #: Only the id marks it as furniture.
    by_id: bool = False
    #: A heading, or a section that only its id marks: part of the article if it lies there.
    outline: bool = False
    in_article: bool = False
    #: An article's own header, dropped but for its headings.
    titles: bool = False
    in_furniture: bool = False
    holds_article: bool = False
    held: float = 0.0
    points: float = 0.0
    text: int = 0
    links: int = 0
    link_count: int = 0
    children: list[Element] = field(default_factory=list)

    def score(self) -> float:
        points = self.points + (SEMANTIC_BONUS if self.tag in ("article", "main") and self.text else 0)
        return points * (1 - self.link_density()) * (LOWERED if self.in_furniture else 1)

    def link_density(self) -> float:
        return self.links / self.text if self.text else 0.0


@dataclass(eq=False, slots=True)
class Block:
    holder: Element
    text: str
    linked: int
    links: int

    def points(self) -> float:
        size = len(self.text)
        return 1 + self.text.count(",") + min(size / 100, 3) if size >= SHORT_BLOCK else size / SHORT_BLOCK


def _read_attributes(element: Element, attributes: str) -> None:
    """Drop a hidden element, and note the words that mark furniture."""
    by_id_only, is_section = True, element.tag == "section"
    for name, value in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name == "hidden" or name == "aria-hidden" and value.lower() == "true":
            element.dropped = True
        elif name in ("class", "id", "role"):
            is_section = is_section or name == "class" and "section" in value.split()
            if FURNITURE.search(value):
                element.furniture = True
                element.comments = element.comments or COMMENTS.search(value) is not None
                by_id_only = by_id_only and name == "id"
    element.by_id = by_id_only
    element.outline = element.tag in HEADINGS or is_section and by_id_only


def _parse(html: str) -> tuple[list[Element], list[Block]]:
    """The elements, the root first and each before those in it, and the blocks of text in page order."""
    here = Element("html", None, False)
    elements = [here]
    blocks: list[Block] = []
    pieces: list[tuple[str, bool]] = []
    in_link = False
    at = 0

    def end_block() -> None:
        nonlocal in_link
        text = SPACE.sub(" ", "".join(p for p, _ in pieces)).strip()
        if text and not here.dropped:
            linked = min(len(text), len(SPACE.sub(" ", "".join(p for p, link in pieces if link)).strip()))
            blocks.append(Block(here, text, linked, sum(1 for p, link in pieces if link and p.strip())))
        pieces.clear()
        in_link = False

    def leave_head() -> None:
        nonlocal here
        end_block()
        here = here.parent or here

    while match := TOKEN.search(html, at):
        if match[2] and html[match.end() - 1] != ">":  # never ends, so it is text
            break
        if match.start() > at:
            if here.tag == "head" and not html[at:match.start()].isspace():
                leave_head()
            pieces.append((unescape(html[at:match.start()]), in_link))
        at = match.end()
        if not match[2]:
            continue
        tag, closing = match[2].lower(), bool(match[1])
        if here.tag == "head" and not closing and tag not in IN_HEAD:
            leave_head()
        if tag in INLINE:
            if tag == "a":
                in_link = not closing
            elif tag == "br":
                pieces.append((" ", in_link))
            continue
        end_block()
        if closing:
            found: Element | None = here
            while found is not None and found.tag != tag:
                found = found.parent
            if found is not None and found.parent is not None:
                here = found.parent
            continue
        if here.tag == "p":  # a block element ends an open paragraph
            here = here.parent
        if here.tag in ENDS_BEFORE.get(tag, ()):
            while here.tag in ENDS_BEFORE[tag] and here.parent is not None:
                here = here.parent
        if tag in VOID or tag in ("html", "body"):
            continue
        in_article = here.in_article or here.tag == "article"
        titles = not here.dropped and in_article and tag == "header" or here.titles and tag not in DROPPED
        child = Element(tag, here, tag in DROPPED or here.dropped and not (here.titles and tag in HEADINGS), here.depth + 1,
                        in_article=in_article, titles=titles, furniture=tag == "form")
        if match[3] and not child.dropped:
            _read_attributes(child, match[3])
        here.children.append(child)
        elements.append(child)
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}(?=[\s/>])[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif child.depth < MAX_DEPTH:
            here = child
    if here.tag == "head" and html[at:].strip():
        leave_head()
    pieces.append((unescape(html[at:]), in_link))
    end_block()
    return elements, blocks


def _settle_furniture(elements: list[Element], blocks: list[Block]) -> None:
    """Clear the mark of elements around the page's article or most of its text.

    Articles under more marks than others are comments or teasers.
    """
    for block in blocks:
        block.holder.held += block.points()
    for element in reversed(elements[1:]):
        element.held *= LOWERED if element.comments else 1
        element.parent.held += element.held
        if element.tag in ("article", "main") and element.held or element.holds_article:
            element.parent.holds_article = True
    for element in elements:
        if element.furniture and 2 * element.held > elements[0].held:
            element.furniture = False
    for tag in ("article", "main"):
        marked: list[list[Element]] = []
        for element in elements:
            if element.tag == tag and element.held:
                around: Element | None = element
                marks = []
                while around is not None:
                    if around.furniture:
                        marks.append(around)
                    around = around.parent
                marked.append(marks)
        least = min(map(len, marked), default=0)
        for marks in marked:
            if len(marks) == least and not any(e.comments for e in marks):
                for element in marks:
                    element.furniture = False
    for element in elements:
        element.in_furniture = element.furniture or element.parent is not None and element.parent.in_furniture


def _give_points(elements: list[Element], blocks: list[Block]) -> None:
    """Pass a paragraph's points up: all to the element around it, half to the next, and less further up.

    Furniture gives nothing to the elements around it.
    """
    for block in blocks:
        holder, points = block.holder, block.points()
        holder.text += len(block.text)
        holder.links += block.linked
        holder.link_count += block.links
        level, element = 0, holder
        if holder.tag in ("p", "pre", "blockquote") and not holder.furniture:
            element = holder.parent or holder
        while element is not None:
            element.points += points / (1, 2, 6, 9)[min(level, 3)]
            level, element = level + 1, None if element.furniture else element.parent
    for element in reversed(elements[1:]):
        if not element.furniture:
            element.parent.text += element.text
            element.parent.links += element.links
            element.parent.link_count += element.link_count


def _text_beside(container: Element) -> list[Element]:
    """Siblings with few links, from the first to the last that has more than a label.

    A list of links after the container counts if a heading or paragraph leads to it.
    """
    siblings: list[Element] = []
    last, passed, leads = 0, False, False
    for e in container.parent.children:
        if e.dropped or not e.text:
            continue
        named = e.by_id and e.outline and (e.tag in HEADINGS or e.tag == container.tag and not e.comments)
        passed = passed or e is container
        few_links = e.link_density() <= SIBLING_LINKS or passed and leads and e.tag in LISTS
        if e is not container and (e.furniture and not named or not few_links):
            leads = False
            continue
        leads = e.tag == "p" or e.tag in HEADINGS
        is_text = leads or e is container or e.text >= SHORT_BLOCK or e.tag in LISTS or any(
            c.text and (c.tag == "p" or c.tag in HEADINGS) for c in e.children)
        if siblings or is_text:
            siblings.append(e)
            last = len(siblings) if is_text else last
    return siblings[:last]


def _without_menus(found: list[tuple[Block, Element | None]]) -> list[tuple[Block, Element | None]]:
    """Leave out lists of links that are neither between paragraphs nor right after a heading or paragraph."""
    paragraphs = [links is None and block.linked <= SIBLING_LINKS * len(block.text) and (
        block.holder.tag == "p" or len(block.text) >= SHORT_BLOCK) for block, links in found]
    first = paragraphs.index(True) if any(paragraphs) else len(found)
    last = len(found) - 1 - paragraphs[::-1].index(True) if any(paragraphs) else -1
    stays: dict[int, bool] = {}
    for at, (block, links) in enumerate(found):
        if links is not None and id(links) not in stays:
            before, in_list = found[at - 1] if at else (None, None)
            stays[id(links)] = first < at < last or before is not None and in_list is None and (
                paragraphs[at - 1] or before.holder.tag in HEADINGS)
    return [(block, links) for block, links in found if links is None or stays[id(links)]]


def main_text(html: str) -> str:
    """The blocks of the main container and of its like siblings, one per line; empty if the page has no text.

    White space within a block becomes one space. Lists that are mostly
    links count as menus, unless they stand between the paragraphs or follow
    a heading or paragraph.
    """
    elements, blocks = _parse(html)
    if any(e.furniture for e in elements):
        _settle_furniture(elements, blocks)
    _give_points(elements, blocks)
    has_article = any(e.tag == "article" and e.text and not e.in_furniture for e in elements)
    best, waiting = elements[0], [elements[0]]
    while waiting:
        element = waiting.pop()
        if not element.dropped:
            if element.text and element.score() > best.score():
                best = element
            waiting.extend(element.children)
    around: Element | None = best
    while around is not None:  # the whole article rather than one section of it
        if around.tag in ("article", "main"):
            best = around
        around = around.parent
    is_marked_up = best.tag in ("article", "main")
    kept = {id(best)}
    if best.parent is not None:
        least = max(10.0, SIBLING_SHARE * best.score())
        kept |= {id(e) for e in best.parent.children if not e.dropped and not e.furniture and e.score() >= least}

    frame = best
    while not is_marked_up and frame.parent is not None:
        kept |= {id(e) for e in _text_beside(frame) if e is not frame}
        if frame.parent.text > frame.text:
            break
        frame = frame.parent  # it only wraps the container

    def is_part(element: Element) -> bool:
        """Whether an element marked as furniture is part of the article around it: its outline, or much text."""
        if element.holds_article or has_article and not element.in_article:
            return False
        return element.outline or element.tag != "form" and element.in_article and not element.comments and element.score() >= LEAST_SCORE

    def place(element: Element | None) -> tuple[bool, Element | None]:
        """Whether an element is in the text, and the outermost list around it that is mostly links."""
        links = None
        while element is not None:
            if element.tag in LISTS and element.link_count >= 3 and element.link_density() > 0.6:
                links = element
            if id(element) in kept:
                return True, links
            if element.furniture and not is_part(element):
                break
            element = element.parent
        return False, None

    def is_beside(block: Block) -> bool:
        """Whether a block stands beside the main container with no element of its own, and is no label or menu."""
        return (not is_marked_up and block.holder is frame.parent and len(block.text) >= SHORT_BLOCK
                and block.linked <= SIBLING_LINKS * len(block.text))

    found = [(block, links) for block in blocks for inside, links in [place(block.holder)] if inside or is_beside(block)]
    if any(links for _, links in found):
        found = _without_menus(found)
    return "\n".join(block.text for block, _ in found)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of a table with ``page_id``, ``url`` and ``html``.

    A null page is empty and gives an empty text; repeated rows each count.
    """
    schema = f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string, n_chars long"
    arrow = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html or "") for html in batch["html"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], schema=arrow)

    return pages.select("page_id", "url", "html").mapInArrow(run, schema)


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every landed page."""
    return extract_main_text(spark.read.parquet(f"{data_dir.rstrip('/')}/pages.parquet"))
