"""The main text of web pages, without site templates.

Pages of one host share menus, footers and boxes.  Every element subtree outside the running text is
hashed with its markup and words, Spark counts on how many pages of the host each hash occurs, and
subtrees that recur on many of them are deleted.  Pages with the same main text count as one, so the
content of a page that a host serves in many copies is no template.  Elements whose tag, role, class or id names them as
navigation, advert, notice, form or reader comments are deleted wherever they occur, so a host with
few pages is cleaned as well.  Paragraphs and headings of an article are never deleted for recurring.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftway.llm.texts import beside, per_value
from driftway.llm.urls import host_of

#: A comment, a declaration, or a tag with its attributes; "<" before anything else is text.
MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>?", re.DOTALL)
#: An attribute with its value, in quotes or bare.
ATTRIBUTE = re.compile(r"([^\s=\"'/>]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))")
WHITE_SPACE = re.compile(r"\s+")

#: Elements whose content is not markup; it ends only at their own end tag.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that start and end a block of text.
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl",
    "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr",
    "html", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th",
    "thead", "tr", "ul",
}
#: Elements that a new element of the same kind, or of the other kinds named, closes.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
             "th": {"td", "th", "tr"}, "option": {"option"}}
#: Elements that hold running text, which may recur without being part of a template.
PROSE = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "figcaption", "dd", "dt", "li", "td", "th"}
#: Elements and roles that never belong to the main text.
NOISE_TAGS = RAW | {"head", "nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "svg", "canvas",
                    "object", "template", "audio", "video"}
NOISE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "form", "menu"}
#: Words in class and id that name adverts, notices, side boxes and reader comments.
NOISE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notice|newsletter|subscribe|popup|"
    r"modal|overlay|side-?bar|widget|breadcrumbs?|menu|nav|navbar|navigation|footer|site-?header|masthead|toolbar|"
    r"comments?|respond|disqus|share|sharing|social|related|recommended|pagination|pager|login|signup|skip-?link)"
    r"(?=$|[\s_-]|\d)", re.IGNORECASE)

MAIN = ("article", "main")
SUBTREES = pa.struct([("text", pa.int64()), ("hashes", pa.list_(pa.int64()))])


def signed(digest: int) -> int:
    return digest - (digest >> 63 << 64)


class Element:
    """One element: its children in order, texts and elements mixed; ``named`` if only its class or id makes it noise."""

    __slots__ = ("tag", "noise", "named", "children")

    def __init__(self, tag: str, noise: bool = False, named: bool = False):
        self.tag, self.noise, self.named, self.children = tag, noise, named, []


def is_noise(tag: str, attributes: str) -> tuple[bool, bool]:
    """Whether the element is noise, and whether only its class or id says so.

    The id of a heading or paragraph is an anchor for its topic and says nothing.
    """
    if tag in NOISE_TAGS:
        return True, False
    named = False
    for name, *values in ATTRIBUTE.findall(attributes) if attributes and tag not in MAIN else ():
        name, value = name.lower(), "".join(values)
        if name == "class" or name == "id" and tag not in PROSE:
            named = named or bool(NOISE_WORDS.search(value))
        elif name == "role" and value.lower() in NOISE_ROLES:
            return True, False
    return named, named


def parse(html: str) -> Element:
    """The page's tree.  Missing and stray end tags are forgiven as browsers do: a new block ends an open
    paragraph, and an end tag without a start is skipped."""
    top = Element("html")
    opened, at, length = [top], 0, len(html)
    depths: dict[str, list[int]] = defaultdict(list)  # of the open elements, by tag
    blocks = [0]  # depths of the open blocks

    def close(depth: int) -> None:
        while len(opened) > depth:
            depths[opened.pop().tag].pop()
            if blocks[-1] == len(opened):
                blocks.pop()

    while at < length:
        match = MARKUP.search(html, at)
        until = match.start() if match else length
        if until > at:
            opened[-1].children.append(html[at:until])
        if not match:
            break
        at = match.end()
        tag = (match[2] or "").lower()
        if not tag or tag == "html" or tag == "body":
            continue
        if match[1]:
            if depths[tag]:
                close(depths[tag][-1])
            continue
        around = opened[blocks[-1] if tag in BLOCKS else -1].tag
        if tag in BLOCKS and around == "p" or tag in CLOSED_BY.get(around, ()):
            close(blocks[-1] if tag in BLOCKS else len(opened) - 1)
        noise, named = is_noise(tag, match[3])
        if tag == "header" and not (depths["article"] or depths["main"]):
            noise, named = True, False
        element = Element(tag, noise, named)
        opened[-1].children.append(element)
        if tag in RAW:
            end = re.compile(rf"</{tag}\b[^>]*>?", re.IGNORECASE).search(html, at)
            at = end.end() if end else length
        elif tag not in VOID and not match[3].endswith("/"):
            depths[tag].append(len(opened))
            if tag in BLOCKS:
                blocks.append(len(opened))
            opened.append(element)
    return top


def walk(top: Element, skip: Callable[[Element], bool]) -> Iterator[tuple[Element | str, bool]]:
    """Elements and texts in page order but for what ``skip`` leaves out; True at an element's end."""
    stack: list[tuple[Element | str, bool]] = [(top, False)]
    while stack:
        node, ended = stack.pop()
        yield node, ended
        if isinstance(node, Element) and not ended:
            stack.append((node, True))
            stack.extend((child, False) for child in reversed(node.children) if isinstance(child, str) or not skip(child))


class Box:
    """What an element marked as noise by its name holds; ``own`` words are in no other such element inside it."""

    __slots__ = ("element", "around", "within", "words", "own", "mains", "articles", "longest")

    def __init__(self, element: Element | None = None, around: Box | None = None, within: bool = False):
        self.element, self.around, self.within = element, around, within
        self.words = self.own = self.mains = self.articles = self.longest = 0


def keep_wrappers(top: Element) -> None:
    """Clear the noise mark of elements whose class or id names a side box or the like, but that wrap the main text.

    Such an element holds the main element or the page's only article, or more words than the rest of the
    page.  Of several articles the longest counts, so a long list of comments or teasers is no main text.
    """
    page = box = Box()
    boxes: list[Box] = []
    articles: list[int] = []  # words of the open articles
    inside = 0
    for node, ended in walk(top, lambda element: element.noise and not element.named):
        if isinstance(node, str):
            words = len(node.split())
            box.words += words
            box.own += words
            if articles:
                articles[-1] += words
        elif not ended:
            if node.named:
                box = Box(node, box, inside > 0)
                boxes.append(box)
            inside += node.tag in MAIN
            box.mains += node.tag == "main"
            if node.tag == "article":
                box.articles += 1
                articles.append(0)
        else:
            inside -= node.tag in MAIN
            if node.tag == "article":
                words = articles.pop()
                box.longest = max(box.longest, words)
                if articles:
                    articles[-1] += words
            if node.named:
                inner, box = box, box.around
                box.words += inner.words
                box.mains += inner.mains
                box.articles += inner.articles
                box.longest = max(box.longest, inner.longest)
    kept = page.own
    for box in sorted(boxes, key=lambda box: -box.words):
        if box.around is page or not box.around.element.noise:
            weight = box.longest if box.articles else 0 if box.within else box.words
            if box.mains or box.articles == page.articles == 1 or weight > kept:
                box.element.noise = False
                kept += box.own


def subtree_hashes(top: Element) -> dict[int, int]:
    """By element, the signed hash of its tag and everything in it, for elements that a template may hold.

    Running text inside the main content has no hash, so it can't be deleted for recurring.
    """
    hashes: dict[int, int] = {}
    building: list[xxhash.xxh3_64] = []
    inside = 0
    for node, ended in walk(top, lambda element: False):
        if isinstance(node, str):
            building[-1].update(WHITE_SPACE.sub(" ", node).encode())
        elif not ended:
            inside += node.tag in MAIN
            building.append(xxhash.xxh3_64(node.tag))
        else:
            digest = building.pop().intdigest()
            if node.tag in BLOCKS and node.tag not in MAIN and node is not top and not (inside and node.tag in PROSE):
                hashes[id(node)] = signed(digest)
            inside -= node.tag in MAIN
            if building:
                building[-1].update(digest.to_bytes(8, "little"))
    return hashes


def main_content(top: Element) -> Element:
    """The page's articles, else its main element, else all of it."""
    for tag in MAIN:
        found = Element("div")
        for node, ended in walk(top, lambda element: element.noise):
            if isinstance(node, Element) and node.tag == tag and not ended:
                found.children.append(node)
        if found.children:
            nested = {id(inner) for outer in found.children for inner, _ in walk(outer, lambda element: element.noise)
                      if inner is not outer} if len(found.children) > 1 else set()
            found.children = [child for child in found.children if id(child) not in nested]
            return found
    return top


def page_subtrees(html: str | None) -> dict | None:
    """Hash of the page's main text, and the distinct hashes of its subtrees that a site template may hold."""
    if not html:
        return None
    top = parse(html)
    keep_wrappers(top)
    text = "\n".join(filter(None, text_blocks(main_content(top), set())))
    return {"text": signed(xxhash.xxh3_64_intdigest(text.encode())), "hashes": sorted(set(subtree_hashes(top).values()))}


def template_parts(top: Element, content: Element, template: set[int]) -> set[int]:
    """Ids of the elements of ``content`` that are in the template, but for those that hold most of its words."""
    hashes = subtree_hashes(top)
    found: dict[int, int] = {}
    words = [0]
    for node, ended in walk(content, lambda element: element.noise):
        if isinstance(node, str):
            words[-1] += len(node.split())
        elif not ended:
            words.append(0)
        else:
            held = words.pop()
            words[-1] += held
            if hashes.get(id(node)) in template:
                found[id(node)] = held
    return {part for part, held in found.items() if 2 * held <= words[0]}


def text_blocks(content: Element, leave: set[int]) -> Iterator[str]:
    """The blocks of text in ``content`` without noise and the elements whose ids are in ``leave``."""
    pending: list[str] = []
    for node, _ in walk(content, lambda element: element.noise or id(element) in leave):
        if isinstance(node, str):
            pending.append(node)
        elif node.tag == "br":
            pending.append(" ")
        elif node.tag in BLOCKS and pending:
            yield WHITE_SPACE.sub(" ", unescape("".join(pending))).strip()
            pending = []
    yield WHITE_SPACE.sub(" ", unescape("".join(pending))).strip()


def main_text(html: str | None, template: list[int] | None = None) -> str:
    """Blocks of the main text, one per line, white space within a block turned into one space.

    ``template`` has the hashes of subtrees to leave out.  The text is empty if there is none.
    """
    if not html:
        return ""
    top = parse(html)
    keep_wrappers(top)
    content = main_content(top)
    leave = template_parts(top, content, set(template)) if template else set()
    return "\n".join(filter(None, text_blocks(content, leave)))


def extract_main_text(pages: DataFrame, min_pages: int = 10, min_share: float = 0.001) -> DataFrame:
    """``pages`` (url, html and any other columns) with a column ``main_text``.

    A subtree belongs to the host's template if it occurs on at least ``min_pages`` of the host's distinct
    pages and on ``min_share`` of them.  The share is small, as a section of a large host has its own menu; it
    only bounds the number of parts that are kept for a host.  Pages without URL form one host.  Null and empty pages have empty text.
    """
    found = pages.select(host_of("url").alias("host"), per_value(page_subtrees, SUBTREES)("html").alias("page"))
    sizes = pages.groupBy(host_of("url").alias("host")).agg(F.count_distinct(F.xxhash64("html")).alias("n_pages"))
    templates = (found.select("host", "page.text", F.explode("page.hashes").alias("subtree")).distinct()
                 .groupBy("host", "subtree").agg(F.count("*").alias("n_found"))
                 .filter(F.col("n_found") >= min_pages).join(sizes, "host")
                 .filter(F.col("n_found") >= min_share * F.col("n_pages"))
                 .groupBy("host").agg(F.collect_list("subtree").alias("template")))
    # Small templates are broadcast; else adaptive execution spreads the pages of a large host over tasks.
    rows = pages.select(F.struct("*").alias("row"), host_of("url").alias("host"), "html").join(templates, "host", "left")
    return beside(rows.withColumn("main_text", per_value(main_text, pa.string())("html", "template")), "row", "main_text")
