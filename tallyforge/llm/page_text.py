"""The main text of web pages, by rules on text blocks in two passes.

The first pass decides what it can. Blocks inside page furniture (menus, forms,
adverts and the like) and blocks made of links are left out; blocks of an
article and long blocks with many stop words are kept. Short blocks elsewhere
stay open. In the second pass each of these takes over the decision of the
nearest decided block, and is kept if that leaves a choice.

Layout containers are often named after the furniture beside the article
(``has-sidebar``), and some sites put one form around the whole page. So a
container that holds the page's main part or article is no furniture.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The start of a comment, a declaration or a tag, and the rest of each. A quote in a tag
# opens a value only behind an equals sign.
MARKUP = re.compile(r"<(?:(!--)|([!?])|(/?)([A-Za-z][^\s/>]*+))")
TAG_REST = re.compile(r"""((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>""")
NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
# Elements whose content is no text of the page.
UNSEEN = frozenset("script style template noscript iframe svg math title textarea object audio "
                   "video canvas".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
FURNITURE = frozenset("nav menu footer aside form dialog button select fieldset".split())
# Words in class, id and role names that mark page furniture.
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent "
    "contentinfo cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter "
    "notice popup promo related replies respond share sharing sidebar social sponsor sponsored "
    "subscribe toolbar widget".split())
# The first word in the names of an article that is a comment or an advert.
REMARKS = frozenset("ad ads advert advertisement adverts comment comments promo reply sponsored".split())
# Parts of a page that no form has: one around them is around the page.
PAGE_PARTS = frozenset("nav header footer aside".split())
# Frequent function words of English, German, French and Spanish. Texts in other languages
# are known by their sentences.
STOP_WORDS = frozenset(
    "the of and to in a is that for it as was with be by on not he this are or his from at which but "
    "der die und das den von zu mit sich des auf für ist im dem nicht ein eine als auch es an "
    "de la le et les des en un du une que est pour qui dans par plus pas au sur ne se avec "
    "el los del las por con para una su al lo como más pero sus no".split())


SENTENCE_END = re.compile(r"[.!?…]+[\"'”’»)]*(?:\s|$)|[。！？]")


@dataclass(slots=True)
class Container:
    """An element that holds blocks. ``firm`` furniture stays so with an article inside."""
    name: str
    parent: Container | None = None
    furniture: bool = False
    firm: bool = False
    remark: bool = False
    article: bool = False
    around: int = 0


@dataclass
class Block:
    container: Container
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    furniture: bool = False
    article: bool = False

    def text(self) -> str:
        return " ".join("".join(self.parts).split())


def is_furniture(name: str, attributes: str, in_article: bool) -> bool:
    if name in FURNITURE or name == "header" and not in_article:
        return True
    for values in NAMES.findall(attributes) if attributes else ():
        if not FURNITURE_NAMES.isdisjoint(re.split(r"[\W_]+", "".join(values).lower())):
            return name not in ("body", "html", "article", "main")
    return False


def names_of(attributes: str) -> list[str]:
    """The single names in class, id and role."""
    return " ".join("".join(values) for values in NAMES.findall(attributes)).lower().split()


def open_container(name: str, attributes: str, parent: Container) -> Container:
    made = Container(name, parent, is_furniture(name, attributes, parent.article),
                     article=parent.article or name in ("article", "main"))
    if made.furniture:
        made.firm = name != "form" and (name in FURNITURE or name == "header"
                                        or not FURNITURE_NAMES.isdisjoint(names_of(attributes)))
    elif name == "article" and attributes:
        made.remark = any(re.split(r"[\W_]+", word)[0] in REMARKS for word in names_of(attributes))
    return made


def clear_layout(containers: list[Container]) -> None:
    """Take the mark of furniture from what is around the main part, the article or the page.

    Of several articles those with the least furniture around them count: in the
    same layout, comments and teasers have containers of their own.
    """
    cleared: set[int] = set()

    def clear(inner: Container | None) -> None:
        while inner and id(inner) not in cleared:
            cleared.add(id(inner))
            inner.furniture = False
            inner = inner.parent

    for one in containers:
        if one.name == "main":
            clear(one)
    inside_firm: set[int] = set()
    for one in containers[1:]:
        one.around = one.parent.around + one.furniture
        if one.furniture and one.firm or id(one.parent) in inside_firm:
            inside_firm.add(id(one))
    stories = [one for one in containers
               if one.name == "article" and not one.remark and id(one) not in inside_firm]
    fewest = min((one.around for one in stories), default=0)
    for one in stories if fewest else ():
        if one.around == fewest:
            clear(one)
    surrounded: set[int] = set()  # containers whose forms around them are done
    for one in containers:
        if one.name in PAGE_PARTS:
            while one and id(one) not in surrounded:
                surrounded.add(id(one))
                one.furniture = one.furniture and one.name != "form"
                one = one.parent


def text_blocks(page: str) -> list[Block]:
    """The page's text, cut wherever a block element starts or ends."""
    containers = [Container("")]
    opened = containers[:]
    blocks = [Block(opened[0])]
    links, at = 0, 0

    def add(text: str) -> None:
        if text:
            text = html.unescape(text)
            blocks[-1].parts.append(text)
            if links:
                blocks[-1].linked += len(text.strip())

    last = page.rfind(">")
    while match := MARKUP.search(page, at):
        comment, declaration, closing, name = match.groups()
        rest = None if comment or match.end() > last else TAG_REST.match(page, match.end())
        if not comment and not rest:  # no tag ends from here on: the rest is text
            break
        add(page[at:match.start()])
        if comment:
            end = page.find("-->", match.end())
            at = end + 3 if end >= 0 else len(page)
            continue
        at = rest.end()
        if declaration:
            continue
        name, attributes = name.lower(), rest[1]
        if name in UNSEEN:
            if not closing:
                end = re.compile(rf"</{name}\b[^>]*>", re.IGNORECASE).search(page, at)
                at = end.end() if end else len(page)
            continue
        if name == "a":
            links = 0 if closing else 1
        if name == "br":
            blocks[-1].parts.append(" ")
        if name in INLINE or name in VOID - {"hr"}:
            continue
        if closing:
            for depth in range(len(opened) - 1, 0, -1):
                if opened[depth].name == name:
                    del opened[depth:]
                    break
        elif name not in ("p", "hr"):
            opened.append(open_container(name, attributes, opened[-1]))
            containers.append(opened[-1])
        links = 0
        furniture = name in ("p", "hr") and not closing and is_furniture(name, attributes, opened[-1].article)
        blocks.append(Block(opened[-1], furniture=furniture, article=opened[-1].article))
    add(page[at:])
    if any(one.furniture for one in containers):
        clear_layout(containers)
        for one in containers[1:]:
            one.furniture |= one.parent.furniture
        for block in blocks:
            block.furniture |= block.container.furniture
    return blocks


def decide(block: Block, text: str, long_words: int = 15, stop_share: float = 0.15) -> bool | None:
    """True to keep the block, False to leave it out, None if it is too short to tell.

    Outside an article a long block is kept if it has many stop words or, as its language
    may be another one, if it is made of sentences. Text without spaces counts as
    long by its characters.
    """
    if block.furniture:
        return False
    if block.article:  # its headings and list items may be links
        return True
    if 2 * block.linked > len(text):
        return False
    words = text.lower().split()
    if len(words) < long_words and len(text) < 8 * long_words:
        return None
    stop_words = sum(word.strip(".,;:!?") in STOP_WORDS for word in words)
    return stop_words >= stop_share * len(words) or bool(SENTENCE_END.search(text))


def main_text(page: str) -> str:
    """Kept blocks in page order, joined by a space, white space inside them made one space."""
    blocks = [(block, text) for block in text_blocks(page) if (text := block.text())]
    decided = [decide(*block) for block in blocks]
    before: list[tuple[int, bool] | None] = []  # the nearest decision so far and its distance
    last = None
    for at, keep in enumerate(decided):
        last = (at, keep) if keep is not None else last
        before.append(last)
    kept, following = [], None
    for at in range(len(blocks) - 1, -1, -1):
        keep = decided[at]
        if keep is not None:
            following = (at, keep)
        else:
            near = [(abs(at - place), not choice) for place, choice in filter(None, (before[at], following))]
            keep = not min(near)[1] if near else True
        if keep:
            kept.append(blocks[at][1])
    return " ".join(reversed(kept))


def page_text(page: Column) -> Column:
    """The main text of an HTML column; empty for null and for pages without any."""
    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page or "") for page in pages.to_pylist()], pa.string())
    return extract(page)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) with the main text in place of the html."""
    return pages.select("page_id", "url", page_text(F.col("html")).alias("text"))
