"""Main text of web pages by scoring the page tree.

Every paragraph passes points to the elements around it, more for long text and for commas. The
element with the most points, after a discount for text inside links, holds the article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Elements whose contents are never article text.
SKIPPED = frozenset(
    "script style noscript template head title nav header footer aside form button select textarea "
    "iframe object svg canvas audio video dialog menu".split()
)
# Words in class, id or role that mark the same.
SKIPPED_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|sponsor(?:ed)?|promo|cookies?|consent|notice|popup|modal|"
    r"comments?|disqus|replies|respond|sidebar|widget|menu|nav|navbar|navigation|breadcrumbs?|header|masthead|"
    r"footer|share|sharing|social|related|newsletter|subscribe|signup|login|pagination|pager|complementary|"
    r"contentinfo|search)(?:$|[\s_-])", re.IGNORECASE)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article blockquote body center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr "
    "html li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# An opening tag of the key ends an open element of the values, as HTML allows to omit its end tag.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
#: Share of the best score from which a sibling of the best element is kept too.
SIBLING_SHARE = 0.2


class Element:
    __slots__ = ("tag", "parent", "skip", "never", "named", "score", "chars", "linked")

    def __init__(self, tag: str, parent: Element | None, skip: bool, never: bool = False, named: int | None = None):
        self.tag, self.parent, self.skip = tag, parent, skip
        # Whether it is skipped whatever its name, and its number among elements skipped by name.
        self.never, self.named = never, named
        self.score = 0.0
        self.chars = self.linked = 0

    def density(self) -> float:
        return self.linked / self.chars if self.chars else 0.0

    def ancestors(self) -> Iterator[Element]:
        at: Element | None = self
        while at:
            yield at
            at = at.parent


class PageTree(HTMLParser):
    """Blocks of text of one page, each with the element that holds it.

    Elements with a name of SKIPPED_NAMES are left out, but for those numbered in ``wrappers``.
    """

    def __init__(self, html: str, wrappers: frozenset[int] = frozenset()):
        super().__init__(convert_charrefs=True)
        self.wrappers = wrappers
        self.named = self.paragraphs = 0
        self.within: dict[int, int] = {}
        self.around_article: set[int] = set()
        self.free_article = False
        self.root = self.at = Element("", None, False)
        self.blocks: list[tuple[Element, str]] = []
        self.text: list[str] = []
        self.linked = 0
        self.feed(html)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            holder = next(e for e in self.at.ancestors() if e.tag in BLOCKS or e.parent is None)
            self.blocks.append((holder, text))
            for element in holder.ancestors():
                element.chars += len(text)
                element.linked += min(self.linked, len(text))
        self.text, self.linked = [], 0

    def leave(self, tags: tuple[str, ...], within: frozenset[str] = frozenset()) -> None:
        """End the innermost open element of these kinds, unless one of ``within`` is nearer."""
        for element in self.at.ancestors():
            if element.tag in tags:
                self.end_block()
                self.at = element.parent
                return
            if element.tag in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.leave(("p",), frozenset({"td", "th", "button", "object"}))
            self.leave(ENDS.get(tag, ()), frozenset({"ul", "ol", "dl", "table"}))
            self.end_block()
        elif tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        if tag in SKIPPED:
            self.end_block()
        named = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        hidden = any(k == "hidden" or k == "aria-hidden" and v == "true" for k, v in attrs)
        never = self.at.never or tag in SKIPPED or hidden
        number = None
        if tag not in ("html", "body", "article", "main") and SKIPPED_NAMES.search(named):
            number, self.named = self.named, self.named + 1
        skip = self.at.skip or never or number is not None and number not in self.wrappers
        self.at = Element(tag, self.at, skip, never, number)
        if tag in ("article", "main") and not never:
            self.around_article.update(e.named for e in self.at.ancestors() if e.named is not None)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if any(e.tag == tag for e in self.at.ancestors()):
            if tag in BLOCKS or tag in SKIPPED:
                self.leave((tag,))
            else:
                # An inline element ends without ending the block around it.
                for element in self.at.ancestors():
                    if element.tag == tag:
                        self.at = element.parent
                        break
                    if element.tag in BLOCKS:
                        break

    def count_paragraph(self, size: int) -> None:
        around = list(self.at.ancestors())
        if not self.at.never and any(e.tag == "p" for e in around):
            self.paragraphs += size
            named = [e.named for e in around if e.named is not None]
            for number in named:
                self.within[number] = self.within.get(number, 0) + size
            self.free_article |= not named and any(e.tag == "article" for e in around)

    def found_wrappers(self) -> frozenset[int]:
        """Elements skipped by name that hold the article or most paragraph text, if no article is outside."""
        if self.free_article:
            return frozenset()
        return frozenset(self.around_article | {k for k, size in self.within.items() if 2 * size > self.paragraphs})

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.count_paragraph(len(data.strip()))
        if not self.at.skip:
            self.text.append(data)
            for element in self.at.ancestors():
                if element.tag == "a":
                    self.linked += len(data)
                if element.tag in BLOCKS:
                    break


def extract_text(html: str | None) -> str:
    """Main text of a page: its blocks in page order, separated by an empty line.

    White space inside a block is one space, and character references are decoded. A null or
    empty page, or one without text outside menus and the like, gives an empty text.
    """
    page = PageTree(html or "")
    if wrappers := page.found_wrappers():
        page = PageTree(html or "", wrappers)
    if not page.blocks:
        return ""
    for holder, text in page.blocks:
        points = 1 + text.count(",") + min(len(text) / 100, 3)
        # The nearest container gets all points, those further out ever fewer.
        containers = [e for e in holder.ancestors() if e.tag not in ("p", "h1", "h2", "h3", "h4", "h5", "h6", "li")]
        for distance, element in enumerate(containers):
            element.score += points / (1, 2)[distance] if distance < 2 else points / (distance * 3)
    elements = {id(e): e for holder, _ in page.blocks for e in holder.ancestors()}
    rated = {key: e.score * (1 - e.density()) for key, e in elements.items()}
    best = max(elements.values(), key=lambda e: rated[id(e)])
    # An article that contains the best element is the better answer.
    best = next((e for e in best.ancestors() if e.tag in ("article", "main")), best)
    enough = SIBLING_SHARE * rated[id(best)]
    kept = {id(best)} | {
        key for key, e in elements.items()
        if best.parent and e.parent is best.parent and e.density() < 0.25
        and (rated[key] >= enough > 0 or e.tag == "p" and e.chars > 80)
    }
    return "\n\n".join(text for holder, text in page.blocks if any(id(e) in kept for e in holder.ancestors()))


def extract_main_text(html: Column) -> Column:
    """The main text of each whole page, as :func:`extract_text` gives it."""

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            yield pa.array([extract_text(p.as_py()) for p in pages], pa.string())

    return extract(html)
