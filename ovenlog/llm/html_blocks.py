"""Split HTML into text blocks with a lenient single-pass parser that runs in linear time on any input."""

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements that are implicitly closed by the next start tag from this set.
LIST_ITEM_TAGS = frozenset("dd dt li td th".split())
# Tags, and keywords in a class, id or role, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer label menu nav noscript object select svg template video".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright dialog disclaimer foot footer gdpr login masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo related replies reply respond search share sharing "
    "side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
ARTICLE_WORDS = frozenset(["article", "entry", "post", "story"])

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(iframe|script|style|textarea|title)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*>?|\Z)
      | <(?P<ends>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[!?/][^>]*>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Classes such as has-sidebar describe the surrounding layout, not the element itself.
_LAYOUT_MODIFIER = re.compile(r"\b(?:has|no|with|without|category|tag)[-_]\S+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Truncates numeric character references. Eight digits are already outside the Unicode range, and
# thousands would exceed Python's integer parsing limit.
_LONG_NUMBER = re.compile("&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element with flags derived from its own markup and inherited from its ancestors."""

    tag: str
    parent: "Element | None" = None
    block: "Element | None" = None
    depth: int = 0
    in_link: bool = False
    in_article: bool = False
    in_main: bool = False
    is_furniture: bool = False
    looks_like_furniture: bool = False
    holds_headline: bool = False
    n_chars: int = 0


class Block(NamedTuple):
    """Text between block-level tags.

    ``is_furniture`` flags boilerplate. ``shared_depth`` is the depth of the lowest common ancestor of
    this block and the previous one.
    """

    text: str
    link_density: float
    element: Element
    is_furniture: bool
    shared_depth: int


def split_blocks(page: str) -> list[Block]:
    """Split a page into text blocks, decoding character references and collapsing whitespace.

    Scripts, styles, comments and the title are skipped. One ``<br>`` becomes a space; two in a row end a block.
    """
    outline, position = _Outline(), 0
    for match in _MARKUP.finditer(page):
        outline.add_text(page[position : match.start()])
        position = match.end()
        if match["ends"]:
            outline.close(match["tag"].lower())
        elif match["tag"]:
            outline.open(match["tag"].lower(), match["attributes"])
    outline.add_text(page[position:])
    return outline.blocks()


class _Outline:
    """Parser state: the elements seen so far and their text runs, grouped by block."""

    def __init__(self) -> None:
        root = Element("")
        root.block = root
        self._elements, self._current = [root], root
        self._open_tags: Counter[str] = Counter()
        self._groups: list[tuple[int, list[tuple[str, Element]]]] = []
        self._in_block = self._after_break = False
        self._least_depth = 0

    def add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(_LONG_NUMBER.sub(r"&#\1", text))
        if text and not text.isspace():
            if not self._in_block:
                self._groups.append((self._least_depth, []))
            self._in_block, self._after_break, self._least_depth = (
                True,
                False,
                self._current.depth,
            )
            self._current.n_chars += 0 if self._current.in_link else len(text)
        if text and self._in_block:
            self._groups[-1][1].append((text, self._current))

    def open(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.add_text(" ")
            self._in_block, self._after_break = (
                self._in_block and not self._after_break,
                True,
            )
        elif tag in BLOCK_TAGS:
            enclosing_tag = self._current.block.tag
            if enclosing_tag == "p" or (
                enclosing_tag in LIST_ITEM_TAGS and tag in LIST_ITEM_TAGS
            ):
                self.close(enclosing_tag)
            self._in_block = False
        if tag not in VOID_TAGS and not (
            tag in BOILERPLATE_TAGS and attributes.endswith("/")
        ):
            self._current = _build_element(tag, attributes, self._current)
            self._elements.append(self._current)
            self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        self._in_block &= tag not in BLOCK_TAGS
        closed_tag = None if self._open_tags[tag] else tag
        while closed_tag != tag:
            closed_tag, self._current = self._current.tag, self._current.parent
            self._open_tags[closed_tag] -= 1
        self._least_depth = min(self._least_depth, self._current.depth)

    def blocks(self) -> list[Block]:
        self._settle_furniture()
        blocks = []
        for shared_depth, runs in self._groups:
            content_runs = [
                (text, element) for text, element in runs if not element.is_furniture
            ]
            text = " ".join("".join(text for text, _ in content_runs).split())
            n_link_chars = sum(
                len(" ".join(text.split()))
                for text, element in content_runs
                if element.in_link
            )
            blocks.append(
                Block(
                    text,
                    n_link_chars / max(len(text), 1),
                    runs[0][1].block,
                    not text,
                    shared_depth,
                )
            )
        return blocks

    def _settle_furniture(self) -> None:
        """Finalise boilerplate flags and propagate them to descendants.

        A form or an element with a class like ``sidebar-left`` is treated as a layout wrapper rather than
        boilerplate if it contains the headline and most of the text.
        """
        root, *descendants = self._elements
        for element in reversed(descendants):
            element.parent.n_chars += element.n_chars
            element.parent.holds_headline |= element.holds_headline
        for element in descendants:
            is_wrapper = element.holds_headline and 2 * element.n_chars > root.n_chars
            element.is_furniture |= element.parent.is_furniture or (
                element.looks_like_furniture and not is_wrapper
            )


def _build_element(tag: str, attributes: str, parent: Element) -> Element:
    attr_values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    is_main = tag == "main" or attr_values.get("role") == "main"
    element = Element(
        tag,
        parent,
        parent.block,
        parent.depth + 1,
        holds_headline=is_main or tag == "h1",
    )
    if tag in BLOCK_TAGS:
        element.block = element
    element.in_link = parent.in_link or (tag == "a" and "href" in attr_values)
    element.in_article = (
        parent.in_article
        or tag == "article"
        or attr_values.get("itemprop") == "articleBody"
    )
    element.in_main = parent.in_main or is_main
    element.is_furniture = tag in BOILERPLATE_TAGS or (
        tag == "header" and not (parent.in_article or parent.in_main)
    )
    element.looks_like_furniture = tag == "form"
    if attr_values and tag not in ("html", "body"):
        names = " ".join(attr_values.get(name, "") for name in ("class", "id", "role"))
        words = {
            word.lower() for word in _NAME_WORD.findall(_LAYOUT_MODIFIER.sub("", names))
        }
        is_page_header = "header" in words and not (
            element.in_article or element.in_main or words & ARTICLE_WORDS
        )
        element.looks_like_furniture |= is_page_header or not words.isdisjoint(
            BOILERPLATE_WORDS
        )
        element.is_furniture |= "hidden" in attr_values or bool(
            _HIDDEN_STYLE.search(attr_values.get("style", ""))
        )
    return element
