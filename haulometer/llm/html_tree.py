"""Parse possibly malformed HTML into an outline for text extraction: blocks, their paths and their text."""

import re
from collections import Counter
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from operator import add

from haulometer.llm.html_names import ElementCategory, classify_name

_ATTRIBUTES = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*"""

# Matches non-content markup first, then any other tag. Every branch also accepts end of input to avoid backtracking.
_MARKUP = re.compile(
    rf"""<(?:
        !--(?:-?>|.*?(?:-->|\Z))
      | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*>?|\Z)
      | (/?)([a-z][^\s/>]*)({_ATTRIBUTES})>?
      | [!?/][^>]*>?
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")

# Truncate to eight digits, which already exceeds any code point. Python rejects integers with thousands of digits.
_DECIMAL_REFERENCE = re.compile("&#0*([0-9]{1,8})[0-9]*")

# Block-level elements, grouped by their role in the outline. All others are inline.
CONTAINERS = frozenset("article main section div td center form".split())
_ALWAYS_BOILERPLATE_TAGS = frozenset(
    "footer aside menu dialog button select svg template video audio object".split()
)
_BOILERPLATE_TAGS = frozenset("nav header form".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_OTHER_BLOCKS = frozenset(
    "p ul ol li dl dt dd table caption thead tbody tfoot tr th pre blockquote figure figcaption address details "
    "summary hgroup fieldset legend".split()
)
_BLOCKS = (
    CONTAINERS | _ALWAYS_BOILERPLATE_TAGS | _BOILERPLATE_TAGS | HEADINGS | _OTHER_BLOCKS
)
_SECTIONS = frozenset(["article", "section", "main"])
_BREAKS = frozenset(["br", "hr"])

# Maps each start tag to the open elements it implicitly closes.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_BY["tr"] = {"td", "th", "tr"}

# Class, id and role names on these tags, or on anything inside code, only affect styling and are not classified.
_NAME_EXEMPT_TAGS = HEADINGS | frozenset(
    "caption thead tbody tfoot tr th dt dd pre".split()
)
_CODE = frozenset(["pre", "code"])

_MIN_ARTICLE_CHARS = 400
_MIN_MENU_LINKS = 3
_MIN_MENU_LINK_DENSITY = 0.8


@dataclass(slots=True, eq=False)
class Block:
    """An element whose text is ``parts[start:stop]`` of its page. Counts exclude child blocks.

    ``is_furniture`` marks boilerplate, which is excluded from the enclosing text. ``is_doubtful`` marks ambiguous
    blocks, such as link lists, that may be article content and cannot be classified from a single page.
    """

    tag: str
    parent: "Block | None"
    start: int
    step: str
    look: ElementCategory = ElementCategory.PLAIN
    is_landmark: bool = False
    is_furniture: bool = False
    is_doubtful: bool = False
    is_link_list: bool = False
    stop: int | None = None
    chars: int = 0
    link_chars: int = 0
    links: int = 0

    def lineage(self) -> Iterator["Block"]:
        """Yield this block and its ancestors, innermost first."""
        block = self
        while block:
            yield block
            block = block.parent


@dataclass(frozen=True)
class Outline:
    """A page's text segments and blocks in document order. The first block is the root."""

    parts: list[str]
    blocks: list[Block]

    def within(self, roots: Sequence[Block]) -> Iterator[Block]:
        """Yield the descendants of ``roots`` in document order."""
        visited = set(roots)
        for block in self.blocks:
            if block.parent in visited:
                visited.add(block)
                yield block

    def text(self, roots: Sequence[Block], exclude: Collection[Block] = ()) -> str:
        """Return the text of non-nested ``roots``, skipping descendants that are boilerplate or in ``exclude``."""
        parts, skip_until = self.parts.copy(), 0
        for block in self.within(roots):
            if (block.is_furniture or block in exclude) and block.start >= skip_until:
                parts[block.start : block.stop] = [" "] * (block.stop - block.start)
                skip_until = block.stop
        return " ".join(
            " ".join(
                "".join(parts[block.start : block.stop]) for block in roots
            ).split()
        )


def parse_outline(html: str) -> Outline:
    """Parse a page in one pass. Unclosed elements end with their parent, and unmatched end tags are ignored."""
    parser = _OutlineParser()
    # The split yields each text segment followed by the four capture groups of the markup after it.
    tokens = iter([*_MARKUP.split(html), None, None, None, None])
    for text, _, is_end, tag, attributes in zip(*[tokens] * 5):
        if text:
            parser.add_text(
                unescape(_DECIMAL_REFERENCE.sub(r"&#\1", text)) if "&" in text else text
            )
        if is_end:
            parser.end_tag(tag.lower())
        elif tag:
            parser.start_tag(tag.lower(), attributes)
    while parser.current:
        parser.close()
    _keep_headlines(parser.blocks)
    _reclassify_boilerplate(parser.blocks)
    return Outline(parser.parts, parser.blocks)


class _OutlineParser:
    """Tracks block nesting. A ``span`` is a block only if it is boilerplate or a direct child of a ``span`` block."""

    def __init__(self) -> None:
        self.current = Block("body", None, 0, "body")
        self.parts: list[str] = []
        self.blocks = [self.current]
        self._open_tags = Counter()
        self._in_link = self._in_code = False

    def add_text(self, text: str) -> None:
        self.parts.append(text)
        chars = len(text.strip())
        self.current.chars += chars
        self.current.link_chars += chars * self._in_link

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag in _BREAKS or tag == "svg" and attributes.endswith("/"):
            self.parts.append(" ")
        elif tag in _BLOCKS:
            self.parts.append(" ")
            while (
                self.current.tag == "p"
                or self.current.tag in _IMPLICITLY_CLOSED_BY.get(tag, ())
            ):
                self.close()
            self._open(tag, attributes)
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
            self.current.links += self._in_link
        elif tag == "span" and (
            self.current.tag == tag
            or self._describe(tag, attributes)[1] >= ElementCategory.FURNITURE
        ):
            self._open(tag, attributes)
        self._in_code |= tag in _CODE

    def end_tag(self, tag: str) -> None:
        self._in_code &= tag not in _CODE and tag not in _BLOCKS
        if tag in _BLOCKS or tag in _BREAKS:
            self.parts.append(" ")
            self._in_link = False
            while self._open_tags[tag] and self.close().tag != tag:
                pass
        elif tag == "a":
            self._in_link = False
        elif tag == self.current.tag == "span":
            self.close()

    def close(self) -> Block:
        closed, self.current = self.current, self.current.parent
        closed.stop = len(self.parts)
        self._open_tags[closed.tag] -= 1
        return closed

    def _open(self, tag: str, attributes: str) -> None:
        step, category, is_main = self._describe(tag, attributes)
        self.current = Block(
            tag,
            self.current,
            len(self.parts),
            step,
            category,
            is_main,
            category >= ElementCategory.FURNITURE,
        )
        self.blocks.append(self.current)
        self._open_tags[tag] += 1

    def _describe(self, tag: str, attributes: str) -> tuple[str, ElementCategory, bool]:
        return _describe(
            tag,
            attributes,
            tag in _NAME_EXEMPT_TAGS or self._in_code or self._open_tags["pre"] > 0,
        )


@lru_cache(maxsize=4096)
def _describe(
    tag: str, attributes: str, is_text: bool
) -> tuple[str, ElementCategory, bool]:
    """Return an element's path step, its category and whether it is marked as main content.

    The step consists of the tag, its first class (or else its id) and any name that marks it as boilerplate. Digits
    are stripped because they vary between pages.
    """
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = [
        (attr, name)
        for attr in ("class", "id", "role")
        for name in attrs.get(attr, "").split()
    ]
    classified = (
        []
        if is_text
        else [(classify_name(tag, attr, name), name) for attr, name in names]
    )
    category, marker = max(classified, default=(ElementCategory.PLAIN, ""))
    step_names = dict.fromkeys(
        [
            *(name for _, name in names[:1]),
            *[marker] * (category >= ElementCategory.FURNITURE),
        ]
    )
    step = ".".join(
        [tag, *(re.sub(r"[\d>]+", "", name.lower()) for name in step_names)]
    )

    if (
        tag == "main"
        or attrs.get("role") == "main"
        or attrs.get("itemprop") == "articleBody"
    ):
        return step, ElementCategory.PLAIN, True
    if (
        tag in _ALWAYS_BOILERPLATE_TAGS
        or "hidden" in attrs
        or "display:none" in attrs.get("style", "").replace(" ", "").lower()
    ):
        return step, ElementCategory.SEALED, False
    return (
        step,
        max(
            category,
            (
                ElementCategory.FURNITURE
                if tag in _BOILERPLATE_TAGS
                else ElementCategory.PLAIN
            ),
        ),
        False,
    )


def _keep_headlines(blocks: list[Block]) -> None:
    """Keep the headings in an article header, which hold its title, and mark its other children as boilerplate."""
    headers = {
        block.parent
        for block in blocks
        if block.tag in HEADINGS and "header" in block.parent.step
    }
    article_headers = {
        header
        for header in headers
        if header.look == ElementCategory.FURNITURE and header.parent.tag in _SECTIONS
    }
    for block in blocks if article_headers else ():
        if block in article_headers or block.parent in article_headers:
            block.is_furniture = (
                block not in article_headers and block.tag not in HEADINGS
            )


def _reclassify_boilerplate(blocks: list[Block]) -> None:
    """Reclassify blocks bottom-up based on their contents.

    A form, an unclosed header or a ``div`` named "sidebar-layout" is treated as a wrapper if it contains the main
    content: a ``main`` element, or a headline with an article or enough text. A link list whose name hints at
    boilerplate is marked as boilerplate. Either signal alone makes a block ambiguous, unless a descendant already is.
    """
    # Subtree counts: characters, link characters, links, headlines and main content blocks (all excluding nested
    # boilerplate), and ambiguous blocks.
    totals = {
        b: (b.chars, b.link_chars, b.links, b.tag == "h1", b.is_landmark, 0)
        for b in blocks
    }
    for block in reversed(blocks[1:]):
        chars, link_chars, links, n_headlines, n_main, n_ambiguous = totals[block]
        block.is_landmark |= block.tag == "article"
        if n_headlines and (
            block.is_landmark or chars - link_chars >= _MIN_ARTICLE_CHARS
        ):
            n_main += 1
        if n_main and block.tag not in _ALWAYS_BOILERPLATE_TAGS:
            block.is_furniture = False
        elif (
            block.tag in ("ul", "ol", "div")
            and links >= _MIN_MENU_LINKS
            and link_chars >= _MIN_MENU_LINK_DENSITY * chars
        ):
            block.is_link_list = True
            block.is_furniture |= block.look == ElementCategory.HINTED
        if not block.is_furniture:
            block.is_doubtful = not (n_ambiguous or n_main) and (
                block.is_link_list or block.look == ElementCategory.HINTED
            )
            subtotal = (
                chars,
                link_chars,
                links,
                n_headlines,
                n_main,
                n_ambiguous + block.is_doubtful,
            )
        else:
            subtotal = (0, 0, 0, 0, 0, n_ambiguous)
        totals[block.parent] = tuple(map(add, totals[block.parent], subtotal))
