"""Split an HTML page into leaf text blocks, each with its path of ancestor elements."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# Standard HTML elements: block-level elements, void elements, and elements whose content is not page text.
BLOCK_TAGS = (
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table "
    "td th tr ul"
).split()
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = set(
    "audio canvas iframe noscript object script select style svg template textarea title video".split()
)
# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in class, id and role attributes that indicate an element's purpose.
ROLE_WORDS = {
    "content": "article body content entry main post prose story text".split(),
    "menu": "breadcrumb breadcrumbs crumbs links menu nav navbar navigation pager pagination tags toc".split(),
    "header": "brand head header logo masthead top topbar".split(),
    "footer": "bottom colophon contentinfo copyright foot footer legal".split(),
    "sidebar": "aside complementary more popular rail recommended related side sidebar teaser trending widget".split(),
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay paywall popup".split(),
    "advert": "ad ads adsense advert advertisement advertising banner promo sponsor sponsored".split(),
    "form": "form login newsletter search signup subscribe".split(),
    "comments": "comment comments discussion feedback replies reply responses thread".split(),
    "byline": "author byline meta share sharing social".split(),
}
MARKUP_FLAGS = (*BLOCK_TAGS, *(f"role:{role}" for role in ROLE_WORDS))

_FLAG_BITS = {flag: 1 << index for index, flag in enumerate(MARKUP_FLAGS)}
_ROLE_WORD_BITS = {
    word: _FLAG_BITS[f"role:{role}"]
    for role, words in ROLE_WORDS.items()
    for word in words
}
_LANDMARK_MASK = sum(
    {
        *_ROLE_WORD_BITS.values(),
        *(
            _FLAG_BITS[tag]
            for tag in "article aside footer form header main nav".split()
        ),
    }
)
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_TRUNCATED_MARKUP_PATTERN = re.compile("<[A-Za-z/!?]")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Box:
    """A block-level element. Sets of ``MARKUP_FLAGS`` are stored as bit masks.

    Attributes:
        marks: The flags for this element's tag and roles.
        path: The combined flags of this element and all its ancestors.
        landmark: The role and sectioning tag flags of the innermost box on the path that has any.
        prose: The number of non-link characters in all blocks within this element.
    """

    parent: "Box | None" = None
    tag: str = ""
    depth: int = 0
    marks: int = 0
    path: int = 0
    landmark: int = 0
    prose: int = 0


class Block(NamedTuple):
    """Text between block boundaries. ``fork`` is the depth of its lowest common ancestor with the previous block."""

    text: str
    box: Box
    link_share: float
    fork: int


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return the visible blocks in document order, with character references decoded and whitespace collapsed.

    A single ``<br>`` is whitespace; two in a row end the block. Malformed markup is parsed on a best-effort basis.
    """
    parser = _BlockParser()
    # Browsers treat ``<![`` as the start of a comment, but HTMLParser treats it as SGML and may fail.
    parser.feed(html.replace("<![", "<!-["))
    parser.close()
    return parser.blocks


class _OpenElement(NamedTuple):
    tag: str
    box: Box
    is_unread: bool


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._stack = [_OpenElement("", Box(), False)]
        self._open = Counter()
        self._parts = []
        self._link_chars = 0
        self._fork = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            if tag == "hr" or (tag == "br" and self._after_break):
                self._end_block()
            elif tag == "br":
                self._parts.append(" ")
                self._after_break = True
            return
        if tag in _FLAG_BITS:
            self._end_implied(tag)
        _, box, is_ignored = self._stack[-1]
        is_ignored = (
            is_ignored
            or tag in _IGNORED_TAGS
            or (bool(attrs) and _is_hidden(dict(attrs)))
        )
        if tag in _FLAG_BITS:
            self._end_block()
            flags = _FLAG_BITS[tag] | (
                _role_mask(attrs) if attrs and tag != "body" else 0
            )
            box = Box(
                box,
                tag,
                box.depth + 1,
                flags,
                box.path | flags,
                flags & _LANDMARK_MASK or box.landmark,
            )
        self._stack.append(_OpenElement(tag, box, is_ignored))
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        target_count = self._open[tag] - 1
        while self._open[tag] > target_count >= 0:
            closed_tag, box, _ = self._stack[-1]
            if closed_tag in _FLAG_BITS:
                self._end_block()
                box.parent.prose += box.prose
                self._fork = min(self._fork, box.depth - 1)
            self._stack.pop()
            self._open[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].is_unread:
            self._parts.append(data)
            self._link_chars += len(data.strip()) if self._open["a"] else 0
            self._after_break = self._after_break and data.isspace()

    def close(self) -> None:
        if _TRUNCATED_MARKUP_PATTERN.match(self.rawdata):
            self.rawdata = ""
        super().close()
        while len(self._stack) > 1:
            self.handle_endtag(self._stack[-1].tag)
        self._end_block()

    def _end_implied(self, tag: str) -> None:
        """Close any paragraph, list item, cell or row whose optional end tag is implied by ``tag``."""
        while (
            open_tag := self._stack[-1].box.tag
        ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
            self.handle_endtag(open_tag)

    def _end_block(self) -> None:
        if text := self._parts and " ".join("".join(self._parts).split()):
            box = self._stack[-1].box
            link_chars = min(self._link_chars, len(text))
            self.blocks.append(Block(text, box, link_chars / len(text), self._fork))
            box.prose += len(text) - link_chars
            self._fork = box.depth
        self._parts, self._link_chars, self._after_break = [], 0, False


def _role_mask(attrs: list[tuple[str, str | None]]) -> int:
    attr_text = " ".join(
        value
        for name, value in attrs
        if value and name in ("class", "id", "role", "itemprop")
    )
    return sum(
        {
            _ROLE_WORD_BITS.get(word.lower(), 0)
            for word in _NAME_WORD_PATTERN.findall(attr_text)
        }
    )


def _is_hidden(attrs: dict[str, str | None]) -> bool:
    return "hidden" in attrs or bool(
        _HIDDEN_STYLE_PATTERN.search(attrs.get("style") or "")
    )
