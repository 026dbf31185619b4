"""Parse possibly malformed HTML into text blocks annotated with their DOM paths."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# HTML tags grouped by their role in parsing and layout.
_RAW_TEXT = frozenset(
    "script style title textarea iframe noscript noembed noframes".split()
)
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTAINERS = frozenset("article main section div td center form".split())
_BLOCKS = _HEADINGS.union(
    _CONTAINERS,
    "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer "
    "header hgroup hr legend li menu nav ol p pre summary table tbody tfoot th thead tr ul".split(),
)
# Open elements that each start tag implicitly closes, in addition to paragraphs.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "p": _HEADINGS,
    **dict.fromkeys(_HEADINGS, _HEADINGS),
}
# Tags and class/id/role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer menu nav select svg template".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad adbox ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner "
    "breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie "
    "cookies dialog footer gdpr masthead menu menubar modal nav navbar navigation newsletter "
    "notice notification pagination popup promo related replies reply share sidebar sidenav social "
    "sponsor sponsored subscribe topbar topnav widget".split()
)
# A name consisting only of these words, such as `post-body`, indicates main content.
_CONTENT_WORDS = frozenset("article body content entry main post story text".split())
# A name like `has-sidebar` describes the surrounding layout, not the element itself.
_LAYOUT_WORDS = frozenset("has no with without".split())
# Maximum number of levels in a path; deeper elements share their ancestor's path.
_MAX_PATH_DEPTH = 64

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*+>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class TagInfo(NamedTuple):
    """Classification of a start tag. `step` is its path segment; `furniture` flags boilerplate."""

    step: str
    furniture: bool = False
    header: bool = False
    content: bool = False


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element and its inherited state. `path` joins the enclosing blocks' tags and classes.

    `inset_level` is the level of the innermost enclosing form or nested article. Text inside
    either is not attributed to the containers outside it.
    """

    tag: str
    parent: Element | None
    path: str = ""
    level: int = 0
    named_content: bool = False
    furniture: bool = False
    in_article: bool = False
    in_header: bool = False
    inset_level: int = 0

    def containers(self) -> list[Element]:
        """Return the enclosing elements that could contain an article, innermost first."""
        candidates, element = [], self
        while element.parent:
            if element.tag in _CONTAINERS and element.level > element.parent.level:
                candidates.append(element)
            element = element.parent
        return [
            container
            for container in (*candidates, element)
            if container.level >= self.inset_level
        ]


class Block(NamedTuple):
    """Text between two block-level tags. `linked` is the number of characters inside links."""

    text: str
    linked: int
    element: Element


def parse_blocks(html: str) -> list[Block]:
    """Return non-boilerplate text blocks, with HTML entities decoded and whitespace collapsed."""
    parser, pos = _PageParser(), 0
    while markup := _MARKUP.search(html, pos):
        parser.add_text(html[pos : markup.start()])
        pos, tag = markup.end(), (markup[2] or "").lower()
        if markup[1]:
            parser.close(tag)
        elif tag in _RAW_TEXT:
            end_tag = re.compile(rf"</{tag}[\s/>]", re.IGNORECASE | re.ASCII).search(
                html, pos
            )
            pos = end_tag.start() if end_tag else len(html)
        elif tag not in ("", "html", "head", "body"):
            parser.open(tag, markup[3])
    parser.add_text(html[pos:])
    parser.end_block()
    return parser.blocks


class _PageParser:
    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._open = [Element("", None)]
        self._open_blocks = self._open.copy()
        self._open_tags: Counter[str] = Counter()
        self._texts: list[str] = []
        self._linked = 0

    def add_text(self, text: str) -> None:
        if text and not self._open[-1].furniture:
            self._texts.append(unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text)))
            self._linked += len(text) if self._open_tags["a"] else 0

    def end_block(self) -> None:
        element = self._open_blocks[-1]
        text = " ".join("".join(self._texts).split())
        # Inside an article header, only headings count as article content.
        if text and (not element.in_header or element.tag in _HEADINGS):
            self.blocks.append(Block(text, min(self._linked, len(text)), element))
        self._texts, self._linked = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCKS:
            self.end_block()
            while (
                open_tag := self._open_blocks[-1].tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.close(open_tag)
        if tag == "br":
            self.add_text(" ")
        if tag in _VOID or (tag not in _BLOCKS and attributes.endswith("/")):
            return
        parent = self._open[-1]
        block = self._open_blocks[-1]
        # Ignore attributes inside code, where classes like `comment` are only syntax highlighting.
        in_code = self._open_tags["pre"] or self._open_tags["code"]
        tag_info = _classify_tag(tag, "" if in_code else attributes)
        extends_path = tag in _BLOCKS and parent.level < _MAX_PATH_DEPTH
        # <main> never inherits the boilerplate flag from its ancestors.
        in_boilerplate = parent.furniture and tag != "main"
        is_isolated = tag == "form" or (tag == "article" and self._open_tags[tag])
        element = Element(
            tag,
            parent=(
                block.parent
                if block.parent and block.level == block.parent.level
                else block
            ),
            path=f"{parent.path}/{tag_info.step}" if extends_path else parent.path,
            level=parent.level + extends_path,
            named_content=tag_info.content,
            furniture=in_boilerplate
            or tag_info.furniture
            or (tag_info.header and not parent.in_article),
            in_article=parent.in_article or tag in ("article", "main"),
            in_header=parent.in_header or tag_info.header,
            inset_level=parent.level + 1 if is_isolated else parent.inset_level,
        )
        self._open.append(element)
        self._open_tags[tag] += 1
        if tag in _BLOCKS:
            self._open_blocks.append(element)

    def close(self, tag: str) -> None:
        if tag in _BLOCKS:
            self.end_block()
        while self._open_tags[tag]:
            if self._open[-1] is self._open_blocks[-1]:
                if tag not in _BLOCKS and tag not in _BOILERPLATE_TAGS:
                    return
                self.end_block()
                self._open_blocks.pop()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return


def _classify_tag(tag: str, attributes: str) -> TagInfo:
    if not attributes:
        return TagInfo(tag, tag in _BOILERPLATE_TAGS, tag == "header")
    attr_values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    classes = attr_values.get("class", "").split()
    # Ignore heading ids, which are often generated from the heading text.
    raw_names = [
        *classes,
        attr_values.get("role", ""),
        "" if tag in _HEADINGS else attr_values.get("id", ""),
    ]
    names = [[word.lower() for word in _NAME_WORD.findall(name)] for name in raw_names]
    names = [name for name in names if name and _LAYOUT_WORDS.isdisjoint(name)]
    # Detect content from the first name only. Later classes on content elements often list topics.
    is_content = tag == "main" or any(
        _CONTENT_WORDS.issuperset(name) for name in names[:1]
    )
    words = {
        word for name in names if len(name) == 1 or not is_content for word in name
    }

    is_hidden = "hidden" in attr_values or bool(
        _HIDDEN_STYLE.search(attr_values.get("style", ""))
    )
    is_boilerplate = (
        is_hidden
        or tag in _BOILERPLATE_TAGS
        or not _BOILERPLATE_WORDS.isdisjoint(words)
    )
    is_header = tag == "header" or ("header" in words and tag not in _HEADINGS)
    # Strip digits from class names, since they tend to vary across pages with the same template.
    labels = [*classes, *(["-".join(names[0])] if is_content and names else [])]
    path_segment = ".".join(
        [tag, *(re.sub(r"[0-9/]+", "", label)[:40] for label in labels[:1])]
    )
    return TagInfo(path_segment, is_boilerplate, is_header, is_content)
