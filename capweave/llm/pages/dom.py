"""Parse a page into a tree of blocks and flag boilerplate based on its markup."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from enum import Enum, auto

from capweave.llm.markup import RAW_TEXT_TAGS, Tag, tokenize_markup

TEXT_TAG = "#text"

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that start a new block of text.
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article blockquote caption center dd details div dl dt fieldset figcaption figure form"
    " header hgroup li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements whose content is skipped. They do not interrupt a block. Opaque elements contain their
# own markup, whose end tags cannot close an outer element.
OPAQUE_TAGS = frozenset("audio button canvas noscript object template video".split())
SKIPPED_TAGS = OPAQUE_TAGS | frozenset([*RAW_TEXT_TAGS, "select", "svg"])
# Void elements have no end tag. Implied elements occur once per page and need not be closed.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IMPLIED_TAGS = frozenset("body head html".split())
# The open elements that each start tag implicitly closes, in addition to a paragraph.
IMPLICITLY_CLOSED_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags, ARIA roles and class or id words that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation"
    " search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement adverts banner breadcrumb breadcrumbs comment comments"
    " consent cookie cookies copyright disqus foot footer gdpr login masthead menu modal nav navbar"
    " navigation newsletter notice pager pagination popup promo recommended related replies reply"
    " share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Words that only describe the layout or position of boilerplate, as in "comment-list" or "adbox".
LAYOUT_WORDS = frozenset(
    "area bar block body bottom box buttons container form inner item items links list panel posts"
    " reader section site slot text thread top unit user wrap wrapper".split()
)
POST_WORDS = frozenset("article entry post story".split())
ARTICLE_WORDS = POST_WORDS | {"content"}
# Labels that introduce a boilerplate container, in English, French, German and Spanish.
LABEL_WORDS = (
    "advertisement anzeige comentarios commentaires comments kommentare publicidad publicité"
    " related replies responses sponsored werbung".split()
)
# Words that may accompany a label word, as in "Reader comments" or "Related posts".
LABEL_FILLERS = "articles content links posts reader stories user".split()

# Thresholds for an untitled article: its block count, and its ratio to the surrounding text.
UNTITLED_BLOCKS, UNTITLED_FACTOR = 3, 5

# Modifier classes such as "has-sidebar" or "nav-open" describe an element's state, not its role.
_MODIFIER = re.compile(
    r"(?<![a-z])(?:(?:category|has|no|tag|with)[-_]\S*|[a-z]+[-_](?:closed|enabled|open)(?!\S))"
)
_FILLER = f"(?:{'|'.join(LABEL_FILLERS)})"
_LABEL = re.compile(
    rf"(?i)[\W\d]*(?:{_FILLER} )?(?:{'|'.join(LABEL_WORDS)})(?: {_FILLER})?[\W\d]*"
)
# Prefilter: a tag that does not match has no attribute that could mark it as boilerplate.
_RELEVANT_ATTRIBUTE = re.compile(
    r"(?i)(?:class|id|itemprop|label|role|style)\s*=|hidden"
)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_BOILERPLATE_NAMES = BOILERPLATE_WORDS | {
    a + b for a in BOILERPLATE_WORDS for b in LAYOUT_WORDS
}
_GENERIC_NAMES = _BOILERPLATE_NAMES | LAYOUT_WORDS | POST_WORDS


@dataclass(eq=False)
class Node:
    """A block element, or a text node with a count of the characters inside links.

    Nodes are indexed in document order, and a node's descendants follow it up to ``end``.
    ``furniture`` flags definite boilerplate based on the markup. ``suspect`` flags possible
    boilerplate, whose classification depends on its text.
    """

    tag: str
    at: int = 0
    parent: int = 0
    name: str = ""
    text: str = ""
    link_chars: int = 0
    end: int = 0
    furniture: bool = False
    suspect: bool = False
    children: list[Node] = field(default_factory=list)


def parse_page(markup: str) -> list[Node]:
    """Parse markup, even if malformed or deeply nested, into nodes in document order (root first)."""
    builder = _TreeBuilder()
    for token in tokenize_markup(markup):
        if isinstance(token, str):
            builder.add_text(token)
        elif token.closes:
            builder.close(token.name)
        else:
            builder.open(token)
    nodes, marks = builder.finish()

    for node in nodes:
        for container in (
            _find_labelled_containers(node) if len(node.children) > 1 else ()
        ):
            if marks.get(container) is not _BoilerplateMark.DECLARED:
                marks[container] = _BoilerplateMark.NAMED
    for node in marks.keys() - _find_article_wrappers(nodes, marks):
        mark = marks[node]
        node.suspect = (
            mark is _BoilerplateMark.ANCHORED
            or mark is _BoilerplateMark.HINTED
            and _is_section(node)
        )
        node.furniture = not node.suspect
    for node in nodes:
        node.furniture |= nodes[node.parent].furniture
    return nodes


def closest_enclosing_tags(nodes: Sequence[Node], tags: Container[str]) -> list[str]:
    """Return each node's closest ancestor-or-self tag in ``tags``, or an empty string if none."""
    closest = [""] * len(nodes)
    for node in nodes:
        closest[node.at] = node.tag if node.tag in tags else closest[node.parent]
    return closest


class _BoilerplateMark(Enum):
    """Why an element looks like boilerplate: its tag or role, its name, or a class or id word."""

    DECLARED = auto()
    NAMED = auto()
    HINTED = auto()
    ANCHORED = auto()


@dataclass
class _Region:
    """A marked element's content, excluding nested marked elements, and its enclosing marks."""

    element: Node | None = None
    outer: _Region | None = None
    reasons: frozenset[_BoilerplateMark] = frozenset()
    tags: set[str] = field(default_factory=set)
    prose: int = 0
    blocks: int = 0


def _build_regions(
    nodes: Sequence[Node], marks: Mapping[Node, _BoilerplateMark]
) -> list[_Region]:
    """Return the page's regions, unmarked region first. Links and headings do not count as prose."""
    regions = [_Region()]
    region_by_node = [regions[0]] * len(nodes)
    for node, heading in zip(nodes, closest_enclosing_tags(nodes, HEADING_TAGS)):
        region = region_by_node[node.parent]
        if node in marks:
            regions.append(
                region := _Region(node, region, region.reasons | {marks[node]})
            )
        region_by_node[node.at] = region
        region.tags.add(node.tag)
        if len(node.text) > node.link_chars and not heading:
            region.prose += len(node.text) - node.link_chars
            region.blocks += 1
    return regions


def _find_article_wrappers(
    nodes: Sequence[Node], marks: Mapping[Node, _BoilerplateMark]
) -> set[Node]:
    """Return the marked elements that contain the article and so are not boilerplate."""
    unmarked, *marked = regions = _build_regions(nodes, marks)
    total_prose = sum(region.prose for region in regions)

    def is_article(region: _Region) -> bool:
        if _BoilerplateMark.DECLARED in region.reasons:
            return False
        if (
            "main" in region.tags
            or region.tags >= {"h1", "p"}
            and 2 * region.prose > total_prose
        ):
            return True
        has_enough_blocks = region.blocks >= UNTITLED_BLOCKS
        if "h1" in region.tags and unmarked.tags.isdisjoint(("article", "h1")):
            return region.prose > unmarked.prose and (
                has_enough_blocks or "article" in region.tags
            )
        is_dominant = (
            "p" not in unmarked.tags and region.prose > UNTITLED_FACTOR * unmarked.prose
        )
        return (
            _BoilerplateMark.NAMED not in region.reasons
            and has_enough_blocks
            and is_dominant
        )

    wrappers: set[Node] = set()
    for region in filter(is_article, marked):
        while region.element and region.element not in wrappers:
            wrappers.add(region.element)
            region = region.outer
    return wrappers


def _is_section(node: Node) -> bool:
    return node.tag == "section" or any(
        child.tag in HEADING_TAGS for child in node.children[:1]
    )


def _find_labelled_containers(node: Node) -> Iterator[Node]:
    """Yield the node if it starts with a label, otherwise each label heading and its containers."""
    first = node.children[0]
    if (
        node.tag in ("div", "section")
        and first.tag not in ("h1", "p")
        and _is_label(first)
    ):
        yield node
        return
    label = None
    for child in node.children:
        if label and child.tag in ("article", "div", "ol", "section", "ul"):
            yield from (label, child)
        else:
            label = (
                child
                if child.tag in HEADING_TAGS - {"h1"} and _is_label(child)
                else None
            )


def _is_label(node: Node) -> bool:
    text = node.text or "".join(child.text for child in node.children)
    return _LABEL.fullmatch(text) is not None


def _split_name_words(names: str) -> set[str]:
    return {word.lower() for word in _WORD.findall(names)}


class _TreeBuilder:
    """Builds the node tree and marks the elements that look like boilerplate."""

    def __init__(self) -> None:
        self._nodes = [Node("body")]
        self._marks: dict[Node, _BoilerplateMark] = {}
        self._open = self._nodes[:]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._link_depth = 0
        self._unread: list[str] = []

    def finish(self) -> tuple[list[Node], dict[Node, _BoilerplateMark]]:
        """Return nodes and marks. Unclosed boilerplate is downgraded: it may contain the article."""
        unclosed = [
            node
            for node in self._open
            if self._marks.get(node) is _BoilerplateMark.DECLARED
        ]
        while self._open:
            self._close_last()
        return self._nodes, self._marks | dict.fromkeys(
            unclosed, _BoilerplateMark.NAMED
        )

    def open(self, tag: Tag) -> None:
        if tag.name in SKIPPED_TAGS:
            self._unread.append(tag.name)
        if self._unread or tag.name in IMPLIED_TAGS:
            return
        if tag.name in VOID_TAGS:
            self._pieces.append(" " if tag.name in ("br", "hr") else "")
            return
        attributes, names = {}, ""
        if tag.rest and _RELEVANT_ATTRIBUTE.search(tag.rest):
            attributes = tag.attributes()
            names = _MODIFIER.sub(
                "", f"{attributes.get('id', '')} {attributes.get('class', '')}"
            )
        mark = self._mark(tag.name, attributes, names)
        # An inline element nested in boilerplate with the same tag must not close the outer element.
        is_nested = self._open[-1].tag == tag.name
        if tag.name in BLOCK_TAGS or "-" in tag.name or mark or is_nested:
            self._open_node(
                tag.name, names and " ".join(sorted(_split_name_words(names))), mark
            )
        elif tag.name == "a" and "href" in tag.rest.lower():
            self._link_depth = len(self._open)

    def close(self, name: str) -> None:
        if self._unread and name == self._unread[-1]:
            self._unread.pop()
        elif self._unread and self._unread[-1] in OPAQUE_TAGS:
            return
        elif self._open_tags[name]:
            self._unread.clear()
            while self._open[-1].tag != name:
                self._close_last()
            self._close_last()
        elif name == "a":
            self._link_depth = 0
        elif name in BLOCK_TAGS:
            self._end_text()

    def add_text(self, text: str) -> None:
        if not self._unread:
            self._pieces.append(text)
            self._link_chars += len(text.strip()) if self._link_depth else 0

    def _end_text(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            block = self._add(TEXT_TAG)
            block.text, block.link_chars = text, min(self._link_chars, len(text))
        self._pieces, self._link_chars = [], 0

    def _add(self, tag: str, name: str = "") -> Node:
        node = Node(
            tag, len(self._nodes), self._open[-1].at, name, end=len(self._nodes) + 1
        )
        self._nodes.append(node)
        self._open[-1].children.append(node)
        return node

    def _open_node(self, tag: str, name: str, mark: _BoilerplateMark | None) -> None:
        self._end_text()
        while tag in BLOCK_TAGS and self._open[-1].tag in (
            "p",
            *IMPLICITLY_CLOSED_TAGS.get(tag, ()),
        ):
            self._close_last()
        self._open.append(self._add(tag, name))
        self._open_tags[tag] += 1
        if mark:
            self._marks[self._open[-1]] = mark

    def _close_last(self) -> None:
        self._end_text()
        node = self._open.pop()
        node.end = len(self._nodes)
        self._open_tags[node.tag] -= 1
        if self._link_depth > len(self._open):
            self._link_depth = 0

    def _mark(
        self, tag: str, attributes: dict[str, str], names: str
    ) -> _BoilerplateMark | None:
        if (
            tag in BOILERPLATE_TAGS
            or attributes
            and _is_explicit_boilerplate(attributes)
        ):
            return _BoilerplateMark.DECLARED
        if self._open[-1].tag == "pre" or tag in HEADING_TAGS:
            return None
        if tag == "form" or attributes.get("aria-hidden") == "true":
            return _BoilerplateMark.NAMED
        if tag == "article" and self._open_tags["article"]:
            return _BoilerplateMark.NAMED
        if attributes and (mark := _mark_by_names(tag, attributes, names)):
            return mark
        if tag == "header" or "header" in names.lower():
            words = _split_name_words(names) | {tag}
            in_post = not POST_WORDS.isdisjoint(self._open[-1].name.split())
            in_article = self._open_tags["article"] or self._open_tags["main"]
            if "header" in words and not (
                words & ARTICLE_WORDS or in_post or in_article
            ):
                return _BoilerplateMark.NAMED
        return None


def _is_explicit_boilerplate(attributes: Mapping[str, str]) -> bool:
    style = attributes.get("style", "").replace(" ", "").lower()
    is_hidden = (
        "hidden" in attributes
        or "display:none" in style
        or "visibility:hidden" in style
    )
    return is_hidden or not BOILERPLATE_ROLES.isdisjoint(
        attributes.get("role", "").lower().split()
    )


def _mark_by_names(
    tag: str, attributes: Mapping[str, str], names: str
) -> _BoilerplateMark | None:
    """Classify an element by its names. Classes tend to give its role; ids often echo its heading."""
    aria_label = attributes.get("aria-label", "") if tag in BLOCK_TAGS else ""
    all_names = filter(None, [*names.split(), attributes.get("itemprop"), aria_label])
    matches = {
        name: words
        for name in all_names
        if (words := _split_name_words(name)) & _BOILERPLATE_NAMES
    }
    if not matches:
        return None
    if any(words <= _GENERIC_NAMES for words in matches.values()):
        return _BoilerplateMark.NAMED
    return (
        _BoilerplateMark.ANCHORED
        if [*matches] == [attributes.get("id")]
        else _BoilerplateMark.HINTED
    )
