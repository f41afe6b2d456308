"""Build page outlines: the features used to compare pages, without any of their raw text."""

from __future__ import annotations

import heapq
import re
import zlib
from collections.abc import Iterator, Sequence
from itertools import groupby, islice
from typing import NamedTuple

from capweave.llm.pages.dom import HEADING_TAGS, Node, closest_enclosing_tags
from capweave.llm.pages.shapes import stable_hash

# Elements that structure the page layout rather than the article content.
CONTAINER_TAGS = frozenset(
    "article center div form main section table tbody td tr".split()
)
# Weight applied to text in a list of records, such as comments or teasers.
RECORD_WEIGHT = 0.25
# Minimum word count for a line to have its numbers normalized before hashing.
NOTICE_WORDS = 5
# Pages are versions of the same article if they share their headings and a bottom-k sketch of their
# words. These are the sketch's minimum word length in bytes and its size.
TELLING_BYTES, SAMPLED_WORDS = 6, 3

OUTLINE_SCHEMA = """struct<
    frame: bigint, shape: string, title: bigint, article: bigint,
    blocks: array<struct<at: int, place: int, wording: bigint, size: int, weight: int>>
>"""

_LETTERS = re.compile(r"[^\W\d_]+")
_NUMBER = re.compile(r"\d+")


class TextBlock(NamedTuple):
    """A text node's index, position in the shape, text hash, length and prose weight."""

    at: int
    place: int
    wording: int
    size: int
    weight: int


class PageOutline(NamedTuple):
    """A page's features. ``frame`` hashes the container nesting and ``title`` the main headings."""

    frame: int
    shape: str
    title: int
    article: int
    blocks: list[TextBlock]


def outline(nodes: Sequence[Node]) -> PageOutline:
    """Build a parsed page's outline. Definite boilerplate aids alignment but yields no blocks."""
    shape, positions, discounts = _build_tree_shape(nodes)
    text_nodes = [node for node in nodes if node.text and not node.furniture]
    headings = closest_enclosing_tags(nodes, ("h1", "h2"))
    articles = closest_enclosing_tags(nodes, ("article",))

    def build_block(node: Node) -> TextBlock:
        is_bare_text = nodes[node.parent].tag == "div" and not articles[node.at]
        text_hash = stable_hash(
            _normalize_numbers(node.text) if is_bare_text else node.text
        )
        weight = round((len(node.text) - node.link_chars) * discounts[node.at])
        return TextBlock(node.at, positions[node.at], text_hash, len(node.text), weight)

    title_hash = stable_hash(
        "\n".join(node.text for node in text_nodes if headings[node.at])
    )
    article_hash = stable_hash(f"{title_hash} {_sample_word_hashes(text_nodes)}")
    return PageOutline(
        _hash_layout(nodes),
        shape,
        title_hash,
        article_hash,
        [*map(build_block, text_nodes)],
    )


def _build_tree_shape(nodes: Sequence[Node]) -> tuple[str, list[int], list[float]]:
    """Return the shape, collapsing runs of equal siblings, and each node's position and discount."""
    subtree_ids = [0] * len(nodes)
    sizes = [1] * len(nodes)
    id_by_key = {}

    def group_children(node: Node) -> Iterator[list[Node]]:
        return (
            list(run)
            for _, run in groupby(node.children, lambda child: subtree_ids[child.at])
        )

    runs_by_node: list[list[list[Node]]] = [[]] * len(nodes)
    for node in reversed(nodes):
        key = node.tag, node.name, node.furniture
        if node.children:
            runs_by_node[node.at] = runs = list(group_children(node))
            key += tuple(subtree_ids[run[0].at] for run in runs)
            sizes[node.at] += sum(sizes[run[0].at] for run in runs)
        subtree_ids[node.at] = id_by_key.setdefault(key, len(id_by_key))

    labels = [""] * sizes[0]
    positions = [0] * len(nodes)
    discounts = [1.0] * len(nodes)
    for node in nodes:
        position = positions[node.at]
        labels[position] = (
            f"{node.tag}{'*' * node.furniture}:{len(runs_by_node[node.at])}"
        )
        for run in runs_by_node[node.at]:
            discount = discounts[node.at] * (
                RECORD_WEIGHT if _is_record_list(run) else 1
            )
            for child in run:
                positions[child.at], discounts[child.at] = position + 1, discount
            position += sizes[run[0].at]
    return " ".join(labels), positions, discounts


def _is_record_list(run: Sequence[Node]) -> bool:
    """Return whether the run has multiple siblings, each with several children but no heading."""
    children = run[0].children
    return (
        len(run) > 1
        and len(children) > 1
        and HEADING_TAGS.isdisjoint(child.tag for child in children)
    )


def _hash_layout(nodes: Sequence[Node]) -> int:
    """Hash the nesting of non-empty containers, without descending into ``<article>`` elements."""
    hashes = [""] * len(nodes)
    for node in reversed(nodes):
        if (
            node.at == 0
            or node.tag in CONTAINER_TAGS
            and node.children
            and not node.furniture
        ):
            child_hashes = (
                hashes[child.at] for child in node.children if node.tag != "article"
            )
            parts = " ".join(part for part, _ in groupby(child_hashes) if part)
            hashes[node.at] = str(stable_hash(f"{node.tag}({parts})"))
    return int(hashes[0])


def _normalize_numbers(line: str) -> str:
    """Mask numbers in longer lines so a counter or date does not make a notice look like content."""
    has_enough_words = (
        len(list(islice(_LETTERS.finditer(line), NOTICE_WORDS))) == NOTICE_WORDS
    )
    return _NUMBER.sub("0", line) if has_enough_words else line


def _sample_word_hashes(text_nodes: Sequence[Node]) -> list[int]:
    prose = " ".join(
        node.text for node in text_nodes if 2 * node.link_chars < len(node.text)
    )
    long_words = {word for word in prose.encode().split() if len(word) >= TELLING_BYTES}
    return heapq.nsmallest(SAMPLED_WORDS, map(zlib.crc32, long_words))
