"""Locate a page's article and remove boilerplate, using the templates learned for its host."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from itertools import groupby
from typing import Any

from capweave.llm.pages.dom import HEADING_TAGS, TEXT_TAG, Node, closest_enclosing_tags
from capweave.llm.pages.induction import MOSTLY, RECURRING, VARYING
from capweave.llm.pages.outlines import CONTAINER_TAGS

# Minimum share of an element's varying text for a child to be selected as the article. The lower
# threshold applies to the child with the title, if it has more blocks than a heading and byline.
DOMINANT, TITLED = 0.6, 0.2
HEADING_BLOCKS = 3
# Above this share of recurring text, an article is treated as a version of another article, and
# its recurring text is kept rather than removed as template.
VERSION_SHARE = 0.5

# Elements that label the content after them. Their text is article content even if on every page.
CAPTION_TAGS = HEADING_TAGS | {"caption", "dt", "summary", "td", "th"}


class ClassifiedPage:
    """A parsed page with each block's classification and the host-level weight of its slot."""

    def __init__(
        self, nodes: Sequence[Node], blocks: Iterable[Mapping[str, Any]]
    ) -> None:
        self._nodes = nodes
        self._verdicts = [VARYING] * len(nodes)
        self._slots = [None] * len(nodes)
        self._slot_weights: dict[int | None, float] = {None: 0.0}
        for block in sorted(blocks, key=lambda block: (block["weight"], block["slot"])):
            self._verdicts[block["at"]] = max(
                self._verdicts[block["at"]], block["verdict"]
            )
            self._slots[block["at"]] = block["slot"]
            self._slot_weights[block["slot"]] = block["weight"]
        self._varying, self._dropped = self._varying_prose()
        self._weights, self._n_blocks = self._weigh()
        self._titled = self._way_to_title()

    def main_text(self) -> str:
        """Return the article text in document order, without boilerplate, template text or menus."""
        region = self._declared_article() or self._descend()
        region_nodes = (
            node for root in region for node in self._nodes[root.at : root.end]
        )
        blocks = [
            node for node in region_nodes if node.text and not self._dropped[node.at]
        ]
        content = self._without_menus(
            blocks, self._without_template(blocks), region[-1]
        )
        if not content:
            return ""
        # If the region is the whole page, a constant leading heading is the site's, so skip it.
        start = content[0].at if region[-1].at == 0 else region[0].at
        caption_candidates = (
            node for node in blocks if start <= node.at < content[-1].at
        )
        selected = {*content, *filter(self._is_caption, caption_candidates)}
        return " ".join(node.text for node in blocks if node in selected)

    def _without_template(self, blocks: Sequence[Node]) -> list[Node]:
        recurring = [node for node in blocks if self._verdicts[node.at] == RECURRING]
        max_verdict = (
            RECURRING
            if _total_text_length(recurring)
            > VERSION_SHARE * _total_text_length(blocks)
            else VARYING
        )
        return [node for node in blocks if self._verdicts[node.at] <= max_verdict]

    def _without_menus(
        self, blocks: list[Node], content: list[Node], container: Node
    ) -> list[Node]:
        """Remove leading and trailing runs of link blocks.

        Trailing links are kept if they follow a heading or the container is an ``<article>``.
        """
        headings = closest_enclosing_tags(self._nodes, HEADING_TAGS)
        after_heading = {
            node for prev, node in zip(blocks, blocks[1:]) if headings[prev.at]
        }

        def is_link_block(node: Node) -> bool:
            in_prose = (
                headings[node.at]
                or self._nodes[node.parent].tag == "p"
                and container.at > 0
            )
            return node.link_chars >= MOSTLY * len(node.text) and not in_prose

        runs = [list(run) for _, run in groupby(content, is_link_block)]
        if runs and is_link_block(runs[0][0]):
            del runs[0]
        has_trailing_links = runs and is_link_block(runs[-1][0])
        if (
            has_trailing_links
            and container.tag != "article"
            and runs[-1][0] not in after_heading
        ):
            del runs[-1]
        return [node for run in runs for node in run]

    def _is_caption(self, block: Node) -> bool:
        element = self._nodes[block.parent]
        return (
            element.tag in CAPTION_TAGS
            and len(element.children) == 1
            and not block.link_chars
        )

    def _varying_prose(self) -> tuple[list[int], list[bool]]:
        """Return each node's length of varying non-link text, and whether it is boilerplate.

        An element whose name only suggests boilerplate is kept if its own paragraphs vary.
        """
        varying_chars = [0] * len(self._nodes)
        dropped = [node.furniture for node in self._nodes]
        for node in reversed(self._nodes[1:]):
            if node.text and self._verdicts[node.at] == VARYING:
                varying_chars[node.at] = len(node.text) - node.link_chars
            if node.suspect:
                content_tags = (
                    (TEXT_TAG,) if node.tag == "p" else ("p", "table", "tbody", "tr")
                )
                dropped[node.at] |= not any(
                    varying_chars[c.at] for c in node.children if c.tag in content_tags
                )
            if not dropped[node.at]:
                varying_chars[node.parent] += varying_chars[node.at]
        for node in self._nodes:
            if dropped[node.at] or dropped[node.parent]:
                varying_chars[node.at], dropped[node.at] = 0, True
        return varying_chars, dropped

    def _weigh(self) -> tuple[list[float], list[int]]:
        """Return the total slot weight and the number of varying blocks in each node's subtree."""
        block_indices = [
            node.at for node in self._nodes if node.text and self._varying[node.at]
        ]
        blocks_per_slot = Counter(self._slots[idx] for idx in block_indices)
        weights = [0.0] * len(self._nodes)
        n_blocks = [0] * len(self._nodes)
        for idx in block_indices:
            weights[idx] = (
                self._slot_weights[self._slots[idx]] / blocks_per_slot[self._slots[idx]]
            )
            n_blocks[idx] = 1
        for node in reversed(self._nodes[1:]):
            weights[node.parent] += weights[node.at]
            n_blocks[node.parent] += n_blocks[node.at]
        return weights, n_blocks

    def _way_to_title(self) -> set[int]:
        """Return the indices of the first varying ``h1`` (or else ``h2``) and its ancestors."""
        headings = (node for node in self._nodes if node.tag in ("h1", "h2"))
        candidates = (
            (node.tag, node.at) for node in headings if self._varying[node.at]
        )
        _, idx = min(candidates, default=("", 0))
        path = set()
        while idx:
            path.add(idx)
            idx = self._nodes[idx].parent
        return path

    def _declared_article(self) -> list[Node]:
        """Return the top-ranked ``<article>``, unless it is only a teaser beside the content."""
        articles = (
            node for node in self._nodes if node.tag == "article" and node.children
        )
        sort_keys = [
            (
                node.at in self._titled,
                self._weights[node.at],
                self._varying[node.at],
                -node.at,
            )
            for node in articles
            if not self._dropped[node.at]
        ]
        if not sort_keys:
            return []
        has_title, weight, _, negated_idx = max(sort_keys)
        return (
            [self._nodes[-negated_idx]]
            if has_title or weight >= TITLED * self._weights[0]
            else []
        )

    def _descend(self) -> list[Node]:
        """Descend to the slots with most of the host's varying text, keeping a preceding title."""
        node, leading_nodes = self._nodes[0], []
        while child := self._dominant_child(node):
            preceding = node.children[: node.children.index(child)]
            title_indices = [
                idx
                for idx, sibling in enumerate(preceding)
                if sibling.at in self._titled
            ]
            if leading_nodes or title_indices:
                leading_nodes += (
                    preceding if leading_nodes else preceding[title_indices[-1] :]
                )
            node = child
        return [*leading_nodes, node]

    def _dominant_child(self, node: Node) -> Node | None:
        content_children = [child for child in node.children if self._weights[child.at]]
        if not content_children or any(child.tag == "p" for child in content_children):
            return None
        shares = {
            child: self._weights[child.at] / self._weights[node.at]
            for child in content_children
        }
        containers = [
            child for child in content_children if child.tag in CONTAINER_TAGS
        ]
        bodies = [
            child for child in containers if self._n_blocks[child.at] > HEADING_BLOCKS
        ]
        candidates = [child for child in containers if child.tag == "main"]
        candidates += [
            body
            for body in bodies
            if body.at in self._titled and shares[body] >= TITLED
        ]
        candidates += [child for child in containers if shares[child] >= DOMINANT]
        if not candidates:
            return None
        # Siblings of the same kind are sections of one article, so do not select just one of them.
        kinds = [self._kind(child) for child in containers]
        return candidates[0] if kinds.count(self._kind(candidates[0])) == 1 else None

    def _kind(self, node: Node) -> tuple:
        is_anonymous = not node.name and node.tag != "section"
        return node.tag, node.name, is_anonymous and self._slots[node.end - 1]


def _total_text_length(blocks: Iterable[Node]) -> int:
    return sum(len(block.text) for block in blocks)
