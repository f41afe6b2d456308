"""Single-pass HTML tokenizer that tolerates malformed markup.

The standard library's parser takes quadratic time on unclosed tags, which occur in web crawl data.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

# Elements whose content is neither markup nor page text.
RAW_TEXT_TAGS = ("iframe", "script", "style", "textarea", "title")

# As in a browser, an unclosed comment, tag or quote extends to the end of the page.
_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"?|=\s*'[^']*'?|=)*)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*>?)",
    re.DOTALL,
)
_RAW_TEXT_END = {
    name: re.compile(rf"</{name}(?![^\s/>])|\Z", re.IGNORECASE)
    for name in RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|(\S*)))?""")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


class Tag(NamedTuple):
    """A start or end tag. ``rest`` is the raw text between its name and closing bracket."""

    name: str
    closes: bool
    rest: str

    def attributes(self) -> dict[str, str]:
        """Return decoded attribute values by lowercase name, keeping the first of any duplicates."""
        matches = reversed(_ATTRIBUTE.findall(self.rest))
        return {
            name.lower(): _decode("".join(value)).strip() for name, *value in matches
        }


def tokenize_markup(markup: str) -> Iterator[Tag | str]:
    """Yield tags and the decoded text between them, skipping comments and raw text content."""
    pos = 0
    while match := _MARKUP.search(markup, pos):
        if match.start() > pos:
            yield _decode(markup[pos : match.start()])
        pos = match.end()
        if match[2]:
            tag = Tag(match[2].lower(), bool(match[1]), match[3])
            yield tag
            if tag.closes:
                continue
            if tag.rest == "/" or tag.rest.endswith((" /", '"/', "'/")):
                yield Tag(tag.name, True, "")
            elif tag.name in _RAW_TEXT_END:
                pos = _RAW_TEXT_END[tag.name].search(markup, pos).start()
    yield _decode(markup[pos:])


def _decode(text: str) -> str:
    return html.unescape(_OVERLONG_REFERENCE.sub("�", text)) if "&" in text else text
