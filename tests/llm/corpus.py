"""Synthetic test corpus: prose built from random syllables, low-quality text and edge cases."""

from __future__ import annotations

import random
import re
import string
from itertools import combinations

SYLLABLES = (
    "ba co de fi gu ha jo ki lu me no pa qui ra se ti vo wa xe zu an er in on".split()
)
ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

BLANK_TEXTS = [None, "", " \t\n\x0b\x0c\r"]
EDGE_CASE_TEXTS = [
    *BLANK_TEXTS,
    "one",
    "a\u00a0b\x1fc\x00d",
    "😀 Ünï ΣΑΣ 漢字",
    "x" * 300_000,
]


class TextGenerator(random.Random):
    def word(self) -> str:
        return "".join(self.choices(SYLLABLES, k=self.randint(1, 4)))

    def words(self, count: int) -> list[str]:
        return [self.word() for _ in range(count)]

    def sentence(self) -> str:
        return " ".join(self.words(self.randint(6, 16))).capitalize() + "."

    def paragraph(self) -> str:
        return " ".join(self.sentence() for _ in range(self.randint(3, 5)))

    def prose(self) -> str:
        return "\n".join(self.paragraph() for _ in range(self.randint(3, 6)))

    def junk(self) -> str:
        words = self.words(self.randint(60, 150))
        styles = [
            " ".join(f"{word.upper()}!!" for word in words),
            " ".join(word + self.choice("#$%&*") * 3 for word in words),
            " | ".join(words),
        ]
        return self.choice(styles)

    def edited(self, words: list[str], n_edits: int) -> list[str]:
        edited_words = list(words)
        for i in self.sample(range(len(words)), n_edits):
            edited_words[i] = f"{self.word()}{self.randrange(10**6)}"
        return edited_words


def make_labelled_corpus(count: int, seed: int = 0) -> list[tuple[int, str, int]]:
    """Generate (id, text, quality label) rows, a quarter of which are low quality."""
    generator = TextGenerator(seed)
    return [
        (n, generator.prose() if n % 4 else generator.junk(), int(n % 4 > 0))
        for n in range(count)
    ]


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_duplicate_groups(rows, shingle_size, threshold_pct=80):
    """Group near-duplicates into connected components by pairwise Jaccard similarity.

    Return (id, shingle count, smallest id in the component, is canonical) for each document,
    where the canonical document is the one with the smallest id.
    """
    shingles = {}
    for doc_id, text in rows:
        words = split_on_whitespace((text or "").translate(ASCII_LOWERCASE_MAP))
        starts = range(max(len(words) - shingle_size, 0) + 1) if words else ()
        shingles[doc_id] = {tuple(words[i : i + shingle_size]) for i in starts}
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            groups.update(dict.fromkeys(merged := groups[a] | groups[b], merged))
    return [
        (n, len(shingles[n]), min(groups[n]), min(groups[n]) == n) for n in shingles
    ]
