"""Detect person names in text using capitalisation and context.

A sequence of capitalised words is a confirmed name if it follows a title, greeting or closing, or
from the first word that is a known given name or appears in an email local part in the text. Any
other sequence is ambiguous: the name starts at its first word that is rarely lowercase in the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Container, Iterator, Sequence
from dataclasses import dataclass

from capweave.llm.pii import names
from capweave.llm.pii.names import GIVEN_NAME_SET, TITLES, regex_alternation

PARTICLES = rf"(?:{regex_alternation(names.PARTICLES)} ){{0,2}}"

_NAME_CONTEXT_PATTERN = rf"\b(?:{regex_alternation(names.GREETINGS)},? |(?i:{regex_alternation(names.CLOSINGS)}),? *\r?\n\s*|name is )"
# Prefilter that matches every text with a name candidate. Written for Arrow's linear-time RE2 engine.
CUE = "|".join(
    [
        rf"(?:\p{{Lu}}\S*\p{{Ll}}[\p{{L}}'’-]*,? |{regex_alternation(TITLES)}\. ?){PARTICLES}\p{{Lu}}",
        rf"{_NAME_CONTEXT_PATTERN}\p{{Lu}}",
        rf"{regex_alternation(map(str.upper, GIVEN_NAME_SET))}[ -]",
    ]
)

_NAME_CONTEXT = re.compile(_NAME_CONTEXT_PATTERN)
_NAME_SEPARATOR = re.compile(f"(?: {PARTICLES})?")
_CAPITALISED = re.compile(
    r"(?<![\w@-])(?![a-z])[^\W\d_]+(?:['’-](?![a-z])[^\W\d_]+)*(?![\w@]|\.\w+@)"
)
_STOP_WORDS = frozenset(map(str.lower, [*names.COMMON_WORDS, *names.GREETINGS]))
_NON_PERSON_WORDS = frozenset(
    [*names.NON_PERSON_WORDS, *names.STREET_TYPES, *names.SPANISH_STREET_TYPES]
)

Word = re.Match[str]


@dataclass(frozen=True)
class NameCandidate:
    """A sequence of capitalised words, lowercased and stripped of initials and particles.

    Words from index ``sure_from`` onwards are a confirmed name. ``openers`` holds the earlier,
    ambiguous words at which the name could also start.
    """

    words: Sequence[str]
    sure_from: int
    openers: Sequence[str]
    gender: str | None

    def name(self, proper_nouns: Container[str]) -> Sequence[str]:
        """Return the words of the name, if any, given which ``openers`` are proper nouns."""
        start = next(
            (i for i, word in enumerate(self.openers) if word in proper_nouns),
            self.sure_from,
        )
        return self.words[start:]


def find_capitalised_words(text: str) -> list[Word]:
    """Return a match for each capitalised word, including internal hyphens and apostrophes."""
    return [word for word in _CAPITALISED.finditer(text) if word[0][0].isupper()]


def find_name_candidates(
    text: str, words: Sequence[Word], local_part_words: Container[str]
) -> Iterator[NameCandidate]:
    """Yield the sequences of capitalised words that are confirmed or possible names."""
    context_ends = {match.end() for match in _NAME_CONTEXT.finditer(text)}
    for start, stop in _find_adjacent_word_ranges(words):
        first = words[start]
        previous = words[start - 1] if start else None
        is_adjacent = previous is not None and _continues_name(previous, first)
        parts = [word[0] for word in words[start:stop] if len(word[0]) > 1]
        has_title = is_adjacent and previous[0] in TITLES
        name_starts = (
            i
            for i, part in enumerate(parts[:-1])
            if _is_name_start(part, local_part_words)
        )
        if has_title or first.start() in context_ends:
            confirmed_start, n_ambiguous = 0, 0
        elif len(first[0]) > 1 and first[0].isupper():
            # In all-caps text, a surname is indistinguishable from any other word.
            in_all_caps = is_adjacent and previous[0].isupper()
            confirmed_start = (
                0 if next(name_starts, None) == 0 and not in_all_caps else len(parts)
            )
            n_ambiguous = 0
        elif (
            len(parts) == 1
            and stop < len(words)
            and _is_surname_first(words[stop - 1], words[stop])
        ):
            parts += [words[stop][0]] if len(words[stop][0]) > 1 else []
            confirmed_start, n_ambiguous = len(parts), 1
        else:
            confirmed_start = next(name_starts, len(parts))
            is_non_person = _is_non_person_name(words, start, stop) or any(
                map(str.isupper, parts)
            )
            n_ambiguous = (
                0 if is_non_person else min(confirmed_start, max(len(parts) - 1, 0))
            )
        if n_ambiguous or confirmed_start < len(parts):
            lowercase_parts = [part.lower() for part in parts]
            gender = TITLES[previous[0]] if has_title and len(parts) > 1 else None
            yield NameCandidate(
                lowercase_parts, confirmed_start, lowercase_parts[:n_ambiguous], gender
            )


def _find_adjacent_word_ranges(words: Sequence[Word]) -> Iterator[tuple[int, int]]:
    """Yield index ranges of adjacent words, split at titles, stop words, street types and repeats."""
    start = 0
    for i, word in enumerate(words):
        extends_range = (
            i > start
            and word[0] != words[i - 1][0]
            and _continues_name(words[i - 1], word)
        )
        is_stop_word = len(word[0]) > 1 and word[0].lower() in _STOP_WORDS
        is_excluded = (
            is_stop_word
            or word[0] in TITLES
            or extends_range
            and word[0] in names.STREET_TYPES
        )
        if is_excluded or not extends_range:
            if start < i:
                yield start, i
            start = i + is_excluded
    if start < len(words):
        yield start, len(words)


def _continues_name(previous: Word, word: Word) -> bool:
    is_abbreviation = len(previous[0]) == 1 or previous[0] in TITLES
    start = previous.end() + (
        is_abbreviation and word.string.startswith(".", previous.end())
    )
    return _NAME_SEPARATOR.fullmatch(word.string, start, word.start()) is not None


def _is_name_start(word: str, local_part_words: Container[str]) -> bool:
    return any(
        part in GIVEN_NAME_SET or part in local_part_words
        for part in word.lower().split("-")
    )


def _is_surname_first(surname: Word, word: Word) -> bool:
    """Check for citation order: a surname, a comma, then a known given name or an initial."""
    is_initial = len(word[0]) == 1 and word.string.startswith(".", word.end())
    has_comma = (
        word.string[surname.end() : word.start()] == ", " and not surname[0].isupper()
    )
    return has_comma and (is_initial or word[0].lower() in GIVEN_NAME_SET)


def _is_non_person_name(words: Sequence[Word], start: int, stop: int) -> bool:
    include_next = stop < len(words) and _continues_name(words[stop - 1], words[stop])
    return any(
        word[0] in _NON_PERSON_WORDS for word in words[start : stop + include_next]
    )
