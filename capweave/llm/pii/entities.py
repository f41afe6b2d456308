"""Detect PII in text and resolve each mention to its canonical entity."""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Container, Iterator, Mapping, Sequence
from typing import NamedTuple

from capweave.llm.pii import people
from capweave.llm.pii.names import (
    FRENCH_STREET_TYPES,
    GERMAN_STREET_TYPES,
    GIVEN_NAME_SET,
    SPANISH_STREET_TYPES,
    STREET_TYPES,
    SURNAME_ENDINGS,
    regex_alternation,
)

# A word in an email's local part. It may be a name, so it is replaced the same way as one.
LOCAL_PART_WORD = re.compile(r"[^\W\d_]{2,}")

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"

# Obfuscations used to hide email addresses from crawlers.
OBFUSCATED_AT = re.compile(r" ?[\[(]at[\])] ?")
OBFUSCATED_DOT = re.compile(r" ?[\[(]dot[\])] ?")
_EMAIL = re.compile(
    rf"(?<![\w.%+-])[.%+-]*(?P<email>\w[\w.%+-]*(?:@|{OBFUSCATED_AT.pattern})"
    rf"(?:[^\W_][\w-]*(?:\.|{OBFUSCATED_DOT.pattern}))+[^\W\d_]{{2,}})"
)
_IPV4 = rf"(?<![0-9]\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.[0-9])"
_CARD = r"[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5}|[0-9]{13,19}"
_SSN = r"[0-9]{3}-[0-9]{2}-[0-9]{4}"
_PHONE = r"(?:\+?1[ .-]?)?(?:\([0-9]{3}\)[ .-]?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}|\+1[0-9]{10}"
# Numbers outside North America have no fixed length, so the match stops where another entity starts.
_INTERNATIONAL_PHONE = (
    rf"\+[2-9](?:(?! (?:{_IPV4}|{_CARD}|{_SSN})\b)\)?[ .-]?\(?[0-9]){{7,14}}"
)
_NUMBER_PATTERNS = {
    "ipv4": _IPV4,
    "mac": r"(?:[0-9A-Fa-f]{2}[:-]){5}[0-9A-Fa-f]{2}(?![:-][0-9A-Fa-f:])",
    "ipv6": r"(?<!:)[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}",
    "iban": r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?",
    "card": _CARD,
    "ssn": _SSN,
    "phone": _PHONE,
    "world_phone": _INTERNATIONAL_PHONE,
    "national_phone": r"0[1-9](?:(?:[ .][0-9]{2}){4}|[0-9]{1,3}[ /-][0-9]{3,4} ?[0-9]{3,4})",
}
_ANY_NUMBER = "|".join(
    f"(?P<{kind}>{pattern})" for kind, pattern in _NUMBER_PATTERNS.items()
)
_NUMBER = re.compile(rf"(?=[0-9A-Za-f+(])(?<!\w)(?:{_ANY_NUMBER})(?!\w)")

_PROPER_NOUN = r"[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]+"
_STREET_NAME = rf"{people.PARTICLES}{_PROPER_NOUN}(?:[ -]{_PROPER_NOUN}){{0,2}}"
_GERMAN_STREET_TYPE = regex_alternation(
    [*GERMAN_STREET_TYPES, *(f" {word.title()}" for word in GERMAN_STREET_TYPES)]
)
# A trailing house number must not be the start of a longer number.
_TRAILING_HOUSE_NUMBER = r"[0-9]{1,4}[a-z]?(?!\w|[ .,:/-][0-9])"
_STREET_PATTERNS = (
    rf"[0-9]{{1,5}}(?: {_PROPER_NOUN}){{1,3}}(?= {regex_alternation(STREET_TYPES)}\b)",
    rf"[0-9]{{1,4}},? (?i:{regex_alternation(FRENCH_STREET_TYPES)}) {_STREET_NAME}\b",
    rf"{regex_alternation(SPANISH_STREET_TYPES)} {_STREET_NAME},? {_TRAILING_HOUSE_NUMBER}",
    rf"{_PROPER_NOUN}{_GERMAN_STREET_TYPE} {_TRAILING_HOUSE_NUMBER}",
)
_STREET = re.compile(rf"(?=[0-9A-ZÀ-Þ])\b(?:{'|'.join(_STREET_PATTERNS)})")
_UNHYPHENATED = re.compile("[^-]+")

# Matches every text that contains a mention. It is compatible with a linear-time regex engine, so
# most texts can skip the patterns above.
PREFILTER_PATTERN = "|".join(
    [
        r"@|at[\])]|(?:[0-9][ .()-]{0,3}){4}|[A-Z]{2}[0-9]{2}",
        r"[0-9A-Fa-f](?:::?|-[0-9A-Fa-f]{2}-)[0-9A-Fa-f]",
        people.CUE,
        rf" {regex_alternation(STREET_TYPES)}\b|{regex_alternation(SPANISH_STREET_TYPES)} ",
        rf"[0-9],? (?i:{regex_alternation(FRENCH_STREET_TYPES)}) |(?i:{regex_alternation(GERMAN_STREET_TYPES)}) [0-9]",
    ]
)


class Entity(NamedTuple):
    """A PII value that maps to one surrogate, with its gender if the text indicates one."""

    kind: str
    value: str
    gender: str | None = None


class Mention(NamedTuple):
    """A text span containing PII. Mentions of the same entity share ``kind`` and ``value``."""

    start: int
    end: int
    kind: str
    value: str
    gender: str | None = None

    def entities(self) -> list[Entity]:
        """Return the entities in this mention.

        An email is split into names and a domain, so its surrogate is consistent with its owner's.
        """
        if self.kind != "email":
            return [Entity(*self[2:])]
        domain = Entity("domain", self.value.rpartition("@")[2])
        return [
            *(parse_name_entity(word)[0] for word in _extract_local_part_words([self])),
            domain,
        ]


def parse_name_entity(word: str) -> tuple[Entity, str]:
    """Return the entity for a lowercase name part, and the suffix that its surrogate preserves."""
    if word in GIVEN_NAME_SET:
        return Entity("given_name", word.capitalize()), ""
    suffix = next(
        (ending for ending in SURNAME_ENDINGS if word.endswith(ending, 2)), ""
    )
    return Entity("name", word.removesuffix(suffix)), suffix


def find_mentions(text: str, proper_nouns: Container[str] = ()) -> list[Mention]:
    """Return all mentions in order, resolving overlaps by earliest start, then longest span.

    ``proper_nouns`` holds the ambiguous leading words (see ``extract_entities``) that are known not
    to be common words.
    """
    mentions: list[Mention] = []
    for mention in sorted(
        _find_candidate_mentions(text, proper_nouns)[0], key=lambda m: (m.start, -m.end)
    ):
        if not mentions or mention.start >= mentions[-1].end:
            mentions.append(mention)
    return mentions


def extract_entities(text: str) -> tuple[list[Entity], list[str]]:
    """Return the text's distinct candidate entities and its ambiguous leading words.

    An ambiguous leading word starts a name unless it is a common word. These are lowercased.
    """
    mentions, ambiguous_words = _find_candidate_mentions(text, None)
    entities = (entity for mention in mentions for entity in mention.entities())
    return [*dict.fromkeys(entities)], sorted(ambiguous_words)


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum, which is 0 for a card number with a valid check digit."""
    weighted = (int(digit) << (idx % 2) for idx, digit in enumerate(reversed(digits)))
    return sum(value // 10 + value % 10 for value in weighted) % 10


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for an IBAN with valid check digits."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _find_candidate_mentions(
    text: str, proper_nouns: Container[str] | None
) -> tuple[list[Mention], set[str]]:
    """Return possibly overlapping mentions and the ambiguous leading words.

    If ``proper_nouns`` is None, all ambiguous leading words are treated as proper nouns.
    """
    addresses = list(_find_street_addresses(text))
    words = people.find_capitalised_words(text)
    local_part_words = set(_extract_local_part_words(addresses))
    candidates = list(people.find_name_candidates(text, words, local_part_words))
    ambiguous_words = {word for candidate in candidates for word in candidate.openers}
    name_parts = _collect_name_parts(
        candidates,
        ambiguous_words if proper_nouns is None else proper_nouns,
        local_part_words,
    )
    return [
        *addresses,
        *_numbers(text),
        *_find_name_mentions(words, name_parts),
    ], ambiguous_words


def _find_street_addresses(text: str) -> Iterator[Mention]:
    for match in (
        _EMAIL.finditer(text) if "@" in text or "at]" in text or "at)" in text else ()
    ):
        email = OBFUSCATED_DOT.sub(".", OBFUSCATED_AT.sub("@", match["email"]))
        yield Mention(*match.span("email"), "email", email.lower())
    for match in _STREET.finditer(text):
        yield Mention(*match.span(), "street", match[0].lower())


def _numbers(text: str) -> Iterator[Mention]:
    for match in _NUMBER.finditer(text):
        kind, raw = match.lastgroup, match[0]
        # Only the checksum can determine where a space-separated IBAN ends.
        while kind == "iban" and raw.count(" ") > 3 and not _canonicalize(kind, raw):
            raw = raw.rpartition(" ")[0]
        if value := _canonicalize(kind, raw):
            yield Mention(match.start(), match.start() + len(raw), kind, value)


def _canonicalize(kind: str, raw: str) -> str | None:
    """Return the value in canonical form, or None if it fails validation for ``kind``."""
    stripped = "".join(filter(str.isalnum, raw))
    if kind == "ipv4":
        return ".".join(str(int(octet)) for octet in raw.split("."))
    if kind == "ipv6":
        try:
            return None if stripped.isalpha() else ipaddress.IPv6Address(raw).exploded
        except ValueError:
            return None
    if kind == "mac":
        # Six hyphenated decimal numbers are more likely a timestamp or a lottery draw.
        return None if stripped.isdigit() and "-" in raw else stripped.lower()
    if kind == "iban":
        return stripped if iban_remainder(stripped) == 1 else None
    if kind == "card":
        # Accept 16-digit numbers even if mistyped. Other lengths give too many false positives.
        is_valid = stripped[0] in "3456" and luhn_remainder(stripped) == 0
        return stripped if is_valid or len(stripped) == 16 else None
    return stripped[-10:] if kind == "phone" else stripped


def _extract_local_part_words(mentions: Sequence[Mention]) -> list[str]:
    local_parts = (
        mention.value.rpartition("@")[0]
        for mention in mentions
        if mention.kind == "email"
    )
    return [
        word
        for local_part in local_parts
        for word in LOCAL_PART_WORD.findall(local_part)
    ]


def _collect_name_parts(
    candidates: Sequence[people.NameCandidate],
    proper_nouns: Container[str],
    local_part_words: set[str],
) -> dict[str, str | None]:
    """Return the name parts to replace, each with its gender if it directly follows a title.

    Known given names are used as surrogates for one another, so if one is replaced, all must be.
    Otherwise, two people could end up with the same name.
    """
    genders: dict[str, str | None] = {}
    for candidate in candidates:
        for idx, word in enumerate(candidate.name(proper_nouns)):
            for part in word.split("-"):
                genders[part] = genders.get(part) or (None if idx else candidate.gender)
    has_known_given_name = not GIVEN_NAME_SET.isdisjoint([*genders, *local_part_words])
    return dict.fromkeys(GIVEN_NAME_SET) | genders if has_known_given_name else genders


def _find_name_mentions(
    words: Sequence[people.Word], name_parts: Mapping[str, str | None]
) -> Iterator[Mention]:
    """Yield a mention for every occurrence of a name part."""
    for word in words if name_parts else ():
        for match in _UNHYPHENATED.finditer(word.string, *word.span()):
            if (part := match[0].lower()) in name_parts:
                (kind, value, _), suffix = parse_name_entity(part)
                yield Mention(
                    match.start(),
                    match.end() - len(suffix),
                    kind,
                    value,
                    name_parts[part],
                )
