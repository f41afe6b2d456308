"""Generate keyed surrogates that preserve an entity's type, gender, script and format."""

from __future__ import annotations

import hmac
import ipaddress
import random
import re
import string
import unicodedata
from collections.abc import Mapping, Sequence
from itertools import cycle

from capweave.llm.pii import names
from capweave.llm.pii.entities import (
    LOCAL_PART_WORD,
    OBFUSCATED_AT,
    OBFUSCATED_DOT,
    iban_remainder,
    luhn_remainder,
    parse_name_entity,
)
from capweave.llm.pii.names import regex_alternation

# Number of collisions before the range of possible surrogates is expanded.
ATTEMPTS_PER_LENGTH = 3

# Matches a trunk prefix or a country calling code, trying one digit, then three, then two.
_CALLING_CODE = re.compile(r"[07]|(?:2[1-69]|3[578]|42|5[09]|6[7-9]|8[058]|9[679]).|..")

_LOCAL_PART_TOKEN = re.compile(f"{LOCAL_PART_WORD.pattern}|[a-z0-9]")
_STREET_WORDS = [
    *names.FRENCH_STREET_TYPES,
    *names.SPANISH_STREET_TYPES,
    *names.PARTICLES,
]
_STREET_TOKEN = re.compile(
    rf"(?P<kept>(?:\b{regex_alternation(_STREET_WORDS)}|{regex_alternation(names.GERMAN_STREET_TYPES)}) )"
    r"|(?P<first_digit>\b[0-9])|.",
    re.IGNORECASE,
)


def generate_surrogate(
    key: bytes, kind: str, value: str, gender: str | None = None, attempt: int = 0
) -> str:
    """Generate an entity's surrogate. Without the key, a dictionary attack cannot reverse it."""
    if kind == "given_name":
        return _substitute_given_name(key, value)
    rng = _create_keyed_rng(key, kind, value, attempt)
    expansion = attempt // ATTEMPTS_PER_LENGTH
    match kind:
        case "name":
            return _generate_name(value, gender, expansion, rng)
        case "street":
            return _generate_street_address(value + value[-1] * expansion, rng)
        case "domain":
            return _generate_domain(value, expansion, rng)
        case "phone":
            return f"{rng.randint(200, 999)}{rng.randint(200, 999)}{_randomize_characters('0000', rng)}"
        case "world_phone" | "national_phone":
            code = _CALLING_CODE.match(value)[0]
            return f"{code}{rng.randint(1, 9)}{_randomize_characters(value[len(code) + 1 :], rng)}"
        case "ssn":
            # Real SSNs never start with 9, so use that prefix until collisions force a wider range.
            return (
                _randomize_characters(value, rng)
                if expansion
                else "9" + _randomize_characters(value[1:], rng)
            )
        case "card":
            payload = value[0] + _randomize_characters(value[1:-1], rng)
            return f"{payload}{(luhn_remainder(value) - luhn_remainder(payload + '0')) % 10}"
        case "iban":
            account = _randomize_characters(value[4:].lower(), rng).upper()
            return f"{value[:2]}{98 - iban_remainder(f'{value[:2]}00{account}'):02}{account}"
        case "ipv4":
            # 240.0.0.0/4 is reserved, so use it until collisions force a wider range.
            first_octet = rng.randint(1 if expansion else 240, 254)
            return ".".join(map(str, [first_octet, *rng.randbytes(3)]))
        case "mac":
            # The 02 prefix is locally administered, so it is not assigned to vendors.
            return "02" + rng.randbytes(5).hex()
        case "ipv6":
            return (ipaddress.IPv6Address("2001:db8::") + rng.getrandbits(96)).exploded
    raise ValueError(f"unknown kind of entity: {kind}")


def build_surrogate_email(
    key: bytes, address: str, surrogates: Mapping[tuple[str, str], str]
) -> str:
    """Build an email address from the surrogates of its local-part words and its domain.

    Digits and single letters are permuted, so distinct addresses remain distinct.
    """
    local_part, _, domain = address.rpartition("@")
    seed_parts = *LOCAL_PART_WORD.findall(local_part), domain

    def replace_token(token: re.Match[str]) -> str:
        if len(token[0]) > 1:
            entity, suffix = parse_name_entity(token[0])
            return surrogates[entity[:2]].lower() + suffix
        alphabet = string.digits if token[0].isdigit() else string.ascii_lowercase
        return _next_in_random_cycle(alphabet, token[0], rng)

    rng = _create_keyed_rng(key, "mailbox", *seed_parts)
    return f"{_LOCAL_PART_TOKEN.sub(replace_token, local_part)}@{surrogates['domain', domain]}"


def match_format(original: str, kind: str, surrogate: str) -> str:
    """Format a surrogate to match the punctuation and case of the original mention."""
    if kind == "ipv4":
        return surrogate
    if kind == "email" and (at_match := OBFUSCATED_AT.search(original)):
        formatted = match_format(original.replace(at_match[0], "@"), kind, surrogate)
        return formatted.replace("@", at_match[0])
    if kind == "email" and (dot_match := OBFUSCATED_DOT.search(original)):
        local_part, domain = match_format(
            OBFUSCATED_DOT.sub(".", original), kind, surrogate
        ).split("@")
        return f"{local_part}@{domain.replace('.', dot_match[0])}"
    if kind == "mac" and original.isupper():
        surrogate = surrogate.upper()
    if kind == "ipv6" and len(original) < len(surrogate):
        surrogate = ipaddress.IPv6Address(surrogate).compressed
    is_textual = kind in ("email", "name", "street")
    if kind in ("ipv6", "given_name") or is_textual and original.isupper():
        return surrogate.upper() if original.isupper() else surrogate
    if kind == "email":
        original_words = iter(LOCAL_PART_WORD.findall(original))
        local_part, _, domain = surrogate.partition("@")
        cased = LOCAL_PART_WORD.sub(
            lambda word: _match_case(next(original_words, ""), word[0]), local_part
        )
        return f"{cased}@{domain}"
    if is_textual:
        template = original.ljust(len(surrogate))
        return "".join(
            new.upper() if old.isupper() else new
            for old, new in zip(template, surrogate)
        )
    # Fill from the right to preserve a leading country code, which is not part of the value.
    remaining = list(surrogate)
    return "".join(
        [
            remaining.pop() if remaining and old.isalnum() else old
            for old in original[::-1]
        ]
    )[::-1]


def _create_keyed_rng(key: bytes, *parts: object) -> random.Random:
    return random.Random(
        hmac.digest(key, "\0".join(map(str, parts)).encode(), "sha256")
    )


def _match_case(original: str, word: str) -> str:
    return (
        word.upper()
        if original.isupper()
        else word.title() if original.istitle() else word
    )


def _next_in_random_cycle(
    members: Sequence[str], member: str, rng: random.Random
) -> str:
    """Map ``member`` through a random cyclic permutation, which is one-to-one with no fixed points."""
    shuffled = rng.sample(members, len(members))
    return shuffled[shuffled.index(member) - 1]


def _substitute_given_name(key: bytes, name: str) -> str:
    group, group_names = next(
        item for item in names.GIVEN_NAMES.items() if name in item[1]
    )
    return _next_in_random_cycle(group_names, name, _create_keyed_rng(key, *group))


def _generate_name(
    name: str, gender: str | None, extra_length: int, rng: random.Random
) -> str:
    """Generate a pronounceable name in the same script, ``extra_length`` characters longer.

    The final letter reflects the gender. If no title supplied one, a gendered final vowel is
    preserved. The result is never a known given name.
    """
    script = _get_unicode_script(name[0])
    if script not in names.LETTERS:
        return _randomize_characters(name + name[-1] * extra_length, rng)
    (vowels, consonants), (female_endings, other_endings) = (
        names.LETTERS[script],
        names.LAST_LETTERS[script],
    )
    default_endings = (
        name[-1]
        if len(name) > 3 and name[-1] in names.GENDERED_VOWELS
        else other_endings
    )
    while True:
        reversed_name = rng.choice(
            {"female": female_endings, "male": other_endings}.get(
                gender, default_endings
            )
        )
        alphabets = cycle(
            (consonants, vowels) if reversed_name in vowels else (vowels, consonants)
        )
        reversed_stem = (name[0] * extra_length + name[:-1])[::-1]
        reversed_name += "".join(
            rng.choice(next(alphabets)) if old.isalpha() else old
            for old in reversed_stem
        )
        if reversed_name[::-1] not in names.GIVEN_NAME_SET:
            return reversed_name[::-1]


def _generate_street_address(address: str, rng: random.Random) -> str:
    """Generate a random street name and house number, preserving the street type."""

    def replace_token(token: re.Match[str]) -> str:
        if token["first_digit"]:
            return str(rng.randint(1, 9))
        return token["kept"] or _randomize_characters(token[0], rng)

    return _STREET_TOKEN.sub(replace_token, address)


def _generate_domain(domain: str, extra_length: int, rng: random.Random) -> str:
    """Generate a host under a reserved example domain, so no surrogate is a real email address."""
    name, _, tld = domain.rpartition(".")
    host = _randomize_characters(name.partition(".")[0] + "x" * extra_length, rng)
    return f"{host}.example.{tld if tld in ('org', 'net') else 'com'}"


def _randomize_characters(value: str, rng: random.Random) -> str:
    return "".join(
        rng.choice(_get_replacement_alphabet(character)) for character in value
    )


def _get_replacement_alphabet(character: str) -> str:
    """Return replacements of the same class: digit, or script and (if known) vowel or consonant."""
    if character.isdigit():
        return string.digits
    if not character.isalpha():
        return character
    script = _get_unicode_script(character)
    if script in names.LETTERS:
        vowels, consonants = names.LETTERS[script]
        return (
            vowels
            if unicodedata.normalize("NFD", character)[0] in vowels
            else consonants
        )
    block = map(chr, range(ord(character) & ~0x7F, (ord(character) | 0x7F) + 1))
    return "".join(
        char for char in block if char.isalpha() and _get_unicode_script(char) == script
    ).lower()


def _get_unicode_script(character: str) -> str:
    return unicodedata.name(character, "").partition(" ")[0]
