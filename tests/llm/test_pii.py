"""Tests for replacing PII with surrogates. All names, addresses and numbers are synthetic."""

from __future__ import annotations

import random
import re
from statistics import mean
from unittest import mock

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from capweave.llm.pii.entities import (
    PREFILTER_PATTERN,
    find_mentions,
    iban_remainder,
    luhn_remainder,
    extract_entities,
)
from capweave.llm.pii.names import GIVEN_NAME_SET, GIVEN_NAMES
from capweave.llm.pii.rewriting import assign_surrogates, replace_personal_data
from capweave.llm.pii.surrogates import (
    ATTEMPTS_PER_LENGTH,
    build_surrogate_email,
    generate_surrogate,
    match_format,
)
from capweave.sources import scratch
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator
from tests.support import assert_rows_equal, table

KEY = b"made-up test key"
REPLACEMENT_PATTERNS = {
    "Jo.Doe7@mail.acme.org": r"[A-Z][a-z]\.[A-Z][a-z]{2}\d@[a-z]{4}\.example\.org",
    "ÉLISE@ACME.FR": r"[A-Z]{5}@[A-Z]{4}\.EXAMPLE\.COM",
    "+1 (415) 555-0132": r"\+1 \([2-9]\d\d\) [2-9]\d\d-\d{4}",
    "+49 30 901820": r"\+49 [1-9]\d \d{6}",
    "4111-1111-1111-1111": r"4\d{3}(-\d{4}){3}",
    "9807915762804491": r"9\d{15}",
    "078-05-1120": r"9\d\d-\d\d-\d{4}",
    "DE89 3704 0044 0532 0130 00": r"DE\d\d( \d{4}){4} \d\d",
    "020 7946 0958": r"0[1-9]\d \d{4} \d{4}",
    "12 Old Mill Road": r"[1-9]\d [A-Z][a-z]{2} [A-Z][a-z]{3} Road",
    "192.0.2.17": r"2[45]\d(\.\d{1,3}){3}",
    "2a02:1810::9c1f": r"2001:db8:[0-9a-f:]+",
    "Mühlenstraße 12a": r"[A-Z][a-z]{5}straße [1-9]\d[a-z]",
    "Berliner Str. 5": r"[A-Z][a-z]{7} Str\. [1-9]",
    "Calle de la Luna, 40": r"Calle de la [A-Z][a-z]{3}, [1-9]\d",
    "Jo [at] acme [dot] org": r"[A-Z][a-z] \[at\] [a-z]{4} \[dot\] example \[dot\] org",
    "8, rue des Érables": r"[1-9], rue des [A-Z][a-z]{6}",
    "00:1A:2B:3C:4D:5E": r"02(:[0-9A-F]{2}){5}",
    "aa-bb-cc-dd-ee-0f": r"02(-[0-9a-f]{2}){5}",
}
NAME_CASES = {
    "John F. Holloway spoke": "John Holloway",
    "Dr. J.R. Quist spoke": "Quist",
    "John Fenwick Holloway spoke": "John Fenwick Holloway",
    "Hans von der Quist kam. Quist ging": "Hans Quist Quist",
    "Anna-Lena Quist-Holloway, or just Holloway": "Anna Lena Quist Holloway Holloway",
    "signed JOHN HOLLOWAY, for Holloway": "JOHN HOLLOWAY Holloway",
    "JOHN FENWICK OSRIC HOLLOWAY signed": "JOHN FENWICK OSRIC HOLLOWAY",
    "Dear Osric, well met. Best regards,\nTamlin Quist": "Osric Tamlin Quist",
    "Ask Maria Quist. Then Go": "Maria Quist",
    "Maria Zelda Fenwick Quist spoke. Quist left": "Maria Zelda Fenwick Quist Quist",
    "Dr. A. B. C. D. E. Quist spoke": "Quist",
    "John Bruno Fenwick Osric Tamlin Wendel de la Quist Holloway spoke": (
        "John Bruno Fenwick Osric Tamlin Wendel Quist Holloway"
    ),
}
PII_FREE_TEXTS = [
    "Version 2.0 of 1999-12-31 costs 1,250.50 at 12:30:45, see 1.2.3.4.5 or 999.1.1.1.",
    "Order 1700000000000 and hash 1234567890123456abcdef; write to @team about std::vec::Vec.",
    "Anna went to New York. Paul Paul Paul said so, Dr and all.",
    "WE SAW PAUL TODAY. ANNA IS NOT HERE. The draw was 04-11-23-31-38-45, in 2 Steps.",
    "Released under the Apache License, Version 2.0.",
    "Ein Umweg 3,5 km lang; look (at) this. On the Plaza Mayor we met.",
]


def run_pii_replacement(spark, texts, key=KEY):
    docs = table(spark, "n int, text string", list(enumerate(texts)))
    return [row.text for row in sorted(replace_personal_data(docs, key).collect())]


def test_surrogates_preserve_type_and_format(spark):
    results = run_pii_replacement(
        spark, [f"See {value}, please." for value in REPLACEMENT_PATTERNS]
    )
    surrogates = dict(zip(REPLACEMENT_PATTERNS, (text[4:-9] for text in results)))
    for (value, pattern), text in zip(REPLACEMENT_PATTERNS.items(), results):
        assert value not in text and re.fullmatch(
            f"See {pattern}, please\\.", text
        ), text
    assert luhn_remainder(surrogates["4111-1111-1111-1111"].replace("-", "")) == 0
    assert (
        iban_remainder(surrogates["DE89 3704 0044 0532 0130 00"].replace(" ", "")) == 1
    )


def test_name_surrogates_preserve_gender_script_and_coreference(spark):
    english, russian, greek, repeated = run_pii_replacement(
        spark,
        [
            "Maria Holloway met Dr. Quist and John Holloway . HOLLOWAY thanked Maria",
            "Иван Петров и Ольга Петрова",
            "Νικόλαος Παππάς Mrs Holloway",
            "John Holloway",
        ],
    )
    (
        maria,
        holloway,
        _,
        title,
        quist,
        _,
        john,
        holloway_repeat,
        _,
        holloway_upper,
        _,
        maria_repeat,
    ) = english.split()
    assert maria == maria_repeat != "Maria" and maria in GIVEN_NAMES["latin", "female"]
    assert john != "John" and john in GIVEN_NAMES["latin", "male"]
    assert (
        holloway
        == holloway_repeat
        == holloway_upper.capitalize()
        == greek.split()[-1]
        != "Holloway"
    )
    assert (
        title == "Dr." and quist not in ("Quist", holloway) and holloway_upper.isupper()
    )
    assert repeated == f"{john} {holloway}"
    male_name, male_surname, _, female_name, female_surname = russian.split()
    assert (
        male_name in GIVEN_NAMES["cyrillic", "male"]
        and female_name in GIVEN_NAMES["cyrillic", "female"]
    )
    assert (
        re.fullmatch("[А-Я][а-я]{3}ов", male_surname)
        and female_surname == male_surname + "а" != "Петрова"
    )
    assert re.fullmatch(r"[Α-ώ]+ [Α-ώ]+ Mrs \w+", greek) and "Παππάς" not in greek


@pytest.mark.usefixtures("as_if_huge")
def test_surrogates_are_consistent_across_formats_and_vary_by_key(spark):
    texts = ["+1 (415) 555-0132", "415.555.0132", "415.555.0133"] + ["a@b.org"] * 50
    first, second, other, *emails = run_pii_replacement(spark, texts)
    assert (
        re.sub(r"\D", "", first) == "1" + re.sub(r"\D", "", second) and second != other
    )
    assert len(set(emails)) == 1
    assert (
        run_pii_replacement(spark, texts[:1])
        == [first]
        != run_pii_replacement(spark, texts[:1], b"another")
    )


def test_retries_collisions_until_surrogates_are_unique(spark):
    rows = [
        ("name", consonant + vowel) for consonant in "bcdfghjklmnp" for vowel in "aeiou"
    ]
    assert len({generate_surrogate(KEY, *entity) for entity in rows}) < len(rows)
    entities = table(spark, "kind string, value string, gender string", rows * 2)
    assigned = {
        row.value: row.surrogate for row in assign_surrogates(entities, KEY).collect()
    }
    assert len(set(assigned.values())) == len(rows)
    assert not set(assigned.values()) & set(assigned)

    expected, used = {}, set(assigned)
    for attempt in range(60):
        for value in sorted(assigned.keys() - expected.keys()):
            if (
                candidate := generate_surrogate(KEY, "name", value, None, attempt)
            ) not in used:
                expected[value] = candidate
                used.add(candidate)
    assert assigned == expected


def test_detects_unlisted_names_from_context_and_ignores_common_words(spark):
    given_names = "Ansgar Wenxiu Olufemi Ragnhild Tamsin Idris Yevgenia Kwabena Saoirse Björn".split()
    family_names = "Brown Okonkwo Zhang O'Dwyer McAllister Lindqvist Baker Haddad Novák Green".split()
    templates = [
        "{g} {f} met the board.",
        "Apparently {g} {f} had left.",
        "We asked {g} van {f} about it.",
        "{f}, {g[0]}. wrote the report.",
        "From: {g} {f} <office@acme.org>",
        "Hello {g}, how are you?",
    ]
    clean_texts = [
        "Apparently Quarterly Results were good, and apparently quarterly results matter.",
        "The Green Valley Bank opened in New Zealand on Monday Morning.",
        "Brown Bread is what the baker calls brown bread, apparently.",
        "Read Getting Started first; we read that getting started is easy.",
    ] * 10
    rng = random.Random(0)
    people = [(rng.choice(given_names), rng.choice(family_names)) for _ in range(120)]
    texts = [templates[n % 6].format(g=g, f=f) for n, (g, f) in enumerate(people)]
    results = run_pii_replacement(spark, texts + clean_texts)

    assert GIVEN_NAME_SET.isdisjoint(map(str.lower, given_names))
    assert (
        mean(g not in text and f not in text for (g, f), text in zip(people, results))
        >= 0.95
    )
    assert all(text.startswith("Apparently ") for text in results[1:120:6])
    assert results[120:] == clean_texts


def test_name_surrogates_are_distinct_and_consistent_with_gender_and_email(spark):
    john_surrogate = generate_surrogate(KEY, "given_name", "John")
    call_text, email_text, standalone_email, titled_names = run_pii_replacement(
        spark,
        [
            f"John Quist phoned {john_surrogate} . Later John thanked {john_surrogate}",
            "Osric Quist <osric.quist@acme.org> John.Quist7@acme.org",
            "osric.quist@acme.org",
            "Mrs. Ragnhild Quist and Mr. Kwabena Quist",
        ],
    )
    john, quist, _, callee, _, later, john_repeat, _, callee_repeat = call_text.split()
    assert john == john_repeat != callee == callee_repeat and later == "Later"
    osric, _, osric_email, john_email = email_text.split()
    assert osric_email == f"<{standalone_email}>" and standalone_email.startswith(
        f"{osric}.{quist}@".lower()
    )
    assert re.match(rf"{john}\.{quist}[0-689]@", john_email)
    female_name, male_name = titled_names.split()[1::4]
    assert (
        re.fullmatch("(?i)([^aeiou][aeiou]){3}[^aeiou]a", female_name)
        and male_name[-1] not in "aeiou"
    )


def test_no_pii_remains_in_scratch_space(spark, tmp_path):
    with mock.patch.object(scratch, "scratch_root", lambda _: str(tmp_path)):
        run_pii_replacement(spark, ["Osric Quist <a@b.org>"])
    stored = str(
        [pq.read_table(part).to_pylist() for part in tmp_path.rglob("part-*.parquet")]
    )
    assert "example.org" in stored and "quist" not in stored.lower()


def test_given_names_are_permuted_within_their_lists():
    for names in GIVEN_NAMES.values():
        surrogates = [generate_surrogate(KEY, "given_name", name) for name in names]
        assert sorted(surrogates) == sorted(names) and all(
            a != b for a, b in zip(surrogates, names)
        )


def test_adjacent_entities_are_detected_separately_and_match_prefilter():
    text = " ".join(REPLACEMENT_PATTERNS)
    expected_mentions = [value.removesuffix(" Road") for value in REPLACEMENT_PATTERNS]
    assert [
        text[start:end] for start, end, *_ in find_mentions(text)
    ] == expected_mentions
    assert find_mentions("BE68 5390 0754 7034 SWIFT BE68 5390 0754 7034 12")[1][:2] == (
        26,
        45,
    )
    assert all(
        pc.match_substring_regex(
            [*REPLACEMENT_PATTERNS, *NAME_CASES, "Mr. Ünal", "Анна Ким"],
            PREFILTER_PATTERN,
        ).to_pylist()
    )


@pytest.mark.parametrize("text", NAME_CASES)
def test_detects_all_name_parts(text):
    assert [text[start:end] for start, end, *_ in find_mentions(text)] == NAME_CASES[
        text
    ].split()


def test_detects_all_names_in_a_very_long_sequence():
    assert len(find_mentions("Maria John " * 20_000 + "Zelda Fenwick Quist")) == 40_003


def test_unlisted_name_surrogate_preserves_final_vowel():
    assert re.fullmatch("[a-z]{4}a", generate_surrogate(KEY, "name", "zelda"))
    assert re.fullmatch("[a-z]{4}o", generate_surrogate(KEY, "name", "bruno"))


def test_ssn_surrogates_leave_reserved_range_after_repeated_collisions():
    attempts = range(ATTEMPTS_PER_LENGTH, 30)
    assert (
        len(
            {
                generate_surrogate(KEY, "ssn", "078051120", attempt=n)[0]
                for n in attempts
            }
        )
        > 1
    )


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            " ".join([*REPLACEMENT_PATTERNS, *NAME_CASES, *PII_FREE_TEXTS]).split()
        ),
        max_size=6,
    )
)
def test_every_mention_matches_prefilter_and_can_be_replaced(words):
    text = " ".join(words)
    entities, sentence_starters = extract_entities(text)
    surrogates = {entity[:2]: generate_surrogate(KEY, *entity) for entity in entities}
    for start, end, kind, value, _ in find_mentions(text) + find_mentions(
        text, sentence_starters
    ):
        assert pc.match_substring_regex(pa.scalar(text), PREFILTER_PATTERN).as_py()
        surrogate = (
            build_surrogate_email(KEY, value, surrogates)
            if kind == "email"
            else surrogates[kind, value]
        )
        assert match_format(text[start:end], kind, surrogate)


def test_pii_free_and_edge_case_texts_are_unchanged(spark):
    texts = [
        *PII_FREE_TEXTS,
        *EDGE_CASE_TEXTS,
        *PII_FREE_TEXTS,
        TextGenerator(0).prose(),
        "a.b" * 50_000 + "@",
        "1 " * 50_000,
    ]
    docs = table(
        spark, "text string, n_replaced string, kind int", [(t, "x", 1) for t in texts]
    )
    assert_rows_equal(
        replace_personal_data(docs, KEY), [(text, 0, 1) for text in texts]
    )
    assert replace_personal_data(docs.limit(0), KEY).isEmpty()


def test_replaces_pii_at_end_of_long_text_and_preserves_other_columns(spark):
    text = "filler " * 100_000 + "a@b.org and a@b.org"
    docs = table(spark, "value int, text string, kind int", [(None, text, 2)] * 2)
    rows = replace_personal_data(docs, KEY).collect()
    assert [(row.value, row.kind, row.n_replaced) for row in rows] == [(None, 2, 2)] * 2
    assert (
        rows[0].text.startswith("filler " * 100_000) and "a@b.org" not in rows[0].text
    )
