"""Tests for secret scanning. All credentials are synthetic."""

from __future__ import annotations

import random
import re
import string

import pytest

from capweave.llm.secret_model import generate_labelled_samples, train_secret_model
from capweave.llm.secret_scan import with_secret_spans
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator
from tests.support import get_physical_plan, table

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
IDENTIFIERS = """
    getAccountBalanceById MAX_CONNECTION_POOL_SIZE test_parse_invalid_header_2 internationalization
    AbstractSingletonProxyFactoryBean /usr/local/share/applications content-security-policy
    Donaudampfschifffahrtsgesellschaft XMLHttpRequestEventTarget snapshot_2021_03_15_final
    counterrevolutionaries convertToBase64String NSUserDefaultsDidChange libboost_filesystem
""".split()


@pytest.fixture(scope="module")
def model(spark):
    generator = TextGenerator(0)
    docs = table(
        spark, "text string", [(generator.prose(),) for _ in range(50)] + [(None,)]
    )
    return train_secret_model(generate_labelled_samples(docs))


def scan(spark, model, texts):
    docs = table(
        spark, "text string, secrets int, token int", [(text, 1, 2) for text in texts]
    )
    scanned = with_secret_spans(docs.repartitionByRange(1, "token"), model)
    assert not re.search("Python|Arrow", get_physical_plan(scanned))
    spans_by_text = {
        row.text: [tuple(span) for span in row.secrets] for row in scanned.collect()
    }
    return [spans_by_text[text] for text in texts]


def reference_spans(text):
    patterns = [
        (f"(?ai){ASSIGNMENT_PATTERN}", 2, 12),
        ("AKIA[A-Z0-9]+", 0, 18),
        ("[0-9a-f]+", 0, 16),
    ]
    spans = [
        (match.start(), kind, match.end(), match.start(group))
        for kind, (pattern, group, min_length) in enumerate(patterns)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    kinds = ("assign", "access", "hex")
    return [
        (kinds[kind], start, end, value_start)
        for start, kind, end, value_start in sorted(spans)
    ]


def test_known_pattern_spans_match_regex_reference(spark, model):
    fragments = [
        "token",
        "API_key",
        "apikey",
        "Passwd",
        "secret",
        "ſecret",
        " = ",
        ":",
        '"',
        "'",
        " ",
    ]
    fragments += [
        "AKIA",
        "ABCDEFG1234567",
        "0123456789abcdef",
        "beef",
        "😀",
        "é",
        "\n",
        "x.y-z/=",
        "=",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(400)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=secret = 0123456789abcdef",
        "😀 deadbeefdeadbeef " * 5_000,
    ]
    for text, spans in zip(texts, scan(spark, model, texts)):
        assert [span for span in spans if span[0] != "random"] == reference_spans(text)
        assert [span[1] for span in spans] == sorted(span[1] for span in spans)


def test_detects_unseen_random_strings_and_ignores_identifiers(spark, model):
    rng = random.Random(2)
    alphabets = [
        string.ascii_letters + string.digits + extra for extra in ("", "+/", "-_")
    ]
    alphabets += [string.ascii_uppercase + "234567", "0123456789ABCDEF"]
    secrets = [
        "".join(rng.choices(alphabet, k=rng.randint(24, 48)))
        for alphabet in alphabets * 40
    ]
    results = scan(
        spark, model, [f"é ({secret}) x" for secret in secrets] + IDENTIFIERS
    )
    hits = [
        ("random", 3, 3 + len(secret), 3) in spans
        for secret, spans in zip(secrets, results)
    ]
    assert sum(hits) >= 0.95 * len(secrets)
    assert results[len(secrets) :] == [[]] * len(IDENTIFIERS)


def test_ignores_prose_and_does_not_duplicate_pattern_spans(spark, model):
    secret = "q8Zr0XvK3mPw7LtB5nYc1HdG"
    prose_spans, assignment_spans = scan(
        spark, model, [TextGenerator(9).prose(), f"password: {secret}"]
    )
    assert prose_spans == [] and assignment_spans == [("assign", 0, 34, 10)]


def test_model_learns_from_custom_samples(spark):
    samples = [
        ("xyxyxyxy", True),
        ("xxyyxxyy", False),
        (None, True),
        ("xyxy", None),
    ] * 50
    custom_model = train_secret_model(
        table(spark, "token string, is_random boolean", samples)
    )
    assert scan(spark, custom_model, ["xy" * 30, "xxyy" * 15]) == [
        [("random", 0, 60, 0)],
        [],
    ]


def test_handles_empty_input(spark):
    docs = table(spark, "text string", [])
    assert with_secret_spans(
        docs, train_secret_model(generate_labelled_samples(docs))
    ).isEmpty()
    assert not any(
        train_secret_model(generate_labelled_samples(docs).limit(0)).log_ratios
    )
