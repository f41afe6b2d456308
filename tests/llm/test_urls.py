"""Tests for URL rules and block propagation through redirects and canonical links."""

from __future__ import annotations

import random
from itertools import product

import pytest

from capweave.llm import urls
from capweave.llm.jobs import URL_RULES
from capweave.llm.urls import ALLOW, BLOCK
from tests.support import assert_rows_equal, table

ALIASES_SCHEMA = "url string, target string"


def apply_url_rules(spark, page_urls, aliases=(), rules=URL_RULES):
    pages = table(
        spark, "url string, rule int, node int", [(url, 1, 2) for url in page_urls]
    )
    edges = table(spark, ALIASES_SCHEMA, aliases)
    return urls.with_url_verdict(pages, urls.build_rule_table(spark, rules), edges)


@pytest.mark.usefixtures("either_size")
def test_longest_matching_rule_takes_precedence(spark):
    expected = [
        (
            "https://a.EXAMPLE.org/en/12?x#y",
            "a.example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        ("https://example.org/en/21", "example.org", "/en/21", "org/", ALLOW),
        ("https://myexample.org/es/", "myexample.org", "/es/", "org/", ALLOW),
        ("https://example.org/ES/", "example.org", "/ES/", "org/", ALLOW),
        *[("x://com/de/1", "com", "/de/1", "com/de/", BLOCK)] * 2,
        ("http://É.com/de", "É.com", "/de", None, ALLOW),
        ("http://example.org?u=http://b.com/de/", "example.org", "", None, ALLOW),
        ("http://a.com#/de/", "a.com", "", None, ALLOW),
        (
            "http://a.com/de/\n" + "x" * 99_999,
            "a.com",
            "/de/\n" + "x" * 99_999,
            "com/de/",
            BLOCK,
        ),
        *((url, "", "", None, ALLOW) for url in (None, "", "a.com/de/", "://")),
    ]
    result = apply_url_rules(spark, [row[0] for row in expected])
    assert_rows_equal(result.select("url", "host", "path", "rule", "verdict"), expected)


def test_random_rules_and_aliases_match_python_reference(spark):
    rng = random.Random(0)
    hosts = ["a.org", "b.a.org", "ba.org", "a.net", "c.net"]
    paths = ["/", "/x", "/x/1", "/y/2"]
    pages = [
        f"http://{host}{path}?n={n}"
        for host, path, n in product(hosts, paths, range(6))
    ]
    patterns = rng.sample(list(product([*hosts, "org"], paths[1:])), 7)
    rules = [(rng.choice([ALLOW, BLOCK, BLOCK]), *pattern) for pattern in patterns]
    aliases = [tuple(rng.sample(pages, 2)) for _ in range(70)]

    def get_direct_verdict(url):
        host, path = url.removeprefix("http://").split("/", 1)
        matches = [
            (len(suffix + prefix), verdict == ALLOW, verdict)
            for verdict, suffix, prefix in rules
            if f".{host}".endswith(f".{suffix}") and f"/{path}".startswith(prefix)
        ]
        return max(matches)[2] if matches else None

    components = {url: {url} for url in pages}
    for source, target in aliases:
        components.update(
            dict.fromkeys(merged := components[source] | components[target], merged)
        )
    inherited = {
        url: BLOCK if BLOCK in map(get_direct_verdict, components[url]) else ALLOW
        for url in pages
    }
    assert any(inherited[url] == BLOCK and not get_direct_verdict(url) for url in pages)

    result = apply_url_rules(
        spark, pages, aliases, [(verdict, host + path) for verdict, host, path in rules]
    )
    expected = [(url, get_direct_verdict(url) or inherited[url]) for url in pages]
    assert_rows_equal(result.select("url", "verdict"), expected)


def test_allow_rule_overrides_block_rule_of_equal_length(spark):
    rules = [(BLOCK, "a.net/"), (ALLOW, "net/ab"), (BLOCK, "net/ab")]
    result = apply_url_rules(spark, ["http://a.net/abc"], rules=rules)
    assert_rows_equal(result.select("rule", "verdict"), [("net/ab", ALLOW)])


@pytest.mark.usefixtures("either_size")
def test_block_propagates_to_aliases_unless_explicitly_allowed(spark):
    blocked = "https://shop.com/de/1"
    chain = [f"http://hop{n}.net/" for n in range(30)]
    aliases = [*zip(chain, [*chain[1:], blocked]), ("http://fine.org/a", chain[3])]
    aliases += [("http://p.net/", "http://q.net/"), ("http://q.net/", "http://p.net/")]
    aliases += [(None, blocked), ("", blocked)]
    expected = [
        (chain[0], BLOCK, blocked),
        ("https://user@HOP7.net:443?utm_source=feed#top", BLOCK, blocked),
        ("http://shop.com:80/de/1", BLOCK, blocked),
        ("http://hop7.net/?page=2", ALLOW, None),
        ("http://fine.org/a", ALLOW, None),
        ("http://p.net/", ALLOW, None),
        (None, ALLOW, None),
        ("", ALLOW, None),
    ]
    result = apply_url_rules(spark, [row[0] for row in expected], aliases)
    assert_rows_equal(result.select("url", "verdict", "blocked_by"), expected)


def test_extracts_canonical_links_and_meta_refreshes_from_html(spark):
    page_url = "https://a.net/x/y"
    targets = {
        "<LINK href='../z?a=1&amp;b=2' REL=canonical>": "https://a.net/z?a=1&b=2",
        '<link rel="canonical"\nhref="//b.net/"/>': "https://b.net/",
        '<meta content="0; URL=\'/new\'" http-equiv="Refresh">': "https://a.net/new",
        '<base href="http://c.net/d/"><link rel="canonical" href="e">': "http://c.net/d/e",
        "<p>" * 100_000 + '<link rel="canonical" href="/late">': "https://a.net/late",
        '<meta http-equiv="refresh" content="30"><link rel="icon" href="/canonical">': None,
        '<!-- <link rel="canonical" href="/old"> --><link rel="canonical" href="http://[">': None,
        "<script>'<link rel=canonical href=/no>'</script><!--": None,
        None: None,
    }
    pages = table(
        spark, "url string, html string", [(page_url, html) for html in targets]
    )
    assert_rows_equal(
        urls.extract_url_aliases(pages),
        [(page_url, target) for target in targets.values() if target],
    )


def test_handles_empty_inputs_and_rejects_invalid_verdict(spark):
    assert apply_url_rules(spark, []).isEmpty()
    assert_rows_equal(
        apply_url_rules(spark, ["http://a.com/de/"], rules=[]).select("verdict"),
        [(ALLOW,)],
    )
    with pytest.raises(ValueError, match="verdict"):
        urls.build_rule_table(spark, [("deny", "com/")])
