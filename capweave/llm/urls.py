"""Rule-based URL filtering that propagates blocks to the aliases of a blocked URL.

Redirects and canonical links group normalized URLs into connected components. A URL that matches a
rule gets that rule's verdict, so an explicit allow overrides an inherited block. Any other URL is
blocked if its component contains a blocked URL.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from capweave.functions.columns import ColumnOrName, record
from capweave.llm.batches import apply_in_slices, temp_column_name, sanitize_text
from capweave.llm.markup import tokenize_markup
from capweave.operators.components import connected_components
from capweave.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Query parameters used only for tracking, which do not affect the page served.
TRACKING_PARAMETERS = r"utm_\w+|fbclid|gclid|msclkid|mc_cid|mc_eid"

_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Also match comments and scripts so that tags inside them are skipped.
_HEAD_TAGS = r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:base|link|meta)\s[^<>]*)>)"
_REFRESH_TARGET = re.compile(
    r"""\s*[\d.]+\s*[;,]\s*(?:url\s*=\s*)?["']?([^"']+)""", re.IGNORECASE
)


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Parse rules like ``(BLOCK, "example.org/es/")`` into ``verdict``, ``host`` and ``path``."""
    rows = []
    for verdict, rule in rules:
        if verdict not in (ALLOW, BLOCK):
            raise ValueError(f"unknown verdict {verdict!r}")
        host, slash, rest = rule.partition("/")
        rows.append({"verdict": verdict, "host": host, "path": slash + rest})
    schema = pa.schema(dict.fromkeys(("verdict", "host", "path"), pa.string()))
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def url_host(url: ColumnOrName) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return _ascii_lower(_extract_url_part(url, 1))


def url_path(url: ColumnOrName) -> Column:
    """Extract the path, up to ``?`` or ``#``.

    Both host and path are empty if the URL is null or has no ``://``.
    """
    return _extract_url_part(url, 2)


def address(url: ColumnOrName) -> Column:
    """Normalize a URL, or return null if it has no host.

    Removes the scheme, user info, default port, tracking parameters and fragment.
    """
    host = F.regexp_replace(url_host(url), r"^.*@|\.?(?::80|:443)?$", "")
    path = F.coalesce(F.nullif(url_path(url), F.lit("")), F.lit("/"))
    tracking_pattern = rf"&(?:(?:{TRACKING_PARAMETERS})=[^&]*|$)"
    query = F.regexp_replace(
        F.concat(F.lit("&"), _extract_url_part(url, 3)), tracking_pattern, ""
    )
    return F.concat(F.nullif(host, F.lit("")), path, F.regexp_replace(query, "^&", "?"))


def extract_url_aliases(
    pages: DataFrame, url: str = "url", markup: str = "html"
) -> DataFrame:
    """Extract the ``url`` and ``target`` of each canonical link and meta refresh redirect."""
    tags = F.regexp_extract_all(sanitize_text(markup), F.lit(_HEAD_TAGS), 1)
    relevant_tags = F.filter(tags, lambda tag: tag.rlike("(?i)^base|canonical|refresh"))
    page_tags = pages.select(
        sanitize_text(url).alias("url"), relevant_tags.alias("tags")
    )
    targets = apply_in_slices(_extract_batch_targets, "array<string>", "url", "tags")
    return page_tags.filter(F.size("tags") > 0).select(
        "url", F.explode(targets).alias("target")
    )


def with_url_verdict(
    pages: DataFrame, rules: DataFrame, aliases: DataFrame, url: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule``, the ``verdict`` and ``blocked_by``.

    A rule matches URLs on its host or any subdomain whose path starts with the rule's path. The
    longest rule takes precedence, and ties resolve to allow. ``aliases`` has ``url`` and ``target``
    columns, from ``extract_url_aliases`` or a crawler's redirect log; neither URL has to appear in
    ``pages``. ``blocked_by`` is the lexicographically first URL from which a block was inherited.

    A URL that is null or has no host is allowed. Each input row is returned exactly once, and empty
    input gives empty output. Existing output columns are overwritten.
    """
    edges = materialize(aliases.select("url", "target").distinct())
    edge_urls = edges.select(F.explode(F.array("url", "target")))
    rule_matches = materialize(
        _find_best_matching_rules(pages.select(url).union(edge_urls).toDF("url"), rules)
    )
    graph = edges.select(address("url").alias("a"), address("target").alias("b"))
    components = connected_components(graph, "a", "b")
    blocked = materialize(_propagate_blocked_urls(rule_matches, components))

    url_key, match_col, address_key, origin_col = (temp_column_name() for _ in range(4))
    joined = pages.join(
        rule_matches.toDF(url_key, match_col), F.col(url) == F.col(url_key), "left"
    ).join(
        blocked.toDF(address_key, origin_col),
        address(url) == F.col(address_key),
        "left",
    )
    is_allowed = F.coalesce(F.col(match_col)["allows"], F.isnull(origin_col))
    output_columns = {
        "host": url_host(url),
        "path": url_path(url),
        "rule": F.col(match_col)["rule"],
        "verdict": F.when(is_allowed, ALLOW).otherwise(BLOCK),
        "blocked_by": F.when(F.isnull(match_col), F.col(origin_col)),
    }
    return joined.withColumns(output_columns).drop(
        url_key, match_col, address_key, origin_col
    )


def _extract_url_part(url: ColumnOrName, group: int) -> Column:
    return F.regexp_extract(sanitize_text(url), _HOST_PATH_QUERY, group)


def _ascii_lower(text: ColumnOrName) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _find_best_matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each ``url`` that matches a rule, with its highest-precedence rule as ``winner``.

    Two equi-joins avoid scanning millions of rules per URL: first on host suffix, then on path
    prefix, using only the prefix lengths found in that suffix's rules.
    """
    normalized_rules = rules.select(
        _ascii_lower("host").alias("suffix"),
        F.coalesce("path", F.lit("")).alias("prefix"),
        (F.col("verdict") == ALLOW).alias("allows"),
    )
    normalized_rules = normalized_rules.filter(
        "suffix <> '' AND allows IS NOT NULL"
    ).distinct()
    max_depth = (
        normalized_rules.agg(F.max(F.size(F.split("suffix", r"\.")))).first()[0] or 1
    )
    lengths = normalized_rules.select(
        "suffix", F.length("prefix").alias("length")
    ).distinct()

    url_parts = urls.select(
        "url", url_host("url").alias("host"), url_path("url").alias("path")
    )
    suffixes = F.expr(
        f"transform(sequence(1, {max_depth}), n -> substring_index(host, '.', -n))"
    )
    matches = (
        url_parts.withColumn("suffix", F.explode(F.array_distinct(suffixes)))
        .join(materialize(lengths), "suffix")
        .withColumn("prefix", F.left("path", F.col("length")))
        .join(materialize(normalized_rules), ["suffix", "prefix"])
    )
    rule = F.concat("suffix", "prefix")
    best_match = F.max(record(length=F.length(rule), allows="allows", rule=rule))
    return matches.groupBy("url").agg(best_match.alias("winner"))


def _propagate_blocked_urls(
    rule_matches: DataFrame, components: DataFrame
) -> DataFrame:
    """Return every ``node`` in a component that contains a blocked URL.

    ``origin`` is the lexicographically first blocked URL in the component.
    """
    seeds = rule_matches.filter("NOT winner.allows").select(
        address("url").alias("node"), "url"
    )
    seed_components = seeds.join(components, "node", "left")
    origins = seed_components.groupBy(
        F.coalesce("component", "node").alias("component")
    )
    origins = materialize(origins.agg(F.min("url").alias("origin")))
    non_root_nodes = components.filter("node <> component").join(origins, "component")
    return non_root_nodes.select("node", "origin").union(origins)


def _extract_batch_targets(urls: pa.Array, tags: pa.Array) -> pa.Array:
    targets_by_page = map(_extract_page_targets, urls.to_pylist(), tags.to_pylist())
    return pa.array(
        [sorted(set(targets)) for targets in targets_by_page], pa.list_(pa.string())
    )


def _extract_page_targets(base: str, tags: list[str]) -> Iterator[str]:
    for tag in (next(tokenize_markup(f"<{raw_tag}>")) for raw_tag in tags):
        name = tag.name
        attributes = tag.attributes()
        link = None
        if (
            name == "base"
            or name == "link"
            and "canonical" in attributes.get("rel", "").lower()
        ):
            link = attributes.get("href")
        elif attributes.get("http-equiv", "").lower() == "refresh":
            refresh_match = _REFRESH_TARGET.match(attributes.get("content", ""))
            link = refresh_match and refresh_match[1].strip()
        if link and (target := _resolve_url(base, link)):
            if name == "base":
                base = target
            else:
                yield target


def _resolve_url(base: str, link: str) -> str | None:
    try:
        return urljoin(base, link)
    except ValueError:
        return None
