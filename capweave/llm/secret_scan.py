"""Detect secrets in text by regex patterns and likelihood ratio, using only Spark expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capweave.functions.columns import record
from capweave.llm.batches import sanitize_text
from capweave.llm.secret_model import SecretModel

# Kind -> (regex, minimum secret length). Each regex must end in its only capture group, the secret.
KNOWN_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
# Candidate tokens for the model to score.
TOKEN_PATTERN = (r"([A-Za-z0-9+/_-]{16,}={0,2})", 16)
RANDOM = "random"
SECRET_KINDS = (*KNOWN_PATTERNS, RANDOM)

MIN_EVIDENCE = 10.0
MIN_EVIDENCE_PER_CHARACTER = 0.3


def with_secret_spans(
    docs: DataFrame,
    model: SecretModel,
    min_evidence: float = MIN_EVIDENCE,
    text: str = "text",
    output: str = "secrets",
) -> DataFrame:
    """Add an array of secret spans with ``kind``, ``start``, ``end`` and ``value_start`` fields.

    The full text is scanned. Every ``KNOWN_PATTERNS`` match is reported in full, and spans of
    different kinds may overlap. An assignment span starts at its keyword, and the secret itself at
    ``value_start``. Any other token is reported as ``random`` if the model's log-likelihood ratio
    reaches both ``min_evidence`` and a per-character minimum.

    Offsets are zero-based code points with an exclusive end. Spans are sorted by start, then in
    ``SECRET_KINDS`` order. Null text has no secrets. All rows are preserved, including duplicates,
    and empty input gives empty output. An existing ``output`` column is overwritten. No shuffle is
    required.
    """

    def is_random(span: Column) -> Column:
        token = F.rtrim(span["token"], F.lit("="))
        threshold = F.greatest(
            F.lit(min_evidence), F.length(token) * MIN_EVIDENCE_PER_CHARACTER
        )
        return model.log_likelihood_ratio(token) >= threshold

    def scan(content: Column) -> Column:
        known_matches = F.array(
            *(_find_matches(content, *spec) for spec in KNOWN_PATTERNS.values())
        )
        random_tokens = F.filter(_find_matches(content, *TOKEN_PATTERN), is_random)
        return _build_spans(
            _evaluate_once(
                known_matches,
                lambda x: F.array_append(
                    x, _find_unmatched_token_indices(random_tokens, F.flatten(x))
                ),
            )
        )

    return docs.withColumn(output, _evaluate_once(sanitize_text(text), scan))


def format_spans(spans: Column, start: str = "start") -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span[start], span.end)
    )
    return F.array_join(formatted, ",")


def _evaluate_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, no matter how often ``body`` or its nested functions use it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _find_matches(text: Column, pattern: str, min_length: int) -> Column:
    """Return ``token``, ``start`` and ``end`` for matches whose group is at least ``min_length``.

    Spark cannot return the offsets of all matches, so they are derived from the cumulative lengths
    of the matches and the gaps between them.
    """

    def locate_tokens(tokens: Column) -> Column:
        def add_offsets(full_matches: Column) -> Column:
            gaps = F.slice(F.split(text, pattern), 1, F.size(tokens))
            lengths = F.zip_with(
                gaps, full_matches, lambda gap, match: F.length(gap) + F.length(match)
            )
            return F.transform(
                _evaluate_once(lengths, _compute_prefix_sums),
                lambda end, i: record(
                    token=tokens[i], start=end - F.length(full_matches[i]), end=end
                ),
            )

        matches = _evaluate_once(
            F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets
        )
        return F.when(F.size(tokens) > 0, matches).otherwise(F.array())

    matches = _evaluate_once(
        F.regexp_extract_all(text, F.lit(pattern), 1), locate_tokens
    )
    return F.filter(matches, lambda match: F.length(match["token"]) >= min_length)


def _compute_prefix_sums(values: Column) -> Column:
    """Compute prefix sums by stride doubling: O(n log n), versus O(n^2) for array appends."""

    def add_shifted(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(acc, lambda x, i: x + F.zeroifnull(F.get(acc, i - stride)))

    exponents = F.sequence(F.lit(0), F.log2(F.size(values)).cast("int"))
    return F.aggregate(exponents, values, add_shifted)


def _find_unmatched_token_indices(tokens: Column, known_matches: Column) -> Column:
    """Return the offsets of tokens that a known pattern has not already captured as a secret."""

    def pack_spans(matches: Column) -> Column:
        """Pack each token's length and end offset into one long that set operations can hash."""
        return F.transform(
            matches, lambda m: F.length(m.token).cast("long") * 2**32 + m.end
        )

    def unpack_span(packed: Column) -> Column:
        end = packed % 2**32
        return record(token=F.lit(None), start=end - F.shiftright(packed, 32), end=end)

    return F.transform(
        F.array_except(pack_spans(tokens), pack_spans(known_matches)), unpack_span
    )


def _build_spans(matches_by_kind: Column) -> Column:
    def tag_matches(matches: Column, kind: Column) -> Column:
        def to_span(match: Column) -> Column:
            value_start = F.coalesce(match.end - F.length(match.token), match.start)
            return record(
                start=match.start, kind=kind, end=match.end, value=value_start
            )

        return F.transform(matches, to_span)

    sorted_spans = F.sort_array(F.flatten(F.transform(matches_by_kind, tag_matches)))
    kind_names = F.lit(list(SECRET_KINDS))
    return F.transform(
        sorted_spans,
        lambda s: record(
            kind=kind_names[s.kind], start=s.start, end=s.end, value_start=s.value
        ),
    )
