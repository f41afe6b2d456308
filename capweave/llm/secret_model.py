"""Character-level Markov models that distinguish random strings from ordinary identifiers.

Training and scoring use native Spark expressions. Only the character bigram counts, a fixed-size
table, are collected to the driver.
"""

from __future__ import annotations

import json
import math
import string
from collections import Counter
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capweave.llm.batches import sanitize_text
from capweave.llm.training import bounded_sample

# Token symbols by character class. The space represents token boundaries and unknown characters.
SYMBOL_CLASSES = (
    " ",
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
SYMBOLS = "".join(SYMBOL_CLASSES)

# Interpolation weight of class-level transitions, which smooth bigrams unseen in training.
BACKOFF = 0.2

# Words commonly used in source code identifiers.
CODE_WORDS = """
abstract access account adapter address application array async attribute auth backup balance base
batch buffer build button cache callback channel check class client column command component config
connection container content context controller count create current customer data database default
delete description directory display document download element enable engine environment error event
exception execute export factory field file filter format function get global group handler header
helper http image import index initialize input instance interface item java job json key layout
length library limit list listener load local lock logger manager map maximum memory message method
model module name network node number object offset option order output package page parameter parse
path payment permission policy pool process product profile project property provider proxy public
query queue read record register remove report repository request resource response result retry
schema search security server service session set settings size source start state status storage
stream string system table target task template test thread timeout transaction type update user
util validate value version view window worker wrapper write
""".split()


@dataclass(frozen=True)
class SecretModel:
    """Log-likelihood ratios (random string vs. identifier) for each bigram of ``SYMBOLS``."""

    log_ratios: tuple[float, ...]

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Return the token's log-likelihood ratio in nats. Positive values favour a random string."""
        lookup = F.from_json(F.lit(json.dumps(self.log_ratios)), "array<double>")
        return F.aggregate(
            _encode_transitions(token),
            F.lit(0.0),
            lambda acc, bigram: acc + lookup[bigram],
        )


def train_secret_model(samples: DataFrame) -> SecretModel:
    """Fit both Markov models on all ``token`` and ``is_random`` samples, ignoring rows with nulls."""
    bigrams = samples.select(
        "is_random", F.explode(_encode_transitions(F.col("token"))).alias("pair")
    )
    counts: dict[bool, Counter[tuple[int, int]]] = {True: Counter(), False: Counter()}
    for is_random, bigram, count in (
        bigrams.dropna().groupBy("is_random", "pair").count().collect()
    ):
        counts[is_random][divmod(bigram, len(SYMBOLS))] = count
    probabilities = zip(
        _estimate_transition_probabilities(counts[True]),
        _estimate_transition_probabilities(counts[False]),
    )
    return SecretModel(
        tuple(
            round(math.log(p_random / p_identifier), 3)
            for p_random, p_identifier in probabilities
        )
    )


def generate_labelled_samples(
    docs: DataFrame, text: str = "text", max_docs: int = 400, per_pool: int = 25
) -> DataFrame:
    """Generate synthetic ``token`` and ``is_random`` samples for a corpus without labelled secrets.

    Identifiers follow common naming conventions, half using words from at most ``max_docs`` texts
    and half using ``CODE_WORDS``. Random strings are hash digests in common encodings.
    """
    texts = bounded_sample(
        docs.select(sanitize_text(text).alias("text")), "text", max_docs
    )
    doc_words = F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit("[a-z]{2,30}"), 0)
    )
    code_words = F.split(F.lit(" ".join(CODE_WORDS)), " ")
    word_pools = texts.select(
        F.xxhash64("text").alias("pool"), doc_words.alias("words")
    ).union(docs.sparkSession.range(max_docs).select("id", code_words))
    draws = word_pools.filter(F.size("words") > 0).select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(per_pool))).alias("draw")
    )
    seed = F.xxhash64("pool", "draw")
    tokens_by_label = F.create_map(
        F.lit(False),
        _generate_identifier(F.col("words"), seed),
        F.lit(True),
        _generate_random_string(seed),
    )
    return draws.select(F.explode(tokens_by_label).alias("is_random", "token"))


def _encode_transitions(token: Column) -> Column:
    """Encode each character bigram as an integer index, including the start and end transitions."""

    def encode_symbols(padded: Column) -> Column:
        return F.transform(
            F.split(padded, ""),
            lambda char: F.greatest(F.instr(F.lit(SYMBOLS), char) - 1, F.lit(0)),
        )

    from_ids = encode_symbols(F.concat(F.lit(" "), token))
    to_ids = encode_symbols(F.concat(token, F.lit(" ")))
    return F.zip_with(
        from_ids, to_ids, lambda from_id, to_id: from_id * len(SYMBOLS) + to_id
    )


def _estimate_transition_probabilities(counts: Counter[tuple[int, int]]) -> list[float]:
    classes = [members for members in SYMBOL_CLASSES for _ in members]
    symbol_totals = Counter()
    class_totals = Counter()
    class_transitions = Counter()
    for (from_id, to_id), count in counts.items():
        symbol_totals[from_id] += count
        class_totals[classes[from_id]] += count
        class_transitions[classes[from_id], classes[to_id]] += count

    def estimate_probability(from_id: int, to_id: int) -> float:
        from_class = classes[from_id]
        to_class = classes[to_id]
        p_backoff = (class_transitions[from_class, to_class] + 1) / (
            class_totals[from_class] + len(SYMBOL_CLASSES)
        )
        p_backoff /= len(to_class)
        p_bigram = (counts[from_id, to_id] + p_backoff) / (symbol_totals[from_id] + 1)
        return (1 - BACKOFF) * p_bigram + BACKOFF * p_backoff

    return [
        estimate_probability(*bigram)
        for bigram in product(range(len(SYMBOLS)), repeat=2)
    ]


def _choose_by_hash(choices: Column, seed: Column, salt: int) -> Column:
    return F.get(choices, F.pmod(F.hash(seed, F.lit(salt)), F.size(choices)))


def _generate_identifier(word_pool: Column, seed: Column) -> Column:
    words = [_choose_by_hash(word_pool, seed, salt) for salt in range(3)]
    capitalised = [F.initcap(word) for word in words]
    digits = F.right(
        F.pmod(seed, F.lit(10**12)).cast("string"), F.pmod(F.hash(seed), F.lit(8)) + 1
    )
    styles = F.array(
        F.concat(*words),
        F.concat(words[0], *capitalised[1:]),
        F.concat(*capitalised),
        F.concat(*capitalised[:2], F.left(digits, F.lit(2)), capitalised[2]),
        F.upper(F.concat_ws("_", *words)),
        F.concat_ws("_", *words[:2], digits, words[2]),
        F.concat_ws("-", *words, digits),
        F.concat_ws("/", F.lit(""), *words),
    )
    return _choose_by_hash(styles, seed, 3)


def _generate_random_string(seed: Column) -> Column:
    hex_digest = F.sha2(seed.cast("string"), 256)
    base64 = F.rtrim(F.base64(F.unhex(hex_digest)), F.lit("="))
    alphanumeric = F.translate(base64, "+/", "")
    encodings = F.array(
        hex_digest,
        F.upper(hex_digest),
        base64,
        F.translate(base64, "+/", "-_"),
        alphanumeric,
        F.lower(alphanumeric),
        F.upper(alphanumeric),
    )
    return F.left(_choose_by_hash(encodings, seed, 4), F.lit(32))
