"""Near-duplicate document detection using LSH banding over SetSketches.

1. Exact duplicates are collapsed into one node, so they add no cost to later steps.
2. Nodes that share a band of registers hash to the same bucket. Small buckets generate all
   candidate pairs. Large buckets only pair each member with the most central one.
3. Candidate pairs are filtered by the joint likelihood of their sketches, verified on the full
   shingle sets, and grouped into connected components.
4. A large bucket is resolved if all its members are in one component. For the rest, an exact search
   with prefix and positional filtering (Xiao et al., *Efficient similarity joins for near duplicate
   detection*, 2008) finds the edges between different components. Candidates are compared in
   batches, so nodes that are merged early skip the remaining comparisons with each other.

This avoids a quadratic number of pairs for large near-duplicate clusters and widely shared passages.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capweave.functions.columns import record
from capweave.llm.batches import temp_column_name, sanitize_text
from capweave.llm.shingles import SimilarityConfig
from capweave.operators.components import connected_components
from capweave.operators.joins import broadcast_if_small, join_null_safe
from capweave.sources.scratch import materialize, release, scratch_scope

MAX_SMALL_BUCKET_SIZE = 8
COUNTED_SHINGLES = 100_000
INITIAL_CANDIDATES = 8
BATCH_GROWTH_FACTOR = 8

_SIZE_FILTER_SQL = "least_size <= least(size, reach) AND size <= most_reach"


@dataclass(frozen=True)
class _DuplicateGroups:
    """``nodes`` has a row per distinct text with words; ``linked`` has those with near duplicates."""

    nodes: DataFrame
    linked: DataFrame

    def by_digest(self) -> DataFrame:
        """Return ``digest``, ``size``, ``copies``, ``component_id`` and ``leads`` for each text.

        ``leads`` is true if the text is its component's representative.
        """
        return self.nodes.join(self.linked, "node", "left").select(
            "digest",
            "size",
            "copies",
            F.coalesce("leader.first_id", "first_id").alias("component_id"),
            (F.coalesce("leader.digest", "digest") == F.col("digest")).alias("leads"),
        )


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Group near duplicates, returning each row's id, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if it
    equals the row's id. Texts that are null or have no words match nothing. Duplicate input rows
    each produce an output row. Ids do not affect matching: a row with a null id still connects
    other rows, and is kept only if every id in its group is null. Other columns are ignored, and
    empty input gives an empty result.
    """
    groups = _find_groups(docs, similarity, doc_id, text)
    rows = docs.select(F.col(doc_id).alias("id"), _digest(text).alias("digest"))
    component = F.coalesce("component_id", "id")
    return rows.join(groups.by_digest(), "digest", "left").select(
        F.col("id").alias(doc_id),
        F.coalesce("size", F.lit(0)).alias("n_shingles"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep only the row with the smallest id in each near-duplicate group, with all its columns.

    Duplicate rows belong to the same group. Rows without words are not grouped and are all kept.
    """
    groups = _find_groups(docs, similarity, doc_id, text)
    digest_col = temp_column_name()
    is_representative_col = temp_column_name()
    min_id_col = temp_column_name()
    duplicates = (
        groups.by_digest().filter("copies > 1 OR NOT leads").drop("size", "copies")
    )
    duplicates = materialize(
        duplicates.toDF(digest_col, min_id_col, is_representative_col)
    )
    release(groups.nodes, groups.linked)

    hashed_docs = docs.withColumn(digest_col, _digest(text))
    passthrough = hashed_docs.join(
        broadcast_if_small(duplicates.select(digest_col)), digest_col, "left_anti"
    )
    representatives = hashed_docs.join(
        broadcast_if_small(duplicates.filter(F.col(is_representative_col))), digest_col
    )
    representatives = representatives.filter(
        F.col(doc_id).eqNullSafe(F.col(min_id_col))
    ).dropDuplicates([digest_col])
    return passthrough.drop(digest_col).union(
        representatives.drop(digest_col, is_representative_col, min_id_col)
    )


def _digest(text: str) -> Column:
    return F.unhex(F.sha2(sanitize_text(text), 256))


def _find_groups(
    docs: DataFrame, similarity: SimilarityConfig, doc_id: str, text: str
) -> _DuplicateGroups:
    rows = docs.select(
        F.col(doc_id).alias("id"),
        _digest(text).alias("digest"),
        sanitize_text(text).alias("text"),
    )
    nodes = materialize(_sketch_distinct_texts(rows, similarity))
    with scratch_scope() as retain:
        members = _colliding_buckets(nodes, similarity)
        texts = _lookup_node_texts(members, nodes, rows)
        large_buckets = members.filter(F.col("crowd") > MAX_SMALL_BUCKET_SIZE)

        pairs = _small_bucket_pairs(
            members.filter(F.col("crowd") <= MAX_SMALL_BUCKET_SIZE)
        )
        candidates = materialize(
            _deduplicate_pairs(pairs.union(_star_pairs(large_buckets)))
        )
        labels = connected_components(_confirm(candidates, texts, similarity), "a", "b")

        unresolved = materialize(_unresolved_nodes(large_buckets, labels))
        if not unresolved.isEmpty():
            entries = _build_prefix_index(texts.join(unresolved, "node"), similarity)
            labels = _resolve_components(entries, labels, candidates, texts, similarity)
        return _DuplicateGroups(
            nodes, retain(materialize(_with_representatives(labels, texts)))
        )


def _sketch_distinct_texts(rows: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build one node per distinct text with words, sketching first to avoid shuffling the text."""
    sketches = rows.select("id", "digest", similarity.sketch("text").alias("sketch"))
    deduplicated = sketches.groupBy("digest").agg(
        F.min("id").alias("first_id"),
        F.count("*").alias("copies"),
        F.first("sketch").alias("sketch"),
    )
    non_empty = deduplicated.select("digest", "first_id", "copies", "sketch.*").filter(
        "size > 0"
    )
    return non_empty.withColumn("node", F.monotonically_increasing_id())


def _colliding_buckets(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each ``node`` of every multi-node ``bucket``, with the bucket size as ``crowd``."""
    node_buckets = nodes.select(
        "node", F.explode(similarity.buckets("registers")).alias("bucket")
    )
    bucket_sizes = node_buckets.groupBy("bucket").agg(F.count("*").alias("crowd"))
    shared_buckets = materialize(bucket_sizes.filter("crowd > 1"))
    members = materialize(
        node_buckets.join(broadcast_if_small(shared_buckets), "bucket")
    )
    release(shared_buckets)
    return members


def _lookup_node_texts(
    members: DataFrame, nodes: DataFrame, rows: DataFrame
) -> DataFrame:
    """Return the nodes that share a bucket, joined with their ``text``.

    Only the smallest id of each text is looked up, so that exact duplicates do not skew one task.
    """
    candidate_nodes = materialize(nodes.join(members.select("node").distinct(), "node"))
    lookup_keys = broadcast_if_small(
        candidate_nodes.selectExpr("digest", "first_id AS id")
    )
    matched_rows = join_null_safe(rows, lookup_keys, ["digest", "id"], "left_semi")
    texts = materialize(
        matched_rows.select("digest", "text").distinct().join(candidate_nodes, "digest")
    )
    release(candidate_nodes)
    return texts


def _small_bucket_pairs(members: DataFrame) -> DataFrame:
    """Generate all pairs within buckets of at most ``MAX_SMALL_BUCKET_SIZE`` nodes."""
    node_lists = members.groupBy("bucket").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    exploded = node_lists.select("nodes", F.explode("nodes").alias("a"))
    return exploded.select("a", F.explode("nodes").alias("b")).filter("a < b")


def _star_pairs(large_buckets: DataFrame) -> DataFrame:
    """Pair each bucket's members with its hub ``a``, the node with the largest total bucket size.

    In a cluster of edited copies, the hub is the text closest to the original.
    """
    weights = large_buckets.groupBy("node").agg(F.sum("crowd").alias("weight"))
    hub = F.max_by("node", record(weight="weight", node="node")).alias("a")
    hubs = materialize(large_buckets.join(weights, "node").groupBy("bucket").agg(hub))
    return (
        large_buckets.join(hubs, "bucket")
        .select("a", F.col("node").alias("b"))
        .filter("a <> b")
    )


def _deduplicate_pairs(proposals: DataFrame) -> DataFrame:
    """Deduplicate unordered pairs. Only star pairs can have ``a > b``, and they keep that order."""
    grouped = proposals.groupBy(
        F.expr("least(a, b) AS low"), F.expr("greatest(a, b) AS high")
    )
    unique_pairs = grouped.agg(F.expr("max(a > b) AS turned"))
    return unique_pairs.selectExpr(
        "IF(turned, high, low) AS a", "IF(turned, low, high) AS b"
    )


def _confirm(
    proposals: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the candidate pairs that are verified as near duplicates.

    Hubs are on side ``a``, which is joined last so that its skewed partitions can be split.
    """

    def join_both_sides(pairs: DataFrame, *columns: str) -> DataFrame:
        for side in ("b", "a"):
            aliases = [f"{column}_{side}" for column in columns]
            pairs = pairs.join(
                texts.select("node", *columns).toDF(side, *aliases), side
            )
        return pairs

    with_sketches = join_both_sides(proposals, "size", "registers")
    likely_pairs = with_sketches.filter(
        similarity.sizes_allow(F.col("size_a"), F.col("size_b"))
    ).filter(
        similarity.sketches_allow("registers_a", "registers_b", "size_a", "size_b")
    )
    # Materialize between the two Python UDFs so that each task needs only one worker process.
    candidates = materialize(likely_pairs.select("a", "b"))
    verified = join_both_sides(candidates, "text").filter(
        similarity.texts_linked("text_a", "text_b")
    )
    edges = materialize(verified.select("a", "b"))
    release(candidates)
    return edges


def _with_component(rows: DataFrame, labels: DataFrame) -> DataFrame:
    labelled = rows.join(labels, "node", "left")
    return labelled.withColumn("component", F.coalesce("component", "node"))


def _unresolved_nodes(large_buckets: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each ``node`` in a large bucket that spans multiple components."""
    by_bucket = _with_component(large_buckets, labels).groupBy("bucket")
    mixed_buckets = by_bucket.agg(
        (F.min("component") < F.max("component")).alias("mixed")
    ).filter("mixed")
    return (
        large_buckets.join(materialize(mixed_buckets), "bucket", "left_semi")
        .select("node")
        .distinct()
    )


def _build_prefix_index(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Index each ``node`` by those of its rarest shingles that could produce a match.

    Matching sets share one of their rarest shingles (prefix filter). Each must also have enough
    shingles left from the first shared one (positional filter), which gives ``reach``, the maximum
    ``size`` of the other set. The smaller set of a match therefore has ``size <= reach``.
    """
    numerator, denominator = similarity.ratio
    shingles = texts.select(F.explode(similarity.hashes("text")).alias("shingle"))
    repeated = shingles.groupBy("shingle").count().filter("count > 1")
    most_frequent = (
        repeated.orderBy(F.desc("count"), "shingle").limit(COUNTED_SHINGLES).toArrow()
    )
    counts = texts.sparkSession.sparkContext.broadcast(most_frequent.combine_chunks())

    prefix = F.posexplode(similarity.rarest_hashes("text", counts)).alias(
        "rank", "shingle"
    )
    max_match_size = F.expr(
        f"(size - rank) * {numerator + denominator} div {numerator} - size"
    )
    entries = materialize(
        texts.select("node", "size", prefix).withColumn("reach", max_match_size)
    )
    size_bounds = materialize(
        _aggregate_size_bounds(entries.filter("size <= reach"), "shingle")
    )
    prefix_index = entries.join(size_bounds, "shingle").filter(_SIZE_FILTER_SQL)
    prefix_index = materialize(prefix_index.select("node", "size", "reach", "shingle"))
    release(entries, size_bounds)
    return prefix_index


def _aggregate_size_bounds(entries: DataFrame, *by: str) -> DataFrame:
    bounds = F.min("size").alias("least_size"), F.max("reach").alias("most_reach")
    return entries.groupBy(*by).agg(*bounds)


def _resolve_components(
    entries: DataFrame,
    labels: DataFrame,
    checked_pairs: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return updated labels after comparing each entry with all smaller sets in other components.

    The smaller sets are processed in pseudorandom order, in batches of increasing size. A pair is
    compared only in the batch of its smaller set, and is skipped if it is in ``checked_pairs``.
    """
    hash_fraction = F.xxhash64("node") / 2.0**64 + 0.5
    lower = 0.0
    checked_keys = checked_pairs.selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
    while lower <= 1:
        labelled = materialize(_with_component(entries, labels))
        upper = max(
            lower * BATCH_GROWTH_FACTOR,
            lower + INITIAL_CANDIDATES / max(_mean_remaining_candidates(labelled), 1),
        )
        smaller_sets = labelled.filter("size <= reach").filter(
            (lower <= hash_fraction) & (hash_fraction < upper)
        )
        pairs = _pairs_across_components(labelled, smaller_sets).distinct()
        edges = _confirm(
            pairs.join(checked_keys, ["a", "b"], "left_anti"), texts, similarity
        )
        if not edges.isEmpty():
            labels = connected_components(edges.union(labels), "a", "b")
        release(labelled, edges)
        lower = upper
    return labels


def _mean_remaining_candidates(entries: DataFrame) -> float:
    """Return an upper bound on the mean number of cross-component candidates per entry."""
    component_counts = entries.groupBy("shingle", "component").agg(
        F.expr("double(count(*)) AS n"), F.expr("count_if(size <= reach) AS smaller")
    )
    shingle_counts = component_counts.groupBy("shingle").agg(
        F.expr("sum(n) AS n_entries"),
        F.expr("sum(n) * sum(smaller) - sum(n * smaller) AS n_pairs"),
    )
    return shingle_counts.selectExpr("sum(n_pairs) / sum(n_entries)").first()[0] or 0.0


def _pairs_across_components(entries: DataFrame, smaller_sets: DataFrame) -> DataFrame:
    """Generate candidate pairs between index entries and smaller sets in other components.

    The smaller sets are aggregated by component first, so no join expands pairs within a component.
    """
    size_bounds = _aggregate_size_bounds(
        smaller_sets, "shingle", "component"
    ).withColumnRenamed("component", "side")
    within_bounds = entries.join(materialize(size_bounds), "shingle").filter(
        _SIZE_FILTER_SQL
    )
    candidates = smaller_sets.selectExpr(
        "shingle",
        "component AS side",
        "node AS a",
        "size AS least_size",
        "reach AS most_reach",
    )
    cross_component = within_bounds.filter("component <> side").drop(
        "least_size", "most_reach"
    )
    pairs = cross_component.join(candidates, ["shingle", "side"]).filter(
        _SIZE_FILTER_SQL
    )
    pairs = pairs.filter("least_size < size OR a < node")
    return pairs.select(
        F.least("a", "node").alias("a"), F.greatest("a", "node").alias("b")
    )


def _with_representatives(labels: DataFrame, texts: DataFrame) -> DataFrame:
    """Map each matched ``node`` to its ``leader``, the component's text with the smallest id."""
    labelled_texts = labels.join(texts, "node")
    sort_key = record(
        nameless=F.isnull("first_id"), first_id="first_id", digest="digest"
    )
    representatives = materialize(
        labelled_texts.groupBy("component").agg(F.min(sort_key).alias("leader"))
    )
    return labels.join(representatives, "component").select("node", "leader")
