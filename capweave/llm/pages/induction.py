"""Infer which blocks belong to the site template from the outlines of all pages of a host.

A *layout* is a set of pages aligned with their most common shape. Aligned nodes share a *slot*,
and comparing a slot's text across articles shows whether it is constant. Pages with the same frame
form a layout, so that rare frames are not dominated by common ones. Pages similar to the host's
most common shape also form a layout, so that host-wide notices are removed even from a page with a
unique frame.

All counts are aggregations and each shape is aligned independently, so no single task processes a
whole host. The right side of each join is materialized, so Spark broadcasts it only if it is small
enough.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capweave.functions.columns import record, explode_structs
from capweave.llm.batches import apply_in_slices
from capweave.llm.pages.shapes import TreeMatcher
from capweave.sources.scratch import materialize, scratch_scope

# Block verdicts: varying content, template unless it makes up most of its article, always template.
VARYING, RECURRING, CONSTANT = range(3)

# Minimum fraction of the smaller tree that must match for two trees to share a layout.
SAME_LAYOUT_THRESHOLD = 0.5
# Thresholds for a constant slot: the fraction of its text that recurs, and the fraction of articles
# in which it recurs.
MOSTLY, WIDESPREAD = 0.7, 0.2
# In any slot, a text is template if its Laplace-smoothed article frequency reaches this threshold.
TEMPLATE_SHARE_THRESHOLD = 0.85


def classify_blocks(outlines: DataFrame) -> DataFrame:
    """Return a materialized table of the classified ``blocks`` of each ``page``.

    Each block has ``at``, ``slot``, ``verdict`` and ``weight`` fields. ``outlines`` must be
    materialized, with one row per distinct ``page`` and its ``host``. A block classified by both of
    its layouts is listed twice. ``weight`` is the total varying prose in the block's slot across
    the articles with the same frame.
    """
    with scratch_scope() as retain:
        alignments = materialize(_align_layouts(outlines)).dropna(subset="slots")
        aligned_pages = outlines.join(alignments, ["host", "frame", "shape"])
        blocks = aligned_pages.select("*", F.inline("blocks")).select(
            *(
                "page",
                "at",
                "own",
                "layout",
                "title",
                "article",
                "wording",
                "size",
                "weight",
            ),
            F.expr("xxhash64(layout, slots[place]) AS slot"),
        )
        text_stats = materialize(_text_stats(blocks))
        template = materialize(
            _infer_template(text_stats, materialize(_layout_stats(aligned_pages)))
        )
        varying_by_slot = text_stats.join(
            template, ["slot", "wording"], "left_anti"
        ).groupBy("slot")
        weights = materialize(
            varying_by_slot.agg(F.expr("float(sum(articles * weight)) AS weight"))
        )

        classified = blocks.drop("weight").join(template, ["slot", "wording"], "left")
        weighted = classified.filter("own OR verdict IS NOT NULL").join(
            weights, "slot", "left"
        )
        block_struct = record(
            at="at",
            slot="slot",
            verdict=F.coalesce("verdict", F.lit(VARYING)),
            weight=F.expr("coalesce(IF(own, weight, NULL), 0F)"),
        )
        blocks_by_page = weighted.groupBy("page").agg(
            F.collect_list(block_struct).alias("blocks")
        )
        return retain(materialize(blocks_by_page))


def _align_layouts(outlines: DataFrame) -> DataFrame:
    """Compute ``slots`` per distinct shape and ``layout``; ``own`` flags its own frame's layout."""
    shapes = materialize(outlines.groupBy("host", "frame", "shape").count())
    frames = materialize(
        shapes.groupBy("host", "frame").agg(F.expr("max((count, shape)) AS best"))
    )
    hosts = frames.groupBy("host").agg(
        F.expr("max(best).shape AS usual"), F.expr("count(*) AS n")
    )
    layouts = [
        record(
            own=F.lit(True), layout=F.xxhash64("host", "frame"), template="best.shape"
        ),
        # If the host has only one frame, the host layout would duplicate the frame layout.
        record(
            own=F.lit(False), layout="host", template=F.expr("IF(n > 1, usual, NULL)")
        ),
    ]
    pairs = shapes.join(frames, ["host", "frame"]).join(materialize(hosts), "host")
    pairs = pairs.select("host", "frame", "shape", explode_structs(layouts)).dropna(
        subset="template"
    )
    slots = apply_in_slices(_slots, "array<bigint>", "shape", "template", "own")
    return pairs.withColumn("slots", slots).drop("template")


def _slots(shapes: pa.Array, templates: pa.Array, own: pa.Array) -> pa.Array:
    def align(shape: str, template: str, is_own_frame: bool) -> list[int] | None:
        matcher = TreeMatcher()
        trees = matcher.add(shape), matcher.add(template)
        should_align = (
            is_own_frame or matcher.similarity(*trees) >= SAME_LAYOUT_THRESHOLD
        )
        return matcher.slots(*trees) if should_align else None

    columns = (column.to_pylist() for column in (shapes, templates, own))
    return pa.array(map(align, *columns), pa.list_(pa.int64()))


def _layout_stats(aligned_pages: DataFrame) -> DataFrame:
    return aligned_pages.groupBy("layout").agg(
        F.expr("count(DISTINCT article) AS all_articles"),
        F.expr("min(title) < max(title) AS titled"),
    )


def _text_stats(blocks: DataFrame) -> DataFrame:
    """Aggregate per text, counting an article's versions once so they do not look like template."""
    return blocks.groupBy("layout", "slot", "wording").agg(
        F.expr("count(DISTINCT article) AS articles"),
        F.expr("min(title) < max(title) AS across_titles"),
        F.expr("max(size) AS size"),
        F.expr("max(weight) AS weight"),
    )


def _infer_template(text_stats: DataFrame, layout_stats: DataFrame) -> DataFrame:
    """Return the ``verdict`` for each ``slot`` and ``wording`` that belongs to the template.

    In layouts with distinct titles, a text seen under only one title does not count as recurring.
    """
    stats = text_stats.join(layout_stats, "layout").withColumn(
        "recurs", F.expr("articles > 1 AND (across_titles OR NOT titled)")
    )
    is_mostly_recurring = (
        F.expr("sum(IF(recurs, articles * size, 0)) / sum(articles * size)") >= MOSTLY
    )
    is_widespread = (
        F.expr("sum(IF(recurs, articles, 0)) / max(all_articles)") >= WIDESPREAD
    )
    slots = materialize(
        stats.groupBy("slot").agg(
            (is_mostly_recurring & is_widespread).alias("constant")
        )
    )

    is_frequent = (
        F.expr("(articles + 1) / (all_articles + 2)") >= TEMPLATE_SHARE_THRESHOLD
    )
    verdict = F.when(is_frequent & F.col("across_titles"), CONSTANT).otherwise(
        RECURRING
    )
    template = (
        stats.filter("recurs")
        .join(slots, "slot")
        .filter(is_frequent | F.col("constant"))
    )
    return template.select("slot", "wording", verdict.alias("verdict"))
