"""Group conversation turns into ordered pieces of bounded size, annotated with fault codes.

Nearly every conversation fits in a single piece, which takes one shuffle. Longer conversations are
numbered in ordered blocks and split, and their duplicates are detected by aggregation, so no single
task has to hold the whole conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capweave.llm.batches import sanitize_text
from capweave.llm.conversations.search import BLANK, DUPLICATE, SOUND, TRUNCATED
from capweave.llm.words import WORD_PATTERN
from capweave.operators.joins import broadcast_if_small, join_null_safe
from capweave.operators.ordering import with_running_totals
from capweave.sources.scratch import materialize, release

# A row has a base weight of 1, plus 1 for every BYTES_PER_WEIGHT bytes of text.
BYTES_PER_WEIGHT = 16 << 10
SENTENCE_END_PATTERN = r"[.!?][\x20\x09-\x0D]*+\z"


def select_weighted_turns(
    df: DataFrame, conv_id_col: str, turn_col: str, role_col: str, text_col: str
) -> DataFrame:
    """Select the four input columns under their canonical names and add each row's ``weight``."""
    turns_df = df.select(
        F.col(conv_id_col).alias("conv_id"),
        F.col(turn_col).cast("long").alias("turn"),
        sanitize_text(role_col).alias("role"),
        sanitize_text(text_col).alias("text"),
    )
    return turns_df.withColumn(
        "weight", F.expr(f"1 + octet_length(text) div {BYTES_PER_WEIGHT}")
    )


def split_off_long_conversations(
    df: DataFrame, piece_weight: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into conversations that fit in one piece and longer ones (None if all fit)."""
    weights_df = df.groupBy("conv_id").agg(F.sum("weight").alias("weight"))
    long_ids_df = materialize(
        weights_df.filter(F.col("weight") > piece_weight).select("conv_id")
    )
    if long_ids_df.isEmpty():
        release(long_ids_df)
        return df, None
    ids_df = broadcast_if_small(long_ids_df)
    return tuple(
        join_null_safe(df, ids_df, ["conv_id"], how)
        for how in ("left_anti", "left_semi")
    )


def build_single_pieces(df: DataFrame) -> DataFrame:
    """Aggregate each conversation into ``piece`` 0, with ``rows``, ``initials`` and ``faults``."""
    sorted_turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    grouped_df = df.groupBy("conv_id").agg(sorted_turns.alias("rows"))
    messages_df = grouped_df.withColumn(
        "said", F.expr("transform(rows, it -> (it.role, it.text))")
    )
    is_duplicate = F.expr("transform(said, (it, at) -> array_position(said, it) <= at)")
    return _annotate_pieces(
        messages_df.withColumns({"piece": F.lit(0).cast("long"), "seen": is_duplicate})
    )


def split_into_pieces(df: DataFrame, piece_weight: int) -> DataFrame:
    """Split long conversations into annotated pieces and materialize the result.

    The schema matches ``build_single_pieces``, plus a ``closing`` flag that marks each
    conversation's last piece. Piece numbers start at 0 and increase within a conversation.
    """
    # Materialize to make the row ids stable. They break ties so identical rows can span pieces.
    numbered_df = materialize(df.withColumn("number", F.monotonically_increasing_id()))
    cumulative_df = with_running_totals(
        numbered_df,
        ["conv_id"],
        ["turn", "role", "text", "number"],
        running={"place": "weight"},
        overall={"last_place": "weight"},
    )
    grouped_df = materialize(
        cumulative_df.groupBy(
            "conv_id", F.expr(f"(place - weight) div {piece_weight} AS piece")
        ).agg(
            F.sort_array(
                F.collect_list(F.struct("place", "turn", "role", "text"))
            ).alias("rows"),
            F.expr("max(place = last_place) AS closing"),
        )
    )
    release(numbered_df)

    turn_hash = F.sha2(F.concat(F.sha2("role", 256), "text"), 256)
    by_hash = grouped_df.select("conv_id", "piece", F.inline("rows")).groupBy(
        "conv_id", turn_hash
    )
    first_seen_df = by_hash.agg(
        F.min("piece").alias("piece"), F.min("place").alias("place")
    )
    by_piece_df = first_seen_df.groupBy("conv_id", "piece").agg(
        F.collect_list("place").alias("firsts")
    )
    is_duplicate = F.expr(
        "transform(rows, it -> NOT coalesce(array_contains(firsts, it.place), false))"
    )
    joined_df = join_null_safe(grouped_df, by_piece_df, ["conv_id", "piece"], "left")
    pieces_df = materialize(
        _annotate_pieces(joined_df.withColumn("seen", is_duplicate), "closing")
    )
    release(grouped_df)
    return pieces_df


def _annotate_pieces(pieces_df: DataFrame, *extra_cols: str) -> DataFrame:
    def classify_fault(row: Column, is_duplicate: Column) -> Column:
        fault = F.when(~row["text"].rlike(WORD_PATTERN), BLANK).when(
            is_duplicate, DUPLICATE
        )
        return fault.when(
            ~row["text"].rlike(SENTENCE_END_PATTERN), TRUNCATED
        ).otherwise(SOUND)

    return pieces_df.select(
        "conv_id",
        "piece",
        F.expr("transform(rows, it -> (it.turn, it.role, it.text)) AS rows"),
        F.expr(
            "array_join(transform(rows, it -> rpad(it.role, 1, ' ')), '') AS initials"
        ),
        F.array_join(F.zip_with("rows", "seen", classify_fault), "").alias("faults"),
        *extra_cols,
    )
