"""Format conversation pairs for preference training using only built-in DataFrame functions.

The common prefix of the chosen and rejected conversations is rendered once as the prompt. The
remaining turns on each side form its completion, with a character-level loss mask.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from palaver.operators.ordering import Ordering
from palaver.workspace import materialize

SIDES = ("chosen", "rejected")

_TURNS_PER_RUN = 256


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, role, ``after_role``, text and ``closing``.

    Attributes:
        trained_role: role whose text and closing marker are included in the loss mask.
        unknown_role: placeholder for a null role.
    """

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"
    unknown_role: str = "unknown"

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""
        opening, after_role, closing = map(
            F.lit, (self.opening, self.after_role, self.closing)
        )
        rendered_turns = F.transform(
            turns, lambda t: F.concat(opening, t.role, after_role, t.text, closing)
        )
        return F.array_join(rendered_turns, "")

    def is_forged(self, turn: Column) -> Column:
        """Check whether a turn contains a template marker that would inject a turn boundary."""
        markers = [
            marker.strip() for marker in (self.opening, self.closing) if marker.strip()
        ]
        marker_checks = [
            field.contains(marker)
            for field in (turn.role, turn.text)
            for marker in markers
        ]
        role_has_delimiter = (
            turn.role.contains(self.after_role) if self.after_role else F.lit(False)
        )
        return reduce(or_, marker_checks, role_has_delimiter)

    def mask(self, turns: Column) -> Column:
        """Return the loss mask for ``render`` as zero-based, end-exclusive character spans."""
        empty_spans = F.array().cast("array<struct<start: int, end: int>>")

        def make_state(offset: Column, spans: Column = empty_spans) -> Column:
            return F.struct(offset.alias("written"), spans.alias("spans"))

        def add_turn(state: Column, turn: Column) -> Column:
            start = (
                state.written
                + F.length(turn.role)
                + len(self.opening + self.after_role)
            )
            end = start + F.length(turn.text) + len(self.closing)
            extended_spans = F.array_append(
                state.spans, F.struct(start.alias("start"), end.alias("end"))
            )
            is_trained = turn.role == self.trained_role
            return make_state(
                end, F.when(is_trained, extended_spans).otherwise(state.spans)
            )

        def add_chunk(state: Column, chunk_start: Column) -> Column:
            """Accumulate spans one chunk of turns at a time, since each append copies the array."""
            return F.aggregate(
                F.slice(turns, chunk_start, _TURNS_PER_RUN),
                make_state(state.written),
                add_turn,
                lambda chunk_state: make_state(
                    chunk_state.written, F.concat(state.spans, chunk_state.spans)
                ),
            )

        chunk_starts = F.sequence(F.lit(1), F.size(turns) + 1, F.lit(_TURNS_PER_RUN))
        return F.aggregate(
            chunk_starts, make_state(F.lit(0)), add_chunk, lambda state: state.spans
        )


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    max_bytes: int = 16 << 20,
) -> DataFrame:
    """Render each pair as one row, with a prompt and two masked completions.

    Turns are sorted by turn number, role and text, and match across sides if all three are equal.
    Turn numbers may have gaps. Rows with a null ``conv_id`` or ``turn`` are dropped, and duplicate
    rows are removed. A null text becomes an empty string, and a null role becomes the template's
    unknown role. A missing side is treated as an empty conversation. Texts are never truncated or
    escaped, even if they contain a template marker. Other columns are ignored, and empty inputs
    return no rows.

    Args:
        chosen, rejected: turns with ``conv_id``, ``turn``, ``role`` and ``text``, paired by
            ``conv_id``.
        template: defines how turns are rendered and which are trained on.
        max_bytes: larger pairs are split into multiple rows, so that no conversation has to fit in
            one task. Splits fall on turn boundaries; concatenate in ``part`` order to reassemble.

    Returns:
        ``conv_id``, ``part``, ``n_prompt_turns``, ``prompt``, ``chosen``, ``rejected``;
        ``chosen_mask`` and ``rejected_mask``, with spans relative to the start of that row's
        completion; ``is_fragment``, true if the pair spans multiple rows; ``has_markers``, true if
        a turn in the row would inject a turn boundary; and ``is_usable``, true if neither flag is
        set and both masks are non-empty.
    """
    turns = _turns(chosen, "chosen", template).unionByName(
        _turns(rejected, "rejected", template)
    )
    turn_by_side = {
        side: F.when(F.col("side") == side, F.struct("turn", "role", "text"))
        for side in SIDES
    }
    agg_exprs = [
        F.sort_array(F.collect_set(turn)).alias(side)
        for side, turn in turn_by_side.items()
    ]
    mismatch_expr = "array_position(zip_with(chosen, rejected, (a, b) -> a <=> b), false) AS mismatch"
    part_assignments = _split_oversized_pairs(turns, template, max_bytes)
    if part_assignments is None:
        pairs = (
            turns.groupBy("conv_id")
            .agg(*agg_exprs)
            .selectExpr("*", "0L AS part", mismatch_expr)
        )
        parts = pairs.selectExpr(
            "*", "if(mismatch > 0, 0, NULL) AS fork", "false AS is_fragment"
        )
    else:
        turns_with_part = turns.join(
            part_assignments, ["conv_id", "turn"], "left"
        ).fillna(0, "part")
        parts = (
            turns_with_part.groupBy("conv_id", "part")
            .agg(*agg_exprs)
            .selectExpr("*", mismatch_expr)
        )
        parts = _with_divergence_points(parts)

    prefix_length_expr = "CASE WHEN part > fork THEN 0 WHEN part = fork THEN mismatch - 1 ELSE size(chosen) END"
    completion_exprs = (
        f"slice({side}, n_prompt_turns + 1, size({side})) AS {side}_turns"
        for side in SIDES
    )
    split_turns = (
        parts.selectExpr("*", f"int({prefix_length_expr}) AS n_prompt_turns")
        .withColumn("has_markers", F.exists(F.concat(*SIDES), template.is_forged))
        .selectExpr(
            "*", "slice(chosen, 1, n_prompt_turns) AS prompt_turns", *completion_exprs
        )
    )
    has_masks_expr = " AND ".join(f"size({side}_mask) > 0" for side in SIDES)
    return split_turns.select(
        "conv_id",
        "part",
        "n_prompt_turns",
        *(
            template.render(F.col(f"{name}_turns")).alias(name)
            for name in ("prompt", *SIDES)
        ),
        *(
            template.mask(F.col(f"{side}_turns")).alias(f"{side}_mask")
            for side in SIDES
        ),
        "is_fragment",
        "has_markers",
    ).selectExpr(
        "*", f"{has_masks_expr} AND NOT (is_fragment OR has_markers) AS is_usable"
    )


def _split_oversized_pairs(
    turns: DataFrame, template: ChatTemplate, max_bytes: int
) -> DataFrame | None:
    """Assign a ``part`` to each ``turn`` of the pairs over ``max_bytes``, without shuffling text.

    Returns ``None`` if no pair exceeds the limit.
    """
    overhead_bytes = len(
        f"{template.opening}{template.after_role}{template.closing}".encode()
    )
    size_expr = f"{overhead_bytes}L + octet_length(role) + octet_length(text) AS size"
    sizes = turns.selectExpr("conv_id", "turn", "xxhash64(side, role, text)", size_expr)
    oversized = sizes.groupBy("conv_id").agg(F.sum("size").alias("total"))
    oversized = materialize(oversized.filter(F.col("total") > max_bytes))
    if oversized.isEmpty():
        return None
    distinct_sizes = sizes.join(oversized, "conv_id", "left_semi").distinct()
    turn_sizes = materialize(
        distinct_sizes.groupBy("conv_id", "turn").agg(F.sum("size").alias("size"))
    )
    # Compute the running byte total block by block, so no task processes a whole conversation.
    turns_with_block = turn_sizes.withColumn(
        "block", Ordering.by_range(turn_sizes, ["conv_id"], ["turn"]).block
    )
    prefix_sum_expr = "sum(size) OVER (PARTITION BY {} ORDER BY {}) - size".format
    block_sizes = turns_with_block.groupBy("conv_id", "block").agg(
        F.sum("size").alias("size")
    )
    block_offsets = block_sizes.selectExpr(
        "conv_id", "block", f"{prefix_sum_expr('conv_id', 'block')} AS earlier"
    )
    part_expr = f"(earlier + {prefix_sum_expr('conv_id, block', 'turn')}) div {max_bytes:d} AS part"
    return turns_with_block.join(block_offsets, ["conv_id", "block"]).selectExpr(
        "conv_id", "turn", part_expr
    )


def _with_divergence_points(parts: DataFrame) -> DataFrame:
    """Add ``fork``, the first part in which the sides differ, and ``is_fragment``.

    The window runs over only two numbers per part, so it does not shuffle any text.
    """
    divergence_points = parts.select("conv_id", "part", "mismatch").selectExpr(
        "conv_id",
        "part",
        "min(if(mismatch > 0, part, NULL)) OVER (PARTITION BY conv_id) AS fork",
        "count(*) OVER (PARTITION BY conv_id) > 1 AS is_fragment",
    )
    return parts.join(divergence_points, ["conv_id", "part"])


def _turns(conversations: DataFrame, side: str, template: ChatTemplate) -> DataFrame:
    return conversations.select(
        "conv_id",
        F.col("turn").cast("long"),
        F.coalesce("role", F.lit(template.unknown_role)).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.lit(side).alias("side"),
    ).filter("conv_id IS NOT NULL AND turn IS NOT NULL")
