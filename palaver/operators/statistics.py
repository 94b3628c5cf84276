"""Compute the eleven chat statistics at chat and sender level.

Nine of them count items: a message's sender, date, time or text, its tokens or its smileys. Any
subset of these shares one scan of the messages, one aggregation and one ranking. The other two,
longest streak and longest silence, are derived from daily counts collected in the same scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from palaver.operators.blocks import partition_and_mark_blocks
from palaver.operators.counting import (
    DAY_STAT,
    FIELD_STATS,
    HIGH_CARDINALITY_STATS,
    TOKEN_STATS,
    count_top_k_candidates,
    count_items,
    rank_items,
    rank_single_block_chats,
)
from palaver.operators.scopes import SCOPE_KEYS, with_scope
from palaver.operators.spans import summarize_spans
from palaver.options import DEFAULT_OPTIONS, Limit, StatOptions
from palaver.workspace import materialize

SPAN_STATS = ("streak", "silence")
# All statistics, in report section order.
STATS = (*FIELD_STATS, *TOKEN_STATS, *SPAN_STATS)

# Columns each statistic requires in addition to sender and text.
_REQUIRED_COLUMNS = {
    "media": ["is_media"],
    "date": ["date_raw"],
    "time": ["time_raw"],
    "text": ["is_media"],
    DAY_STAT: ["kind", "day"],
}


def chat_stats(
    messages: DataFrame,
    lexicon: DataFrame | None = None,
    options: StatOptions = DEFAULT_OPTIONS,
    stats: Sequence[str] = STATS,
    lines: DataFrame | None = None,
    stored: bool = False,
) -> DataFrame:
    """Compute the requested statistics per chat and sender as a single DataFrame.

    Args:
        messages: messages in the common message schema.
        lexicon: flagged words in a ``word`` column; if omitted, no words are flagged.
        options: ranking limits and the definitions of media, words, long words and smileys.
        stats: the statistics to compute; all by default.
        lines: the source lines of ``messages``, if available. Their chat IDs and line numbers
            identify short chats, which saves a scan of the headers.
        stored: eagerly materialize the same rows to scratch tables. This is cheaper than writing
            the result afterwards because ranking short chats then needs no shuffle.

    Returns:
        ``chat_id, scope, sender, stat, rank, item, n, from_day, to_day``. Items rank by count, then
        in byte order. ``media``, ``streak`` and ``silence`` have one row with a null item. For
        spans, ``n`` is the length in days; the date columns are null for all other statistics.
    """
    if not stats or not set(stats) <= set(STATS):
        raise ValueError(f"choose statistics from {STATS}, not {stats}")
    ranked_stats = [stat for stat in STATS if stat in stats and stat not in SPAN_STATS]
    span_stats = [stat for stat in SPAN_STATS if stat in stats]
    counted_stats = [*ranked_stats, DAY_STAT] if span_stats else ranked_stats
    limits = {
        stat: Limit(1, 1) if stat == "media" else options.limit(stat)
        for stat in ranked_stats
    }
    materialized_parts = []
    if HIGH_CARDINALITY_STATS.isdisjoint(stats):
        counts = count_items(messages, counted_stats, lexicon, options)
    else:
        columns = {
            column
            for stat in counted_stats
            for column in _REQUIRED_COLUMNS.get(stat, [])
        }
        partitioned = partition_and_mark_blocks(
            messages, "text", *sorted(columns), lines=lines
        )
        if stored:
            ranked, counts = rank_single_block_chats(
                partitioned, counted_stats, limits, lexicon, options
            )
            materialized_parts.append(_to_stats_schema(ranked))
        else:
            counts = count_top_k_candidates(
                partitioned, counted_stats, limits, lexicon, options
            )
    # Counts are never negative. Referencing n blocks predicate pushdown below the shared shuffle.
    is_day = f"if(n < 0, NULL, stat = '{DAY_STAT}')"
    parts = []
    if ranked_stats:
        ranked = rank_items(
            counts.filter(f"NOT {is_day}") if span_stats else counts, limits
        )
        parts.append(_to_stats_schema(ranked))
    if span_stats:
        # Notifications count as chat activity but produce no sender-level spans.
        day_counts = counts.filter(f"{is_day} AND (sender IS NULL OR n > 0)")
        days = day_counts.selectExpr(
            *SCOPE_KEYS, "date_from_unix_date(int(item)) AS day"
        )
        longest_spans = summarize_spans(days).unpivot(
            SCOPE_KEYS, span_stats, "stat", "span"
        )
        span_columns = ("span.days AS n", "span.from_day", "span.to_day")
        parts.append(
            longest_spans.selectExpr(
                *SCOPE_KEYS, "stat", "1 AS rank", "string(NULL) AS item", *span_columns
            )
        )
    if stored:
        parts = [*materialized_parts, materialize(reduce(DataFrame.unionByName, parts))]
    return with_scope(reduce(DataFrame.unionByName, parts))


def top_items(
    messages: DataFrame,
    stat: str,
    lexicon: DataFrame | None = None,
    options: StatOptions = DEFAULT_OPTIONS,
    lines: DataFrame | None = None,
) -> DataFrame:
    """Return one ranking, such as ``word``, as ``chat_id, scope, sender, item, n, rank``."""
    ranked = chat_stats(messages, lexicon, options, [stat], lines)
    return ranked.select("chat_id", "scope", "sender", "item", "n", "rank")


def media_count(
    messages: DataFrame, options: StatOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Count media messages per chat and sender, including zero counts."""
    counts = chat_stats(messages, options=options, stats=["media"])
    return counts.select("chat_id", "scope", "sender", "n")


def _to_stats_schema(ranked: DataFrame) -> DataFrame:
    null_dates = ("date(NULL) AS from_day", "date(NULL) AS to_day")
    item_expr = "if(stat = 'media', NULL, item) AS item"
    return ranked.selectExpr(*SCOPE_KEYS, "stat", "rank", item_expr, "n", *null_dates)
