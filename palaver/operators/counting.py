"""Count the items in messages: senders, dates, times, texts, words and smileys.

All statistics share one pipeline: explode to one row per occurrence, then sum per scope. A token is
counted once, and the ``filed`` bitmask column records the statistics it belongs to. Texts and words
have high cardinality, so they are pre-aggregated per block, and single-block chats emit only their
top-k candidates.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import reduce
from itertools import combinations
from operator import add, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from palaver.functions.text import is_long_word, is_word, extract_smiley, split_tokens
from palaver.operators.blocks import BLOCK_KEYS, contenders, count_in_blocks, with_block
from palaver.operators.flagged import mark_flagged
from palaver.operators.groups import top_k
from palaver.operators.scopes import SCOPE_KEYS, explode_scopes
from palaver.operators.sizing import spread
from palaver.options import DEFAULT_OPTIONS, Limit, StatOptions
from palaver.workspace import materialize

FIELD_STATS = ("sender", "media", "date", "time", "text")
TOKEN_STATS = ("word", "long_word", "flagged_word", "smiley")
# Messages per day, excluding notifications. Counted like other statistics, but never ranked.
DAY_STAT = "day"
# Statistics whose cardinality grows with the message count, making them expensive to shuffle.
HIGH_CARDINALITY_STATS = frozenset({"text", "word", "long_word"})

_STAT_BITS = {
    stat: 1 << n for n, stat in enumerate((*FIELD_STATS, DAY_STAT, *TOKEN_STATS))
}


def count_items(
    messages: DataFrame,
    stats: Collection[str],
    lexicon: DataFrame | None = None,
    options: StatOptions = DEFAULT_OPTIONS,
    by_sender: bool = True,
) -> DataFrame:
    """Return the count ``n`` of each ``stat`` and ``item``, per chat and optionally per sender."""
    if HIGH_CARDINALITY_STATS.isdisjoint(stats):
        occurrences = _explode_occurrences(messages, stats, options)
    else:
        partitioned = spread(with_block(messages), *BLOCK_KEYS)
        keys = [*BLOCK_KEYS, *(["sender"] if by_sender else []), "filed", "item"]
        occurrences = (
            _explode_occurrences(partitioned, stats, options)
            .groupBy(*keys)
            .agg(F.expr("sum(n) AS n"))
        )
    tagged = _tag_tokens(occurrences, stats, lexicon, options)
    if by_sender:
        return _aggregate_by_stat(explode_scopes(tagged), stats, SCOPE_KEYS)
    return _aggregate_by_stat(tagged, stats, ["chat_id"])


def count_top_k_candidates(
    marked_messages: DataFrame,
    stats: Collection[str],
    limits: Mapping[str, Limit],
    lexicon: DataFrame | None = None,
    options: StatOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Like ``count_items``, but may prune items that cannot rank within the limits.

    Expects the output of ``blocks.partition_and_mark_blocks``. Each occurrence is aggregated once,
    by sender. Only the resulting counts are tagged with statistics and rolled up to chat level.
    """
    return _aggregate_by_stat(
        _top_k_candidates(marked_messages, stats, limits, lexicon, options),
        stats,
        SCOPE_KEYS,
    )


def rank_single_block_chats(
    marked_messages: DataFrame,
    stats: Collection[str],
    limits: Mapping[str, Limit],
    lexicon: DataFrame | None = None,
    options: StatOptions = DEFAULT_OPTIONS,
) -> tuple[DataFrame, DataFrame]:
    """Like ``count_top_k_candidates``, but eager, and ranks single-block chats without a shuffle.

    Returns:
        The materialized rankings of single-block chats, in the format of ``rank_items``, and the
        counts for days and multi-block chats, which are the only ones shuffled.
    """
    group_keys = [*BLOCK_KEYS, "is_whole", "sender"]
    candidates = _explode_by_stat(
        _top_k_candidates(marked_messages, stats, limits, lexicon, options),
        stats,
        group_keys,
    )
    rank = F.row_number().over(
        Window.partitionBy(*group_keys, "stat").orderBy(F.desc("n"), "item")
    )
    is_final = F.col("is_whole") & (F.col("stat") != DAY_STAT)
    materialized = materialize(
        _sum_item_counts(candidates, group_keys)
        .select(*SCOPE_KEYS, "stat", "item", "n", F.when(is_final, rank).alias("rank"))
        .filter(F.isnull("rank") | (F.col("rank") <= rank_limit(limits)))
    )
    unranked = spread(materialized.filter("rank IS NULL"), *SCOPE_KEYS, "item")
    return materialized.filter("rank IS NOT NULL"), _sum_item_counts(
        unranked, SCOPE_KEYS
    )


def rank_items(counts: DataFrame, limits: Mapping[str, Limit]) -> DataFrame:
    """Keep the most frequent items per scope and statistic, breaking ties by item byte order."""
    ranked = top_k(
        counts, [*SCOPE_KEYS, "stat"], [F.desc("n"), "item"], _max_limit(limits)
    )
    return ranked.filter(F.col("rank") <= rank_limit(limits))


def rank_limit(limits: Mapping[str, Limit]) -> Column:
    """Return the top-k limit for a row's statistic and scope."""
    cases = " ".join(
        f"WHEN '{stat}' THEN {_length(limit)}" for stat, limit in limits.items()
    )
    return F.expr(f"CASE stat {cases} END")


def _top_k_candidates(
    marked_messages: DataFrame,
    stats: Collection[str],
    limits: Mapping[str, Limit],
    lexicon: DataFrame | None,
    options: StatOptions,
) -> DataFrame:
    """Return each block's tagged sender- and chat-level counts, pruned to the top-k candidates."""
    sender_counts = count_in_blocks(
        _explode_occurrences(marked_messages, stats, options), ["filed", "item"]
    )
    tagged = _tag_tokens(sender_counts, stats, lexicon, options)
    # An item in a statistic's top k is also in the top k of the items with the same bitmask.
    limit_exprs = (
        f"if(filed & {_STAT_BITS[stat]} > 0, {_length(limit)}, 0)"
        for stat, limit in limits.items()
    )
    row_limit = F.expr(f"greatest(0, {', '.join(limit_exprs)})")
    # Different tokens can map to the same smiley, so their counts are still partial.
    is_final = f"is_whole AND filed & {_STAT_BITS['smiley'] | _STAT_BITS[DAY_STAT]} = 0"
    # A sender's scope contains only one sender name, regardless of the chat-level limit.
    max_limit = _max_limit({**limits, "sender": Limit(1, 1)})
    return contenders(tagged, row_limit, max_limit, ["filed"], is_final)


def _length(limit: Limit) -> str:
    return f"if(sender IS NULL, {limit.chat:d}, {limit.sender:d})"


def _max_limit(limits: Mapping[str, Limit]) -> int:
    return max(max(limit) for limit in limits.values())


def _explode_occurrences(
    messages: DataFrame, stats: Collection[str], options: StatOptions
) -> DataFrame:
    """Explode to one row per occurrence, with ``item``, ``n`` and ``filed`` (0 for tokens)."""
    media_marker = options.media_marker
    if media_marker is not None:
        messages = messages.withColumn("is_media", F.col("text") == media_marker)
    field_exprs = {
        "sender": "sender",
        "media": "''",
        "date": "date_raw",
        "time": "time_raw",
        "text": "if(NOT is_media, text, NULL)",
        DAY_STAT: "string(unix_date(day))",
    }
    field_exprs = {stat: expr for stat, expr in field_exprs.items() if stat in stats}
    item_arrays = (
        [F.expr(f"array({', '.join(field_exprs.values())})")] if field_exprs else []
    )
    if not set(stats).isdisjoint(TOKEN_STATS):
        item_arrays.append(split_tokens("text", options))
    # Non-matching messages contribute 0 instead of being filtered out, so zero counts get a row.
    conditions = {"media": "is_media", DAY_STAT: "kind != 'notification'"}
    bitmask_sql, is_counted_sql = "0", "true"
    for position, stat in enumerate(field_exprs):
        bitmask_sql = f"if(_pos = {position}, {_STAT_BITS[stat]}, {bitmask_sql})"
        if stat in conditions:
            is_counted_sql = (
                f"if(_pos = {position}, {conditions[stat]}, {is_counted_sql})"
            )
    return (
        messages.select(
            "*", F.posexplode(reduce(F.concat, item_arrays)).alias("_pos", "item")
        )
        .selectExpr("*", f"{bitmask_sql} AS filed", f"bigint({is_counted_sql}) AS n")
        .filter("item IS NOT NULL")
    )


def _tag_tokens(
    occurrences: DataFrame,
    stats: Collection[str],
    lexicon: DataFrame | None,
    options: StatOptions,
) -> DataFrame:
    """Set each token's bitmask to the statistics it matches, and drop tokens that match none."""
    token, predicates = F.col("item"), {}
    if "word" in stats:
        predicates["word"] = is_word(token, options)
    if "long_word" in stats:
        predicates["long_word"] = is_word(token, options) & is_long_word(token, options)
    if "flagged_word" in stats:
        occurrences, predicates["flagged_word"] = mark_flagged(
            occurrences, lexicon, "item"
        ), F.col("is_flagged")
    if "smiley" in stats:
        predicates["smiley"] = extract_smiley(token, options).isNotNull()
    if not predicates:
        return occurrences
    is_field = F.expr("filed > 0")
    if len(predicates) == 1:
        bitmask = F.lit(sum(map(_STAT_BITS.get, predicates)))
    else:
        bitmask = reduce(
            add,
            (
                predicate.cast("int") * _STAT_BITS[stat]
                for stat, predicate in predicates.items()
            ),
        )
    # Spark pushes this filter below the aggregation unless it depends on the lexicon.
    matched = occurrences.filter(reduce(or_, predicates.values(), is_field))
    return matched.withColumn(
        "filed", F.when(is_field, F.col("filed")).otherwise(bitmask)
    )


def _aggregate_by_stat(
    tagged: DataFrame, stats: Collection[str], keys: Collection[str]
) -> DataFrame:
    """Sum ``n`` by ``keys``, ``item`` and each ``stat`` set in a row's bitmask."""
    exploded = _explode_by_stat(tagged, stats, keys)
    return _sum_item_counts(
        (
            exploded
            if HIGH_CARDINALITY_STATS.isdisjoint(stats)
            else spread(exploded, *keys, "item")
        ),
        keys,
    )


def _explode_by_stat(
    tagged: DataFrame, stats: Collection[str], keys: Collection[str]
) -> DataFrame:
    """Explode to one row per ``stat`` in the bitmask, normalizing ``item`` for that statistic."""
    token_stats = [stat for stat in TOKEN_STATS if stat in stats]
    stat_combinations = (
        names
        for n in range(2, len(token_stats) + 1)
        for names in combinations(token_stats, n)
    )
    cases = " ".join(
        f"WHEN {sum(map(_STAT_BITS.get, names))} THEN array({', '.join(map(repr, names))})"
        for names in (*zip(stats), *stat_combinations)
    )
    item = F.expr("if(stat = 'smiley', substring(item, -1), item) AS item")
    exploded = tagged.selectExpr(
        *keys, "item", "n", f"explode(CASE filed {cases} END) AS stat"
    )
    return exploded.select(*keys, "stat", item, "n")


def _sum_item_counts(df: DataFrame, keys: Collection[str]) -> DataFrame:
    return df.groupBy(*keys, "stat", "item").agg(F.expr("sum(n) AS n"))
