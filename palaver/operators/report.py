"""Render each chat's statistics as a report: the whole chat first, then each sender."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from palaver.functions.clock import format_date
from palaver.operators.scopes import SCOPE_KEYS
from palaver.operators.sizing import spread, estimate_tasks
from palaver.operators.statistics import STATS
from palaver.session import shuffle_partitions

REPORT_ORDER = ("block", "section", "position")

HEADINGS = {
    "sender": "Messages per sender",
    "media": "Media files sent",
    "date": "Busiest dates",
    "time": "Busiest times of day",
    "text": "Most repeated messages",
    "word": "Most used words",
    "long_word": "Most used long words",
    "flagged_word": "Most used flagged words",
    "smiley": "Most used smileys",
}

# Keyed by (statistic, scope, is_group).
SPAN_CAPTIONS = {
    ("streak", "combined", True): "Longest streak of the group:",
    ("streak", "combined", False): "Longest streak of the conversation:",
    ("streak", "individual", True): "Longest streak of this member:",
    ("streak", "individual", False): "Longest streak of this person:",
    ("silence", "combined", True): "Longest silence of the group:",
    ("silence", "combined", False): "Longest silence of the conversation:",
    ("silence", "individual", True): "Longest silence of this member:",
    ("silence", "individual", False): "Longest silence of this person:",
}

# File name suffixes and banners for an export's reports.
REPORT_SUFFIX = "_output.txt"
MOOD_SUFFIX = "_mood.txt"
MOOD_BANNER = "##### MOOD AND GIST #####\n"
CHAT_BANNER = "##### WHOLE CHAT #####\n"
SENDERS_BANNER = "\n##### SENDER BY SENDER #####\n"
SENDER_BANNER = "\n----- %s -----\n"


def render_report(
    stats: DataFrame, group_flags: DataFrame | bool = False, by_chat: bool = False
) -> DataFrame:
    """Convert all eleven statistics into report rows, ordered by block, section and position.

    Block 0 is the whole chat, and senders follow in byte order. Position 0 is the section heading,
    which is emitted even for an empty section. Spans have a caption instead of a heading.

    Args:
        stats: the result of ``chat_stats``, preferably materialized because it is read twice.
        group_flags: whether the chats are groups, which only affects span captions. Either one flag
            for all chats, or a DataFrame of ``chat_id`` and ``is_group``; missing flags are false.
        by_chat: render each report in a single partition, so a writer can consume it without
            another shuffle. The output rows are the same.
    """
    section = F.array_position(F.lit(list(STATS)), F.col("stat")).cast("int")
    entries = stats.select(
        *SCOPE_KEYS, section.alias("stat_no"), "rank", _format_entry().alias("entry")
    )
    entries = (_with_blocks_by_chat if by_chat else _join_report_blocks)(
        entries, group_flags
    )

    entry_row = F.expr("array((stat_no AS section, rank AS position))")
    heading_rows = F.expr(
        f"transform(sequence(1, {len(HEADINGS)}), n -> (n AS section, 0 AS position))"
    )
    # Every scope has exactly one media row, so use it to emit the block's headings once.
    rows = F.when(
        F.expr(_stat_predicate("media")), F.concat(entry_row, heading_rows)
    ).otherwise(entry_row)

    is_heading = F.col("position") == 0
    heading = F.element_at(F.lit(list(HEADINGS.values())), F.col("section"))
    return entries.select("*", F.inline(rows)).select(
        "chat_id",
        *REPORT_ORDER,
        "sender",
        F.when(is_heading, heading).otherwise(_span_caption()).alias("caption"),
        F.when(~is_heading, F.col("entry")).alias("entry"),
    )


def with_report_text(report: DataFrame) -> DataFrame:
    """Add a ``text`` column with each row's rendered output, including banners and newlines."""
    is_block_start = F.expr("section = 1 AND position = 0")
    block = F.col("block")
    banner = F.concat_ws(
        "",
        F.when(block == 0, CHAT_BANNER).when(block == 1, SENDERS_BANNER),
        F.when(block > 0, F.format_string(SENDER_BANNER, "sender")),
    )
    text = F.concat_ws(
        "",
        F.when(is_block_start, banner),
        F.when(F.col("caption").isNotNull(), "\n"),
        F.concat_ws(" ", "caption", "entry"),
        F.lit("\n"),
    )
    return report.withColumn("text", text)


def _join_report_blocks(entries: DataFrame, group_flags: DataFrame | bool) -> DataFrame:
    """Join ``block`` and ``is_group`` by scope. A scope has few rows, so each sort stays small."""
    block = F.row_number().over(Window.partitionBy("chat_id").orderBy("sender")) - 1
    blocks = entries.filter(_stat_predicate("media")).select(
        *SCOPE_KEYS, block.alias("block")
    )
    join_inputs = entries, _with_group_flags(blocks, group_flags)
    entries, blocks = (
        df.withColumn("_scope", F.struct(*SCOPE_KEYS)) for df in join_inputs
    )
    if estimate_tasks(entries) > shuffle_partitions(entries):
        entries = spread(entries, "_scope")
    return entries.join(blocks.drop(*SCOPE_KEYS), "_scope", "left").drop("_scope")


def _with_blocks_by_chat(
    entries: DataFrame, group_flags: DataFrame | bool
) -> DataFrame:
    """Add ``block`` and ``is_group`` after a single repartition by ``chat_id``."""
    partitioned = entries.repartition(
        max(estimate_tasks(entries), shuffle_partitions(entries)), "chat_id"
    )
    block = F.dense_rank().over(Window.partitionBy("chat_id").orderBy("sender")) - 1
    return _with_group_flags(partitioned.withColumn("block", block), group_flags)


def _with_group_flags(df: DataFrame, group_flags: DataFrame | bool) -> DataFrame:
    if isinstance(group_flags, DataFrame):
        return df.join(group_flags.select("chat_id", "is_group"), "chat_id", "left")
    return df.withColumn("is_group", F.lit(group_flags))


def _stat_predicate(stat: str) -> str:
    return f"stat_no = {STATS.index(stat) + 1}"


def _span_caption() -> Column:
    when_clauses = " ".join(
        f"WHEN {_stat_predicate(stat)} AND (sender IS NULL) = {scope == 'combined'} "
        f"AND (is_group IS TRUE) = {is_group} THEN '{caption}'"
        for (stat, scope, is_group), caption in SPAN_CAPTIONS.items()
    )
    return F.expr(f"CASE {when_clauses} END")


def _format_entry() -> Column:
    span_text = F.concat_ws(
        "",
        "n",
        F.lit(" days from "),
        format_date("from_day"),
        F.lit(" to "),
        format_date("to_day"),
    )
    count_text = F.expr("""CASE WHEN stat = 'media' THEN string(n)
                WHEN stat IN ('flagged_word', 'smiley') THEN concat('(', item, ', ', n, ')')
                ELSE concat('(', item, ',', n, ')') END""")
    return F.when(F.expr("stat IN ('streak', 'silence')"), span_text).otherwise(
        count_text
    )
