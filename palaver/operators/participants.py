"""Chat participants and their totals, messages and group membership spans."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from palaver.functions.text import is_word, extract_smiley, split_tokens
from palaver.operators.assembly import filter_user_messages
from palaver.operators.blocks import message_order, with_block
from palaver.operators.flagged import mark_flagged
from palaver.operators.groups import top_k
from palaver.operators.ordering import Ordering
from palaver.operators.scopes import SCOPE_KEYS
from palaver.options import DEFAULT_OPTIONS, StatOptions
from palaver.workspace import materialize

# (regex capturing the member in a notification, whether it is a join event). First match wins.
MEMBERSHIP_RULES = (
    (r"(?s) added (.*)", True),
    (r"(?s) removed (.*)", False),
    (r"(?s)^(.*) joined\z", True),
    (r"(?s)^(.*) left\z", False),
)


def participants(messages: DataFrame) -> DataFrame:
    """Return each chat's distinct senders, including pseudo-senders, numbered in report order."""
    return _with_sender_no(messages.select(*SCOPE_KEYS).distinct())


def participant_profiles(
    messages: DataFrame,
    lexicon: DataFrame | None = None,
    options: StatOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Count each sender's messages, media, words, smileys, flagged words and active days."""
    token = F.col("token")
    exploded = F.posexplode(split_tokens("text", options)).alias("pos", "token")
    tokens = mark_flagged(
        messages.select(*SCOPE_KEYS, "day", "is_media", exploded), lexicon
    )
    # Even an empty text yields one token, so pos = 0 counts each message exactly once.
    count_conditions = {
        "n_messages": F.expr("pos = 0"),
        "n_media": F.expr("pos = 0 AND is_media"),
        "n_words": is_word(token, options),
        "n_smileys": extract_smiley(token, options).isNotNull(),
        "n_flagged": F.col("is_flagged"),
    }
    totals = (
        tokens.groupBy(*SCOPE_KEYS, "day")
        .agg(*(F.count_if(cond).alias(name) for name, cond in count_conditions.items()))
        .groupBy(*SCOPE_KEYS)
        .agg(
            *(F.sum(name).alias(name) for name in count_conditions),
            F.count("day").alias("active_days"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )
    share = F.col("n_messages") / F.sum("n_messages").over(
        Window.partitionBy("chat_id")
    )
    leading_cols = [*SCOPE_KEYS, "sender_no", "n_messages"]
    other_cols = [name for name in totals.columns if name not in leading_cols]
    return _with_sender_no(totals).select(
        *leading_cols, share.alias("share"), *other_cols
    )


def chat_overview(messages: DataFrame, chats: DataFrame) -> DataFrame:
    """Summarize each chat. ``flag_mismatch`` marks non-group chats with three or more people."""
    activity = messages.selectExpr(
        "chat_id", "if(kind = 'message', sender, NULL) AS person", "day"
    )
    counts = activity.groupingSets(
        [["chat_id", "person"], ["chat_id", "day"]], "chat_id", "person", "day"
    ).agg(F.count("*").alias("n"), (F.grouping("person") == 1).alias("per_day"))
    person_filter = "FILTER (WHERE person IS NOT NULL)"
    summary = counts.groupBy("chat_id").agg(
        F.expr("sum(n) FILTER (WHERE per_day) AS n_messages"),
        F.expr("count(person) AS n_people"),
        F.expr(f"max(n) {person_filter} / sum(n) {person_filter} AS top_share"),
        F.expr("min(day) AS first_day"),
        F.expr("max(day) AS last_day"),
        F.expr("count(day) AS active_days"),
    )
    return summary.join(chats, "chat_id", "left").selectExpr(
        "chat_id",
        "title",
        "is_group IS TRUE AS is_group",
        *summary.columns[1:],
        "is_group IS NOT TRUE AND n_people > 2 AS flag_mismatch",
    )


def sender_messages(messages: DataFrame, sender: str | None = None) -> DataFrame:
    """Return one sender's messages, numbered per chat. Defaults to each chat's top sender."""
    user_messages = filter_user_messages(with_block(messages))
    if sender is not None:
        selected = user_messages.filter(F.col("sender") == sender)
    else:
        counts = user_messages.groupBy(*SCOPE_KEYS).count()
        top_senders = materialize(
            top_k(counts, ["chat_id"], [F.desc("count"), "sender"], 1)
        )
        selected = user_messages.join(top_senders, list(SCOPE_KEYS), "left_semi")
    numbered = message_order().with_number(selected, "message_no")
    return numbered.select(
        "chat_id", "seq", "message_no", "sender", "day", "time_raw", "text", "is_media"
    )


def membership_spans(messages: DataFrame) -> DataFrame:
    """Reconstruct group membership spans from notifications, with a message count for each.

    A span has a null start if the member joined before the export begins, and a null end if they
    have not left. Repeated join or leave events are ignored. Only the first line of each text is
    used, so the output of ``parse_headers`` is also valid input.
    """
    ordering = Ordering.by_line("chat_id", "member")
    transitions = materialize(
        ordering.with_neighbours(_membership_events(messages), "enters")
        .filter("prev IS NULL OR prev.enters != enters")
        .drop("prev", "next")
    )
    user_messages = filter_user_messages(messages).selectExpr(
        "chat_id", "sender AS member", "seq"
    )
    timeline = ordering.with_earlier(
        transitions.unionByName(user_messages, allowMissingColumns=True),
        counts={"exits": ~F.col("enters")},
        latest={"is_inside": F.col("enters")},
    )
    # The rows after one leave event, up to and including the next, contain at most one span.
    spans = timeline.groupBy("chat_id", "member", F.expr("int(exits + 1) AS stay")).agg(
        F.expr("max(seq) FILTER (WHERE enters) AS from_seq"),
        F.expr("max(seq) FILTER (WHERE NOT enters) AS to_seq"),
        F.expr("max(day) FILTER (WHERE enters) AS from_day"),
        F.expr("max(day) FILTER (WHERE NOT enters) AS to_day"),
        F.expr("count_if(enters IS NULL) AS n_written"),
        F.expr("count_if(enters IS NULL AND is_inside) AS n_after_entry"),
    )
    return spans.filter("from_seq IS NOT NULL OR to_seq IS NOT NULL").selectExpr(
        "* EXCEPT (n_written, n_after_entry)",
        "if(from_seq IS NULL, n_written, n_after_entry) AS n_messages",
    )


def _membership_events(messages: DataFrame) -> DataFrame:
    notice = F.col("notice")
    events = (
        F.when(
            notice.rlike(pattern),
            F.struct(
                F.regexp_extract(notice, pattern, 1).alias("member"),
                F.lit(is_join).alias("enters"),
            ),
        )
        for pattern, is_join in MEMBERSHIP_RULES
    )
    return (
        messages.filter("kind = 'notification'")
        .withColumn("notice", F.substring_index("text", "\n", 1))
        .select("chat_id", "seq", "day", F.inline(F.array(F.coalesce(*events))))
        .filter("member IS NOT NULL")
    )


def _with_sender_no(senders: DataFrame) -> DataFrame:
    chat_window = Window.partitionBy("chat_id").orderBy("sender")
    return senders.withColumn("sender_no", F.row_number().over(chat_window))
