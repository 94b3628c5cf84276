"""Write a short sentiment and topic report for each export file or app chat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from palaver.files import write_text_files
from palaver.learning.topics import (
    DEFAULT_TOPIC_OPTIONS,
    TopicModel,
    TopicOptions,
    build_chat_day_documents,
)
from palaver.operators.assembly import (
    DEFAULT_FORMAT,
    ExportFormat,
    timestamped_user_messages,
    filter_user_messages,
)
from palaver.operators.formats import parse_regional_exports
from palaver.operators.groups import look_up, summarize_groups, top_k
from palaver.operators.replies import find_replies
from palaver.operators.report import MOOD_BANNER, MOOD_SUFFIX, SENDER_BANNER
from palaver.operators.scopes import (
    SCOPE_KEYS,
    aggregate_scopes,
    explode_scopes,
    with_scope,
)
from palaver.operators.sentiment import score_tokens
from palaver.sinks.reports import chat_report_file, read_report_input_lines, report_file
from palaver.sources.mapping import ColumnMapping, messages_from_table
from palaver.workspace import materialize

_METRICS_TEMPLATE = "Smiley score: %d\nWord score: %d\nReplies: %d\n"
_DELAY_TEMPLATE = "Median reply delay: %.2f minutes\n"
_GIST_TEMPLATE = "Gist: %s (topic %d, %.0f%% of %d terms)\n"


def write_mood_reports(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    word_scores: DataFrame,
    smiley_scores: DataFrame,
    stop_words: DataFrame,
    topic_options: TopicOptions = DEFAULT_TOPIC_OPTIONS,
    export_format: ExportFormat = DEFAULT_FORMAT,
) -> DataFrame:
    """Read export files and write a sentiment and topic report for each.

    The report for ``a/chat.txt`` is written to ``a/chat.txt_mood.txt`` in the output folder,
    overwriting any existing report. Files with no message header are skipped.

    Returns:
        The output of ``mood_and_gist``, with ``chat_id`` renamed to ``file``.
    """
    lines = read_report_input_lines(spark, input_path, output_folder, MOOD_SUFFIX)
    messages = materialize(parse_regional_exports(lines, export_format))
    moods = mood_and_gist(
        messages, word_scores, smiley_scores, stop_words, topic_options
    )
    written_moods = _write_mood_files(
        moods, report_file("chat_id", MOOD_SUFFIX), output_folder
    )
    return written_moods.withColumnRenamed("chat_id", "file")


def write_app_mood_reports(
    table: DataFrame,
    mapping: ColumnMapping,
    output_folder: str,
    word_scores: DataFrame,
    smiley_scores: DataFrame,
    stop_words: DataFrame,
    users: DataFrame | None = None,
    topic_options: TopicOptions = DEFAULT_TOPIC_OPTIONS,
) -> DataFrame:
    """Write a sentiment and topic report for each chat in an app's message table.

    The table is mapped with ``messages_from_table``. Each report is written to
    ``<chat_id>_mood.txt`` in the output folder, overwriting any existing report. Reply delays use
    the source timestamps, including fractional seconds. Messages without a timestamp contribute
    to sentiment scores but are excluded from reply delays and topics.

    Returns:
        The output of ``mood_and_gist``.
    """
    mapped_messages = messages_from_table(table, mapping, users, keep_times=True)
    # The date and time strings are slow to format and redundant with ``day`` and ``sent_at``.
    messages = materialize(mapped_messages.drop("message_id", "date_raw", "time_raw"))
    moods = mood_and_gist(
        messages, word_scores, smiley_scores, stop_words, topic_options
    )
    return _write_mood_files(moods, chat_report_file(MOOD_SUFFIX), output_folder)


def mood_and_gist(
    messages: DataFrame,
    word_scores: DataFrame,
    smiley_scores: DataFrame,
    stop_words: DataFrame,
    topic_options: TopicOptions = DEFAULT_TOPIC_OPTIONS,
) -> DataFrame:
    """Compute sentiment and reply metrics per chat and sender, plus each chat's main topic.

    Every row has ``smiley_score``, ``word_score``, ``n_replies`` and ``median_minutes``. Chat-level
    rows also have ``n_terms``, the ``topic`` with the largest ``share`` and that topic's ``gist``,
    from a single topic model fitted on all chats. These are null if the chat has no terms.

    Reply delays use ``sent_at`` if that column exists, and the header timestamps otherwise.
    """
    if "sent_at" in messages.columns:
        timestamped_messages = filter_user_messages(messages).filter(
            "sent_at IS NOT NULL"
        )
    else:
        timestamped_messages = timestamped_user_messages(messages)
    tokens = score_tokens(
        messages.select(*SCOPE_KEYS, "text"), word_scores, smiley_scores
    )
    score_aggs = F.expr("nvl(sum(polarity), 0) AS smiley_score"), F.expr(
        "nvl(sum(score), 0) word_score"
    )
    delays = summarize_groups(
        explode_scopes(find_replies(timestamped_messages)), SCOPE_KEYS, "minutes"
    )
    documents = build_chat_day_documents(messages, stop_words)
    topic_distributions = TopicModel.fit(documents, topic_options).chat_topics(
        documents
    )
    main_topics = top_k(topic_distributions, ["chat_id"], [F.desc("share"), "topic"], 1)
    moods = (
        aggregate_scopes(tokens, [], *score_aggs)
        .transform(look_up, delays, *SCOPE_KEYS)
        .transform(
            look_up,
            main_topics.withColumn("sender", F.expr("string(NULL)")),
            *SCOPE_KEYS,
        )
    )
    metric_exprs = (
        "smiley_score",
        "word_score",
        "nvl(n, 0) AS n_replies",
        "median AS median_minutes",
    )
    # Clamp the largest share to at least the mean (1 / topics); rounding can push it below that.
    share_expr = (
        f"nvl2(share, greatest(share, 1 / {topic_options.topics:d}), NULL) AS share"
    )
    return with_scope(
        moods.selectExpr(
            *SCOPE_KEYS, *metric_exprs, "n_terms", "topic", share_expr, "gist"
        )
    )


def _write_mood_files(moods: DataFrame, file: Column, folder: str) -> DataFrame:
    materialized_moods = materialize(moods)
    write_text_files(
        materialized_moods.withColumns({"file": file, "text": _format_mood_text()}),
        folder,
        ["sender"],
    )
    return materialized_moods


def _format_mood_text() -> Column:
    sender = F.col("sender")
    delay = F.col("median_minutes")
    gist = F.col("gist")
    topic_line = F.format_string(
        _GIST_TEMPLATE, gist, "topic", 100 * F.col("share"), "n_terms"
    )
    return F.concat_ws(
        "",
        F.when(sender.isNull(), MOOD_BANNER).otherwise(
            F.format_string(SENDER_BANNER, sender)
        ),
        F.format_string(_METRICS_TEMPLATE, "smiley_score", "word_score", "n_replies"),
        F.when(delay.isNotNull(), F.format_string(_DELAY_TEMPLATE, delay)),
        F.when(gist.isNotNull(), topic_line),
    )
