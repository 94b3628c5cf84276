"""Map any chat app's message table onto the common message schema."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, TimestampNTZType, TimestampType

from palaver.functions.clock import format_date, format_time
from palaver.functions.text import trim_whitespace
from palaver.operators.assembly import MESSAGE_COLUMNS
from palaver.operators.blocks import BLOCK_COLUMN, BLOCK_KEYS
from palaver.operators.groups import look_up
from palaver.operators.ordering import Ordering
from palaver.operators.sizing import spread, estimate_text_tasks
from palaver.options import MEDIA_MARKER, NOTIFICATION_SENDER, UNKNOWN_SENDER


@dataclass(frozen=True)
class ColumnMapping:
    """The source column name for each standard message field.

    Attributes:
        chat_id: the chat identifier; integer or string.
        message_id: the tiebreaker for messages with equal or missing timestamps; integer.
        sender: the sender's name, or their id if a users table is provided.
        text: the message text.
        sent_at: an optional timestamp. Zoned timestamps are read in the session time zone.
        message_type: an optional string column that identifies notifications and media.
        notification_type, media_type: the ``message_type`` values for notifications and media.
        strip: whether to trim sender names and text; a blank name is then treated as unknown.
    """

    chat_id: str
    message_id: str
    sender: str
    text: str
    sent_at: str | None = None
    message_type: str | None = None
    notification_type: str = "system"
    media_type: str = "media"
    strip: bool = True

    def renamed(self) -> ColumnMapping:
        """Return this mapping with the standard column names produced by ``apply_column_mapping``."""
        standard_names = (
            "chat_id",
            "message_id",
            "sender",
            "text",
            "sent_at",
            "message_type",
        )
        return replace(self, **{name: name for name in standard_names})


def messages_from_table(
    table: DataFrame,
    mapping: ColumnMapping,
    users: DataFrame | None = None,
    keep_times: bool = False,
    for_counting: bool = False,
) -> DataFrame:
    """Convert a table to messages, numbered from 1 per chat by timestamp (nulls last), then id.

    Rows are deduplicated on all mapped columns.

    Args:
        table: the app's message table.
        mapping: the source column for each message field.
        users: a lookup table of ``user_id`` and ``display_name``, to resolve sender ids.
        keep_times: whether to include ``sent_at``, which keeps the seconds ``time_raw`` truncates.
        for_counting: deduplicate within the size-bounded partitions used for word counting, to
            avoid shuffling the text again. Returns the same rows, plus the ``seq_block`` and
            ``is_whole`` columns of ``blocks.partition_and_mark_blocks``.

    Raises:
        ValueError: a mapped column is missing or has the wrong type.
    """
    mapped = apply_column_mapping(table, mapping, users).selectExpr(
        "*", "sent_at IS NULL AS is_undated"
    )
    sort_columns = ["is_undated", "sent_at", "message_id"]
    n_tasks = estimate_text_tasks(mapped) if for_counting else 0
    ordering = Ordering.by_range(mapped, ["chat_id"], sort_columns, n_tasks)
    # Ids may not be unique. Break ties by content so numbering is deterministic across task retries.
    ordering = replace(
        ordering, order=[*sort_columns, "sender", "text", "message_type"]
    )
    extra_columns = ["sent_at"] if keep_times else []
    if for_counting:
        numbered = _assign_seq_in_blocks(mapped, ordering, users, n_tasks)
        extra_columns += [BLOCK_COLUMN, "is_whole"]
    else:
        numbered = _assign_seq(mapped, ordering, users)

    sender_name = (
        F.nullif(trim_whitespace("sender"), F.lit(""))
        if mapping.strip
        else F.col("sender")
    )
    text = F.coalesce(
        trim_whitespace("text") if mapping.strip else F.col("text"), F.lit("")
    )
    is_notification = F.col("message_type") == mapping.notification_type
    sender_name = F.coalesce(sender_name, F.lit(UNKNOWN_SENDER))
    day = F.col("sent_at").cast("date")
    derived_columns = {
        "date_raw": format_date(day),
        "time_raw": format_time("sent_at"),
        "day": day,
        "sender": F.when(is_notification, NOTIFICATION_SENDER).otherwise(sender_name),
        "text": F.when(
            F.col("message_type") == mapping.media_type, MEDIA_MARKER
        ).otherwise(text),
        "kind": F.when(is_notification, "notification").otherwise("message"),
    }
    return (
        numbered.withColumns(derived_columns)
        .withColumn("is_media", F.col("text") == MEDIA_MARKER)
        .select("message_id", "chat_id", *MESSAGE_COLUMNS, *extra_columns)
    )


def apply_column_mapping(
    table: DataFrame, mapping: ColumnMapping, users: DataFrame | None
) -> DataFrame:
    """Validate the mapping against the table schema, and select its columns under standard names."""
    has_integer_user_id = users is not None and isinstance(
        users.schema["user_id"].dataType, IntegralType
    )
    allowed_types = {
        "chat_id": (IntegralType, StringType),
        "message_id": (IntegralType,),
        "sender": (IntegralType,) if has_integer_user_id else (StringType,),
        "text": (StringType,),
        "sent_at": (TimestampNTZType, TimestampType),
        "message_type": (StringType,),
    }
    optional_types = {"sent_at": "timestamp_ntz", "message_type": "string"}
    source_types = {field.name: field.dataType for field in table.schema}
    errors = []
    columns = {target: F.lit(None) for target in optional_types}
    for target, allowed in allowed_types.items():
        source = getattr(mapping, target)
        if source is None and target in optional_types:
            continue
        if source not in source_types:
            errors.append(f"{target}: the table has no column {source!r}")
        elif not isinstance(source_types[source], allowed):
            expected = " or ".join(data_type.__name__ for data_type in allowed)
            errors.append(
                f"{target}: {source!r} is {source_types[source].simpleString()}, not {expected}"
            )
        columns[target] = F.col(f"`{source}`")
    if errors:
        raise ValueError("the column mapping does not fit: " + "; ".join(errors))
    for target, standard_type in {**optional_types, "message_id": "bigint"}.items():
        columns[target] = columns[target].cast(standard_type)
    # Spark keeps a redundant ``chat_id`` alias only in the first branch of a union. The branch plans
    # would then differ, preventing exchange reuse and repeating shuffles they could share.
    aliased = {target: column.alias(target) for target, column in columns.items()}
    if mapping.chat_id == "chat_id":
        aliased["chat_id"] = columns["chat_id"]
    return table.select(*aliased.values())


def _assign_seq(
    mapped: DataFrame, ordering: Ordering, users: DataFrame | None
) -> DataFrame:
    """Deduplicate rows, assign ``seq``, and resolve sender ids to display names."""
    numbered = ordering.with_number(mapped.distinct(), "seq")
    if users is None:
        return numbered
    names = users.selectExpr("user_id AS sender", "display_name")
    return numbered.join(names, "sender", "left").withColumn(
        "sender", F.col("display_name")
    )


def _assign_seq_in_blocks(
    mapped: DataFrame, ordering: Ordering, users: DataFrame | None, n_tasks: int
) -> DataFrame:
    """Like ``_assign_seq``, but partitioned by block. Joins names first to avoid a later shuffle."""
    if users is not None:
        display_name = F.coalesce("display_name", F.lit(UNKNOWN_SENDER))
        users_by_id = users.filter("user_id IS NOT NULL").groupBy(
            F.col("user_id").alias("sender")
        )
        names = users_by_id.agg(
            F.sort_array(F.collect_list(display_name)).alias("names")
        )
        mapped = look_up(mapped, names, "sender")
    partitioned = spread(
        mapped.withColumn(BLOCK_COLUMN, ordering.block), *BLOCK_KEYS, tasks=n_tasks
    )
    ordering = replace(ordering, block=F.col(BLOCK_COLUMN))
    deduplicated = partitioned.distinct().withColumn("is_whole", ordering.is_whole())
    numbered = ordering.with_number(deduplicated, "seq")
    return (
        numbered
        if users is None
        else numbered.withColumn("sender", F.explode_outer("names"))
    )
