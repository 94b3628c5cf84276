"""DDL schemas for stored messages and statistics, excluding the chat ID column."""

MESSAGE_FIELDS = (
    "seq bigint, date_raw string, time_raw string, day date, sender string, text string, "
    "kind string, is_media boolean"
)

STAT_FIELDS = (
    "scope string, sender string, stat string, rank int, item string, n bigint, "
    "from_day date, to_day date"
)
