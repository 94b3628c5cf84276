"""Jobs that read, parse and validate exports, lexicons and external message tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from palaver.operators import assembly, audit, formats
from palaver.plans import inputs
from palaver.sources import mapping
from palaver.sources.export_files import read_export_lines
from palaver.sources.tables import read_table
from palaver.sources.uploads import with_upload_columns
from palaver.workspace import create_result_folder, store


def assemble_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw export lines into typed message records, joining multi-line texts."""
    return inputs.messages(spark, data_dir).select("chat_id", *assembly.MESSAGE_COLUMNS)


def message_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each exported message's timestamp from either 12-hour or 24-hour format."""
    timestamped = assembly.with_timestamps(inputs.messages(spark, data_dir))
    return timestamped.select("chat_id", "seq", "sender", "kind", "time_raw", "sent_at")


def read_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a folder of uploaded export files as numbered lines."""
    lines = read_export_lines(spark, inputs.create_upload_folder(spark, data_dir))
    return with_upload_columns(lines).select("upload_id", "chat_id", "line_no", "line")


def load_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the flagged-word lexicon, trimmed and with blanks and duplicates removed."""
    return inputs.lexicon(spark, data_dir)


def messages_from_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the feed from other chat apps to the common message schema."""
    users = read_table(spark, data_dir, "app_users")
    return mapping.messages_from_table(
        inputs.feed(spark, data_dir), inputs.FEED_MAPPING, users
    )


def export_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data quality metrics per export: line types, invalid dates and gaps."""
    return audit.export_audit(inputs.lines(spark, data_dir))


def quarantine_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write lines that the parser drops or cannot fully parse to a quarantine table."""
    quarantined = audit.find_quarantine_lines(inputs.lines(spark, data_dir))
    return store(quarantined, create_result_folder(spark, "quarantine"))


def detect_export_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the header layout and date order of each export."""
    return formats.detect_export_formats(inputs.lines(spark, data_dir))


def parse_regional_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse mixed-format exports into typed message records using each one's detected format."""
    messages = formats.parse_regional_exports(inputs.lines(spark, data_dir))
    return messages.select("chat_id", *assembly.MESSAGE_COLUMNS)
