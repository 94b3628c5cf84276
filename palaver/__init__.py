"""Chat analytics on Spark: compute statistics and reports from exports and app feeds.

This module exports the core API. The rest is in the subpackages ``operators``, ``graph``,
``learning``, ``incremental`` and ``streaming``, with predefined jobs in ``plans``.
"""

from palaver.incremental.app_reports import refresh_reports
from palaver.operators.assembly import ExportFormat, assemble_messages
from palaver.operators.report import render_report
from palaver.operators.spans import longest_silence, longest_streak
from palaver.operators.statistics import STATS, chat_stats, media_count, top_items
from palaver.options import Limit, StatOptions
from palaver.session import build_session
from palaver.sinks.reports import write_chat_reports, write_export_reports
from palaver.sources.export_files import read_export_lines
from palaver.sources.lexicon import clean_lexicon, read_lexicon
from palaver.sources.mapping import ColumnMapping, messages_from_table

__all__ = [
    "STATS",
    "ColumnMapping",
    "ExportFormat",
    "Limit",
    "StatOptions",
    "assemble_messages",
    "build_session",
    "chat_stats",
    "clean_lexicon",
    "longest_silence",
    "longest_streak",
    "media_count",
    "messages_from_table",
    "read_export_lines",
    "read_lexicon",
    "refresh_reports",
    "render_report",
    "top_items",
    "write_chat_reports",
    "write_export_reports",
]
