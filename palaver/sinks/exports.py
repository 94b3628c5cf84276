"""Write messages as plain-text export files, for archives and tools that read only that format."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palaver.files import write_text_files
from palaver.operators.ordering import line_block

EXPORT_SUFFIX = ".txt"


def write_exports(messages: DataFrame, folder: str) -> int:
    """Write each chat's dated messages in order to ``<chat_id>.txt`` and return the file count.

    Text is not escaped because the format does not support escaping. Each file is written by a
    single task, so blocks of messages are formatted and sorted in parallel beforehand, and the
    writer only appends the resulting blocks.
    """
    formatted_message = F.expr(
        """concat(date_raw, ', ', nvl(concat(time_raw, ' - '), ''),
                  if(kind = 'message', concat(sender, ': '), ''), text, '\\n') AS printed"""
    )
    blocks = (
        messages.filter("date_raw IS NOT NULL")
        .select("chat_id", "seq", formatted_message)
        .groupBy("chat_id", line_block("seq").alias("block"))
        .agg(
            F.expr(
                "array_join(sort_array(collect_list((seq, printed))).printed, '') AS text"
            )
        )
    )
    file = F.concat(F.url_encode(F.col("chat_id").cast("string")), F.lit(EXPORT_SUFFIX))
    return write_text_files(blocks.withColumn("file", file), folder, ["block"])
