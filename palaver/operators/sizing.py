"""Scale the number of tasks with input size to keep per-task memory bounded.

Spark sizes tasks by the compressed bytes they read. Tokenizing, hashing and sorting text takes many
times that much memory, so those stages set their own partition counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from palaver.session import shuffle_partitions

# Session config key and default for the bytes of stored input per task.
TASK_BYTES_KEY = "spark.palaver.inputBytesPerTask"
_DEFAULT_TASK_BYTES = 4 << 20
# Config key and default for text bytes per task. Each byte needs roughly 100 bytes of memory.
TASK_TEXT_BYTES_KEY = "spark.palaver.textBytesPerTask"
_DEFAULT_TASK_TEXT_BYTES = 2 << 20
# Per-message overhead for also counting the sender, date and time, in equivalent bytes of text.
_FIELD_BYTES = 24
_MAX_TASKS = 1 << 17


def spread(rows: DataFrame, *keys: Column | str, tasks: int | None = None) -> DataFrame:
    """Repartition by ``keys`` into ``tasks`` partitions, by default estimated from the input size.

    If that exceeds neither the core count nor the shuffle partition count, the number is left to
    Spark, which can then skip the shuffle when the data is already partitioned by these keys.
    """
    tasks = estimate_tasks(rows) if tasks is None else tasks
    if tasks <= min(
        rows.sparkSession.sparkContext.defaultParallelism, shuffle_partitions(rows)
    ):
        return rows.repartition(*keys)
    return rows.repartition(tasks, *keys)


def estimate_tasks(rows: DataFrame) -> int:
    """Estimate the number of tasks needed from the stored size of the input."""
    return _tasks_for_size(
        rows, _estimate_input_bytes(rows), TASK_BYTES_KEY, _DEFAULT_TASK_BYTES
    )


def estimate_text_tasks(messages: DataFrame) -> int:
    """Estimate the number of tasks needed to aggregate the messages' ``text``.

    This runs a Spark job to measure the text, as its stored size depends on how well it compresses.
    """
    text_bytes = messages.agg(
        F.sum(F.zeroifnull(F.octet_length("text")) + _FIELD_BYTES)
    ).first()[0]
    text_tasks = _tasks_for_size(
        messages, text_bytes or 0, TASK_TEXT_BYTES_KEY, _DEFAULT_TASK_TEXT_BYTES
    )
    return max(text_tasks, estimate_tasks(messages))


def _tasks_for_size(
    rows: DataFrame, size_bytes: int, conf_key: str, default: int
) -> int:
    bytes_per_task = int(rows.sparkSession.conf.get(conf_key, str(default)))
    return min(
        -(-size_bytes // bytes_per_task), max(_MAX_TASKS, shuffle_partitions(rows))
    )


def _estimate_input_bytes(rows: DataFrame) -> int:
    """Sum the sizes of the plan's distinct source tables, skipping those of unknown size."""
    unknown_size = rows.sparkSession._jconf.defaultSizeInBytes()
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    tables = {
        table.semanticHash(): table for table in map(leaves.apply, range(leaves.size()))
    }
    sizes = (int(str(table.stats().sizeInBytes())) for table in tables.values())
    return sum(size for size in sizes if size != unknown_size)
