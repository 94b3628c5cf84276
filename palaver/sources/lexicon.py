"""Load the flagged-word list. The library has no built-in list; callers supply their own."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palaver.functions.text import trim_whitespace


def clean_lexicon(entries: DataFrame, column: str = "entry") -> DataFrame:
    """Deduplicate a raw word list, returning each word with its number of entries.

    Entries are trimmed, since a padded entry would never match a token. Case is preserved.
    """
    return (
        entries.select(trim_whitespace(column).alias("word"))
        .filter("word != ''")
        .groupBy("word")
        .agg(F.count("*").alias("n_entries"))
    )


def read_lexicon(spark: SparkSession, path: str) -> DataFrame:
    """Load a lexicon from a UTF-8 text file with one entry per line.

    Raises:
        ValueError: the file name starts with a dot or underscore, so Spark would read it as empty.
    """
    if posixpath.basename(path).startswith((".", "_")):
        raise ValueError(
            f"Spark skips hidden files; give the lexicon {path} another name"
        )
    return clean_lexicon(spark.read.text(str(path)), "value")
