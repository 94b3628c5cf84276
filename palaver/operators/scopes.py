"""Aggregation scopes: ``combined`` for a whole chat, ``individual`` for each sender.

A message's sender is never null, so a null sender identifies the chat-level rollup.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCOPE_KEYS = ("chat_id", "sender")


def aggregate_scopes(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by ``keys`` at both the chat and sender level in a single pass."""
    sender_keys = [*SCOPE_KEYS, *keys]
    return df.groupingSets([["chat_id", *keys], sender_keys], *sender_keys).agg(
        *aggregates
    )


def explode_scopes(df: DataFrame, sender_col: str = "sender") -> DataFrame:
    """Duplicate each row with a null sender so that it also counts towards the chat level."""
    return df.withColumn(sender_col, F.explode(F.array(F.lit(None), sender_col)))


def with_scope(df: DataFrame, sender_col: str = "sender") -> DataFrame:
    """Add a ``scope`` column and move the chat, scope and sender columns to the front."""
    scope_sql = f"if({sender_col} IS NULL, 'combined', 'individual') AS scope"
    return df.selectExpr(
        "chat_id", scope_sql, sender_col, f"* EXCEPT (chat_id, {sender_col})"
    )
