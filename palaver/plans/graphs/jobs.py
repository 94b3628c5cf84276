"""Jobs that run graph analytics on the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from palaver.graph import communities, influence, networks, threads
from palaver.plans import inputs


def reply_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each message to a thread by following its reply chain to the root."""
    return threads.reply_threads(inputs.feed(spark, data_dir))


def linked_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of chats linked by shared senders."""
    return networks.linked_chats(inputs.feed(spark, data_dir))


def sender_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score senders by their centrality in each chat's reply graph."""
    return influence.sender_influence(inputs.feed(spark, data_dir))


def sender_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of senders who mostly reply to each other."""
    return communities.sender_communities(inputs.feed(spark, data_dir))
