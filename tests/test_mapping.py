"""Tests for mapping other apps' message tables to the common schema. All messages are synthetic."""

from __future__ import annotations

from dataclasses import replace

import pytest

from palaver.operators.statistics import top_items
from palaver.sources.mapping import ColumnMapping, messages_from_table
from tests.builders import at, make_df, collect_sorted

MAPPING = ColumnMapping(
    "room",
    "id",
    "who.name",
    "said",
    "at",
    "sort",
    notification_type="event",
    media_type="photo",
)


@pytest.fixture(scope="module")
def posts(spark):
    rows = [
        ("lobby", 1, " Ann ", " no time ", None, None),
        ("lobby", 3, "Ann", "a caption", at(-715), "photo"),
        ("lobby", 2, " ", None, at(-715), "note"),
        ("lobby", 4, "Bo", "Bo joined", at(0.99), "event"),
    ]
    schema = "room string, id int, `who.name` string, said string, at timestamp_ntz, sort string"
    return make_df(spark, schema, rows * 2)


def test_maps_custom_table_to_common_schema(posts):
    mapped = messages_from_table(posts, MAPPING)
    assert collect_sorted(
        mapped, "seq", "date_raw", "time_raw", "sender", "text", "kind"
    ) == [
        (1, "3/1/24", "12:05 AM", "unavailable", "", "message"),
        (2, "3/1/24", "12:05 AM", "Ann", "<Media omitted>", "message"),
        (3, "3/1/24", "12:00 PM", "Notification", "Bo joined", "notification"),
        (4, None, None, "Ann", "no time", "message"),
    ]
    top_sender = top_items(mapped, "sender").filter("scope = 'combined' AND rank = 1")
    assert collect_sorted(top_sender, "chat_id", "item", "n") == [("lobby", "Ann", 2)]


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        ({"text": "body"}, "text: the table has no column 'body'"),
        ({"sender": None}, "sender: the table has no column"),
        ({"sent_at": "said"}, "sent_at: 'said' is string"),
        (
            {"sender": "id", "message_id": "room"},
            "'room' is string.*sender: 'id' is int",
        ),
    ],
)
def test_rejects_mapping_that_does_not_match_schema(posts, change, complaint):
    with pytest.raises(ValueError, match=complaint):
        messages_from_table(posts, replace(MAPPING, **change))
