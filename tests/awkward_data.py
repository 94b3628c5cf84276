"""Generate small input tables that cover many edge cases.

All names, chat messages and corrupted lines here are synthetic test data.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from palaver.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

CHAT_IDS = [1, -7, 0, 2**63 - 1, -(2**63), 2**40, 5, 6]
SENDER_NAMES = [
    "Ann",
    "ann",
    "Bo-Li",
    "+1 555-0100",
    "Zoë, Jr.",
    "😀",
    "～",
    "",
    "Notification",
]
TOKENS = (
    "ok|Ok|hello|hello|good|bad|meh|the|darn|darn|Darn|darn!|heck|heck-darn|darn,darn|omitted>"
    "|<Media||😂|😂😂😂|😊😂|ok😂|😭|😭|😇|😂\ufe0f|👍|😊😊|a:b|10:30|-|]|why?|?|naïve|nai\u0308ve"
    "|привет|你好世界|x\ty|x\u00a0y|x\u0085y|x\u2028|\x00|%s|\\|'|\ufeff|(a,1)"
).split("|")
FORWARDED_TEXT = "this long passage is passed on from chat to chat word for word"
TIMES = (
    "9:05 AM|9:05 AM|9:06 AM|12:00 AM|12:30 pm|2:30 AM|09:07:33 Pm|21:05|21.05|2:30|0:00|23:59:59"
    "|9:05\u202fam|24:00|0:10 AM|13:00 PM|9:60|9:05:60|9:5|9:05AM|9.05.33||noon|9:05\u0085"
).split("|")
EDGE_CASE_DATES = [
    "03/09/24",
    "2/30/24",
    "2/29/23",
    "13/1/24",
    "0/0/00",
    "3/9/4",
    "12/31/23",
    "3/9/2024",
]
NOTIFICATION_TEMPLATES = [
    "{} added {}",
    "{} removed {}",
    "{} joined",
    "{} left",
    "{} added {} left",
    "{} waved",
]
FILE_NAMES = [
    "chat.txt",
    "_chat.txt",
    ".x",
    "",
    "..",
    "a/b:c",
    "É [1]*%20+.txt",
    "x.gz",
    "ü" * 200,
]
# A few hours before the New York DST transition, which skips from 2:00 to 3:00.
START_TIME = datetime(2024, 3, 9, 22)


def write_edge_case_tables(folder: Path, seed: int = 7) -> None:
    """Write every input table into a folder."""
    rng = random.Random(seed)
    feed = _generate_feed(rng)
    tables = {
        "export_lines": _generate_export_lines(rng),
        "export_files": _generate_export_files(rng),
        "chats": [
            (1, "Trip", True),
            (-7, None, False),
            (0, "Trip", None),
            (99, "Unused", True),
        ],
        "app_messages": feed,
        "message_edits": _generate_edits(rng, feed),
        "app_users": [
            (1, "Ann"),
            (2, " Ann\t"),
            (3, ""),
            (4, None),
            (-5, "Bo: Li\nJr"),
        ],
        "mood_labels": [
            (
                message_id,
                rng.choice(["negative", "positive", "odd", None]),
                rng.random() < 0.2,
            )
            for message_id in range(-30, 90)
        ],
        "conversations": 2
        * [
            (
                rng.choice(CHAT_IDS),
                rng.choice([0, 1, None]),
                rng.choice([*SENDER_NAMES, None]),
                _random_body(rng),
            )
            for _ in range(80)
        ],
        "flagged_words": [
            (entry,) for entry in ["    darn ", "\tHeck", "darn", " ", "omitted>"]
        ],
        "word_scores": [
            ("good", 3),
            ("bad", -3),
            ("meh", 0),
            ("ok", None),
            ("", 5),
            ("😂", 1),
        ],
        "smiley_scores": [("😂", 2), ("😭", -2), ("😊", 0), ("😇", None), ("👍", 1)],
        "stop_words": [("the",), ("the",), ("Hello",)],
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        write_table(folder, name, rows)


def write_table(folder: Path, name: str, rows: list[tuple]) -> None:
    """Write one input table with its declared schema."""
    columns = [column.split() for column in SCHEMAS[name].split(", ")]
    schema = pa.schema(
        (column, ARROW_TYPES[data_type]) for column, data_type in columns
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pq.write_table(table, Path(folder, f"{name}.parquet"))


def _random_text(rng: random.Random) -> str:
    if rng.random() < 0.2:
        return rng.choice(
            ["<Media omitted>", "<Media omitted>", FORWARDED_TEXT, "", " \t", "ok"]
        )
    return " ".join(rng.choices(TOKENS, k=rng.randint(1, 8)))


def _random_body(rng: random.Random) -> str | None:
    if rng.random() < 0.1:
        return None
    return _random_text(rng) + rng.choice(
        ["", "", "", "?", "? \n", "\r", "\r\nmore", "\n\n1/2/24, x"]
    )


def _generate_export(
    rng: random.Random, length: int, header_format: str = "{m}/{d}/24, {time} -"
) -> list[str]:
    lines, day = [], START_TIME - timedelta(days=12)
    for _ in range(length):
        day += timedelta(days=rng.choices([0, 1, 2, 7, -1], [40, 6, 1, 1, 1])[0])
        time, draw = rng.choice(TIMES), rng.random()
        prefix = header_format.format(m=day.month, d=day.day, time=time)
        if draw < 0.5:
            lines += [
                f"{prefix} {rng.choice(SENDER_NAMES)}: {_random_text(rng)}"
            ] * rng.choice([1, 1, 1, 2])
        elif draw < 0.65:
            lines.append(
                f"{prefix} {rng.choice(NOTIFICATION_TEMPLATES).format(*rng.sample(SENDER_NAMES[:3], 2))}"
            )
        elif draw < 0.7:
            lines.append(
                f"{rng.choice(EDGE_CASE_DATES)}, {time} - Ann: {_random_text(rng)}"
            )
        elif draw < 0.76:
            malformed_headers = [
                prefix,
                f"{prefix} ",
                f"{prefix}:",
                prefix[:-1],
                "3/9/24,",
                "1/1/0000,",
            ]
            lines.append(rng.choice(malformed_headers))
        else:
            lines += [_random_text(rng) for _ in range(rng.randint(1, 3))]
    return lines


def _generate_export_lines(rng: random.Random) -> list[tuple]:
    exports = [
        ["a preamble", "", *_generate_export(rng, 500)],
        _generate_export(rng, 150),
        _generate_export(rng, 100, "{d}/{m}/24, {time} -"),
        _generate_export(rng, 100, "[{d}/{m}/2024, {time}]"),
        _generate_export(rng, 60, "{m}/{d}/2024, {time} -"),
        ["no header", "anywhere"],
        ["1/2/24, 9:05 AM - Ann left"],
        ["99/99/99, 9:05 AM - Ann: <Media omitted>"],
    ]
    rows = []
    for chat_id, lines in zip(CHAT_IDS, exports):
        line_no = rng.choice([-9000, 1, 2**40])
        for line in lines:
            # Large gaps make many messages span several blocks of line numbers.
            line_no += rng.choices([1, 2, 3000, 50_000], [20, 2, 2, 1])[0]
            rows.append((chat_id, line_no, line))
    return rows


def _generate_export_files(rng: random.Random) -> list[tuple]:
    headerless_texts = (None, "", "\ufeff", "\n", "\ufeff\ufeffnote\r\r\n\n", "x\u2028")
    texts = [(1, text) for text in headerless_texts]
    for chat_id in CHAT_IDS[:4]:
        lines = _generate_export(rng, 40)
        for start, end in ((0, 25), (0, 25), (15, 45), (5, None)):
            line_ending = rng.choice(["\n", "\r\n", "\r"])
            text = rng.choice(["", "\ufeff"]) + line_ending.join(lines[start:end])
            texts.append((chat_id, text + rng.choice(["", line_ending])))
    return [
        (
            index - 3,
            chat_id,
            FILE_NAMES[index % len(FILE_NAMES)],
            _random_upload_time(rng),
            text,
        )
        for index, (chat_id, text) in enumerate(texts)
    ]


def _random_upload_time(rng: random.Random) -> datetime:
    return START_TIME + timedelta(
        hours=rng.choice([4.5, 5.25, 5.25]), microseconds=rng.choice([0, 1])
    )


def _generate_feed(rng: random.Random) -> list[tuple]:
    message_ids = rng.sample(range(-50, 950), 700)
    gap_seconds = [0, 0, 0.001, 1, 59.5, 600, 1800, 1800.000001, 3600, 86_400, 300_000]
    delay_seconds = [1, 1, 1, -5, 86_400, 86_400.001, 3_000_000]
    event_times = dict.fromkeys(CHAT_IDS, START_TIME)
    ids_by_chat = {}
    rows = []
    for message_id in message_ids:
        chat_id = rng.choices(CHAT_IDS, [30, 12, 8, 4, 4, 2, 1, 0.3])[0]
        event_times[chat_id] += timedelta(seconds=rng.choice(gap_seconds))
        sender_ids = (
            [1, 1, 1, 2, 3, 4, -5, None] if chat_id < 5 else [chat_id, chat_id - 1]
        )
        previous_ids = ids_by_chat.setdefault(chat_id, [None])
        reply_to_ids = [
            previous_ids[-1],
            None,
            message_id,
            rng.choice(message_ids),
            999,
        ]
        row = (
            message_id,
            chat_id,
            rng.choice(["one", "two", ""]),
            rng.choice(sender_ids),
            event_times[chat_id] if rng.random() < 0.95 else None,
            event_times[chat_id] + timedelta(seconds=rng.choice(delay_seconds)),
            rng.choices(["text", "media", "system", "Text", None], [20, 3, 2, 1, 1])[0],
            _random_body(rng),
            rng.choices(reply_to_ids, [20, 5, 1, 2, 1])[0],
        )
        previous_ids.append(message_id)
        rows += [row] * rng.choices([1, 2, 5], [20, 3, 1])[0]
    return rows


def _generate_edits(rng: random.Random, feed: list[tuple]) -> list[tuple]:
    target_ids = [row[0] for row in feed[:60]] + [998, 999]
    rows = []
    for edit_id in rng.sample(range(-20, 400), 150):
        edited_at = START_TIME + timedelta(hours=rng.choice([4.5, 5.25, 6]))
        edit_type = rng.choices(["edit", "delete", "Delete"], [10, 1, 1])[0]
        row = (edit_id, rng.choice(target_ids), edited_at, edit_type, _random_body(rng))
        rows += [row] * rng.randint(1, 2)
    return rows
