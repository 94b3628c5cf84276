"""Configuration options and defaults for chat statistics."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple


class Limit(NamedTuple):
    """Maximum number of items in a ranking at chat level and at sender level."""

    chat: int
    sender: int


# The attachment placeholder in exports, and the tokens it splits into.
MEDIA_MARKER = "<Media omitted>"
DROPPED_TOKENS = ("<Media", "omitted>")

# The smileys to count, in code point order.
SMILEYS = "😀😁😂😄😇😉😊😋😌😍😐😘😜😝😞😬😭😳"

# Default top-k limit for each ranking in a report.
DEFAULT_LIMITS = {
    "sender": Limit(chat=50, sender=1),
    "date": Limit(chat=5, sender=3),
    "time": Limit(chat=5, sender=3),
    "text": Limit(chat=5, sender=3),
    "word": Limit(chat=5, sender=3),
    "long_word": Limit(chat=10, sender=4),
    "flagged_word": Limit(chat=10, sender=5),
    "smiley": Limit(chat=10, sender=5),
}

# Placeholder senders for system notifications and for messages with an unknown sender.
NOTIFICATION_SENDER = "Notification"
UNKNOWN_SENDER = "unavailable"


@dataclass(frozen=True)
class StatOptions:
    """Options for computing chat statistics.

    Attributes:
        limits: top-k limits by statistic; omitted statistics use their default.
        media_marker: the exact text of a media message; if unset, ``is_media`` is used.
        dropped_tokens: tokens not counted as words. Empty tokens are always excluded.
        long_word_length: a word is long if it has more UTF-16 code units than this.
        smileys: the smileys to count, one code point each.
        token_separator: regular expression used to split text into tokens.
    """

    limits: Mapping[str, Limit] = field(default_factory=dict)
    media_marker: str | None = None
    dropped_tokens: tuple[str, ...] = DROPPED_TOKENS
    long_word_length: int = 4
    smileys: str = SMILEYS
    token_separator: str = " "

    def __post_init__(self) -> None:
        unknown = sorted(set(self.limits) - set(DEFAULT_LIMITS))
        if unknown:
            raise ValueError(
                f"no ranking is called {unknown}; choose from {list(DEFAULT_LIMITS)}"
            )
        if any(min(limit) < 0 for limit in self.limits.values()):
            raise ValueError("ranking limits cannot be negative")

    def limit(self, stat: str) -> Limit:
        """Return the top-k limits for ``stat``, falling back to the default."""
        return Limit(*self.limits.get(stat, DEFAULT_LIMITS[stat]))


DEFAULT_OPTIONS = StatOptions()
