"""Column expressions for tokenizing text and extracting words, smileys and terms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from palaver.options import DEFAULT_OPTIONS, StatOptions

# SQL literal containing U+0000 to U+0020: the C0 control characters and the space.
_TRIM_CHARS_SQL = "'" + "".join(f"\\u{code:04x}" for code in range(0x21)) + "'"


def trim_whitespace(text: str) -> Column:
    """Trim characters up to U+0020 from both ends, preserving other Unicode whitespace.

    ``text`` is a column name or SQL expression. Trimming a character set is several times slower
    than trimming spaces, so it is only used as a fallback when a plain trim is not enough.
    """
    trimmed = f"trim({text})"
    is_fully_trimmed = (
        f"{trimmed} >= '!' AND substr(binary({trimmed}), -1) > binary(' ')"
    )
    return F.expr(
        f"if({is_fully_trimmed}, {trimmed}, btrim({trimmed}, {_TRIM_CHARS_SQL}))"
    )


def split_tokens(text: Column | str, options: StatOptions = DEFAULT_OPTIONS) -> Column:
    """Split text on the token separator, preserving empty tokens, case and punctuation."""
    return F.split(text, options.token_separator)


def is_word(token: Column, options: StatOptions = DEFAULT_OPTIONS) -> Column:
    """Return whether a token is a word, i.e. neither empty nor in ``options.dropped_tokens``."""
    return ~token.isin("", *options.dropped_tokens)


def extract_words(text: Column | str, options: StatOptions = DEFAULT_OPTIONS) -> Column:
    """Return the words of a text in order, including duplicates."""
    words = split_tokens(text, options)
    for dropped_token in ("", *options.dropped_tokens):
        words = F.array_remove(words, dropped_token)
    return words


def word_count(text: Column | str, options: StatOptions = DEFAULT_OPTIONS) -> Column:
    """Return the number of words in a text, or 0 if it is null."""
    return F.coalesce(F.array_size(extract_words(text, options)), F.lit(0)).cast("long")


def is_long_word(token: Column, options: StatOptions = DEFAULT_OPTIONS) -> Column:
    """Return whether a token exceeds ``long_word_length`` UTF-16 code units (two per emoji)."""
    limit = options.long_word_length
    code_units = F.octet_length(F.encode(token, "UTF-16BE")) / 2
    # Code points <= code units <= bytes, so most tokens short-circuit before being encoded.
    return (F.octet_length(token) > limit) & (
        (F.length(token) > limit) | (code_units > limit)
    )


def extract_smiley(token: Column, options: StatOptions = DEFAULT_OPTIONS) -> Column:
    """Return the last smiley if the token contains only smileys, otherwise null."""
    only_smileys = (token != "") & (F.ltrim(token, F.lit(options.smileys)) == "")
    return F.when(only_smileys, F.substring(token, -1, 1))


def extract_terms(text: Column | str) -> Column:
    """Extract sequences of three or more Unicode letters or marks from the lowercased text."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}]{3,}"), 0)
