"""Mine collocations: phrases whose parts rarely occur without each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palaver.llm.itemsets import frequent_phrases
from palaver.llm.tasks import staged
from palaver.operators.groups import salt, top_k

# The maximum score, reached when a phrase's parts occur only within that phrase.
SCORE_SCALE = 1_000_000


@staged
def mine_collocations(
    documents: DataFrame,
    min_count: int = 10,
    max_words: int = 3,
    nested_percent: int = 50,
    top: int = 2000,
    n_shards: int = 3,
) -> DataFrame:
    """Return the top collocations per language, as ranked by ``rank_collocations``.

    ``documents`` needs ``text`` and ``lang`` columns and is handled as in ``frequent_phrases``:
    full texts and duplicate rows are counted; a null text is treated as empty and a null language
    as ``und``; other columns are ignored; and empty input yields no rows.
    """
    phrases = frequent_phrases(documents, min_count, max_words, n_shards)
    return rank_collocations(phrases, nested_percent, top)


def rank_collocations(
    phrases: DataFrame, nested_percent: int = 50, top: int = 2000
) -> DataFrame:
    """Score frequent phrases of two or more words by their lowest-scoring split, and rank them.

    A split scores ``SCORE_SCALE * count**2 / (first_count * rest_count)``, computed exactly and
    rounded down. Ties go to the first split. Phrases are ranked by score, count, then byte order.

    Args:
        phrases: the output of ``frequent_phrases``, which also contains every subphrase.
        nested_percent: drop a phrase if a longer phrase containing it has at least this percentage
            of its count.
        top: the number of collocations to keep per language.

    Returns:
        ``lang``, 1-based ``rank``, ``phrase``, its ``count``, ``cut`` (words before the split),
        ``first_count`` and ``rest_count`` of the two parts, the language's ``total_words``, ``score``.
    """
    if top < 1:
        raise ValueError("at least one collocation per language must be kept")
    candidates = phrases.filter("n_words >= 2").select(
        "lang", "phrase", "n_words", "count"
    )
    # Checking one-word extensions is enough, since longer extensions cannot be more frequent.
    subphrases_expr = (
        f"explode(array({_phrase_prefix_sql('n_words - 1')}, {_rest('1')})) AS phrase"
    )
    outer_counts = (
        candidates.filter("n_words > 2")
        .selectExpr("lang", subphrases_expr, "count")
        .groupBy("lang", "phrase")
        .agg(F.max("count").alias("outer_count"))
    )
    splits = (
        candidates.join(outer_counts, ["lang", "phrase"], "left")
        .filter(
            f"outer_count IS NULL OR 100 * outer_count < {nested_percent:d} * count"
        )
        .selectExpr("*", "explode(sequence(1, n_words - 1)) AS cut")
        .selectExpr(
            "*", f"{_phrase_prefix_sql('cut')} AS first", f"{_rest('cut')} AS rest"
        )
    )
    for side in ("first", "rest"):
        part_counts = phrases.selectExpr(
            "lang", f"phrase AS {side}", f"count AS {side}_count"
        )
        splits = splits.join(part_counts, ["lang", side])
    score_expr = f"({_widen_count_sql('count')} * count * {SCORE_SCALE}) div ({_widen_count_sql('first_count')} * rest_count)"
    scored = top_k(
        splits.withColumn("score", F.expr(score_expr)),
        ["lang", "phrase"],
        ["score", "cut"],
        1,
    )

    # The data may be skewed toward one language, so take the top k in stages with fewer salts each.
    order = [F.desc("score"), F.desc("count"), "phrase"]
    ranked, salt_col = scored, salt(scored, "phrase")
    for salt_keys in ([salt_col], [salt_col % 64], []):
        ranked = top_k(ranked, ["lang", *salt_keys], order, top)
    totals = phrases.filter("n_words = 0").selectExpr("lang", "count AS total_words")
    metric_columns = (
        "count",
        "cut",
        "first_count",
        "rest_count",
        "total_words",
        "score",
    )
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", *metric_columns)


def _phrase_prefix_sql(split_expr: str) -> str:
    return f"substring_index(phrase, ' ', {split_expr})"


def _rest(split_expr: str) -> str:
    return f"substring_index(phrase, ' ', {split_expr} - n_words)"


def _widen_count_sql(count_expr: str) -> str:
    """Return SQL that casts a count to decimal, since products of counts can overflow 64 bits."""
    return f"CAST({count_expr} AS DECIMAL(19, 0))"
