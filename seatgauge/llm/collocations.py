"""Collocation mining: find phrases whose parts rarely occur separately, such as names and fixed expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatgauge.llm.frames import get_shuffle_partitions, salted_left_join, stored
from seatgauge.llm.frequent_phrases import frequent_phrases

SCORE_SCALE = 1_000_000
# Number of buckets whose top phrases are merged in each ranking round.
MERGE_FAN_IN = 64


def mine_collocations(
    documents: DataFrame,
    min_count: int = 10,
    max_words: int = 3,
    top: int = 2000,
    subsumption_percent: int = 50,
) -> DataFrame:
    """Return the ``top`` phrases of two to ``max_words`` words per language, with a 1-based ``rank``.

    A candidate occurs ``a`` times, at least ``min_count``, among its language's ``n`` words. A split into two parts with
    counts ``l`` and ``r`` scores a² / (l r), in integer millionths. ``score`` comes from the lowest-scoring split, the
    first on ties. A candidate is dropped if a single longer one accounts for ``subsumption_percent`` of its occurrences.
    Ranking ties are broken by ``a`` descending, then by ``phrase``.

    See ``frequent_phrases`` for tokenization and the handling of nulls, duplicate rows and very long texts. Other
    columns are ignored, and a language or table without candidates produces no rows.
    """
    phrase_counts = stored(
        frequent_phrases(documents, min_count, max_words), "frequent-phrases"
    )
    multiword_phrases = phrase_counts.where(
        F.col("phrase").contains(" ")
    ).withColumnRenamed("occurrences", "a")
    candidates = _drop_subsumed_phrases(multiword_phrases, subsumption_percent)
    top_phrases = _rank_top_phrases(
        _score_weakest_splits(candidates, phrase_counts), top
    )
    word_totals = phrase_counts.where(F.col("phrase") == "").select(
        "lang", F.col("occurrences").alias("n")
    )
    return top_phrases.join(word_totals, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )


def _word_count() -> Column:
    return F.size(F.split("phrase", " "))


def _phrase_prefix_or_suffix(num_words: Column) -> Column:
    """Return ``num_words`` words from the start of ``phrase``, or from its end if ``num_words`` is negative."""
    return F.call_function("substring_index", F.col("phrase"), F.lit(" "), num_words)


def _drop_subsumed_phrases(candidates: DataFrame, percent: int) -> DataFrame:
    """Drop phrases subsumed by a longer one. One-word extensions suffice, as longer ones are never more frequent."""
    subphrase = F.explode(
        F.array(
            _phrase_prefix_or_suffix(_word_count() - 1),
            _phrase_prefix_or_suffix(1 - _word_count()),
        )
    ).alias("phrase")
    extension_counts = (
        candidates.select("lang", subphrase, "a")
        .groupBy("phrase", "lang")
        .agg(F.max("a").alias("longer"))
    )
    joined = candidates.join(extension_counts.hint("merge"), ["phrase", "lang"], "left")
    return joined.where(
        F.col("longer").isNull() | (100 * F.col("longer") < percent * F.col("a"))
    ).drop("longer")


def _score_weakest_splits(candidates: DataFrame, phrase_counts: DataFrame) -> DataFrame:
    """Add ``score``, ``l`` and ``r``. Every part is itself frequent; joins are salted because common words cause skew."""
    splits = candidates.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), _word_count() - 1))
    )
    for name, num_words in {
        "l": F.col("cut"),
        "r": F.col("cut") - _word_count(),
    }.items():
        counts = phrase_counts.select(
            F.concat_ws("\n", "phrase", "lang").alias("part"),
            F.col("occurrences").alias(name),
        )
        parts = splits.withColumn(
            "part", F.concat_ws("\n", _phrase_prefix_or_suffix(num_words), "lang")
        )
        splits = salted_left_join(
            stored(parts, "phrase-cuts"), counts, "part", spread_by="phrase"
        ).drop("part")
    a, left, right = (f"CAST({name} AS DECIMAL(19))" for name in "alr")
    scored = splits.withColumn(
        "score", F.expr(f"({SCORE_SCALE} * {a} * {a}) div ({left} * {right})")
    )
    weakest_split = F.min(F.struct("score", "cut", "l", "r")).alias("weakest")
    return (
        scored.groupBy("phrase", "lang", "a")
        .agg(weakest_split)
        .select("lang", "phrase", "a", "weakest.*")
    )


def _rank_top_phrases(scored: DataFrame, top: int) -> DataFrame:
    """Rank the ``top`` phrases per language over progressively fewer hash buckets, so no task sorts all phrases."""
    num_buckets = get_shuffle_partitions(scored)
    while True:
        window = Window.partitionBy(
            F.pmod(F.xxhash64("phrase"), F.lit(num_buckets)), "lang"
        )
        rank = F.row_number().over(
            window.orderBy(F.desc("score"), F.desc("a"), "phrase")
        )
        scored = scored.withColumn("rank", rank.cast("long")).where(
            F.col("rank") <= top
        )
        if num_buckets == 1:
            return scored
        num_buckets = max(num_buckets // MERGE_FAN_IN, 1)
