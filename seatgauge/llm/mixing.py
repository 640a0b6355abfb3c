"""Sample a corpus to target token shares across several dimensions using iterative proportional fitting (raking).

Tokens are summed per *cell*: one combination of source, language, topic or any other mixing dimensions. The cells'
sampling rates are raked until every dimension meets its targets, and each document is sampled at its cell's rate.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from seatgauge.llm.frames import stored, uniform, unique_column_name, expand_struct
from seatgauge.llm.text import EncodedWords, map_text_chunks, record
from seatgauge.llm.topics import fit_topic_model, count_terms
from seatgauge.llm.word_pieces import WordPieceCounter
from seatgauge.runtime import MAX_BROADCAST_KEYS

log = logging.getLogger(__name__)

MAX_ITERATIONS = 1000
# Raking has converged once every level's error is within this fraction of the budget.
CONVERGENCE_TOLERANCE = 1e-9
# Fully sampled levels converge slowly, so errors below this fraction of the budget do not trigger a warning.
QUOTA_MISS_TOLERANCE = 1e-5
# The scaling factor of a fully sampled cell can grow on every iteration. This cap keeps it finite.
MAX_FACTOR = 1e9


@dataclass(frozen=True)
class TemperedWeights:
    """Weights equal to each level's token count raised to ``exponent``: 1 preserves the shares, 0 makes them uniform.

    ``within`` names an earlier dimension, and the quota of each of its levels is then allocated separately. Use it for
    topics that each belong to one language, whose targets would otherwise conflict with the language targets.
    """

    exponent: float
    within: str | None = None


Target = Mapping[object, float] | TemperedWeights


def profile_documents(
    documents: DataFrame, counter: WordPieceCounter, topics: int
) -> DataFrame:
    """Store a narrow profile per document: ``doc_id``, ``source``, ``lang``, ``topic``, ``tokens`` and ``digest``.

    Existing ``topic`` and numeric ``tokens`` columns are reused. Otherwise a single pass over the texts is used to
    count their word pieces and cluster them into ``topics`` topics per language. Null and empty texts have no tokens
    and a null topic.
    """
    existing_columns = _existing_profile_columns(documents)

    def extract_features(texts: pa.Array) -> pa.Array:
        words = EncodedWords.of(texts)
        return record(
            tokens=counter.describe_words(words).field("n_tokens"),
            terms=count_terms(words),
        )

    base_columns = [
        "doc_id",
        "source",
        "lang",
        *existing_columns,
        profile_digest(documents).alias("digest"),
    ]
    missing_fields = [
        field
        for name, field in (("topic", "read.terms"), ("tokens", "read.tokens"))
        if name not in existing_columns
    ]
    with_features = documents.select(
        *base_columns,
        map_text_chunks(extract_features, "tokens long, terms binary").alias("read"),
    )
    profiles = stored(
        with_features.select("*", *missing_fields).drop("read"), "profiles"
    )
    if "topic" not in existing_columns:
        topic = fit_topic_model(profiles, documents, topics).topic()
        profiles = stored(profiles.withColumn("topic", topic).drop("terms"), "profiles")
    return profiles.select("doc_id", "source", "lang", "topic", "tokens", "digest")


def profile_digest(documents: DataFrame) -> Column:
    """Return the join key between a document and its profile. Rows with equal keys share a profile and random draw."""
    key_fields = F.struct(
        "doc_id",
        "source",
        "lang",
        *_existing_profile_columns(documents),
        F.xxhash64("text").alias("text"),
    )
    return F.unhex(F.sha2(F.to_json(key_fields), 256))


def mix_documents(
    documents: DataFrame,
    targets: Mapping[str, Target],
    budget_share: float,
    tokens_col: str = "tokens",
    seed: int = 0,
) -> DataFrame:
    """Add each document's sampling ``probability`` and a ``kept`` flag for whether it was sampled.

    ``targets`` maps each mixing column to the weights of its levels; levels omitted from a mapping get zero weight.
    Null is treated as a regular level. The expected sample size is ``budget_share`` of all tokens. Sampling is without
    replacement, so a level with too few tokens is fully sampled and the shortfall goes to the others. Infeasible
    targets are approximated, with a warning. Documents with a zero or null token count are never sampled.

    The random draw is determined by ``seed`` and ``doc_id``, so rows with the same id share it. Rows with a null id
    use all their values instead. A row is kept only if its draw is strictly below its probability. Documents are not
    shuffled. Raises ``ValueError`` for more than 500,000 cells.
    """
    if not targets or not 0 < budget_share <= 1:
        raise ValueError(
            "name at least one target, and a budget share above 0 and at most 1"
        )
    level_cols = [
        unique_column_name(documents, f"_level{index}") for index in range(len(targets))
    ]
    by_cell = documents.where(F.col(tokens_col) > 0).groupBy(
        *[F.col(name).alias(level_col) for name, level_col in zip(targets, level_cols)]
    )
    cell_table = (
        by_cell.agg(F.sum(tokens_col).cast("double").alias("supply"))
        .limit(MAX_BROADCAST_KEYS + 1)
        .toArrow()
    )
    if cell_table.num_rows > MAX_BROADCAST_KEYS:
        raise ValueError(
            f"{', '.join(targets)} have over {MAX_BROADCAST_KEYS} combinations; group their levels first"
        )

    cell_table = cell_table.sort_by([(name, "ascending") for name in level_cols])
    cell_tokens = cell_table["supply"].to_numpy()
    margins = {
        name: _Margin.of(cell_table[level_col], target)
        for level_col, (name, target) in zip(level_cols, targets.items())
    }
    rate_col = unique_column_name(documents, "_rate")
    rates = cell_table.select(level_cols).append_column(
        rate_col,
        pa.array(
            _rake_sampling_rates(cell_tokens, margins, budget_share * cell_tokens.sum())
        ),
    )

    join_condition = [
        F.col(name).eqNullSafe(F.col(level_col))
        for name, level_col in zip(targets, level_cols)
    ]
    draw_col = unique_column_name(documents, "_draw")
    fallback_key = F.when(F.col("doc_id").isNull(), F.to_json(F.struct("*")))
    with_draws = documents.withColumn(
        draw_col, uniform(F.lit("mix"), F.lit(seed), "doc_id", fallback_key)
    )
    with_rates = with_draws.join(
        F.broadcast(documents.sparkSession.createDataFrame(rates)),
        join_condition,
        "left",
    )
    probability = F.coalesce(F.when(F.col(tokens_col) > 0, F.col(rate_col)), F.lit(0.0))
    sampling_result = F.struct(
        probability.alias("probability"), (F.col(draw_col) < probability).alias("kept")
    )
    return expand_struct(with_rates, sampling_result).drop(
        draw_col, rate_col, *level_cols
    )


def _existing_profile_columns(documents: DataFrame) -> list[str]:
    column_types = {field.name.lower(): field.dataType for field in documents.schema}
    return ["topic"] * ("topic" in column_types) + ["tokens"] * isinstance(
        column_types.get("tokens"), NumericType
    )


@dataclass(frozen=True)
class _Margin:
    """One raking dimension: each cell's ``level`` index, the level ``names`` and their ``target`` weights."""

    level: np.ndarray
    names: list
    target: Target

    @classmethod
    def of(cls, values: pa.ChunkedArray, target: Target) -> _Margin:
        if (
            not isinstance(target, TemperedWeights)
            and min(target.values(), default=0) < 0
        ):
            raise ValueError("target weights must not be negative")
        encoded = values.combine_chunks().dictionary_encode("encode")
        return cls(encoded.indices.to_numpy(), encoded.dictionary.to_pylist(), target)

    def totals(self, cell_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.level, cell_values, len(self.names))

    def weights(self, cell_tokens: np.ndarray) -> np.ndarray:
        if isinstance(self.target, TemperedWeights):
            return self.totals(cell_tokens) ** self.target.exponent
        return np.array([self.target.get(name, 0) for name in self.names], float)

    def quotas(self, cell_tokens: np.ndarray, budget: float) -> np.ndarray:
        """Allocate the budget across levels by weight, capping each level at its available tokens."""
        available = self.totals(cell_tokens)
        weights = self.weights(cell_tokens)
        quotas = np.zeros(len(available))
        uncapped = available > 0
        while uncapped.any():
            quotas[uncapped] = (
                weights[uncapped]
                / weights[uncapped].sum()
                * (budget - quotas[~uncapped].sum())
            )
            if (quotas <= available).all():
                break
            uncapped &= quotas < available
            quotas = np.minimum(quotas, available)
        return quotas


def _compute_quotas(
    cell_tokens: np.ndarray, margins: Mapping[str, _Margin], budget: float
) -> list[np.ndarray]:
    quotas = {}
    for name, margin in margins.items():
        if parent := getattr(margin.target, "within", None):
            strata = (
                (cell_tokens * (margins[parent].level == level), quota)
                for level, quota in enumerate(quotas[parent])
            )
            quotas[name] = sum(
                (margin.quotas(*stratum) for stratum in strata),
                np.zeros(len(margin.names)),
            )
        else:
            quotas[name] = margin.quotas(cell_tokens, budget)
    return list(quotas.values())


def _rake_sampling_rates(
    cell_tokens: np.ndarray, margins: Mapping[str, _Margin], budget: float
) -> np.ndarray:
    """Fit each cell's sampling rate as the product of one scaling factor per dimension, capped at 1."""
    factors = np.prod(
        [margin.weights(cell_tokens)[margin.level] > 0 for margin in margins.values()],
        axis=0,
        dtype=float,
    )
    cell_tokens = cell_tokens * factors
    quotas = _compute_quotas(cell_tokens, margins, min(budget, cell_tokens.sum()))
    for _ in range(MAX_ITERATIONS):
        max_error = 0.0
        for margin, target_totals in zip(margins.values(), quotas):
            fitted_totals = margin.totals(cell_tokens * np.minimum(factors, 1))
            max_error = max(
                max_error, np.abs(fitted_totals - target_totals).max(initial=0)
            )
            adjustment = np.divide(
                target_totals,
                fitted_totals,
                out=np.ones(len(fitted_totals)),
                where=fitted_totals > 0,
            )
            factors = np.minimum(factors * adjustment[margin.level], MAX_FACTOR)
        if max_error <= CONVERGENCE_TOLERANCE * budget:
            break
    if max_error > QUOTA_MISS_TOLERANCE * budget:
        log.warning(
            "the targets cannot all be met: a level is off by %.3g of the budget",
            max_error / budget,
        )
    return np.minimum(factors, 1)
