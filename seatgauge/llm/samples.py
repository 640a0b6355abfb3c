"""Size-limited training samples for classifiers, and the holdout split used to evaluate them."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatgauge.llm.frames import uniform


def is_held_out() -> Column:
    """Return true for the third of documents held out from all training. A null ``doc_id`` is never held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False)
    )


def draw(*fallback_cols: str) -> Column:
    """Return a uniform sampling key from ``doc_id``, or ``fallback_cols`` if it is null. Low keys are sampled first."""
    return uniform(
        F.lit("sample"),
        "doc_id",
        *[F.when(F.col("doc_id").isNull(), F.col(name)) for name in fallback_cols],
    )


def sampling_threshold(sample_size: int, total_rows: int) -> float:
    """Return a ``draw`` cutoff expected to keep slightly over ``sample_size`` rows, so only those need sorting."""
    return (sample_size + 6 * math.sqrt(sample_size) + 10) / max(total_rows, 1)


def labelled_sample(
    df: DataFrame, labels: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Sample up to ``limit`` labelled documents, one row each, with the 0/1 ``label_col`` as a boolean ``label``.

    Null labels and IDs are skipped. If a document has conflicting labels, 1 takes precedence.
    """
    valid_labels = labels.select(
        "doc_id", (F.col(label_col).cast("int") == 1).alias("label")
    ).dropna()
    candidate_labels = valid_labels.where(
        draw()
        < sampling_threshold(
            limit, valid_labels.agg(F.approx_count_distinct("doc_id", 0.01)).first()[0]
        )
    )
    sampled_labels = (
        candidate_labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(draw())
        .limit(limit)
    )
    return df.join(F.broadcast(sampled_labels), "doc_id").dropDuplicates(["doc_id"])
