"""Queries that run the corpus operators with production settings on the Parquet tables in a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from seatgauge.llm import (
    collocations,
    exact_dedup,
    language,
    licenses,
    merkle,
    mixing,
    packing,
    pii,
    quality,
    sharding,
    simhash,
    toxicity,
    word_pieces,
)
from seatgauge.llm.pii_candidates import BASE_KINDS
from seatgauge.llm.pii_examples import generate_synthetic_examples
from seatgauge.llm.samples import is_held_out
from seatgauge.runtime import materialize

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
TOXIC_SCORE = 0.7
SHARDS = 16

# Sample half of all tokens. Temperature sampling flattens the source distribution most and the language one least.
MIX_BUDGET_SHARE = 0.5
MIX_TARGETS = {
    "source": mixing.TemperedWeights(0.5),
    "lang": mixing.TemperedWeights(0.7),
    "topic": mixing.TemperedWeights(0.6, "lang"),
}
TOPICS_PER_LANGUAGE = 8

COUNTING_VOCABULARY = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1


def settings() -> dict[str, str]:
    """Return the production settings above as strings, for recording alongside results."""
    return {
        name: repr(value)
        for name, value in globals().items()
        if name.isupper() and value is not F
    }


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, ``source``, and any additional columns."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    documents = read_documents(spark, folder)
    model = language.fit_language_model(documents.where(~is_held_out()))
    predictions = language.identify_languages(documents.select("doc_id", "text"), model)
    held_out = is_held_out().alias("held_out")
    return predictions.select(
        "doc_id", held_out, "lang_pred", "score", F.size("spans").alias("n_spans")
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        read_documents(spark, folder), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Detect each document's licence, falling back to the nearest ancestor licence file if it has a ``path``."""
    documents = read_documents(spark, folder)
    has_paths = "path" in map(str.lower, documents.columns)
    return licenses.scan_licenses(
        documents
        if has_paths
        else documents.withColumn("path", F.lit(None).cast("string"))
    )


def source_mix(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's sampling probability and outcome for a mix balanced by source, language and topic."""
    return sample_profiles(read_documents(spark, folder), tokenizer_dir).drop("digest")


def token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's words and greedy longest-match subword tokens."""
    texts = read_documents(spark, folder).select("doc_id", "text")
    return word_pieces.count_tokens(texts, _load_piece_counter(tokenizer_dir)).drop(
        "text"
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace, and the document kept from that group."""
    groups = exact_dedup.exact_duplicate_groups(read_documents(spark, folder))
    return groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and the quality model."""
    texts = read_documents(spark, folder).select("doc_id", "text")
    statistics = materialize(quality.with_statistics(texts).drop("text"))
    scored = quality.score_quality(
        statistics,
        quality.fit_quality_model(statistics, _read_training_labels(spark, folder)),
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return scored.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "quality_score",
        is_held_out().alias("held_out"),
    )


def packed_sequences(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in packed 4,096-token sequences, with a checksum instead of token IDs."""
    return packing.pack_pieces(
        token_pieces(read_documents(spark, folder), tokenizer_dir).drop("ids"),
        SEQUENCE_TOKENS,
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model fitted on the training split."""
    texts = read_documents(spark, folder).select("doc_id", "text")
    scored = toxicity.score_toxicity(
        texts, toxicity.fit_toxicity_model(texts, _read_training_labels(spark, folder))
    )
    predicted = (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    n_clauses = F.size("clauses").alias("n_clauses")
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted,
        "evidence",
        n_clauses,
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a slot in one of 16 shards of roughly equal byte size.

    Adding a shard would require moving rows between the existing ones, so ``grown_shard`` is null.
    """
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")
    assignments = sharding.assign_shards(
        read_documents(spark, folder).select("doc_id", "text", checksum), SHARDS
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def corpus_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's leaf and inclusion proof in the corpus's Merkle tree."""
    return merkle.build_manifest(read_documents(spark, folder))


def top_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 2,000 bigrams and trigrams per language by association score, with a minimum count of 10."""
    return collocations.mine_collocations(read_documents(spark, folder))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a checksum of its base (rule-based) spans."""
    model = pii.fit_pii_model(generate_synthetic_examples(spark))
    detections = pii.find_personal_data(
        read_documents(spark, folder).select("doc_id", "text"), model
    )
    base_spans = F.filter("spans", lambda span: span["is_base"])

    def count_base_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    checksum = F.sha2(format_spans(base_spans), 256).alias("base_sha256")
    return detections.select(
        "doc_id",
        *map(count_base_spans, BASE_KINDS),
        checksum,
        format_spans(F.col("spans")).alias("spans"),
    )


def sample_profiles(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Profile the documents and add each one's sampling probability and outcome for the mix."""
    profiles = mixing.profile_documents(
        documents, _load_piece_counter(tokenizer_dir), TOPICS_PER_LANGUAGE
    )
    return mixing.mix_documents(profiles, MIX_TARGETS, MIX_BUDGET_SHARE)


def token_pieces(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize the documents into chunks that fit in a sequence, each with its token ``ids`` and their checksum."""
    tokenizer = Tokenizer.from_file(_tokenizer_file(tokenizer_dir, PACKING_TOKENIZER))
    chunks = packing.split_into_pieces(
        documents, tokenizer, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return chunks.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "ids"
    )


def _load_piece_counter(tokenizer_dir: str | None) -> word_pieces.WordPieceCounter:
    return word_pieces.WordPieceCounter.from_sentencepiece(
        _tokenizer_file(tokenizer_dir, COUNTING_VOCABULARY)
    )


def _read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet").where(~is_held_out())


def _tokenizer_file(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
