"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All stages except the last preserve the input schema,
including any extra columns. Empty input produces empty output at every stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatgauge.llm import exact_dedup, language, mixing, packing, queries, simhash
from seatgauge.llm.frames import filter_by_digest
from seatgauge.llm.samples import is_held_out
from seatgauge.runtime import build_session, make_unique_path
from seatgauge.sources.files import Location


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or have no known language with a share of at least 40%.

    A null ``lang`` is filled in. Duplicate rows are preserved.
    """
    return language.keep_identified(
        docs, language.fit_language_model(docs.where(~is_held_out()))
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep the longest text, breaking ties by lowest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each SimHash cluster. Texts without words form a single cluster."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, balanced by source, language and topic.

    Existing ``topic`` and ``tokens`` columns are used if present. A null source, language or topic is treated as its
    own category. Texts without words are dropped, and duplicate rows are kept or dropped together.
    """
    return filter_by_digest(
        docs, mixing.profile_digest(docs), queries.sample_profiles(docs)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a sequence and its token ``ids``.

    A null text yields only the end-of-document id. Duplicate rows are each packed separately.
    """
    packed = packing.pack_pieces(queries.token_pieces(docs), queries.SEQUENCE_TOKENS)
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each stage's output as Parquet.

    Outputs go to ``work_dir``, which defaults to a new path in the shared directory. A rerun with the same
    ``work_dir`` resumes after the last completed stage, or raises ValueError if the input or settings have changed.
    """
    work_location = Location(spark, work_dir or make_unique_path(spark, "corpus"))
    docs = queries.read_documents(spark, sf_dir)
    run_metadata = {
        "input": str(sf_dir),
        "files": _file_metadata_checksum(docs),
        "settings": queries.settings(),
    }
    for name, stage in STAGES:
        manifest_file = work_location / f"{name}.json"
        if not manifest_file.exists():
            output_path = make_unique_path(spark, name, work_location.path)
            stage(spark, docs, sf_dir).write.parquet(output_path)
            manifest_file.write_json(run_metadata | {"result": output_path})
        manifest = manifest_file.read_json()
        if changed := [
            key for key in run_metadata if manifest.get(key) != run_metadata[key]
        ]:
            raise ValueError(
                f"{work_location.path} belongs to a run over {manifest['input']} with other {', '.join(changed)}"
            )
        docs = spark.read.parquet(manifest["result"])
    return docs


def _file_metadata_checksum(table: DataFrame) -> int | None:
    """Return a checksum of a table's file paths, sizes and modification times, without reading any data columns."""
    files = table.select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    ).distinct()
    return files.agg(F.bit_xor(F.xxhash64(*files.columns))).first()[0]


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument(
        "work", help="folder for the stages' results; name it again to resume"
    )
    parser.add_argument("output", help="new folder for the training sequences")
    arguments = parser.parse_args()
    packing.assemble_sequences(
        run(build_session(), arguments.data, arguments.work)
    ).write.parquet(arguments.output)
