"""Tests that every corpus query returns a result for each row of edge-case input tables."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from seatgauge.llm import queries
from tests.llm.made_up import to_multiset, make_edge_case_rows, generate_text

QUERIES = [
    queries.document_languages,
    queries.near_duplicates,
    queries.document_licenses,
    queries.source_mix,
    queries.token_counts,
    queries.exact_duplicates,
    queries.quality_verdicts,
    queries.packed_sequences,
    queries.toxicity_scores,
    queries.balanced_shards,
    queries.corpus_manifest,
    queries.personal_data,
]
RESULT_COLUMN_NAMES = "score kept size shard slot tokens fingerprint length offset piece n_words held_out label root spans"
CORPORA = {
    "empty": [],
    "only nulls": [(None,) * 4, (1, None, None, None), (2, None, None, None)],
    "one row many times": [(3, generate_text(0, 60), "ka", "site")] * 40,
    "odd and very long": [
        *make_edge_case_rows(),
        (500, f"{generate_text(1, 999)} MIT License\n" * 400, "ka", "site"),
    ],
}


def write_corpus(data_dir, rows):
    """Write the documents and labels tables, each with extra columns whose names collide with output columns."""
    column_types = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
    documents = {
        name: pa.array([row[i] for row in rows], column_types[name])
        for i, name in enumerate(column_types)
    }
    documents["n_chars"] = pa.array(
        [row[1] and len(row[1]) or None for row in rows], pa.int64()
    )
    extra_columns = dict.fromkeys(
        RESULT_COLUMN_NAMES.split(), pa.array(["extra"] * len(rows), pa.string())
    )
    label_values = pa.array([(None, 0, 1)[i % 3] for i in range(len(rows))], pa.int32())
    labels = {
        "doc_id": documents["doc_id"],
        "quality": label_values,
        "toxic": label_values,
    }
    for name, columns in {"documents": documents, "labels": labels}.items():
        pq.write_table(pa.table(columns | extra_columns), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module", params=CORPORA)
def corpus(request, tmp_path_factory):
    rows = CORPORA[request.param]
    return rows, write_corpus(tmp_path_factory.mktemp("corpus"), rows)


@pytest.mark.parametrize("query", QUERIES)
def test_returns_one_result_per_input_row(spark, corpus, query):
    rows, data_dir = corpus
    actual = query(spark, data_dir).toArrow().to_pylist()
    assert to_multiset(
        [row["doc_id"]] for row in actual if not row.get("piece")
    ) == to_multiset(row[:1] for row in rows)
    assert not any("extra" in row.values() for row in actual)
