"""Test language identification: exact CRF marginals, code-switching and held-out accuracy."""

import pickle
import subprocess
import sys
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from seatgauge.llm import language, queries
from seatgauge.llm.crf import ChainModel, SparseFeatures
from seatgauge.llm.language import (
    fit_language_model,
    identify_languages,
    keep_identified,
)
from seatgauge.llm.samples import is_held_out
from tests.llm.made_up import (
    SYLLABLES,
    make_df,
    make_edge_case_rows,
    generate_text,
    make_texts_df,
)


@pytest.fixture(scope="module")
def model(odd_documents):
    return fit_language_model(odd_documents)


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(1)
    chain = ChainModel(rng.normal(size=(3, 5)), rng.normal(size=(3, 3)))
    codes = rng.integers(5, size=12)
    offsets = np.array([0, 1, 1, 6, 8, 12])
    expected = np.zeros((12, 3))
    for start, end in zip(offsets, offsets[1:]):
        for labels in product(range(3), repeat=end - start):
            labels = np.array(labels, int)
            score = (
                chain.weights[labels, codes[start:end]].sum()
                + chain.transitions[labels[:-1], labels[1:]].sum()
            )
            expected[np.arange(start, end), labels] += np.exp(score)
    actual = chain.marginals(
        SparseFeatures(np.arange(5), np.arange(5), 5), codes, offsets
    )
    np.testing.assert_allclose(
        actual, expected / expected.sum(axis=1, keepdims=True), atol=1e-5
    )


def test_learned_transitions_favor_same_language(model):
    assert model.languages == tuple(sorted(SYLLABLES))
    assert model.chain.transitions.argmax(axis=1).tolist() == [0, 1, 2]


def test_detects_language_switches_within_text(spark, model):
    text = f"{generate_text('a', 12, 'ka')} 42 {generate_text('b', 30, 'sv')}\n{generate_text('c', 8, 'ру')}"
    prediction = identify_languages(make_texts_df(spark, [text]), model).first()
    assert [tuple(span) for span in prediction.spans] == [
        ("ka", 0, 12),
        ("sv", 12, 30),
        ("ру", 42, 8),
    ]
    letter_fraction = sum(map(str.isalpha, generate_text("b", 30, "sv"))) / sum(
        map(str.isalpha, text)
    )
    assert (prediction.lang_pred, prediction.score) == (
        "sv",
        pytest.approx(letter_fraction, abs=0.03),
    )


def test_predicts_language_only_for_edge_cases_with_letters(odd_documents, model):
    identified = identify_languages(
        odd_documents.withColumn("SCORE", F.lit("old")), model
    )
    assert identified.columns == [*odd_documents.columns, "score", "lang_pred", "spans"]
    rows = identified.collect()
    assert len(rows) == len(make_edge_case_rows())
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.spans) == ("und", 0, [])


def test_drops_unidentified_texts_and_fills_missing_languages(spark, model):
    trilingual_text = " ".join(
        generate_text("jumble", 40, lang)[:140] for lang in SYLLABLES
    )
    bilingual_text = f"{generate_text('half', 40, 'ka')[:140]} {generate_text('half', 40, 'sv')[:140]}"
    documents = make_texts_df(
        spark,
        [None, "1 2", trilingual_text, bilingual_text, generate_text("whole", 9, "ру")],
    )
    filtered = keep_identified(
        documents.withColumn("lang", F.when(F.col("doc_id") == 3, "given")), model
    )
    assert sorted(filtered.select("doc_id", "lang").collect()) == [
        (3, "given"),
        (4, "ру"),
    ]


def test_empty_model_predicts_und_and_drops_only_texts_without_letters(
    spark, no_documents
):
    model = fit_language_model(no_documents)
    documents = make_texts_df(spark, ["word", "12", None])
    assert identify_languages(no_documents, model).count() == 0
    assert set(
        identify_languages(documents, model).select("lang_pred", "score").collect()
    ) == {("und", 0)}
    assert keep_identified(documents, model).collect() == [(0, "word")]


def test_identifies_held_out_documents_without_label_leakage(
    spark, small_dir, tmp_path
):
    documents = queries.read_documents(spark, small_dir)
    masked = documents.withColumn(
        "lang", F.when(is_held_out(), "wrong").otherwise(F.col("lang"))
    )
    masked.write.parquet(str(tmp_path / "documents.parquet"))
    predicted = (
        queries.document_languages(spark, str(tmp_path))
        .join(documents, "doc_id")
        .where("held_out")
    )
    assert (
        predicted.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[
            0
        ]
        > 0.99
    )


def test_trains_on_documents_with_null_ids(spark):
    rows = [
        (None, generate_text(seed, 30, lang), lang, None)
        for lang in ("ka", "sv")
        for seed in range(3000)
    ]
    assert fit_language_model(make_df(spark, rows), max_documents=20).languages == (
        "ka",
        "sv",
    )


@pytest.mark.parametrize("documents", [60, 1000])
def test_trains_on_short_prose_followed_by_long_numeric_table(
    spark, small_dir, tmp_path, documents
):
    numeric_text = F.array_join(
        F.transform(F.sequence(F.lit(1), F.lit(4000)), lambda x: x * F.col("doc_id")),
        " ",
    )
    corpus = (
        queries.read_documents(spark, small_dir)
        .where("n_chars >= 300")
        .orderBy("doc_id")
        .limit(documents)
    )
    padded = corpus.withColumn(
        "text", F.concat_ws("\n", F.substring("text", 1, 300), numeric_text)
    )
    padded.write.parquet(str(tmp_path / "documents.parquet"))
    predicted = (
        queries.document_languages(spark, str(tmp_path))
        .join(corpus, "doc_id")
        .where("held_out")
    )
    assert (
        predicted.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[
            0
        ]
        >= 0.99
    )


def test_script_without_spaces_outweighs_a_few_foreign_words(spark):
    def generate_cjk_text(seed, num_chars):
        return "".join(
            map(chr, 0x4E00 + np.random.default_rng(seed).integers(200, size=num_chars))
        )

    rows = [(i, generate_cjk_text(i, 80), "zh", None) for i in range(20)]
    rows += [(20 + i, generate_text(i, 40), "ka", None) for i in range(20)]
    model = fit_language_model(make_df(spark, rows))
    (prediction,) = model.describe(
        pa.array([f"{generate_cjk_text(99, 2100)} {generate_text(99, 3)}"])
    ).to_pylist()
    assert (
        prediction["lang_pred"] == "zh"
        and prediction["score"] > 0.98
        and len(prediction["spans"]) == 2
    )


def test_distinguishes_300_languages(spark):
    def make_text(lang, seed):
        alphabet = [chr(0x4E00 + 2 * lang + offset) for offset in range(3)]
        return " ".join(
            map("".join, np.random.default_rng(seed).choice(alphabet, (12, 4)))
        )

    model = fit_language_model(
        make_df(
            spark, [(lang, make_text(lang, 0), str(lang), None) for lang in range(300)]
        ),
        100,
        5,
    )
    predicted = model.describe(
        pa.array([make_text(lang, 1) for lang in range(300)])
    ).field("lang_pred")
    assert predicted.to_pylist() == [str(lang) for lang in range(300)]


@pytest.mark.parametrize("stickiness", [1, 12])
def test_segmented_marginals_match_full_sequence_even_with_slow_mixing(stickiness):
    rng = np.random.default_rng(2)
    features = SparseFeatures(np.arange(5), np.arange(5), 5)
    transitions = stickiness * np.eye(3) + rng.normal(size=(3, 3)) / stickiness**2
    chain = ChainModel(rng.normal(size=(3, 5)) / stickiness**2, transitions)
    codes = rng.integers(5, size=3000)
    segments = np.split(codes, [1, 1, 1025, 1900])
    forward_message = np.ones(3)
    backward_messages = [np.ones(3)]
    actual = []
    for segment in reversed(segments[1:]):
        backward_messages.append(
            chain.message_before(features, segment, backward_messages[-1])
        )
    for segment in segments:
        marginals, forward_message = chain.segment_marginals(
            features, segment, forward_message, backward_messages.pop()
        )
        actual.append(marginals)
    np.testing.assert_allclose(
        np.vstack(actual),
        chain.marginals(features, codes, np.array([0, 3000])),
        atol=2e-4,
    )


def test_segmenting_long_texts_does_not_change_predictions(model, monkeypatch):
    multilingual_text = " ".join(
        generate_text(i, 5 + i % 40, list(SYLLABLES)[i % 3]) for i in range(400)
    )
    texts = pa.array(["ka", multilingual_text, "", "12 " * 20_000, "öl"])
    monkeypatch.setattr(language, "CHUNK_BYTES", 20_000)
    segmented = model.describe(texts).to_pylist()
    monkeypatch.setattr(language, "LONG_TEXT_BYTES", 10**9)
    assert segmented == [
        row | {"score": pytest.approx(row["score"])}
        for row in model.describe(texts).to_pylist()
    ]


LABEL_LARGE_TEXT_SCRIPT = """
import pickle, re, sys
import pyarrow as pa

model, text = pickle.load(sys.stdin.buffer)
found = model.describe(pa.array([text * 100]))[0]
print(found["lang_pred"], re.search(r"VmHWM:\\s*(\\d+)", open("/proc/self/status").read())[1])
"""


@pytest.mark.skipif(sys.platform != "linux", reason="reads the peak memory from /proc")
def test_peak_memory_stays_under_500_mb_for_20_mb_text(model):
    payload = pickle.dumps((model, generate_text(0, 40_000)[:200_000]))
    project_root = Path(language.__file__).parents[2]
    stdout = subprocess.check_output(
        [sys.executable, "-c", LABEL_LARGE_TEXT_SCRIPT], input=payload, cwd=project_root
    )
    lang, peak_memory_kb = stdout.decode().split()
    assert lang == "ka" and int(peak_memory_kb) < 500_000
