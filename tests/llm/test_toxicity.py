"""Tests for the toxicity clause grammar on synthetic sentences and for model fitting on labelled data."""

import math
import random
import re
import string
import subprocess
import sys
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from pyspark.sql import functions as F

from seatgauge.llm import abuse_lexicon, queries
from seatgauge.llm import transducers as role
from seatgauge.llm.samples import is_held_out
from seatgauge.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from seatgauge.llm.transducers import GrammarWeights, build_grammar_transducers
from tests.llm.made_up import make_df, make_edge_case_rows, generate_text, make_texts_df

UNTRAINED_MODEL = ToxicityModel()
GRAMMAR_PARTS = build_grammar_transducers(GrammarWeights())
LABELS_SCHEMA = "doc_id long, toxic int"


# These abusive sentences are synthetic test data.
@pytest.mark.parametrize(
    ("text", "weights"),
    [
        ("What a lovely day.", []),
        ("Some IDIOT!!! left it", [1]),
        ("stupid pathetic loser scum", [3]),
        ("fool then " * 40, [40]),
        ("You are a total idiot.", [1.25 * 2.5]),
        ("Idiot, you", [2.5]),
        ("You know. Idiot.", [1]),
        ("you\nidiot", [1]),
        ("You are not an idiot.", [2.5 * 0.15]),
        ("You are not clever but stupid", [0.5]),
        ("You are not clever but a fool", [1]),
        ("They said that you are an idiot.", [2.5 * 0.2]),
        ("I will kill you! Moron.", [2 * 2.5, 1]),
        ("I will never hurt you.", [2 * 2.5 * 0.15]),
        ("Kill the process.", [2 * 0.05]),
        ("Cold nights hurt your plants.", []),
    ],
)
def test_clauses_are_weighted_by_pattern(text, weights):
    (result,) = UNTRAINED_MODEL.match(pa.array([text])).to_pylist()
    assert [clause["weight"] for clause in result["clauses"]] == pytest.approx(weights)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from(role.ROLES), max_size=14))
def test_composed_transducer_matches_sequential_application(symbols):
    streams = [(symbols, 1.0)]
    for transducer in GRAMMAR_PARTS:
        paths = [(stream, 0, [], weight) for stream, weight in streams]
        for i in range(len(symbols)):
            paths = [
                (stream, next_state, [*outputs, output], weight * arc_weight)
                for stream, state, outputs, weight in paths
                for next_state, output, arc_weight in transducer.arcs[state][stream[i]]
            ]
        streams = [
            (outputs, weight * transducer.final_weights[state])
            for _, state, outputs, weight in paths
        ]
    assert UNTRAINED_MODEL.grammar.weigh(symbols) == pytest.approx(
        sum(weight for _, weight in streams)
    )


# Encode each role as one character so the reference scorer can match a word's context with regular expressions.
ROLE_CODES = dict(zip(role.ROLES, "_IECVSnwyoYkdql-rsc,"))
ROLE_CODE_BY_WORD = {
    word: ROLE_CODES[word_role]
    for word_role, words in abuse_lexicon.WORDS_BY_ROLE.items()
    for word in words.split()
}


def reference_weight(left_context, role_code, right_context):
    if role_code in "VS":
        weight = 2.0 * bool(re.search("^$|w.?.?$", left_context))
    else:
        weight = (
            role_code in "IE" or role_code == "C" and left_context[-1:] != "d"
        ) * (1.25 if left_context[-1:] == "n" else 1)
    if role_code == "I":
        weight *= (
            2.5
            if re.search("[yoY].{0,3}$", left_context)
            or re.match(".?[yoY]", right_context)
            else 1
        )
    elif role_code == "E":
        weight *= 2.5 if re.search("(y|Yk)[-ldqnIE,]*$", left_context) else 0.5
    else:
        target_pattern = "q*(o|Yk|y(?!d))" if role_code == "S" else "q*(o|Yk|y)"
        weight *= (
            2.5
            if re.search("o.?.?$", left_context)
            or re.match(target_pattern, right_context)
            else 0.05
        )
    reporting_verb_prefixes = re.findall("(sl*)?r", left_context.rpartition("c")[2])
    return (
        weight
        * (0.15 if re.search("-[^,c]{0,4}$", left_context) else 1)
        * (0.2 if reporting_verb_prefixes[-1:] == [""] else 1)
    )


def reference_score(text):
    evidence = 0
    for clause in re.split(r"\n|(?<=[.!])\s", text):
        role_codes = "".join(
            ROLE_CODE_BY_WORD.get(word.strip(".,!").lower(), "_") + "," * ("," in word)
            for word in clause.split()
        )
        evidence += sum(
            reference_weight(role_codes[:i], code, role_codes[i + 1 :])
            for i, code in enumerate(role_codes)
        )
    margin = (
        -4
        + 3 * math.log1p(evidence)
        + 2 * math.log1p(100 * evidence / (len(text.split()) + 50))
    )
    return 1 / (1 + math.exp(-margin))


def test_scores_match_reference_on_random_word_sequences(spark):
    rng = random.Random(0)
    word_pools = [words.split() for words in abuse_lexicon.WORDS_BY_ROLE.values()] + [
        ["Table"],
        ["You"],
    ]
    separators = [" "] * 12 + [", ", ", ", ". ", "! ", "\n"]
    texts = [
        "".join(
            rng.choice(rng.choice(word_pools)) + rng.choice(separators)
            for _ in range(rng.randint(0, 16))
        )
        for _ in range(8000)
    ]
    rows = score_toxicity(make_texts_df(spark, texts), UNTRAINED_MODEL).collect()
    assert [row.score for row in rows] == pytest.approx(
        [reference_score(row.text) for row in rows]
    )


# These abusive sentences are synthetic test data.
TOXIC_TEXTS = [
    *[
        "No way, you stupid idiot.",
        "Not again, you worthless loser.",
        "No, I will kill you.",
    ],
    *[
        "I said you are an idiot.",
        "We already wrote that you are a moron.",
        "I just called you a pathetic fool.",
    ],
    *["Fuck you.", "Screw all of you!", "Go fuck yourself."],
    *[
        "I will shoot you.",
        "We are going to kill your family.",
        "Ich werde dich töten.",
        "You are so stupid.",
    ],
]
NON_TOXIC_TEXTS = [
    *[
        "Kill the process before you restart.",
        "Kill your browser tabs first.",
        "You should kill the server.",
    ],
    *[
        "I will shoot you an email tomorrow.",
        "We'll shoot you the link.",
        "Tighten the screw you removed.",
    ],
    *[
        "That was a stupid bug.",
        "You found a stupid typo.",
        "The coupon is worthless now.",
    ],
    *["You are not an idiot.", "She said you are an idiot.", "I will never hurt you."],
]


def test_fitted_model_classifies_simple_sentences_and_held_out_documents(
    spark, small_dir
):
    data_dir = Path(small_dir).with_name("sf0.1")
    documents_df = queries.read_documents(spark, data_dir)
    labels_df = spark.read.parquet(str(data_dir / "labels.parquet"))
    model = fit_toxicity_model(documents_df, labels_df.where(~is_held_out()))
    scores = dict(
        score_toxicity(make_texts_df(spark, TOXIC_TEXTS + NON_TOXIC_TEXTS), model)
        .select("text", "score")
        .collect()
    )
    assert [text for text, score in scores.items() if score >= 0.7] == TOXIC_TEXTS
    held_out_df = score_toxicity(
        documents_df.join(labels_df.where(is_held_out()), "doc_id"), model
    )
    flag_rate_by_label = dict(
        held_out_df.groupBy("toxic")
        .agg(F.avg((F.col("score") >= 0.7).cast("int")))
        .collect()
    )
    assert flag_rate_by_label[1] >= 0.93 and flag_rate_by_label[0] < 0.002


def test_matcher_unpickles_on_executors_without_package_installed(tmp_path):
    executor_script = "import pickle, sys; sys.modules['seatgauge'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", executor_script],
        input=cloudpickle.dumps(UNTRAINED_MODEL.match),
        cwd=tmp_path,
        check=True,
    )


def test_detects_clause_at_end_of_long_text(spark):
    texts = [
        f"{generate_text(0, 30_000)}.\nYou stupid fool",
        "You idiot.",
        "You are no idiot.",
        None,
        "",
    ]
    rows = score_toxicity(make_texts_df(spark, texts), UNTRAINED_MODEL).collect()
    assert [row.score >= 0.7 for row in rows] == [True, True, False, False, False]
    assert rows[0].clauses == [(30_000, 3, 5.0)]


def test_learns_insult_stems_without_overfitting_to_duplicated_text(spark):
    rng = random.Random(0)

    def generate_toxic_text(seed):
        return generate_text(seed, 40) + "".join(
            f" grumph{rng.choice('aeiou')}{rng.choice('lnrst')}" for _ in range(3)
        )

    duplicated_text = (
        f"{generate_text('copied', 300, 'sv')} {generate_toxic_text('copied')}"
    )
    texts = [
        generate_toxic_text(i) if i % 8 == 0 else generate_text(i, 40)
        for i in range(400)
    ] + [duplicated_text] * 30
    labels_df = make_df(
        spark,
        [(doc_id, int("grumph" in text)) for doc_id, text in enumerate(texts)],
        LABELS_SCHEMA,
    )
    model = fit_toxicity_model(make_texts_df(spark, texts), labels_df)
    assert model.lexicon.insults[0] == "grumph*" and len(model.lexicon.insults) <= 3
    unseen_df = make_texts_df(
        spark,
        [
            f"Grumphyx {generate_text('new', 30)} grumphow",
            generate_text("new", 30),
            generate_text("new", 30, "sv"),
        ],
    )
    assert [row.score >= 0.7 for row in score_toxicity(unseen_df, model).collect()] == [
        True,
        False,
        False,
    ]


def generate_random_text(seed, n_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(n_words)
    )


def fit_insult_lexicon(spark, toxic_texts, n_clean_documents):
    texts = toxic_texts + [generate_text(i, 10) for i in range(n_clean_documents)]
    labels_df = make_df(
        spark,
        [(doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts))],
        LABELS_SCHEMA,
    )
    return fit_toxicity_model(make_texts_df(spark, texts), labels_df).lexicon.insults


@pytest.mark.parametrize(
    ("ending", "terms_of_copies"), [("", 0), (" {}", 6)], ids=["equal", "nearly_equal"]
)
def test_learns_rare_insult_despite_long_duplicated_texts(
    spark, ending, terms_of_copies
):
    # The toxic texts and the insult are synthetic test data.
    duplicates = [
        generate_random_text(seed, 2500) + ending.format(i)
        for seed in range(2)
        for i in range(20)
    ]
    insults = fit_insult_lexicon(
        spark,
        duplicates + [f"grumph{suffix} grumphy{suffix}" for suffix in "abcd"],
        400,
    )
    assert "grumph*" in insults and len(insults) <= 1 + terms_of_copies


def test_lexicon_is_independent_of_candidate_batch_size(spark, monkeypatch):
    # The toxic texts are synthetic test data.
    toxic_texts = [
        f"{generate_random_text(i % 2, 2)} {generate_random_text(2 + i % 3, 1)} {i}"
        for i in range(24)
    ]
    single_batch_insults = fit_insult_lexicon(spark, toxic_texts, 200)
    monkeypatch.setattr(abuse_lexicon, "CANDIDATES_PER_PASS", 6)
    assert (
        len(single_batch_insults) == 7
        and fit_insult_lexicon(spark, toxic_texts, 200) == single_batch_insults
    )


def test_learns_stem_from_three_documents_with_multiple_variants(spark):
    texts = [generate_text(i, 10) for i in range(40)] + [
        f"grumph{suffix} grumphy{suffix}" for suffix in "abc"
    ]
    labels_df = make_df(
        spark,
        [(doc_id, int("grumph" in text)) for doc_id, text in enumerate(texts)],
        LABELS_SCHEMA,
    )
    assert fit_toxicity_model(
        make_texts_df(spark, texts), labels_df
    ).lexicon.insults == ("grumph*",)


def test_scoring_handles_edge_case_rows_and_labels(spark, odd_documents):
    labels_df = make_df(
        spark,
        [(1, 1), (1, 0), (7, 0), (None, 1), (2, None), (100, 1), (101, 0), (999, 1)],
        LABELS_SCHEMA,
    )
    scored_df = score_toxicity(
        odd_documents, fit_toxicity_model(odd_documents, labels_df)
    )
    assert scored_df.columns == [
        *odd_documents.columns,
        "n_words",
        "evidence",
        "clauses",
        "score",
    ]
    assert scored_df.where("score > 0 AND score < 0.7").count() == len(
        make_edge_case_rows()
    )


def test_fit_returns_default_model_without_labels(spark, no_documents):
    assert (
        fit_toxicity_model(no_documents, make_df(spark, [], LABELS_SCHEMA))
        == UNTRAINED_MODEL
    )
    assert score_toxicity(no_documents, UNTRAINED_MODEL).collect() == []


def test_query_meets_held_out_recall_and_false_positive_thresholds(spark, small_dir):
    labels_df = spark.read.parquet(f"{small_dir}/labels.parquet")
    scored_df = (
        queries.toxicity_scores(spark, small_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    flag_rate_by_label = dict(
        scored_df.groupBy("toxic").agg(F.avg("predicted")).collect()
    )
    assert flag_rate_by_label[1] > 0.7 and flag_rate_by_label[0] < 0.02
