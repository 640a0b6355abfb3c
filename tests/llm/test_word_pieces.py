"""Tests for the WordPiece automaton against a greedy longest-match-first reference implementation."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from seatgauge.llm import queries
from seatgauge.llm.word_pieces import LOCKSTEP_BYTES, WordPieceCounter, count_tokens
from tests.llm.made_up import (
    to_multiset,
    make_edge_case_rows,
    make_texts_df,
    split_into_words,
)


def reference_token_count(
    word, initial_pieces, continuation_pieces, max_piece_bytes=64
):
    offset, count, pieces = 0, 0, initial_pieces
    while offset < len(word) or not count:
        sizes = reversed(range(min(max_piece_bytes, len(word) - offset) + 1))
        size = next(
            (size for size in sizes if word[offset : offset + size] in pieces), None
        )
        if size is None:
            return 0
        offset, count, pieces = offset + size, count + 1, continuation_pieces
    return count


def byte_strings(min_size, max_size):
    return st.text("abc", min_size=min_size, max_size=max_size).map(str.encode)


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.sets(byte_strings(0, 5), max_size=12),
    st.sets(byte_strings(1, 4), max_size=14),
    st.lists(byte_strings(1, 12), max_size=20),
)
def test_counts_match_greedy_tokenization(initial_pieces, continuation_pieces, words):
    counter = WordPieceCounter(initial_pieces, continuation_pieces)
    expected = [
        reference_token_count(word, initial_pieces, continuation_pieces)
        for word in words
    ]
    assert [counter.count(word) for word in words] == expected
    assert counter.count_all(pa.array(words, pa.string())).tolist() == expected


def test_counts_match_reference_around_lockstep_threshold():
    initial_pieces = {b"", b"ab"}
    continuation_pieces = {b"a", b"b", b"bab", b" ", b"\0", "é".encode()}
    stems = [
        ("ab" * size)[:size] for size in range(LOCKSTEP_BYTES - 3, LOCKSTEP_BYTES + 3)
    ]
    words = [stem + suffix for stem in stems for suffix in ("", "é", "\0", "?")]
    counts = WordPieceCounter(initial_pieces, continuation_pieces).count_all(
        pa.array(words)
    )
    assert counts.tolist() == [
        reference_token_count(word.encode(), initial_pieces, continuation_pieces)
        for word in words
    ]


def test_untokenizable_word_counts_as_one_unknown_token(spark, tmp_path):
    (tmp_path / "pieces.txt").write_text("a\nabcdx\n##b\n##c\n##cdy\n##dz\n")
    counter = WordPieceCounter.from_word_list(tmp_path / "pieces.txt")
    counts_df = count_tokens(
        make_texts_df(spark, ["abcdz", "abcd a", "b abcdx abcdy", None]), counter
    )
    assert [row[2:] for row in counts_df.collect()] == [
        (1, 4, 0),
        (2, 2, 1),
        (3, 5, 1),
        (0, 0, 0),
    ]


def test_counts_tokens_in_edge_case_rows_with_pretrained_vocabulary(
    odd_documents, no_documents, tokenizer_dir
):
    path = str(tokenizer_dir / queries.COUNTING_VOCABULARY)
    model = SentencePieceProcessor(model_file=path)
    counter = WordPieceCounter.from_sentencepiece(path)
    pieces = [
        model.id_to_piece(piece_id) for piece_id in range(259, model.get_piece_size())
    ]
    initial_pieces = {piece[1:].encode() for piece in pieces if piece[0] == "▁"}
    continuation_pieces = {piece.encode() for piece in pieces if piece[0] != "▁"} | {
        bytes([byte]) for byte in range(256)
    }
    expected = [
        (
            doc_id,
            sum(
                reference_token_count(
                    word.encode(), initial_pieces, continuation_pieces
                )
                for word in split_into_words(text)
            ),
            0,
        )
        for doc_id, text, *_ in make_edge_case_rows()
    ]
    counts_df = count_tokens(odd_documents, counter)
    assert counts_df.columns == [
        *odd_documents.columns,
        "n_words",
        "n_tokens",
        "n_unknown",
    ]
    assert to_multiset(
        counts_df.select("doc_id", "n_tokens", "n_unknown").collect()
    ) == to_multiset(expected)
    assert count_tokens(no_documents, counter).collect() == []


def test_query_counts_tokens_for_every_document(spark, tiny_dir):
    counts_df = queries.token_counts(spark, tiny_dir).where(
        "n_tokens >= n_words AND n_unknown = 0"
    )
    assert counts_df.count() == queries.read_documents(spark, tiny_dir).count()
