"""Linear-time token counting for greedy longest-match WordPiece tokenization (Song et al., EMNLP 2021).

The vocabulary is a byte-level trie. When a node has no child for the next byte, a failure link points to the node for
the remaining suffix and records how many pieces are completed. This avoids backtracking and never builds the pieces.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from seatgauge.llm.frames import expand_struct
from seatgauge.llm.text import (
    EncodedWords,
    join_utf8,
    lengths_to_offsets,
    map_text_chunks,
    record,
)

# Trie roots for word-initial and continuation pieces, and the sentinel for a failed match.
_START, _CONTINUE, _STUCK = 0, 1, -1
# End-of-word symbol. No node has a child for it.
_END = 256
# Maximum word length in bytes for vectorized trie traversal. A longer word would hold up the whole batch.
LOCKSTEP_BYTES = 64


class WordPieceCounter:
    """Counts word pieces using a vocabulary of word-initial and continuation pieces.

    An empty word-initial piece acts as a start-of-word marker and is used when no longer piece matches.
    """

    def __init__(
        self, initial_pieces: Iterable[bytes], continuation_pieces: Iterable[bytes]
    ) -> None:
        self._children: list[dict[int, int]] = [{}, {}]
        terminal_nodes = {self._insert(_START, piece) for piece in initial_pieces}
        terminal_nodes |= {
            self._insert(_CONTINUE, piece) for piece in continuation_pieces if piece
        }
        self._links = [_STUCK] * len(self._children)
        self._pops = [0] * len(self._children)
        for node in terminal_nodes:
            self._links[node], self._pops[node] = _CONTINUE, 1
        self._link_inner_nodes(terminal_nodes)

    @classmethod
    def from_word_list(
        cls, path: str, continuation_prefix: str = "##"
    ) -> WordPieceCounter:
        """Load a vocabulary file with one piece per line, where continuation pieces are prefixed."""
        pieces = Path(path).read_bytes().split()
        prefix = continuation_prefix.encode()
        initial_pieces = [piece for piece in pieces if not piece.startswith(prefix)]
        return cls(
            initial_pieces,
            [
                piece.removeprefix(prefix)
                for piece in pieces
                if piece.startswith(prefix)
            ],
        )

    @classmethod
    def from_sentencepiece(cls, path: str) -> WordPieceCounter:
        """Load a SentencePiece model's vocabulary. Any byte-fallback tokens become continuation pieces."""
        model = SentencePieceProcessor(model_file=path)
        initial_pieces = []
        continuation_pieces = []
        for piece_id in range(model.get_piece_size()):
            piece = model.id_to_piece(piece_id)
            if model.is_byte(piece_id):
                continuation_pieces.append(bytes([int(piece.strip("<>"), 16)]))
            elif not model.is_control(piece_id) and not model.is_unknown(piece_id):
                (
                    initial_pieces if piece.startswith("▁") else continuation_pieces
                ).append(piece.removeprefix("▁").encode())
        return cls(initial_pieces, continuation_pieces)

    def count(self, word: bytes) -> int:
        """Return the number of pieces in a word, or 0 if greedy matching leaves a suffix that cannot be tokenized."""
        children = self._children
        links = self._links
        pops = self._pops
        node, piece_count = _START, 0
        for byte in word:
            while byte not in children[node]:
                piece_count += pops[node]
                if (node := links[node]) == _STUCK:
                    return 0
            node = children[node][byte]
        while node != _CONTINUE:
            piece_count += pops[node]
            if (node := links[node]) == _STUCK:
                return 0
        return piece_count

    def count_all(self, words: pa.Array) -> np.ndarray:
        """Vectorized ``count``. In each iteration, every active word consumes a byte or follows its failure link."""
        blocks, children, links, pops = self._tables
        lengths = pc.binary_length(words).to_numpy()
        utf8 = join_utf8(words, " ") + b" "
        offsets = lengths_to_offsets(lengths + 1)
        symbols = np.frombuffer(utf8, np.uint8).astype(np.int16)
        symbols[offsets[1:] - 1] = _END

        counts = np.zeros(len(words), np.int64)
        for i in np.flatnonzero(lengths > LOCKSTEP_BYTES):
            counts[i] = self.count(utf8[offsets[i] : offsets[i + 1] - 1])

        word_idx = np.flatnonzero(lengths <= LOCKSTEP_BYTES)
        pos, node, piece_counts = (
            offsets[word_idx],
            np.full(len(word_idx), _START),
            np.zeros(len(word_idx), np.int32),
        )
        while len(word_idx):
            symbol = symbols.take(pos)
            child = children.take(
                blocks.take(node * blocks.shape[1] + (symbol >> 4)) << 4 | symbol & 15
            )
            is_mismatch = child == 0
            piece_counts += pops.take(node) * is_mismatch
            node = links.take(node) * is_mismatch + child
            pos += ~is_mismatch
            is_complete = (node == _CONTINUE) & (symbol == _END)
            counts[word_idx[is_complete]] = piece_counts[is_complete]
            active = np.flatnonzero(~is_complete & (node != _STUCK))
            word_idx, pos, node, piece_counts = (
                values.take(active) for values in (word_idx, pos, node, piece_counts)
            )
        return counts

    def describe(self, texts: pa.Array) -> pa.Array:
        """Compute the fields added by ``count_tokens`` for a chunk of texts."""
        return self.describe_words(EncodedWords.of(texts))

    def describe_words(self, words: EncodedWords) -> pa.Array:
        """Compute the same fields as ``describe`` for texts already split into words."""
        piece_counts = self.count_all(words.distinct)
        token_counts = words.totals(np.maximum(piece_counts, 1))
        unknown_counts = words.totals(piece_counts == 0)
        return record(
            n_words=words.counts, n_tokens=token_counts, n_unknown=unknown_counts
        )

    @cached_property
    def _tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The trie as arrays. A node and a byte's high nibble select a block; the low nibble gives the child, or 0."""
        edges = [
            (node, byte, child)
            for node, by_byte in enumerate(self._children)
            for byte, child in by_byte.items()
        ]
        node, byte, child = np.array(edges, np.int64).reshape(-1, 3).T
        blocks = np.zeros((len(self._children), (_END >> 4) + 1), np.int32)
        blocks[node, byte >> 4] = 1
        blocks[blocks > 0] = np.arange(np.count_nonzero(blocks)) + 1
        children = np.zeros((blocks.max() + 1, 16), np.int32)
        children[blocks[node, byte >> 4], byte & 15] = child
        return blocks, children, np.array(self._links), np.array(self._pops, np.int32)

    def _insert(self, node: int, piece: bytes) -> int:
        for byte in piece:
            node = self._children[node].setdefault(byte, len(self._children))
            if node == len(self._children):
                self._children.append({})
        return node

    def _link_inner_nodes(self, terminal_nodes: set[int]) -> None:
        """Compute failure links breadth-first, since each node's link depends on those of shallower nodes."""
        queue = deque([_CONTINUE, _START])
        while queue:
            parent = queue.popleft()
            for byte, node in self._children[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    continue
                fallback = self._links[parent]
                pops = self._pops[parent]
                while fallback != _STUCK and byte not in self._children[fallback]:
                    fallback, pops = self._links[fallback], pops + self._pops[fallback]
                if fallback != _STUCK:
                    self._links[node], self._pops[node] = (
                        self._children[fallback][byte],
                        pops,
                    )


def count_tokens(documents: DataFrame, counter: WordPieceCounter) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` (words that cannot be tokenized, counted as one token each).

    Words are split on ASCII whitespace, with no normalization or length limit. Null and empty texts get counts of 0.
    Rows are processed independently, with no shuffle.
    """
    return expand_struct(
        documents,
        map_text_chunks(
            counter.describe, "n_words long, n_tokens long, n_unknown long"
        ),
    )
