"""Encode whole texts as token IDs, caching results per distinct word to minimize tokenizer calls."""

from __future__ import annotations

import os
from collections.abc import Iterable
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from seatgauge.llm.text import EncodedWords, join_utf8, lengths_to_offsets

ID_TYPE = np.dtype("<u4")
ID_BYTES = ID_TYPE.itemsize
# Size limit of each worker's token ID cache. It holds the first words seen, which include the common ones.
CACHE_BYTES = 32 << 20
WORDS_PER_LINE = 128
# A sentinel that rarely occurs in text. Its token ID marks the end of each word in a batched line.
SEPARATOR = "\x01"

_PROBE_TEXT = f" It's  two,\n\n(3) . words\t!\x0b? {SEPARATOR} a\x0cb\r\n"


class TokenEncoder:
    """Encodes texts as little-endian uint32 token IDs, exactly matching the tokenizer without special tokens.

    If the tokenizer splits on whitespace and discards it, a text's IDs are the concatenated IDs of its words, so only
    uncached words are tokenized. Any other tokenizer receives whole texts.
    """

    def __init__(self, spark: SparkSession, tokenizer: Tokenizer) -> None:
        tokenizer = Tokenizer.from_str(tokenizer.to_str())
        tokenizer.no_truncation()
        tokenizer.no_padding()
        separator_ids, probe_ids, *word_ids = (
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in (SEPARATOR, _PROBE_TEXT, *_PROBE_TEXT.split())
        )
        self._divider = (
            separator_ids[0]
            if len(separator_ids) == 1 and probe_ids == list(chain(*word_ids))
            else None
        )
        # Workers reuse broadcast values across tasks, so this list serves as a per-worker word cache.
        self._shared = spark.sparkContext.broadcast((tokenizer, []))

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token IDs of each text."""
        if self._divider is None:
            return [self._ids([text]).tobytes() for text in texts.to_pylist()]
        words = EncodedWords.of(texts)
        ids = self._recall_or_encode(words.distinct)
        buffer = join_utf8(ids.take(words.codes))
        offsets = lengths_to_offsets(words.totals(pc.binary_length(ids).to_numpy()))
        return [buffer[start:end] for start, end in pairwise(offsets.tolist())]

    def _recall_or_encode(self, words: pa.Array) -> pa.Array:
        _, cache_batches = self._shared.value
        cache = pa.Table.from_batches(
            cache_batches, pa.schema({"word": words.type, "ids": pa.binary()})
        )
        word_indices = pc.index_in(cache["word"], words)
        hits = word_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        encoded = self._encode_words(words.take(misses).to_pylist())
        if len(misses) and cache.nbytes < CACHE_BYTES:
            cache_batches.append(
                pa.record_batch({"word": words.take(misses), "ids": encoded})
            )
        source_indices = np.empty(len(words), np.int64)
        source_indices[np.concatenate([hits, misses])] = np.arange(len(words))
        return pa.concat_arrays(
            [*cache["ids"].filter(word_indices.is_valid()).chunks, encoded]
        ).take(source_indices)

    def _encode_words(self, words: list[str]) -> pa.Array:
        """Tokenize words in batches, since the overhead of a call is as high as the cost of encoding a word.

        Falls back to one call per word if any word's tokens include the separator ID.
        """
        ids = self._ids(
            f" {SEPARATOR} ".join((*batch, ""))
            for batch in batched(words, WORDS_PER_LINE)
        )
        separator_indices = np.flatnonzero(ids == self._divider)
        if len(separator_indices) != len(words):
            return pa.array(
                [self._ids([word]).tobytes() for word in words], pa.binary()
            )
        offsets = ID_BYTES * np.append(
            0, separator_indices - np.arange(len(words))
        ).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.delete(ids, separator_indices)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(words), buffers)

    def _ids(self, texts: Iterable[str]) -> np.ndarray:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer, _ = self._shared.value
        ids_per_text = (
            tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        )
        return np.fromiter(chain.from_iterable(ids_per_text), ID_TYPE)
