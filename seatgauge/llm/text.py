"""Utilities for vectorised processing of whole texts in size-bounded chunks.

A *word* is a sequence of characters other than ASCII whitespace. Words repeat often, so operators run expensive work
once per distinct word in a chunk and map the result back to each occurrence.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# The JVM and Python hold several copies of each batch. Processing a chunk uses about 40 times its size in memory.
BATCH_BYTES = 6 << 20
CHUNK_BYTES = 2200 << 10
WHITESPACE = " \t\n\x0b\x0c\r"


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def map_text_chunks(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to ``text`` as an Arrow UDF. It receives a chunk of texts and returns one value per text.

    As a side effect, this caps the session's Arrow batch size at ``BATCH_BYTES``.
    """
    limit_arrow_batch_bytes(SparkSession.active())

    def process_batch(texts: pa.Array) -> pa.Array:
        chunk_indices = chunks(texts, chunk_bytes)
        results = pa.concat_arrays(
            [func(texts.take(indices)) for indices in chunk_indices]
        )
        release_memory()
        return results.take(np.argsort(np.concatenate(chunk_indices)))

    # Spark would inline a deterministic UDF into every filter on its result, evaluating it twice.
    return F.arrow_udf(process_batch, result_type).asNondeterministic()(
        sanitized_text()
    )


def release_memory() -> None:
    """Release unused memory to the OS. Workers outlive tasks, and each allocator would otherwise retain its peak."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def extract_normalized_words() -> Column:
    """Return the words of ``text`` that contain a letter, normalized by ``normalize_words``."""

    def extract_words(texts: pa.Array) -> pa.Array:
        words = EncodedWords.of(texts).lettered()
        return pa.ListArray.from_arrays(words.offsets, words.distinct.take(words.codes))

    return map_text_chunks(extract_words, "array<string>")


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[np.ndarray]:
    """Group the indices of similar-length texts into chunks that exceed ``chunk_bytes`` by at most one text."""
    sizes = pc.binary_length(texts).to_numpy()
    order = np.argsort(sizes, kind="stable")
    chunk_ids = np.cumsum(sizes[order], dtype=np.int64) // chunk_bytes
    return np.split(order, np.flatnonzero(np.diff(chunk_ids)) + 1)


def record(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def places(offsets: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its segment."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum integer or boolean values within each segment."""
    return np.diff(lengths_to_offsets(values)[offsets])


def join_utf8(strings: pa.Array, separator: str = "") -> bytes:
    """Join all strings into a single UTF-8 byte string."""
    list_array = pa.ListArray.from_arrays([0, len(strings)], strings)
    return (
        pc.binary_join(list_array, pa.scalar(separator, strings.type))[0]
        .as_buffer()
        .to_pybytes()
    )


def decode_code_points(utf8: bytes) -> np.ndarray:
    """Decode UTF-8 bytes into an array of Unicode code points."""
    return np.frombuffer(utf8.decode().encode("utf-32-le"), "<u4")


def split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into lines, returning the flattened lines and each text's offset into them."""
    lines = pc.split_pattern(texts, "\n")
    return lines.flatten(), lines.offsets.to_numpy()


def segments(utf8: bytes, size: int) -> list[bytes]:
    """Split text after whitespace into parts of at most ``size`` bytes. Longer words split at character boundaries."""
    parts, start = [], 0
    while len(utf8) - start > size:
        end = (
            1
            + max(
                utf8.rfind(space, start, start + size) for space in WHITESPACE.encode()
            )
            or start + size
        )
        while utf8[end] >> 6 == 0b10:
            end -= 1
        parts.append(utf8[start:end])
        start = end
    return [*parts, utf8[start:]]


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, returning the flattened words and each text's offset into them."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(parts.flatten()).to_numpy() > 0
    return (
        parts.flatten().filter(is_word),
        lengths_to_offsets(is_word)[parts.offsets.to_numpy()],
    )


def normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase each word and strip leading and trailing non-letters. A word without letters becomes empty."""
    lowercased = pc.utf8_lower(words)
    distinct_chars = map(
        chr, np.flatnonzero(np.bincount(decode_code_points(join_utf8(lowercased))))
    )
    return pc.utf8_trim(
        lowercased, "".join(char for char in distinct_chars if not char.isalpha())
    )


def limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size at ``BATCH_BYTES``, leaving a lower limit unchanged."""
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            spark.conf.get(config_key)
        )
        > BATCH_BYTES
    ):
        spark.conf.set(config_key, BATCH_BYTES)


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words: ``codes`` index into the ``distinct`` words, and ``offsets`` mark text boundaries."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        """Split texts on whitespace and dictionary-encode the words."""
        words, offsets = split_words(texts)
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values``, one integer per distinct word, over the words of each text."""
        return sum_segments(word_values[self.codes], self.offsets)

    def lettered(self) -> EncodedWords:
        """Return only the words that contain a letter, normalized by ``normalize_words``."""
        normalized = normalize_words(self.distinct)
        encoded = pc.if_else(
            pc.equal(normalized, ""), None, normalized
        ).dictionary_encode()
        codes = encoded.indices.fill_null(-1).to_numpy()[self.codes]
        has_letter = codes >= 0
        return EncodedWords(
            encoded.dictionary,
            codes[has_letter],
            lengths_to_offsets(has_letter)[self.offsets],
        )
