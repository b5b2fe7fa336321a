"""Tokenize and dictionary-encode texts in blocks of bounded size.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from showlake.llm.arrays import changes, lengths_to_offsets
from showlake.llm.frames import sanitize_text

BLOCK_BYTES = 2 << 20

_BYTE_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


@dataclass(frozen=True)
class TokenizedTexts:
    """Encoded texts: the flattened word ``codes``, the word ``counts`` per text, and the ``spellings`` dictionary."""

    codes: np.ndarray
    counts: np.ndarray
    spellings: pa.Array

    @property
    def rows(self) -> np.ndarray:
        """The row index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def tokenize(texts: pa.Array) -> pa.ListArray:
    """Split each text into words, returning null for a text with no words."""
    texts = texts.cast(pa.string())
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    normalized_bytes = (
        texts.buffers()[2][offsets[0] : offsets[-1]]
        .to_pybytes()
        .translate(_BYTE_NORMALIZATION_TABLE)
    )
    normalized_texts = pa.StringArray.from_buffers(
        len(texts), pa.py_buffer(offsets - offsets[0]), pa.py_buffer(normalized_bytes)
    )
    trimmed = pc.ascii_trim_whitespace(normalized_texts)
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))


def encode_words(texts: pa.Array) -> TokenizedTexts:
    """Dictionary-encode the words of non-null texts. Two words share a code if and only if they are equal."""
    token_lists = tokenize(texts)
    encoded = token_lists.flatten().dictionary_encode()
    counts = token_lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    return TokenizedTexts(encoded.indices.to_numpy(), counts, encoded.dictionary)


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts, each at most ``block_bytes`` plus the size of its last text."""
    block_starts = np.flatnonzero(
        changes(lengths_to_offsets(pc.binary_length(texts).to_numpy()) // block_bytes)
    )
    return (texts[start:end] for start, end in pairwise([*block_starts, len(texts)]))


def map_text_blocks(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``func`` to blocks of the ``text`` column in an Arrow UDF. Nulls are passed as empty strings."""

    def in_blocks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(block) for block in iter_text_blocks(texts, block_bytes)]
        )

    return arrow_udf(in_blocks, result_type)(sanitize_text())
