"""Vectorised word splitting for batches of UTF-8 texts, without creating a Python object per word."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from countersign.llm.arrays import binary_array, mix64, sizes_to_offsets

# Lookup tables that flag which byte values are part of a word. Non-ASCII bytes always are.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))


@dataclass(frozen=True)
class Words:
    """Word offsets for a batch of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` contains words ``bounds[t]:bounds[t + 1]``.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    text_starts: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.starts))

    def array(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        return binary_array(self.data, offsets).take(np.arange(0, len(offsets) - 1, 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        encoded = self.array().dictionary_encode()
        dictionary_hashes = np.fromiter(
            map(xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
        )
        return dictionary_hashes[encoded.indices.to_numpy()]

    def stems(self, prefix_length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and prefix hashes of words with at least ``prefix_length`` bytes.

        ``prefix_length`` must not exceed 8.
        """
        word_indices = np.flatnonzero(self.ends - self.starts >= prefix_length)
        uint64_windows = np.ndarray(
            len(self.data), "<u8", self.data + bytes(7), strides=1
        )
        return word_indices, mix64(
            uint64_windows[self.starts[word_indices]] << 64 - 8 * prefix_length
        )


def split_words(
    texts: list[bytes], word_bytes: bytes = NOT_SPACE, lower: bool = False
) -> Words:
    """Split texts into maximal runs of the bytes flagged in ``word_bytes``. ``lower`` lowercases ASCII letters."""
    data = b" ".join([b"", *texts, b""])
    word_mask = np.frombuffer(data.translate(word_bytes), bool)
    offsets = np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1
    starts = offsets[0::2].copy()
    ends = offsets[1::2].copy()
    text_starts = sizes_to_offsets([len(text) + 1 for text in texts]) + 1
    bounds = np.searchsorted(starts, text_starts)
    return Words(data.lower() if lower else data, starts, ends, bounds, text_starts)
