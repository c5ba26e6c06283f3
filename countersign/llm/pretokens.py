"""Split texts at guaranteed pre-token boundaries and encode the pieces with caching.

BPE never merges across pre-tokens, so a text's token ids are the concatenation of its pieces' ids, provided
that every split is a pre-token boundary. Texts are split only where two adjacent bytes guarantee a boundary.
A piece may therefore contain several pre-tokens; normalising and splitting it is left to the tokenizer.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession

from countersign.llm.arrays import binary_array, sizes_to_offsets, iter_batch_slices
from countersign.llm.vocabularies import Vocabulary, read_vocabulary

# The size limit for each of a worker's two cache generations, and the overhead per cache entry.
CACHE_BYTES, _ENTRY_BYTES = 40 << 20, 130
_ENCODE_BATCH_BYTES = 16 << 10


@dataclass(frozen=True)
class Pieces:
    """Piece ``i`` is ``data[cuts[i]:cuts[i + 1]]``; text ``t`` consists of pieces ``bounds[t]:bounds[t + 1]``.

    ``data`` holds the concatenated texts, each with its original byte length.
    """

    data: bytes
    cuts: np.ndarray
    bounds: np.ndarray

    def array(self) -> pa.Array:
        return binary_array(self.data, self.cuts)


class PieceEncoder:
    """A caching wrapper around a vocabulary. Token ids are serialised as little-endian uint32."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._recent: dict[bytes, bytes] = {}
        self._earlier: dict[bytes, bytes] = {}
        self._recent_bytes = 0

    def __reduce__(self) -> tuple:
        return PieceEncoder, (self._vocabulary,)

    def cut(self, texts: list[bytes]) -> Pieces:
        """Normalise the texts with ``Vocabulary.fold`` and split them into pieces."""
        data = self._vocabulary.fold(texts)
        text_offsets = sizes_to_offsets([len(text) for text in texts])
        is_boundary = np.zeros(len(data) + 1, bool)
        if len(data) > 1:
            is_boundary[1:-1] = self._certain_cuts.take(
                np.ndarray(len(data) - 1, "<u2", data, strides=1)
            )
        is_boundary[text_offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)
        return Pieces(data, piece_offsets, np.searchsorted(piece_offsets, text_offsets))

    def encode(self, pieces: pa.Array) -> pa.DictionaryArray:
        """Return each piece's token ids. Pieces are deduplicated, and only cache misses reach the tokenizer."""
        dict_array = pieces.dictionary_encode()
        unique_pieces = dict_array.dictionary.to_numpy(False).tolist()
        ids = list(map(self._recent.get, unique_pieces))
        recent_misses = [i for i, cached in enumerate(ids) if cached is None]
        for i in recent_misses:
            ids[i] = self._earlier.get(unique_pieces[i])
        uncached = [i for i in recent_misses if ids[i] is None]
        for i, encoded in zip(
            uncached, self._encode_anew([unique_pieces[i] for i in uncached])
        ):
            ids[i] = encoded
        self._remember({unique_pieces[i]: ids[i] for i in recent_misses})
        return pa.DictionaryArray.from_arrays(
            dict_array.indices, pa.array(ids, pa.large_binary())
        )

    def decode(self, encoded: list[bytes]) -> pa.Array:
        """Decode each sequence of token ids to text, skipping unknown ids."""
        ids = np.frombuffer(b"".join(encoded), "<u4")
        offsets = sizes_to_offsets([len(seq) // 4 for seq in encoded])
        return self._vocabulary.decode(ids, offsets)

    def _encode_anew(self, pieces: list[bytes]) -> Iterator[bytes]:
        for batch_slice in iter_batch_slices(
            np.fromiter(map(len, pieces), np.int64), _ENCODE_BATCH_BYTES
        ):
            yield from self._vocabulary.encode(pieces[batch_slice])

    def _remember(self, entries: dict[bytes, bytes]) -> None:
        if self._recent_bytes > CACHE_BYTES:
            self._earlier, self._recent, self._recent_bytes = self._recent, {}, 0
        self._recent.update(entries)
        self._recent_bytes += _ENTRY_BYTES * len(entries) + sum(
            map(len, [*entries, *entries.values()])
        )

    @cached_property
    def _certain_cuts(self) -> np.ndarray:
        """A lookup table of guaranteed boundaries, indexed by byte pair read as a little-endian uint16."""
        return self._vocabulary.certain_cuts().T.ravel()


def broadcast_encoder(spark: SparkSession, tokenizer_path: str | None) -> Broadcast:
    """Broadcast an encoder for the tokenizer that ``read_vocabulary`` loads from ``tokenizer_path``.

    Workers reuse broadcast values, so the encoder's cache persists across tasks.
    """
    return spark.sparkContext.broadcast(PieceEncoder(read_vocabulary(tokenizer_path)))
