"""A common interface for ``tokenizers``, ``sentencepiece`` and ``tiktoken`` tokenizer files.

Each implementation reports its guaranteed token boundaries, where text can safely be pre-split. Text is never
pre-split for an unrecognised tokenizer family, which is slower but still gives exact results.
"""

import base64
import json
import os
import string
from abc import ABC, abstractmethod
from collections.abc import Iterable
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from countersign.errors import SetupError

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Pre-tokenization patterns for the two public tokenizer families with known token boundaries.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
BYTE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_WORD_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
]
_BYTE_STEPS = [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]

_ASCII_FOLD_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.whitespace).encode(),
    (string.ascii_lowercase + " " * len(string.whitespace)).encode(),
)
_SPACE, _LETTER, _DIGIT, _MARK = (
    np.isin(np.arange(256), list(characters.encode()))
    for characters in (
        string.whitespace,
        string.ascii_letters,
        string.digits,
        string.punctuation,
    )
)
_VISIBLE = _LETTER | _DIGIT | _MARK


class Vocabulary(ABC):
    """A tokenizer that does not truncate, pad or add special tokens. Pickled as the raw bytes of its file.

    Backend libraries are imported lazily, so only the one for the given file has to be installed.
    """

    def __init__(self, definition: bytes):
        self._definition = definition

    def __reduce__(self) -> tuple:
        return type(self), (self._definition,)

    @abstractmethod
    def certain_cuts(self) -> np.ndarray:
        """Return a 256x256 mask of the (byte, next byte) pairs that no token can span."""

    def fold(self, texts: list[bytes]) -> bytes:
        """Concatenate and normalise the texts for pre-splitting, preserving the length of each."""
        return b"".join(texts)

    @abstractmethod
    def encode(self, pieces: list[bytes]) -> Iterable[bytes]:
        """Encode each piece into token ids, packed as little-endian unsigned 32-bit integers."""

    @abstractmethod
    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each sequence of ``ids`` between consecutive ``offsets``, skipping unknown ids."""


class TokenizersJson(Vocabulary):
    """A ``tokenizers`` JSON file. Special tokens are recognised in the input and kept when decoding."""

    def certain_cuts(self) -> np.ndarray:
        boundaries = np.zeros((256, 256), bool)
        if self._steps == _BYTE_STEPS:
            boundaries |= np.outer(_VISIBLE, _SPACE)
        elif self._steps == _WORD_STEPS:
            not_apostrophe = np.arange(256) != ord("'")
            boundaries |= np.outer(~_SPACE, _SPACE | _DIGIT) | np.outer(
                _DIGIT, _LETTER | _MARK
            )
            boundaries |= np.outer(_LETTER, _MARK) | np.outer(
                _MARK & not_apostrophe, _LETTER
            )
        for token in self._added_tokens:
            boundaries[list(token[:-1]), list(token[1:])] = False
        return boundaries

    def fold(self, texts: list[bytes]) -> bytes:
        """Normalise ASCII case and whitespace if the tokenizer ignores them, so fewer pieces are distinct."""
        data = b"".join(texts)
        if self._steps != _WORD_STEPS:
            return data
        folded = data.translate(_ASCII_FOLD_TABLE)
        # Added tokens are matched before normalisation, so folding must not create or remove a match.
        return (
            data
            if any(
                token.translate(_ASCII_FOLD_TABLE) in folded
                for token in self._added_tokens
            )
            else folded
        )

    def encode(self, pieces: list[bytes]) -> Iterable[bytes]:
        encoding = self._library.encode(
            list(map(_text, pieces)), is_pretokenized=True, add_special_tokens=False
        )
        ids = _pack_ids(encoding.ids)
        offsets = 4 * np.searchsorted(encoding.word_ids, np.arange(len(pieces) + 1))
        return (ids[start:end] for start, end in pairwise(offsets.tolist()))

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        if (
            self._library.decoder is None
            and (ids < len(self._tokens)).all()
            and not self._tokens.null_count
        ):
            tokens = pa.LargeListArray.from_arrays(offsets, self._tokens.take(ids))
            return pc.binary_join(tokens, pa.scalar(" ", pa.large_string()))
        sequences = _split_known_ids(ids, offsets, len(self._tokens))
        return pa.array(
            [self._library.decode(seq, skip_special_tokens=False) for seq in sequences],
            pa.string(),
        )

    @cached_property
    def _library(self):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _tokens(self) -> pa.Array:
        max_id = max(self._library.get_vocab().values())
        return pa.array(
            map(self._library.id_to_token, range(max_id + 1)), pa.large_string()
        )

    @cached_property
    def _added_tokens(self) -> list[bytes]:
        return [
            token.content.encode()
            for token in self._library.get_added_tokens_decoder().values()
        ]

    @cached_property
    def _steps(self) -> list[dict] | None:
        """The normalizer and pre-tokenizer steps run before BPE, or None if an added token is context-dependent."""
        for token in self._library.get_added_tokens_decoder().values():
            is_normalized = token.normalized and self._library.normalizer is not None
            if token.single_word or token.lstrip or token.rstrip or is_normalized:
                return None
        steps = []
        for stage in filter(
            lambda s: s is not None,
            (self._library.normalizer, self._library.pre_tokenizer),
        ):
            config = json.loads(stage.__getstate__())
            steps += (
                config.get("normalizers") or config.get("pretokenizers") or [config]
            )
        return [
            {key: value for key, value in step.items() if key != "trim_offsets"}
            for step in steps
        ]


class TiktokenRanks(Vocabulary):
    """A ``tiktoken`` rank file. It defines no pattern or special tokens, so texts are split by ``BYTE_PATTERN``."""

    def certain_cuts(self) -> np.ndarray:
        return np.outer(_VISIBLE, _SPACE)

    def encode(self, pieces: list[bytes]) -> Iterable[bytes]:
        return (
            _pack_ids(self._library.encode_ordinary(_text(piece))) for piece in pieces
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        return pa.array(
            map(
                self._library.decode,
                _split_known_ids(ids, offsets, self._library.n_vocab),
            ),
            pa.string(),
        )

    @cached_property
    def _library(self):
        from tiktoken import Encoding

        fields = self._definition.split()
        ranks = dict(
            zip(
                map(base64.b64decode, fields[0::2]), map(int, fields[1::2]), strict=True
            )
        )
        return Encoding(
            "ranks", pat_str=BYTE_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )


class SentencePieceModel(Vocabulary):
    """A ``sentencepiece`` model. Special tokens in the input are treated as ordinary text.

    The library handles the start of a text specially. Subsequent pieces, which always begin with a space, are
    therefore encoded with a dummy prefix word whose ids are then dropped.
    """

    _STAND_IN = "a"
    # Sentinel bytes that never occur in valid UTF-8. The first replaces a text's leading space.
    _OPENING_SPACE, _INVALID = b"\xff", b"\xfe"
    # The library's built-in normalisation rules, none of which depends on context across a space.
    _LOCAL_RULES = ("identity", "nfkc", "nfkc_cf", "nmt_nfkc", "nmt_nfkc_cf")

    def certain_cuts(self) -> np.ndarray:
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        model = ModelProto.FromString(self._definition)
        can_split_on_spaces = (
            model.trainer_spec.model_type == model.trainer_spec.BPE
            and not model.trainer_spec.treat_whitespace_as_suffix
            and model.normalizer_spec.name in self._LOCAL_RULES
            and not any(
                " " in token.piece.replace("▁", " ").lstrip(" ")
                for token in model.pieces
            )
        )
        return np.outer(_VISIBLE, np.arange(256) == ord(" ")) & can_split_on_spaces

    def fold(self, texts: list[bytes]) -> bytes:
        texts = (text.replace(self._OPENING_SPACE, self._INVALID) for text in texts)
        return b"".join(
            self._OPENING_SPACE + text[1:] if text.startswith(b" ") else text
            for text in texts
        )

    def encode(self, pieces: list[bytes]) -> Iterable[bytes]:
        encode = self._library.encode
        prefix_length = len(encode(self._STAND_IN))
        for piece in pieces:
            if piece.startswith(b" "):
                yield _pack_ids(encode(self._STAND_IN + _text(piece))[prefix_length:])
            else:
                yield _pack_ids(encode(_text(piece.replace(self._OPENING_SPACE, b" "))))

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        return pa.array(
            map(
                self._library.decode, _split_known_ids(ids, offsets, len(self._library))
            ),
            pa.string(),
        )

    @cached_property
    def _library(self):
        from sentencepiece import SentencePieceProcessor

        return SentencePieceProcessor(model_proto=self._definition)


_VOCABULARY_BY_SUFFIX = {
    ".json": TokenizersJson,
    ".model": SentencePieceModel,
    ".tiktoken": TiktokenRanks,
}


def read_vocabulary(tokenizer_path: str | None = None) -> Vocabulary:
    """Load a tokenizer based on its file extension. Defaults to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""
    path = Path(
        tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    if path.suffix not in _VOCABULARY_BY_SUFFIX:
        raise SetupError(
            f"the tokenizer file {path.name} ends in none of {', '.join(_VOCABULARY_BY_SUFFIX)}"
        )
    return _VOCABULARY_BY_SUFFIX[path.suffix](path.read_bytes())


def _text(piece: bytes) -> str:
    return piece.decode(errors="replace")


def _pack_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def _split_known_ids(
    ids: np.ndarray, offsets: np.ndarray, vocab_size: int
) -> Iterable[list[int]]:
    """Split ``ids`` into sequences at ``offsets``, keeping only ids below ``vocab_size``."""
    sequences = (ids[start:end] for start, end in pairwise(offsets))
    return (seq[seq < vocab_size].tolist() for seq in sequences)
