"""Tests comparing BPE encoding, decoding and token counts with the reference tokenizer libraries."""

import base64
import os
import random
from collections.abc import Callable
from functools import cache, partial

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto
from tiktoken import Encoding
from tokenizers import Tokenizer, pre_tokenizers

from countersign.errors import SetupError
from countersign.llm import bpe, pretokens, token_counts, vocabularies
from countersign.llm.arrays import sizes_to_offsets
from countersign.llm.mapped import ShardedHashTable
from countersign.llm.tasks import utf8_column
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    make_df,
    prose,
)

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
RANKS = "byte_bpe_multi_50k.tiktoken"
FRAGMENTS = [
    *"aAsStT'09 \n\t.,!<|>=_éÉßΣ̸́ \x85\x1c日",
    "'re",
    "ll",
    "<|endoftext|>",
    "endoftext",
    "▁",
    "<s>",
]


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def encoder_of(name: str) -> pretokens.PieceEncoder:
    return pretokens.PieceEncoder(
        vocabularies.read_vocabulary(get_tokenizer_path(name))
    )


@cache
def library(name: str) -> tuple[Callable[[str], list[int]], Callable[[list[int]], str]]:
    """Return the reference library's full-text encode and decode functions for a tokenizer file."""
    if name == PIECES:
        model = SentencePieceProcessor(model_file=get_tokenizer_path(name))
        return model.encode, model.decode
    if name == RANKS:
        with open(get_tokenizer_path(name), "rb") as file:
            ranks = {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, file)
            }
        encoding = Encoding(
            name,
            pat_str=vocabularies.BYTE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        return encoding.encode_ordinary, encoding.decode
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    decode = partial(tokenizer.decode, skip_special_tokens=False)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids, decode


def encode_with_library(name: str, text: str | None) -> list[int]:
    return library(name)[0](text or "")


def unpack(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


def make_overlapping_texts() -> list[str | None]:
    rng = random.Random(0)
    passages = [
        prose(0, 900),
        "".join(rng.choices(FRAGMENTS, k=4000)),
        prose(1, 900).replace(" ", ""),
    ]
    variants = [
        f"{prose(n, n)}{passage[n:]}{prose(-n, n)}"
        for passage in passages
        for n in range(4)
    ]
    return [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *variants, prose(2, 30_000)]


@pytest.mark.parametrize("name", [WORDS, BYTES, PIECES, RANKS])
@settings(deadline=None, max_examples=400)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_piecewise_encoding_matches_full_text_encoding(name, texts):
    encoder = encoder_of(name)
    ids = bpe.encode_with_chunks(
        [text.encode() for text in texts], encoder, ShardedHashTable(1, {})
    )
    assert list(map(unpack, ids)) == [encode_with_library(name, text) for text in texts]


@pytest.mark.parametrize(
    ("name", "max_chunks"),
    [(WORDS, 1000), (WORDS, 3), (BYTES, 1000), (PIECES, 1000), (RANKS, 1000)],
)
def test_encoding_and_decoding_match_reference_library(spark, name, max_chunks):
    texts = make_overlapping_texts()
    encoded_df = bpe.encode(
        make_documents(spark, texts), get_tokenizer_path(name), True, max_chunks
    )
    decoded_df = bpe.decode(
        encoded_df.withColumnRenamed("decoded", "at_once"), get_tokenizer_path(name)
    )
    for text, row in zip(
        texts,
        collect_by_doc_id(decoded_df, "n_tokens", "token_ids", "at_once", "decoded"),
        strict=True,
    ):
        ids = encode_with_library(name, text)
        expected_text = library(name)[1](ids)
        assert (row[0], unpack(row[1]), *row[2:]) == (
            len(ids),
            ids,
            expected_text,
            expected_text,
        )


def test_reuses_shared_chunks_unless_boundaries_mismatch(spark, monkeypatch):
    text = prose(3, 3000)
    encoder = encoder_of(WORDS)
    piece_counts = []
    texts_df = make_documents(spark, [text, f"another start {text}"]).select(
        utf8_column("text")
    )
    original_encode = encoder.encode
    monkeypatch.setattr(
        encoder,
        "encode",
        lambda pieces: piece_counts.append(len(pieces)) or original_encode(pieces),
    )
    # A table built with a different tokenizer simulates chunks whose token IDs do not match the surrounding context.
    for name, is_compatible in ((WORDS, True), (BYTES, False)):
        table = bpe.encode_shared_chunks(
            texts_df, pretokens.broadcast_encoder(spark, get_tokenizer_path(name)), 1000
        )
        [ids] = bpe.encode_with_chunks([text.encode()], encoder, table)
        assert unpack(ids) == encode_with_library(WORDS, text)
        assert piece_counts[-1] < 600 if is_compatible else piece_counts[-1] == 3000


@pytest.mark.parametrize(
    ("name", "sample_rows"),
    [(WORDS, 1000), (WORDS, 0), (BYTES, 10), (PIECES, 99), (RANKS, 99)],
)
def test_token_counts_match_reference_library(spark, name, sample_rows):
    texts = make_overlapping_texts()
    counts_df = token_counts.count_tokens(
        make_documents(spark, texts), get_tokenizer_path(name), sample_rows
    )
    expected = [
        (len((text or "").encode()), len(encode_with_library(name, text)))
        for text in texts
    ]
    assert collect_by_doc_id(counts_df, "n_bytes", "n_tokens") == expected
    assert "Exchange" not in counts_df._jdf.queryExecution().executedPlan().toString()


def test_other_tokenizer_family_encodes_exactly_without_truncation(spark, tmp_path):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTES))
    text = prose(4, 500)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    ids = tokenizer.encode(text, add_special_tokens=False).ids
    tokenizer.enable_truncation(8)
    tokenizer.save(path := str(tmp_path / "tokenizer.json"))
    docs_df = make_df(
        spark, "text string, N_TOKENS string, `a.b` int", [(text, "mine", None)] * 2
    )
    assert (
        token_counts.count_tokens(docs_df, path).collect()
        == [(text, None, len(text), len(ids))] * 2
    )
    assert [unpack(row.token_ids) for row in bpe.encode(docs_df, path).collect()] == [
        ids
    ] * 2


@pytest.mark.parametrize(
    "change", ["no dummy prefix", "collapsed spaces", "a token of two words"]
)
def test_sentencepiece_variants_match_reference_library(change):
    model = ModelProto.FromString(
        SentencePieceProcessor(
            model_file=get_tokenizer_path(PIECES)
        ).serialized_model_proto()
    )
    model.normalizer_spec.add_dummy_prefix = change != "no dummy prefix"
    model.normalizer_spec.remove_extra_whitespaces = change == "collapsed spaces"
    if change == "a token of two words":
        model.pieces.add(piece="▁of▁the", score=-1)
    serialized_model = model.SerializeToString()
    texts = [*EDGE_CASE_TEXTS[1:], "one of the  two ", " one", "  "]
    encoder = pretokens.PieceEncoder(vocabularies.SentencePieceModel(serialized_model))
    ids = bpe.encode_with_chunks(
        [text.encode() for text in texts], encoder, ShardedHashTable(1, {})
    )
    assert list(map(unpack, ids)) == SentencePieceProcessor(
        model_proto=serialized_model
    ).encode(texts)


@pytest.mark.parametrize("name", [WORDS, BYTES, PIECES, RANKS])
def test_decode_skips_unknown_ids(name):
    ids = encode_with_library(name, "two words")
    decoded = encoder_of(name).decode([np.array([*ids, 10**6], "<u4").tobytes(), b""])
    assert decoded.to_pylist() == [library(name)[1](ids), ""]


def test_rejects_unknown_vocabulary_format():
    with pytest.raises(SetupError, match="vocab.txt"):
        vocabularies.read_vocabulary("vocab.txt")


def test_token_length_lookup_requires_exact_match():
    table = token_counts.TokenLengthTable([b"abc", b"x" * 15], np.array([1, 4]))
    pieces = [b"abc", b"abc\0", b"x" * 15, b"x" * 16, b"ab"]
    lengths, miss_indices = table.lookup(
        b"".join(pieces), sizes_to_offsets(list(map(len, pieces)))
    )
    assert (lengths[[0, 2]].tolist(), miss_indices.tolist()) == ([1, 4], [1, 3, 4])


def test_cache_evicts_old_pieces(monkeypatch):
    monkeypatch.setattr(pretokens, "CACHE_BYTES", 10_000)
    encoder = encoder_of(WORDS)
    for seed in range(20):
        text = prose(seed, 100)
        [ids] = bpe.encode_with_chunks(
            [text.encode()], encoder, ShardedHashTable(1, {})
        )
        assert unpack(ids) == encode_with_library(WORDS, text)
    assert len(encoder._recent) + len(encoder._earlier) <= 200
