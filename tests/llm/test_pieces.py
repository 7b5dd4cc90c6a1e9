"""Tests that token IDs, offsets and decoded text match SentencePiece across normalisation settings."""

import os
import random
from itertools import pairwise
from pathlib import Path

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from cardsift.llm.pieces import (
    DEFAULT_MODEL,
    PieceTokenizer,
    decode_pieces,
    encode_pieces,
)
from cardsift.session import local_frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [*" \t\n\xa0\u200b\u3000▁\x01", "  ", "the", "Word", "<s>"]
TEXT_FRAGMENTS += ["ﬁ", "㍿", "e\u0301", "ｶﾞ", "¨", "\U00020000", "\U0001f4b3"]


@pytest.fixture(scope="module")
def model():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()


def encode_protobuf_field(field_number, payload):
    size = len(payload)
    encoded = bytearray([field_number << 3 | 2])
    while size >= 0x80:
        encoded.append(size & 0x7F | 0x80)
        size >>= 7
    return bytes([*encoded, size]) + payload


def assert_offsets_match_sentencepiece(model):
    processor = SentencePieceProcessor(model_proto=model)
    rng = random.Random(1)
    texts = [
        b"the Word",
        *(
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(9))).encode()
            for _ in range(1000)
        ),
    ]
    for text, (ids, offsets) in zip(
        texts, PieceTokenizer(model).encode(texts, add_end=False), strict=True
    ):
        expected = processor.encode_as_offset_mapping(text)
        assert (ids.tolist(), list(pairwise(offsets.tolist()))) == (
            expected["ids"],
            expected["offsets"],
        )


@pytest.mark.parametrize("rule", ["identity", "nmt_nfkc", "nfkc_cf"])
@pytest.mark.parametrize("squeeze", [False, True])
@pytest.mark.parametrize("prefix", [False, True])
def test_offsets_match_sentencepiece(model, rule, squeeze, prefix):
    normalizer = SentencePieceNormalizer(
        rule_name=rule,
        add_dummy_prefix=prefix,
        escape_whitespaces=True,
        remove_extra_whitespaces=squeeze,
    )
    user_defined_piece = encode_protobuf_field(
        1, encode_protobuf_field(1, "ﬁthe".encode()) + b"\x18\x04"
    )
    patched_model = (
        model
        + user_defined_piece
        + encode_protobuf_field(3, normalizer.serialized_normalizer_spec())
    )
    assert_offsets_match_sentencepiece(patched_model)


def test_encodes_token_spanning_two_words(model):
    assert_offsets_match_sentencepiece(
        model
        + encode_protobuf_field(
            1, encode_protobuf_field(1, "the▁Word".encode()) + b"\x18\x04"
        )
    )


def test_encodes_and_decodes_without_truncation(spark, model):
    texts = [*EDGE_CASE_TEXTS, " ".join(TEXT_FRAGMENTS), "x"]
    processor = SentencePieceProcessor(model_proto=model)
    tokenizer = PieceTokenizer.load()
    rows = collect_sorted_by_id(
        decode_pieces(
            encode_pieces(
                with_conflicting_columns(make_documents_df(spark, texts)), tokenizer
            ),
            tokenizer,
        )
    )
    for text, row in zip(texts, rows, strict=True):
        assert row.ids == processor.encode(text or "", add_eos=True)
        assert row.decoded == processor.decode(row.ids)
        assert (row.bounds[0], row.bounds[-1], len(row.bounds)) == (
            0,
            len((text or "").encode()),
            len(row.ids) + 1,
        )


def test_handles_null_ids_and_empty_input(spark):
    tokenizer = PieceTokenizer.load()
    ids_df = local_frame(spark, [[None], [[]], [[None, 272]]], "ids array<int>")
    assert [row.decoded for row in decode_pieces(ids_df, tokenizer).collect()] == [
        "",
        "",
        "the",
    ]
    assert decode_pieces(
        encode_pieces(make_documents_df(spark, []), tokenizer), tokenizer
    ).isEmpty()
