"""Test batched encoding against the SentencePiece library."""

import os
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from seepwatch.llm import viterbi
from seepwatch.llm.piece_model import PieceModel
from seepwatch.llm.tokenization import decode, encode, encode_texts
from tests.llm.support import documents

UNIGRAM, BPE = 1, 2
ANY_TEXT = st.text(st.characters(codec="utf-8", exclude_characters="▁"))


def build_model_file(scores, model_type, squeeze_spaces=False):
    """Serialize a SentencePiece model with the given pieces, byte fallback and no normalization."""

    def encode_field(number, value):
        return bytes([number << 3 | 2, len(value)]) + value

    pieces = [("<unk>", 0, 2), *((f"<0x{byte:02X}>", 0, 6) for byte in range(256))]
    pieces += [(text, score, 1) for text, score in scores.items()]
    entries = (
        encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )
        for text, score, piece_type in pieces
    )
    trainer_spec = encode_field(2, bytes([0x18, model_type, 0x98, 0x02, 1]))
    return (
        b"".join(entries)
        + trainer_spec
        + encode_field(3, bytes([0x20, squeeze_spaces]))
    )


@pytest.mark.parametrize("model_type", [UNIGRAM, BPE])
@given(
    st.dictionaries(
        st.text("abé▁", min_size=1, max_size=5), st.integers(-6, -1), max_size=60
    ),
    st.lists(st.text("abé ?", max_size=40), min_size=1, max_size=30),
)
@settings(deadline=None)
def test_encoding_matches_sentencepiece_with_tied_scores(model_type, scores, texts):
    model_proto = build_model_file(dict.fromkeys("abé▁", -4) | scores, model_type)
    reference = SentencePieceProcessor(model_proto=model_proto)
    encoded = encode_texts(PieceModel(model_proto), pa.array(texts)).to_pylist()
    assert encoded == [reference.encode(text) for text in texts]


def make_unspaced_texts(length):
    rng = random.Random(0)
    dash_runs = "=".join("-" * rng.randrange(1000) for _ in range(length // 500))
    return [
        "".join(rng.choices("acgt", k=length)),
        "-" * length,
        "cat" * (length // 3),
        dash_runs,
    ]


@pytest.mark.parametrize("model_type", [UNIGRAM, BPE])
@given(
    st.dictionaries(
        st.text("ab▁", min_size=1, max_size=5), st.integers(-6, -1), max_size=40
    ),
    st.lists(
        st.tuples(st.text("ab ?", min_size=1, max_size=6), st.integers(1, 40)),
        max_size=6,
    ),
    st.integers(1, 9),
)
@settings(deadline=None, max_examples=60)
def test_chunk_boundaries_encode_correctly_when_speculation_fails(
    model_type, scores, patterns, chunk_size
):
    model_proto = build_model_file(dict.fromkeys("ab▁", -4) | scores, model_type)
    text = "".join(pattern * repeats for pattern, repeats in patterns)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(viterbi, "CHUNK", chunk_size)
        patch.setattr(viterbi, "RUN_UP", 1)
        encoded = encode_texts(
            PieceModel(model_proto), pa.array([text, text[1:]])
        ).to_pylist()
    assert encoded == SentencePieceProcessor(model_proto=model_proto).encode(
        [text, text[1:]]
    )


def test_rejects_lossy_model():
    with pytest.raises(ValueError, match="lossless"):
        PieceModel(build_model_file({"a": -1}, UNIGRAM, squeeze_spaces=True))
