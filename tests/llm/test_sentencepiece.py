import os
import struct

import pytest
import sentencepiece

from ridership.llm import sentencepiece as pieces
from ridership.llm.sentencepiece import BYTE, CONTROL, UNIGRAM, UNKNOWN, Codec, decode_tokens, encode_texts

TEXTS = ["  two  spaces ", "a\n\tb", "x▁y <s> </s>", "日本語 😀 Ünḯcode", "trailing ", " ", "aaaa" * 500, "don't stop-words, 12345.67!"]


@pytest.fixture(scope="module")
def model():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(pieces.default_model(), "rb") as f:
        return f.read()


def test_codes_equal_the_reference_library_and_decode_back(odd_docs, model):
    docs = odd_docs(*TEXTS)
    own = sentencepiece.SentencePieceProcessor(model_proto=model)
    encoded = encode_texts(docs, model)
    assert encoded.columns == [*docs.columns, "tokens", "exact"]
    for r in encoded.collect():
        assert r["tokens"] == own.encode(r["text"] or "")
        assert r["exact"] == ("▁" not in (r["text"] or ""))
    for r in decode_tokens(encoded.where("exact and text is not null").withColumnRenamed("text", "value2"), model).collect():
        assert r["text"] == r["value2"]


def field(number, value):
    """A protobuf field: an integer, a float or bytes."""
    if isinstance(value, int):
        return bytes([number << 3 & 127 | 128, number >> 4, value]) if number > 15 else bytes([number << 3, value])
    if isinstance(value, float):
        return bytes([number << 3 | 5]) + struct.pack("<f", value)
    size = len(value)
    return bytes([number << 3 | 2, size & 127 | 128, size >> 7]) + value


def test_unigram_model_with_bytes():
    """A small model of scored pieces, made for this test."""
    listed = [("<unk>", 0.0, UNKNOWN), ("<s>", 0.0, CONTROL), *[(f"<0x{b:02X}>", 0.0, BYTE) for b in range(256)],
              ("▁", -3.0, 1), ("▁the", -2.0, 1), ("▁th", -4.0, 1), ("re", -3.5, 1), ("e", -3.0, 1), ("r", -5.0, 1), ("t", -5.0, 1), ("h", -5.0, 1)]
    message = b"".join(field(1, field(1, p.encode()) + field(2, s) + field(3, k)) for p, s, k in listed)
    message += field(2, field(3, UNIGRAM) + field(35, 1)) + field(3, field(1, b"identity") + field(3, 1) + field(4, 0))
    own, codec = sentencepiece.SentencePieceProcessor(model_proto=message), Codec(message)
    import pyarrow as pa

    texts = ["there the three", "é the  there", "", "hhh"]
    codes, at, exact = codec.encode(pa.array(texts))
    assert [list(codes[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)] == own.encode(texts)
    assert exact.all()


def test_no_rows(no_docs, model):
    assert encode_texts(no_docs, model).count() == 0
