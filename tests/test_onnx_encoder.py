"""Tests for the ONNX encoder, using a synthetic model that one-hot encodes five tokens."""

import numpy as np
import pytest

from acervo.backends.onnx_encoder import OnnxEncoder
from acervo.operators.requests import embed_text_batches
from tests.by_hand.basics import l2_normalize
from tests.support import collect_sorted_rows

pytest.importorskip("onnxruntime")
tokenizers = pytest.importorskip("tokenizers")

VOCABULARY = {"<s>": 0, "</s>": 1, "a": 2, "b": 3, "?": 4}
FLOAT, INT64 = 1, 7


def message(*fields: tuple[int, int | bytes]) -> bytes:
    """Serialize (field number, value) pairs as protobuf, avoiding a dependency on `onnx`."""

    def encode_varint(number: int) -> bytes:
        high_bits, low_bits = divmod(number, 128)
        return (
            bytes([low_bits + 128]) + encode_varint(high_bits)
            if high_bits
            else bytes([low_bits])
        )

    return b"".join(
        (
            encode_varint(field_number << 3) + encode_varint(value)
            if isinstance(value, int)
            else encode_varint(field_number << 3 | 2)
            + encode_varint(len(value))
            + value
        )
        for field_number, value in fields
    )


@pytest.fixture
def folder(tmp_path):
    def build_value_info(name: bytes, elem_type: int) -> bytes:
        return message((1, name), (2, message((1, message((1, elem_type))))))

    embedding_table = message(
        (1, 5), (1, 5), (2, FLOAT), (8, b"table"), (9, np.eye(5, dtype="<f4").tobytes())
    )
    gather_node = message(
        (1, b"table"), (1, b"input_ids"), (2, b"states"), (4, b"Gather")
    )
    io_fields = (11, build_value_info(b"input_ids", INT64)), (
        12,
        build_value_info(b"states", FLOAT),
    )
    graph = message((1, gather_node), (2, b"graph"), (5, embedding_table), *io_fields)
    (tmp_path / "model.onnx").write_bytes(
        message((1, 8), (7, graph), (8, message((2, 13))))
    )
    tokenizer = tokenizers.Tokenizer(tokenizers.models.WordLevel(VOCABULARY, "?"))
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.post_processor = tokenizers.processors.BertProcessing(
        ("</s>", 1), ("<s>", 0)
    )
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    return str(tmp_path)


def test_long_text_is_encoded_in_windows(folder):
    vectors = OnnxEncoder(folder, 5, window=4, pooling="mean").encode(["a a a a b", ""])
    assert np.allclose(vectors, l2_normalize([[3, 3, 4, 1, 0], [0] * 5]))
    assert np.allclose(OnnxEncoder(folder, 5).encode(["a b"]), [[1, 0, 0, 0, 0]])


def test_requests_are_truncated_with_model_tokenizer(spark, folder):
    requests_df = spark.createDataFrame([(["a b", "a ! b"],)], "texts array<string>")
    responses_df = embed_text_batches(
        requests_df, OnnxEncoder(folder, 5, pooling="mean"), max_tokens=2
    )
    [(_, vectors, truncated)] = collect_sorted_rows(responses_df)
    assert np.allclose(vectors, l2_normalize([[1, 1, 1, 1, 0], [1, 1, 1, 0, 1]]))
    assert truncated == [False, True]
