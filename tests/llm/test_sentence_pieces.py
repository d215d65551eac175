"""Tests for encoding and decoding: parity with the SentencePiece library and exact round trips."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tablewarden.llm.sentence_pieces import (
    DEFAULT_MODEL,
    decode_pieces,
    encode_pieces,
    load_piece_model,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    collect_sorted,
    generate_words,
)


@pytest.fixture(scope="module")
def model_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


@pytest.fixture(scope="module")
def model(model_file):
    return load_piece_model(model_file)


@pytest.fixture(scope="module")
def texts(model_file, sample_dir) -> list[str]:
    """Return sample prose, edge cases, repeated characters and random concatenations of pieces."""
    rng = random.Random(0)
    processor = SentencePieceProcessor(model_file=str(model_file))
    pieces = [
        processor.id_to_piece(i).replace("▁", " ")
        for i in range(processor.vocab_size())
    ]
    return [
        *pq.read_table(f"{sample_dir}/documents.parquet")["text"].to_pylist()[:300],
        *EDGE_CASE_TEXTS[1:],
        *(f"a{character * count}b" for character in " =.e\r" for count in range(70)),
        *(
            "".join(rng.choices(pieces[: rng.choice([600, None])], k=12))
            for _ in range(3000)
        ),
    ]


def test_bpe_ids_match_sentencepiece(spark, model, model_file, texts):
    rows = collect_sorted(encode_pieces(create_documents_df(spark, texts), model))
    processor = SentencePieceProcessor(model_file=str(model_file))
    assert [row.piece_ids for row in rows] == processor.encode(texts)


def test_unigram_model_finds_highest_scoring_segmentation(model_file, texts, tmp_path):
    model_proto = ModelProto.FromString(model_file.read_bytes())
    rng = random.Random(1)
    model_proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece in model_proto.pieces:
        piece.score = -rng.randint(20, 120) / 8 if piece.type == piece.NORMAL else 0
    (tmp_path / "unigram.model").write_bytes(model_proto.SerializeToString())
    encoded = (
        load_piece_model(tmp_path / "unigram.model").encode(pa.array(texts)).to_pylist()
    )
    processor = SentencePieceProcessor(model_file=str(tmp_path / "unigram.model"))
    scores = [piece.score for piece in model_proto.pieces]
    for actual_ids, reference_ids in zip(encoded, processor.encode(texts), strict=True):
        assert sum(scores[i] for i in actual_ids) == sum(
            scores[i] for i in reference_ids
        )
    assert processor.decode(encoded) == texts


def test_encode_decode_round_trip_is_lossless(spark, model):
    long_text = " ".join(generate_words(random.Random(2), 700_000))
    texts = [
        *EDGE_CASE_TEXTS,
        " a▁b ▁",
        "<s></s><unk><0x41>",
        "�\U0010ffff",
        long_text,
        None,
    ]
    input_df = create_documents_df(spark, texts).selectExpr("*", "'x' AS piece_ids")
    encoded_df = encode_pieces(input_df, model, verify=True)
    rows = collect_sorted(decode_pieces(encoded_df.drop("text"), model))
    assert [row.text for row in rows] == texts
    assert all(row.round_trips for row in rows)
    assert [row.piece_ids for row in rows[:2]] == [None, []]


def test_special_and_invalid_ids_decode_without_failing(spark, model):
    (hello_ids,) = model.encode(pa.array(["Hello"])).to_pylist()
    bos_id, eos_id, lead_byte_id = 1, 2, 3 + 0xC3
    ids = [[bos_id, *hello_ids, eos_id], [None, -5, 10**6], [lead_byte_id]]
    input_df = spark.createDataFrame(
        list(enumerate(ids)), "doc_id long, piece_ids array<int>"
    )
    assert [row.text for row in collect_sorted(decode_pieces(input_df, model))] == [
        "Hello",
        "���",
        "�",
    ]


def test_rejects_model_with_lossy_normalization(model_file, tmp_path):
    model_proto = ModelProto.FromString(model_file.read_bytes())
    model_proto.normalizer_spec.remove_extra_whitespaces = True
    (tmp_path / "lossy.model").write_bytes(model_proto.SerializeToString())
    with pytest.raises(ValueError, match="changes the text"):
        load_piece_model(tmp_path / "lossy.model")
