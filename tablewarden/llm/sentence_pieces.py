"""Encode text to SentencePiece ids and decode ids back to text.

Unigram models use the segmentation with the highest total score. BPE models use the same Viterbi
search, restricted to adjacent pieces that the merge order can produce. In both cases the ids match
the reference SentencePiece encoder, with one exception: that encoder treats U+2581 as a space,
whereas this one uses byte fallback for it so that every text round-trips.
"""

import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tablewarden.llm.arrays import sizes_to_offsets, to_struct_array
from tablewarden.llm.frames import with_batch_columns
from tablewarden.llm.piece_search import (
    NO_PIECE,
    Automaton,
    Compatibility,
    MergeOrder,
    viterbi,
)
from tablewarden.llm.words import split_binary, text_bytes

DEFAULT_MODEL = "piece_bpe_32k.model"
_SPACE_MARKER = "▁"
_SPACE_BYTE = ord(" ")


class PieceModel:
    """A vocabulary with `piece_bytes` for decoding, and `pieces` and `byte_ids` for encoding."""

    def __init__(
        self,
        piece_bytes: list[bytes],
        pieces: dict[bytes, int],
        byte_ids: np.ndarray,
        scores: np.ndarray,
        is_byte_pair: bool,
        add_dummy_prefix: bool,
    ) -> None:
        self._spellings = pa.array([*piece_bytes, "�".encode()], pa.large_binary())
        self._pieces = pieces
        self._byte_ids = byte_ids
        self._scores = scores
        self._merge_order = MergeOrder(pieces, scores) if is_byte_pair else None
        self._adds_blank = add_dummy_prefix
        # Text can be split safely between any two bytes that are never adjacent within a piece.
        self._is_gap = np.ones(2**16, bool)
        self._is_gap[
            [a << 8 | b for piece in pieces for a, b in zip(piece, piece[1:])]
        ] = False

    @cached_property
    def _search_tables(self) -> tuple[Automaton, Compatibility | None]:
        """Build the search tables lazily per task, as they are far larger than the vocabulary."""
        return (
            Automaton(self._pieces),
            self._merge_order and self._merge_order.remembering(),
        )

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if name != "_search_tables"
        }

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text to piece ids, segmenting each distinct word in the batch only once."""
        data, offsets = text_bytes(texts)
        if self._adds_blank:
            has_text = offsets[:-1] < offsets[1:]
            data = np.insert(data, offsets[:-1][has_text], _SPACE_BYTE)
            offsets = offsets + sizes_to_offsets(has_text)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._is_gap[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = split_binary(data, boundaries).dictionary_encode()
        ids_by_word = self._encode_words(words.dictionary).take(words.indices)
        text_starts = ids_by_word.offsets.take(np.searchsorted(boundaries, offsets))
        return pa.ListArray.from_arrays(
            text_starts, ids_by_word.values, mask=texts.is_null()
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = text_bytes(words)
        automaton, compatibility = self._search_tables
        pieces, ends = viterbi(automaton, self._scores, data, offsets, compatibility)
        ids = np.where(pieces == NO_PIECE, self._byte_ids[data[ends - 1]], pieces)
        word_starts = np.searchsorted(ends, offsets, side="right")
        return pa.ListArray.from_arrays(
            word_starts.astype(np.int32), ids.astype(np.int32)
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of piece ids to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        replacement_id = len(self._spellings) - 1
        piece_bytes = self._spellings.take(
            np.where((ids < 0) | (ids > replacement_id), replacement_id, ids)
        )
        data, piece_offsets = text_bytes(piece_bytes)
        offsets = piece_offsets[
            sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        texts = [
            text.decode(errors="replace").removeprefix(" " if self._adds_blank else "")
            for text in split_binary(data, offsets).to_pylist()
        ]
        return pc.if_else(id_lists.is_valid(), pa.array(texts, pa.string()), None)


def load_piece_model(path: str | os.PathLike | None = None) -> PieceModel:
    """Load a SentencePiece model, defaulting to `DEFAULT_MODEL` in the TOKENIZER_DIR directory.

    Only the calling process needs access to the file. Lossy models, which normalise text or lack
    byte fallback, are rejected.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    model = ModelProto.FromString(file.read_bytes())
    trainer_spec = model.trainer_spec
    normalizer_spec = model.normalizer_spec
    if trainer_spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE):
        raise ValueError(f"{file} is neither a unigram nor a byte-pair model")
    if (
        normalizer_spec.precompiled_charsmap
        or normalizer_spec.remove_extra_whitespaces
        or trainer_spec.treat_whitespace_as_suffix
        or not trainer_spec.byte_fallback
    ):
        raise ValueError(
            f"{file} changes the text that it encodes, or lacks byte fallback"
        )

    piece_bytes = []
    pieces = {}
    byte_ids = np.zeros(256, np.int64)
    for piece_id, entry in enumerate(model.pieces):
        surface = entry.piece.replace(_SPACE_MARKER, " ").encode()
        if entry.type == entry.NORMAL:
            pieces[surface] = piece_id
        elif entry.type == entry.BYTE:
            surface = bytes.fromhex(entry.piece.removeprefix("<0x").removesuffix(">"))
            byte_ids[surface[0]] = piece_id
        elif entry.type == entry.UNKNOWN:
            surface = trainer_spec.unk_surface.encode()
        elif entry.type == entry.CONTROL:
            surface = b""
        else:
            raise ValueError(
                f"{file} has user-defined or unused pieces, such as {entry.piece!r}"
            )
        piece_bytes.append(surface)
    scores = np.array([entry.score for entry in model.pieces])
    is_byte_pair = trainer_spec.model_type == TrainerSpec.BPE
    return PieceModel(
        piece_bytes,
        pieces,
        byte_ids,
        scores,
        is_byte_pair,
        normalizer_spec.add_dummy_prefix,
    )


def encode_pieces(
    documents: DataFrame, model: PieceModel, verify: bool = False
) -> DataFrame:
    """Add a `piece_ids` column encoding the full `text`, without BOS or EOS tokens.

    If `verify` is set, also add `round_trips`: whether the ids decode back to the original text.
    Null text yields null and empty text yields an empty list. Out-of-vocabulary characters use byte
    fallback, and special token names are treated as plain text. Rows are encoded independently.
    Existing columns are preserved unless an output column has the same name.
    """

    def encode_batch(texts: pa.Array) -> pa.StructArray:
        ids = model.encode(texts)
        if not verify:
            return to_struct_array(piece_ids=ids)
        return to_struct_array(
            piece_ids=ids,
            round_trips=pc.equal(model.decode(ids), texts).fill_null(True),
        )

    schema = "piece_ids array<int>" + (", round_trips boolean" if verify else "")
    return with_batch_columns(documents, encode_batch, schema)


def decode_pieces(encoded_df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode `piece_ids` into a `text` column. Null stays null and an empty list yields empty text.

    Control pieces decode to nothing. Null ids, out-of-vocabulary ids and invalid UTF-8 bytes decode
    to U+FFFD. Existing columns are preserved unless named `text`.
    """
    return with_batch_columns(
        encoded_df,
        lambda ids: to_struct_array(text=model.decode(ids)),
        "text string",
        source="piece_ids",
    )
