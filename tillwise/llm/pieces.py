"""Encode text to SentencePiece token ids with streaming Viterbi, and decode ids back to text.

The ids match the SentencePiece library's output. The library is only used to load the model and
normalize text; ``viterbi.Segmenter`` does the segmentation. All Viterbi paths converge between two
characters that are not adjacent in any piece, so the segments between these boundaries can be
cached. The model file only needs to exist on the Spark driver.
"""

from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tillwise.llm.batches import with_computed_columns, sanitize_text
from tillwise.llm.unit_cache import SLICE_BYTES, UnitCache, to_utf8_bytes
from tillwise.llm.viterbi import Segmenter
from tillwise.llm.workers import cache_per_worker

SPACE_MARK = "▁"


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """Tokenize the full ``text`` and add ``ids``, ``n_tokens`` and ``round_trip`` columns.

    Null and empty texts produce no ids. Unknown characters fall back to UTF-8 bytes if the model
    has byte pieces. ``round_trip`` is true if the ids decode to the input text. It is false only
    when the model itself is lossy, e.g. for a literal U+2581, which it uses as its space marker.
    """
    get_codec = _broadcast_codec(docs.sparkSession, model_file)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = get_codec().encode(texts)
        return [
            ids,
            pc.list_value_length(ids),
            pc.equal(get_codec().decode(ids), texts),
        ]

    schema = "ids array<int>, n_tokens int, round_trip boolean"
    return with_computed_columns(
        docs, sanitize_text("text"), encode_batch, schema, SLICE_BYTES
    )


def decode(encoded_df: DataFrame, model_file: str) -> DataFrame:
    """Decode the ``ids`` column and add the result as ``text``.

    A null array decodes to an empty string. Control ids and null elements are skipped, invalid
    UTF-8 is replaced with U+FFFD, and an out-of-vocabulary id raises an error.
    """
    get_codec = _broadcast_codec(encoded_df.sparkSession, model_file)
    ids = F.array_compact(F.coalesce(F.col("ids").cast("array<int>"), F.array()))
    return with_computed_columns(
        encoded_df, ids, lambda id_lists: [get_codec().decode(id_lists)], "text string"
    )


class PieceCodec:
    """Batch encoder and decoder for a SentencePiece model."""

    def __init__(self, model_proto: bytes):
        self._model = SentencePieceProcessor(model_proto=model_proto)
        self._ids, self._byte_ids, surfaces = {}, {}, []
        for piece_id in range(self._model.get_piece_size()):
            piece = self._model.id_to_piece(piece_id)
            if self._model.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:-1]))
                self._byte_ids[surfaces[-1][0]] = piece_id
            elif self._model.is_control(piece_id) or self._model.is_unknown(piece_id):
                surfaces.append(self._model.decode([piece_id]).encode())
            else:
                surfaces.append(piece.replace(SPACE_MARK, " ").encode())
                self._ids[piece] = piece_id
        self._surfaces = pa.array(surfaces, pa.binary())
        self._prefix = " " if self._model.normalize("a").startswith(SPACE_MARK) else ""

        scores = {
            piece: self._model.get_score(piece_id)
            for piece, piece_id in self._ids.items()
        }
        # BPE models store integer merge ranks as scores; unigram models store log probabilities.
        self._segmenter = Segmenter(scores, all(map(float.is_integer, scores.values())))
        self._cache = UnitCache(lambda units: list(map(self._encode_unit, units)))
        # Splitting at a character boundary is safe unless a piece contains the byte pair across it.
        self._is_cut = np.arange(1 << 16) & 0xC0 != 0x80
        self._is_cut[_byte_pairs(to_utf8_bytes(["\0".join(self._ids)])[0])] = False

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = to_utf8_bytes(
            [self._model.normalize(text) for text in texts.to_pylist()]
        )
        return self._cache.encode(data, self._is_cut.take(_byte_pairs(data)), offsets)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        offsets = pc.subtract(ids.offsets, ids.offsets[0])
        surfaces = pa.ListArray.from_arrays(offsets, self._surfaces.take(ids.flatten()))
        byte_strings = pc.binary_join(surfaces, b"").to_pylist()
        texts = [
            raw.decode(errors="replace").removeprefix(self._prefix)
            for raw in byte_strings
        ]
        return pa.array(texts, pa.string())

    def _encode_unit(self, unit: str) -> list[int]:
        ids = []
        for piece in self._segmenter.pieces(unit):
            if piece in self._ids:
                ids.append(self._ids[piece])
            elif self._byte_ids:
                ids.extend(self._byte_ids[byte] for byte in piece.encode())
            else:
                ids.append(self._model.unk_id())
        return ids


def _broadcast_codec(spark: SparkSession, model_file: str) -> Callable[[], PieceCodec]:
    return cache_per_worker(spark, PieceCodec, Path(model_file).read_bytes())


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    """Pack each byte and its preceding byte into a 16-bit integer."""
    return np.roll(data, 1).astype(np.uint16) << 8 | data
