"""Encode texts to token ids with a SentencePiece model, and decode ids back to text.

The ``sentencepiece`` library supplies the file format and the normaliser. Tokenisation uses
`feedmill.llm.viterbi`, which produces the same ids as that library. No shuffle is needed.
"""

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from feedmill.llm.arrays import (
    bounded_slices,
    byte_slices,
    lists_of,
    lengths_to_offsets,
)
from feedmill.llm.corpus import valid_utf8_text, with_struct_fields
from feedmill.llm.tokenizer_files import broadcast_file_loader
from feedmill.llm.viterbi import Viterbi, merge_steps, unigram_steps

SPACE_MARK = "▁"
ID_BYTES = 4
CHUNK_BYTES = 2**20
SEGMENT_CACHE_SIZE = 2**18
MAX_CACHED_SEGMENT_LENGTH = 64


class PieceCodec:
    """Encoder and decoder for a unigram or BPE model without user-defined pieces."""

    def __init__(self, model_bytes: bytes):
        model = sentencepiece_model_pb2.ModelProto.FromString(model_bytes)
        types = model.SentencePiece
        trainer = model.trainer_spec
        build_steps = {trainer.UNIGRAM: unigram_steps, trainer.BPE: merge_steps}.get(
            trainer.model_type
        )
        if not build_steps or {entry.type for entry in model.pieces} & {
            types.USER_DEFINED,
            types.UNUSED,
        }:
            raise ValueError(
                "only unigram and BPE models without special pieces are supported"
            )
        scores = {
            entry.piece: entry.score
            for entry in model.pieces
            if entry.type == types.NORMAL
        }
        self.search = Viterbi(scores, *build_steps(scores))
        self._normalize = SentencePieceProcessor(model_proto=model_bytes).normalize
        self._has_prefix = model.normalizer_spec.add_dummy_prefix

        self._ids, self._byte_ids, surfaces = {}, {}, []
        for token_id, entry in enumerate(model.pieces):
            packed_id = token_id.to_bytes(ID_BYTES, "little")
            surface = b""
            if entry.type == types.NORMAL:
                self._ids[entry.piece], surface = packed_id, entry.piece.encode()
            elif entry.type == types.BYTE:
                surface = bytes([int(entry.piece.strip("<>"), 16)])
                self._byte_ids[surface[0]] = packed_id
            elif entry.type == types.UNKNOWN:
                self._unknown_id = token_id
                surface = trainer.unk_surface.encode()
            surfaces.append(surface)
        self._surfaces = pa.array(surfaces)
        self._remembered = lru_cache(SEGMENT_CACHE_SIZE)(self._search)

    def _spell_out(self, character: str) -> bytes:
        if self._byte_ids:
            return b"".join(self._byte_ids[byte] for byte in character.encode())
        return self._unknown_id.to_bytes(ID_BYTES, "little")

    def _search(self, segment: str) -> bytes:
        pieces = chain.from_iterable(self.search.commits(segment))
        return b"".join(
            [self._ids.get(piece) or self._spell_out(piece) for piece in pieces]
        )

    def _stretches(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """Split texts where all Viterbi paths must converge; also return each text's first segment index."""
        joined = "".join(texts)
        text_starts = lengths_to_offsets([len(text) for text in texts])
        is_start = np.append(self.search.sure_starts(joined), True)
        is_start[text_starts] = True
        starts = np.flatnonzero(is_start)
        data = f"{joined} ".encode()
        byte_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) >> 6 != 0b10)
        buffers = [None, pa.py_buffer(byte_offsets[starts]), pa.py_buffer(data)]
        segments = pa.Array.from_buffers(pa.large_string(), len(starts) - 1, buffers)
        return segments, np.searchsorted(starts, text_starts)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null texts as lists of token ids.

        Segments are independent of their neighbours, so each distinct one is tokenised only once.
        """
        segments, text_offsets = self._stretches(
            list(map(self._normalize, texts.to_pylist()))
        )
        dict_encoded = segments.dictionary_encode()
        packed_ids = [
            (
                self._search
                if len(segment) > MAX_CACHED_SEGMENT_LENGTH
                else self._remembered
            )(segment)
            for segment in dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        ]
        sizes = np.fromiter(map(len, packed_ids), np.int64, len(packed_ids)) // ID_BYTES
        ids_by_segment = lists_of(
            np.frombuffer(b"".join(packed_ids), "<i4"), sizes
        ).take(dict_encoded.indices)
        ids = ids_by_segment.flatten().to_numpy()
        offsets = ids_by_segment.offsets.to_numpy()[text_offsets]
        if not self._byte_ids:
            # Collapse consecutive unknown characters into a single unknown id.
            keep_mask = (ids != self._unknown_id) | (np.diff(ids, prepend=-1) != 0)
            keep_mask[offsets[offsets < len(ids)]] = True
            ids = ids[keep_mask]
            offsets = lengths_to_offsets(keep_mask)[offsets]
        return lists_of(ids, np.diff(offsets))

    def decode(self, encoded: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = encoded.flatten().fill_null(self._unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id)
        surfaces = lists_of(
            self._surfaces.take(ids), encoded.value_lengths().fill_null(0).to_numpy()
        )
        prefix = SPACE_MARK if self._has_prefix else ""
        texts = (
            joined.decode(errors="replace")
            .removeprefix(prefix)
            .replace(SPACE_MARK, " ")
            for joined in pc.binary_join(surfaces, b"").to_pylist()
        )
        return pa.array(texts, pa.string())


def encode_texts(docs: DataFrame, model_path: str | Path) -> DataFrame:
    """Add or replace ``ids`` and ``round_trip``, which is true if the ids decode to the original text.

    A null or empty text has no token ids, and long texts are not truncated. Rows are encoded
    independently, so they may be duplicated or lack a document id. Other columns are preserved, and
    empty input gives empty output. A round trip fails only because of the model: its normaliser, a
    character it cannot represent, or a literal U+2581, which it treats as a space.
    """
    get_codec = broadcast_file_loader(docs.sparkSession, PieceCodec, model_path)

    @arrow_udf("ids array<int>, round_trip boolean")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in (
            batch[chunk]
            for batch in batches
            for chunk in byte_slices(batch, CHUNK_BYTES)
        ):
            ids = get_codec().encode(texts)
            round_trip = pc.equal(get_codec().decode(ids), texts)
            yield pa.StructArray.from_arrays([ids, round_trip], ["ids", "round_trip"])

    return with_struct_fields(docs, encode(valid_utf8_text()))


def decode_ids(encoded: DataFrame, model_path: str | Path) -> DataFrame:
    """Add or replace ``text``, decoded from ``ids``.

    An empty or null list decodes to an empty string. Control ids are skipped, null or
    out-of-vocabulary ids decode as the unknown token, and invalid UTF-8 bytes become U+FFFD.
    """
    get_codec = broadcast_file_loader(encoded.sparkSession, PieceCodec, model_path)

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes = batch.value_lengths().fill_null(0).to_numpy()
            for chunk in bounded_slices(sizes, CHUNK_BYTES // ID_BYTES):
                yield get_codec().decode(batch[chunk])

    return encoded.withColumn("text", decode(col("ids").cast("array<int>")))
