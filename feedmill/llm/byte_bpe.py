"""Tokenize documents with byte-level BPE and split them into pieces that fit a sequence."""

import json
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from feedmill.llm.arrays import split_batches, lengths_to_offsets, concat_ranges
from feedmill.llm.corpus import valid_utf8_text
from feedmill.llm.tokenizer_files import broadcast_file_loader

# Pre-tokenization regex that byte-level tokenizers apply before BPE merges.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

CHUNK_BYTES = 4 * 2**20
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def _build_byte_decoder() -> dict[int, int]:
    """Map vocabulary code points to bytes. Printable bytes are unchanged; the rest use U+0100+."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    return dict(zip(printable, printable, strict=True)) | dict(
        enumerate(non_printable, 256)
    )


class ByteBpe:
    """Byte-level BPE tokenizer loaded from a ``tokenizers`` JSON file.

    No special tokens are added, and special token strings in the input are encoded as plain text.
    """

    def __init__(self, definition: bytes):
        self._definition = definition
        config = json.loads(definition)
        special_ids = [token["id"] for token in config["added_tokens"]]
        self.size = max([*config["model"]["vocab"].values(), *special_ids]) + 1
        self.end_id = max(special_ids, default=0)
        self.id_type = np.dtype("<u2" if self.size <= 2**16 else "<u4")

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _ranked(self) -> tiktoken.Encoding | None:
        """Equivalent tiktoken encoding (4x faster), if the vocab is plain and in merge order."""
        config = json.loads(self._definition)
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        required_settings = {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "use_regex": True,
        }
        if (
            config["normalizer"]
            or not required_settings.items() <= pre_tokenizer.items()
        ):
            return None
        merge_ids = [
            model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
        ]
        if merge_ids != sorted(merge_ids):
            return None
        byte_decoder = _build_byte_decoder()
        special_ids = {token["id"] for token in config["added_tokens"]}
        ranks = {
            symbols.translate(byte_decoder).encode("latin-1"): rank
            for symbols, rank in model["vocab"].items()
            if rank not in special_ids
        }
        return tiktoken.Encoding(
            "", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def encode(self, text: str) -> np.ndarray:
        """Encode ``text`` as token ids, without truncation."""
        if self._ranked:
            try:
                return self._ranked.encode_to_numpy(text, disallowed_special=())
            except ValueError:
                # tiktoken's regex engine overflows its stack on about a million consecutive spaces.
                pass
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, np.uint32
        )

    def encode_all(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Encode one or more texts, appending ``end_id`` to each. Return flat ids and lengths."""
        encoded = [self.encode(text) for text in texts.to_pylist()]
        lengths = np.array([len(token_ids) for token_ids in encoded])
        return (
            np.insert(np.concatenate(encoded), np.cumsum(lengths), end_id),
            lengths + 1,
        )


def to_binary(token_ids: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Serialize flat ``token_ids`` as a binary array with ``lengths[i]`` ids in row ``i``."""
    offsets = (lengths_to_offsets(lengths) * token_ids.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(token_ids)]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def from_binary(rows: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize the output of `to_binary` into flat token ids and per-row lengths."""
    buffers = rows.to_pylist()
    lengths = np.array([len(buffer) // dtype.itemsize for buffer in buffers], np.int64)
    return np.frombuffer(b"".join(buffers), dtype), lengths


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("long"), valid_utf8_text()).toDF(
        "doc_id", "text"
    )


def build_piece_batch(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    lengths: np.ndarray,
    seq_len: int,
    short_first: bool = False,
) -> pa.RecordBatch:
    """Split tokenized documents into `PIECE_SCHEMA` rows of ``seq_len`` tokens.

    Only a document's last piece can be shorter, or its first if ``short_first`` is set.
    """
    piece_counts = -(-lengths // seq_len)
    doc_idx = np.repeat(np.arange(len(lengths)), piece_counts)
    piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    unclipped_start = piece_idx * seq_len - (
        -lengths[doc_idx] % seq_len if short_first else 0
    )
    start = np.maximum(unclipped_start, 0)
    end = np.minimum(unclipped_start + seq_len, lengths[doc_idx])
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids": to_binary(token_ids, end - start),
        }
    )


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str | Path, seq_len: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it only if it exceeds ``seq_len`` tokens.

    Returns ``doc_id``, the 0-based ``piece`` index, its ``start`` and ``length`` in tokens, and
    ``ids`` as little-endian 32-bit integers. Other input columns are dropped. Null or empty text
    produces a single one-token piece, and a split text has its short piece first. Null and
    duplicate document ids pass through unchanged.
    """
    if seq_len < 1:
        raise ValueError(f"a sequence must hold at least one id, not {seq_len}")
    get_tokenizer = broadcast_file_loader(docs.sparkSession, ByteBpe, tokenizer_path)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", CHUNK_BYTES):
            token_ids, lengths = get_tokenizer().encode_all(batch["text"], end_id)
            yield build_piece_batch(
                batch["doc_id"],
                np.asarray(token_ids, "<u4"),
                lengths,
                seq_len,
                short_first=True,
            )

    return select_id_and_text(docs).mapInArrow(tokenize_batches, PIECE_SCHEMA)
