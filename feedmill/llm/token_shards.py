"""Write a corpus as packed token id matrices that a trainer can memory-map.

Each task tokenizes its documents and packs them into size-bounded shards using best-fit decreasing
(Ding et al. 2024, "Fewer Truncations Improve Language Modeling"). Tokens are never shuffled.

The output folder's ``shards`` directory holds three NumPy files per shard:

- ``NAME.ids.npy``: one right-padded row of token ids per sequence;
- ``NAME.cu_seqlens.npy``: cumulative segment lengths over the flattened matrix, starting at 0,
  with each row's padding counted as a separate segment;
- ``NAME.resets.npy``: one bit per token, set where the position resets to 0.

The Parquet table ``index`` records the location of every document piece. It is committed last,
and only the shards it references are valid: failed tasks may leave orphaned shards behind.
"""

import uuid
from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileType
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from xxhash import xxh3_64

from feedmill import storage
from feedmill.llm.arrays import split_batches, lists_of, lengths_to_offsets
from feedmill.llm.byte_bpe import (
    CHUNK_BYTES,
    ByteBpe,
    build_piece_batch,
    select_id_and_text,
    to_binary,
)
from feedmill.llm.tokenizer_files import broadcast_file_loader
from feedmill.sources.shared_tables import resolve_arrow_path

INDEX_SCHEMA = "doc_id long, piece int, start long, length long, shard string, row long, offset long"
SEQUENCE_SCHEMA = (
    "shard string, row long, n_tokens long, ids binary, cu_seqlens array<int>, "
    "position_resets array<int>, doc_ids array<long>, doc_starts array<long>"
)
IDS_PER_READ = 2**21

# Approximate memory overhead of tracking one piece, measured in token ids.
IDS_PER_PIECE = 32


class CapacityTree:
    """Open bins indexed by remaining capacity, with a segment tree for best-fit lookups."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _refresh(self, remaining: int) -> None:
        tree = self._most_room
        node = self._leaves + remaining
        tree[node] = remaining if self._bins[remaining] else 0
        while node := node // 2:
            tree[node] = max(tree[2 * node], tree[2 * node + 1])

    def add(self, bin_index: int, remaining: int) -> None:
        self._bins[remaining].append(bin_index)
        self._refresh(remaining)

    def take(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``size`` as (index, remaining capacity); None if no bin fits."""
        tree, node = self._most_room, 1
        if tree[node] < size:
            return None
        while node < self._leaves:
            node = 2 * node + (tree[2 * node] < size)
        remaining = node - self._leaves
        bin_index = self._bins[remaining].pop()
        self._refresh(remaining)
        return bin_index, remaining


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Bin-pack pieces into rows of size ``capacity`` and return each piece's row and offset."""
    rows, offsets = np.zeros((2, len(lengths)), np.int64)
    tree, num_rows = CapacityTree(capacity), 0
    order = np.argsort(-lengths, kind="stable")
    for piece, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        row, remaining = tree.take(length) or (num_rows, capacity)
        num_rows += row == num_rows
        rows[piece], offsets[piece] = row, capacity - remaining
        tree.add(row, remaining - length)
    return rows, offsets


class Shard(NamedTuple):
    """A shard's token ids, cumulative segment lengths and position reset bitmask."""

    ids: np.ndarray
    cu_seqlens: np.ndarray
    resets: np.ndarray

    @classmethod
    def load(cls, folder: str, name: str) -> "Shard":
        """Read one shard from an output ``folder``, given as an absolute path or a URI."""
        fs, root = resolve_arrow_path(folder)
        arrays = []
        for field in cls._fields:
            with fs.open_input_file(f"{root}/shards/{name}.{field}.npy") as source:
                arrays.append(np.load(source))
        return cls(*arrays)

    def digest(self) -> str:
        hasher = xxh3_64()
        for array in self:
            hasher.update(array)
        return hasher.hexdigest()

    def save(self, folder: str, name: str) -> None:
        """Write each of the shard's files atomically, skipping any that already exist."""
        fs, root = resolve_arrow_path(folder)
        fs.create_dir(f"{root}/shards/{name}".rpartition("/")[0])
        for field, array in self._asdict().items():
            path = f"{root}/shards/{name}.{field}.npy"
            if fs.get_file_info(path).type == FileType.NotFound:
                with fs.open_output_stream(
                    temp_path := f"{path}.{uuid.uuid4().hex}"
                ) as sink:
                    np.save(sink, array)
                fs.move(temp_path, path)

    def reset_flags(self, rows: slice) -> np.ndarray:
        return np.unpackbits(self.resets[rows], axis=1, count=self.ids.shape[1]).view(
            bool
        )

    def positions(self, rows: slice) -> np.ndarray:
        """Return each token's position within its segment, for the given rows."""
        offsets = np.arange(self.ids.shape[1])
        return offsets - np.maximum.accumulate(offsets * self.reset_flags(rows), axis=1)


def _pack_shard(
    pieces: pa.Table, capacity: int, pad_id: np.integer
) -> tuple[Shard, dict]:
    lengths = pieces["length"].to_numpy()
    rows, offsets = best_fit_decreasing(lengths, capacity)
    ids = np.full((rows.max() + 1, capacity), pad_id)
    starts = rows * capacity + offsets
    flat_ids = ids.ravel()
    for start, length, piece in zip(starts, lengths, pieces["ids"], strict=True):
        flat_ids[start : start + length] = np.frombuffer(piece.as_buffer(), ids.dtype)
    cu_seqlens = np.unique(np.concatenate([starts, starts + lengths, [ids.size]]))
    resets = np.zeros(ids.shape, bool)
    resets.flat[cu_seqlens[:-1]] = True
    return Shard(ids, cu_seqlens, np.packbits(resets, axis=1)), {
        "row": rows,
        "offset": offsets,
    }


def _group_pieces_into_shards(
    pieces: Iterable[pa.RecordBatch], shard_ids: int
) -> Iterator[pa.Table]:
    """Buffer pieces, flushing a table once tokens plus per-piece overhead reach ``shard_ids``."""
    buffer, buffered_ids = [], 0
    for batch in pieces:
        while len(batch):
            totals = buffered_ids + np.cumsum(
                batch["length"].to_numpy() + IDS_PER_PIECE
            )
            count = min(int(np.searchsorted(totals, shard_ids)) + 1, len(batch))
            buffer = [*buffer, batch[:count]]
            buffered_ids = totals[count - 1]
            batch = batch[count:]
            if buffered_ids >= shard_ids:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_ids = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str | Path,
    *,
    capacity: int = 2048,
    shard_ids: int = 2**24,
) -> DataFrame:
    """Tokenize ``docs``, write the packed shards to ``folder`` and return the index.

    ``folder`` must not exist yet and must be accessible from every executor.

    Each text is followed by the tokenizer's EOS token, which is also used for padding. Token ids
    are 16-bit if the vocabulary allows. A document is split only if it exceeds ``capacity``, and no
    tokens are dropped. A null or empty text becomes a single EOS token. Every row of ``docs`` is
    written, even if its ``doc_id`` is null or duplicated, and other columns are not read. Pieces of
    equal length are placed in input order. Empty input gives an empty index and no shards.
    """
    spark = docs.sparkSession
    if min(capacity, shard_ids) < 1:
        raise ValueError("a sequence and a shard must hold at least one id")
    if storage.exists(spark, folder):
        raise FileExistsError(f"{folder} exists already")
    storage.make_folder(spark, f"{folder}/shards")
    folder_uri = storage.get_qualified_uri(spark, folder)
    get_tokenizer = broadcast_file_loader(spark, ByteBpe, tokenizer_path)

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, counts = get_tokenizer().encode_all(batch["text"], get_tokenizer().end_id)
        return build_piece_batch(
            batch["doc_id"], ids.astype(get_tokenizer().id_type), counts, capacity
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, partition = divmod(TaskContext.get().partitionId(), 1000)
        pad_id = get_tokenizer().id_type.type(get_tokenizer().end_id)
        shard_tables = _group_pieces_into_shards(
            map(encode, split_batches(batches, "text", CHUNK_BYTES)), shard_ids
        )
        for shard_number, pieces in enumerate(shard_tables):
            shard, locations = _pack_shard(pieces, capacity, pad_id)
            # Include a content hash so that task attempts cannot corrupt each other's files.
            name = f"{group:04d}/{partition:03d}-{shard_number:03d}-{shard.digest()}"
            shard.save(folder_uri, name)
            metadata = {
                key: pieces[key] for key in ("doc_id", "piece", "start", "length")
            }
            yield from pa.table(
                {**metadata, "shard": [name] * len(pieces), **locations}
            ).to_batches()

    return storage.save(
        select_id_and_text(docs).mapInArrow(write_partition, INDEX_SCHEMA),
        f"{folder}/index",
    )


def _iter_sequence_batches(
    name: str, shard: Shard, index: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    num_rows, capacity = shard.ids.shape
    segment_counts = np.bincount(index["row"].to_numpy())
    token_counts = np.bincount(
        index["row"].to_numpy(), index["length"].to_numpy()
    ).astype(np.int64)
    segment_offsets = lengths_to_offsets(segment_counts)
    batch_size = max(1, IDS_PER_READ // capacity)
    seqlen_offsets = np.searchsorted(
        shard.cu_seqlens, np.arange(num_rows + 1) * capacity
    )
    for start in range(0, num_rows, batch_size):
        rows = slice(start, min(start + batch_size, num_rows))
        row_indices, reset_flags = np.arange(num_rows)[rows], shard.reset_flags(rows)
        pieces = index[segment_offsets[rows.start] : segment_offsets[rows.stop]]
        cu_seqlens = [
            shard.cu_seqlens[seqlen_offsets[row] : seqlen_offsets[row + 1] + 1]
            - row * capacity
            for row in row_indices
        ]
        yield pa.record_batch(
            {
                "shard": [name] * len(row_indices),
                "row": row_indices,
                "n_tokens": token_counts[rows],
                "ids": to_binary(
                    shard.ids[rows].ravel(), np.full(len(row_indices), capacity)
                ),
                "cu_seqlens": pa.array(cu_seqlens).cast(pa.list_(pa.int32())),
                "position_resets": lists_of(
                    reset_flags.nonzero()[1].astype(np.int32), reset_flags.sum(axis=1)
                ),
                "doc_ids": lists_of(pieces["doc_id"], segment_counts[rows]),
                "doc_starts": lists_of(pieces["start"], segment_counts[rows]),
            }
        )


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read the shard files into a DataFrame with one row per packed sequence.

    ``ids`` is the matrix row as little-endian bytes; ``n_tokens`` counts its non-padding tokens.
    ``cu_seqlens`` and ``position_resets`` are relative to the start of the row. ``doc_ids`` and
    ``doc_starts`` give each segment's document and its token offset within that document.
    """
    folder_uri = storage.get_qualified_uri(spark, folder)

    def read_shard(
        key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        name = key[0].as_py()
        index = pa.concat_batches(batches).sort_by(
            [("row", "ascending"), ("offset", "ascending")]
        )
        yield from _iter_sequence_batches(name, Shard.load(folder_uri, name), index)

    # The index is tiny compared with the shard files, so its size must not determine parallelism.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")
    return (
        index.repartition(num_partitions, "shard")
        .groupBy("shard")
        .applyInArrow(read_shard, SEQUENCE_SCHEMA)
    )
