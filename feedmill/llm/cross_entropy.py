"""Score documents by cross-entropy difference (Moore and Lewis 2010).

A target model is trained on in-domain text, and a background model on the full corpus. To keep
them comparable, both use the same tokenizer vocabulary, n-gram order and smoothing, and the
background counts are scaled to the size of the target.

Both models are stored in one table that grows with the corpus and is never collected to the
driver. Documents are processed in blocks of bounded size. Each block looks up each distinct n-gram
once, which limits skew: even the most frequent n-gram has only one row per block in any shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log2, shiftright, struct

from feedmill.llm.arrays import (
    split_batches,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)
from feedmill.llm.byte_bpe import (
    CHUNK_BYTES,
    ByteBpe,
    from_binary,
    select_id_and_text,
    to_binary,
)
from feedmill.llm.corpus import valid_utf8_text
from feedmill.llm.tokenizer_files import broadcast_file_loader
from feedmill.storage import materialize, materialize_measured

MODELS = ("target", "background")
SCORE_SCHEMA = "doc_id long, n_tokens long, target_loss double, background_loss double"

# Approximate memory overhead of a document row, measured in token ids.
IDS_PER_DOCUMENT = 8


@dataclass(frozen=True)
class _NgramCodec:
    """Losslessly packs n-grams into 64-bit integers, with the predicted token in the low bits."""

    order: int
    size: int
    end_id: int
    id_type: np.dtype

    @property
    def bits(self) -> int:
        return (self.size - 1).bit_length()

    def of(self, token_ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the packed n-gram ending at each token, for documents of the given ``lengths``.

        Context before the start of a document is padded with the end token.
        """
        ngrams = token_ids.astype(np.int64)
        for lag in range(1, self.order):
            lagged_ids = np.roll(token_ids, lag).astype(np.int64)
            lagged_ids[
                concat_ranges(
                    lengths_to_offsets(lengths)[:-1], np.minimum(lengths, lag)
                )
            ] = self.end_id
            lagged_ids <<= lag * self.bits
            ngrams |= lagged_ids
        return ngrams

    def last(self, n: int) -> Column:
        """Mask the ``gram`` column to its last ``n`` token ids."""
        return col("gram").bitwiseAND(lit((1 << n * self.bits) - 1))


def _tokenize_documents(
    docs: DataFrame, tokenizer_path: str | Path, block_ids: int
) -> DataFrame:
    get_tokenizer = broadcast_file_loader(docs.sparkSession, ByteBpe, tokenizer_path)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_block = TaskContext.get().partitionId() << 32
        base_offset = 0
        for batch in split_batches(batches, "text", CHUNK_BYTES):
            token_ids, lengths = get_tokenizer().encode_all(
                batch["text"], get_tokenizer().end_id
            )
            offsets = base_offset + lengths_to_offsets(lengths + IDS_PER_DOCUMENT)
            blocks = first_block + offsets[:-1] // block_ids
            base_offset = offsets[-1]
            encoded = to_binary(token_ids.astype(get_tokenizer().id_type), lengths)
            yield pa.record_batch(
                {"block": blocks, "doc_id": batch["doc_id"], "ids": encoded}
            )

    return select_id_and_text(docs).mapInArrow(
        tokenize_batches, "block long, doc_id long, ids binary"
    )


def _count_ngrams_by_block(tokenized_df: DataFrame, codec: _NgramCodec) -> DataFrame:
    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = batch["block"].to_numpy()
            for start, length in zip(*find_runs(blocks), strict=True):
                ngrams = codec.of(
                    *from_binary(batch["ids"][start : start + length], codec.id_type)
                )
                unique_ngrams, counts = np.unique(ngrams, return_counts=True)
                block = np.full(len(unique_ngrams), blocks[start])
                yield pa.record_batch(
                    {"block": block, "gram": unique_ngrams, "count": counts}
                )

    return tokenized_df.mapInArrow(count_ngrams, "block long, gram long, count long")


def _count_text_ngrams(
    docs: DataFrame, tokenizer_path: str | Path, codec: _NgramCodec
) -> DataFrame:
    get_tokenizer = broadcast_file_loader(docs.sparkSession, ByteBpe, tokenizer_path)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", CHUNK_BYTES):
            ngrams = codec.of(*get_tokenizer().encode_all(batch["text"], codec.end_id))
            unique_ngrams, counts = np.unique(ngrams, return_counts=True)
            yield pa.record_batch({"gram": unique_ngrams, "count": counts})

    texts_df = docs.select(valid_utf8_text().alias("text"))
    return texts_df.mapInArrow(count_ngrams, "gram long, count long")


def _compute_ngram_losses(
    target_df: DataFrame, background_df: DataFrame, codec: _NgramCodec, prior: float
) -> DataFrame:
    """Compute the loss in bits of each observed n-gram under both models.

    Each order is interpolated with the next lower order, weighted as ``prior`` pseudo-counts, and
    unigrams with the uniform distribution. Each context or lower-order n-gram has at most one row
    per token id, so the vocabulary size bounds the rows per window partition and join key.
    """
    zero, count = lit(0), col("count")
    combined_df = target_df.select(
        "gram", count.alias("target"), zero.alias("background")
    ).unionByName(
        background_df.select("gram", zero.alias("target"), count.alias("background"))
    )
    sums = {model: F.sum(model).alias(model) for model in MODELS}
    counts_df, totals = materialize_measured(
        combined_df.groupBy("gram").agg(*sums.values()), "grams", **sums
    )
    scale = (totals["target"] or 0) / (totals["background"] or 1)
    counts_df = counts_df.withColumn("background", col("background") * scale)

    context_window = Window.partitionBy(shiftright("gram", codec.bits))
    probs_df = None
    for order in range(1, codec.order + 1):
        ngrams_df = counts_df.groupBy(codec.last(order).alias("gram")).agg(
            *sums.values()
        )
        if probs_df is None:
            uniform_probs = (lit(1 / codec.size).alias(model) for model in MODELS)
            ngrams_df = ngrams_df.withColumn("shorter", struct(*uniform_probs))
        else:
            lower_order_df = probs_df.select(struct("*").alias("shorter"))
            ngrams_df = ngrams_df.join(
                lower_order_df, codec.last(order - 1) == col("shorter.gram")
            )
        smoothed_probs = {
            model: (col(model) + prior * col("shorter")[model])
            / (F.sum(model).over(context_window) + prior)
            for model in MODELS
        }
        probs_df = ngrams_df.withColumns(smoothed_probs).drop("shorter")
    return probs_df.withColumns({model: -log2(model) for model in MODELS})


def cross_entropy_difference(
    docs: DataFrame,
    target_docs: DataFrame,
    tokenizer_path: str | Path,
    *,
    order: int = 2,
    prior: float = 50.0,
    block_ids: int = 2**22,
) -> DataFrame:
    """Score each row of ``docs`` against the ``text`` of ``target_docs``; lower is more similar.

    Returns ``doc_id``, ``n_tokens``, the mean ``target_loss`` and ``background_loss`` in bits per
    token, and their difference as ``score``. Other input columns are dropped. An end token is
    appended to every text, so null or empty text has one token. Duplicate rows are each counted
    and get the same score, and ids may be null. Long text is not truncated. All scores are 0 if
    ``target_docs`` is empty, and the result is empty if ``docs`` is.
    """
    tokenizer = ByteBpe(Path(tokenizer_path).read_bytes())
    codec = _NgramCodec(order, tokenizer.size, tokenizer.end_id, tokenizer.id_type)
    if not 1 <= order <= 63 // codec.bits or prior <= 0:
        raise ValueError(
            f"the order must be from 1 to {63 // codec.bits} and the prior positive"
        )
    tokenized_df = materialize(
        _tokenize_documents(docs, tokenizer_path, block_ids),
        "encoded",
        compression="zstd",
    )
    block_counts_df = materialize(
        _count_ngrams_by_block(tokenized_df, codec), "asked", compression="zstd"
    )
    losses_df = _compute_ngram_losses(
        _count_text_ngrams(target_docs, tokenizer_path, codec),
        block_counts_df,
        codec,
        prior,
    )
    block_losses_df = block_counts_df.drop("count").join(losses_df, "gram")

    def score_block(documents: pa.Table, losses: pa.Table) -> pa.Table:
        token_ids, lengths = from_binary(documents["ids"], codec.id_type)
        indices = pc.index_in(codec.of(token_ids, lengths), losses["gram"]).to_numpy()
        starts = lengths_to_offsets(lengths)[:-1]
        mean_losses = {
            f"{model}_loss": np.add.reduceat(losses[model].to_numpy()[indices], starts)
            / lengths
            for model in MODELS
        }
        return pa.table(
            {"doc_id": documents["doc_id"], "n_tokens": lengths, **mean_losses}
        )

    cogrouped = tokenized_df.groupBy("block").cogroup(block_losses_df.groupBy("block"))
    scored_df = cogrouped.applyInArrow(score_block, SCORE_SCHEMA)
    return scored_df.withColumn("score", col("target_loss") - col("background_loss"))
