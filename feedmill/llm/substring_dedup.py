"""Exact substring deduplication across documents, using super-k-mer partitioning.

Each sliding window of words is bucketed by its *minimiser*, the minimum hash of the word n-grams
it contains, so identical windows land in the same bucket. Adjacent windows usually share a
minimiser and are shuffled together as one compressed segment, so each word is shuffled about three
times rather than once per window. Sorting within each bucket then finds exact duplicates.

Two measures limit bucket skew, however frequent a passage is. Each batch of documents is
deduplicated locally, so only first occurrences are shuffled. And when a minimiser occurs in many
distinct segments, its windows are bucketed by their own hashes instead.

Tasks sort their rows before batching them, so a retried task emits the same segments.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count_if,
    flatten,
    greatest,
    left,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from feedmill.llm.arrays import bounded_slices, split_batches
from feedmill.llm.corpus import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    document_key,
    select_keyed_texts,
    temp_column_name,
)
from feedmill.llm.facts import join_annotations
from feedmill.llm.measures import let
from feedmill.llm.word_windows import WordWindows

CHUNK_BYTES = 2 * 2**20
MAX_FREQUENT_MINIMISERS = 2**24
COMPRESSION_LEVEL = 6
DICTIONARY_BYTES = 2**17
DICTIONARY_SAMPLES = 2000
DICTIONARY_SAMPLE_CHARS = 500

# A compressed segment (``size`` bytes uncompressed) or, if ``end`` is set, a known duplicate span.
SEGMENT_ARROW_SCHEMA = pa.schema(
    [
        *(
            (name, pa.int64())
            for name in ("bucket", "doc_id", "text_key", "start", "end")
        ),
        ("size", pa.int32()),
        ("packed", pa.binary()),
    ]
)
SPAN_SCHEMA = "doc_id long, text_key long, start long, end long"
SEGMENT_SCHEMA = f"bucket long, {SPAN_SCHEMA}, size int, packed binary"


def _build_compression_dictionary(texts: DataFrame) -> bytes:
    """Train a zstd dictionary for short segments. It affects compressed size, never results."""
    prefixes = texts.select(left("text", lit(DICTIONARY_SAMPLE_CHARS)))
    samples = [row[0].encode() for row in prefixes.take(DICTIONARY_SAMPLES)]
    try:
        params = {"k": 200, "d": 8, "level": COMPRESSION_LEVEL}
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, samples, **params
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough sample text to train a dictionary.
        return b""


def _document_windows(
    batches: Iterator[pa.RecordBatch], window_size: int
) -> Iterator[WordWindows]:
    return (
        WordWindows(pa.table(chunk), window_size)
        for chunk in split_batches(batches, "text", CHUNK_BYTES)
    )


def _find_frequent_minimisers(
    texts: DataFrame, window_size: int, ngram_size: int, max_segments: int
) -> np.ndarray:
    """Return the minimisers that occur in more than ``max_segments`` distinct segments, sorted.

    The threshold also scales with the total segment count, so at most `MAX_FREQUENT_MINIMISERS`
    qualify.
    """

    def hash_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for windows in _document_windows(batches, window_size):
            minimisers = windows.minimisers(ngram_size)
            hashes = windows.hashes()
            run_starts, _ = windows.stretches(np.ones(len(hashes), bool), minimisers)
            segment_hashes = np.add.reduceat(hashes, run_starts).astype(np.int32)
            yield pa.record_batch(
                {"minimiser": minimisers[run_starts], "string": segment_hashes}
            )

    segments = texts.mapInArrow(hash_segments, "minimiser long, string int").distinct()
    counts = segments.groupBy("minimiser").count()
    scaled_threshold = counts.agg(F.sum("count")).scalar() / MAX_FREQUENT_MINIMISERS
    frequent = counts.filter(
        col("count") > greatest(lit(max_segments), scaled_threshold)
    )
    return np.sort(frequent.select("minimiser").toArrow()["minimiser"].to_numpy())


def _to_segment_batches(table: pa.Table) -> list[pa.RecordBatch]:
    """Convert a table to `SEGMENT_ARROW_SCHEMA` batches, filling missing columns with nulls."""
    aligned = pa.concat_tables(
        [SEGMENT_ARROW_SCHEMA.empty_table(), table], promote_options="default"
    )
    return aligned.select(SEGMENT_ARROW_SCHEMA.names).to_batches()


def _build_bucketed_segments(
    texts: DataFrame,
    window_size: int,
    ngram_size: int,
    frequent_minimisers: np.ndarray,
    dictionary: bytes,
) -> DataFrame:
    """Split documents into segments and local duplicate spans, with ``bucket`` as shuffle key."""
    frequent_broadcast = texts.sparkSession.sparkContext.broadcast(frequent_minimisers)

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        compress = zstandard.ZstdCompressor(
            COMPRESSION_LEVEL, zstd_dict, write_dict_id=False
        ).compress
        for windows in _document_windows(batches, window_size):
            buckets = windows.minimisers(ngram_size)
            hot_keys = frequent_broadcast.value
            if len(hot_keys):
                candidates = hot_keys.take(
                    np.searchsorted(hot_keys, buckets), mode="clip"
                )
                buckets = np.where(candidates == buckets, windows.hashes(), buckets)
            is_duplicate = windows.repeats()
            spans = pa.table(windows.spans(is_duplicate))
            yield from _to_segment_batches(
                spans.append_column("bucket", spans["doc_id"])
            )
            for segments in windows.pack(~is_duplicate, buckets):
                uncompressed = segments["text"].cast(pa.binary())
                compressed = pa.array(
                    map(compress, uncompressed.to_numpy()), pa.binary()
                )
                with_size = segments.append_column(
                    "size", pc.binary_length(uncompressed)
                )
                yield from _to_segment_batches(
                    with_size.append_column("packed", compressed)
                )

    return texts.sortWithinPartitions("doc_id", "text_key").mapInArrow(
        build_segments, SEGMENT_SCHEMA
    )


def _find_bucket_duplicates(
    segments: DataFrame, window_size: int, dictionary: bytes
) -> DataFrame:
    """Find the duplicate spans in each bucket, processing segments in size-bounded chunks.

    If a chunk ends mid-bucket, that bucket's first occurrences carry over to the next chunk.
    """

    def find_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        decompress = zstandard.ZstdDecompressor(dict_data=zstd_dict).decompress
        carryover: list[pa.Table] = []
        for batch in batches:
            yield batch.filter(batch["end"].is_valid()).drop_columns(
                ["bucket", "size", "packed"]
            )
            pending = pa.table(batch.filter(batch["end"].is_null()))
            for chunk_slice in bounded_slices(pending["size"].to_numpy(), CHUNK_BYTES):
                chunk = pending[chunk_slice]
                texts = pa.array(
                    map(decompress, chunk["packed"].to_numpy()), pa.binary()
                )
                chunk_segments = chunk.drop_columns(["end", "size", "packed"])
                chunk_segments = chunk_segments.append_column(
                    "text", texts.view(pa.string())
                )
                windows = WordWindows(
                    pa.concat_tables([*carryover, chunk_segments]), window_size
                )
                is_duplicate = windows.repeats()
                buckets = windows.column("bucket")
                yield windows.spans(is_duplicate)
                in_last_bucket = buckets == chunk["bucket"][-1].as_py()
                carryover = list(windows.pack(in_last_bucket & ~is_duplicate, buckets))

    partitioned = segments.repartition("bucket").sortWithinPartitions(
        *SEGMENT_ARROW_SCHEMA.names
    )
    return partitioned.mapInArrow(find_duplicates, SPAN_SCHEMA)


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans. Each group is bounded by one document's word count."""
    key_cols = ["doc_id", "text_key"]
    window_spec = Window.partitionBy(*key_cols).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.distinct()
        .withColumn("is_new", col("start") > prev_max_end)
        .withColumn("passage", count_if("is_new").over(window_spec))
        .groupBy(*key_cols, "passage")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy(*key_cols)
        .agg(sort_array(collect_list("span")).alias("spans"))
    )


def find_repeated_spans(
    docs: DataFrame, window: int = 50, *, minimiser: int = 8, bucket_strings: int = 2048
) -> DataFrame:
    """Find spans covered by runs of ``window`` words that also occur under a smaller ``doc_id``.

    Returns one row per document with duplicates: ``doc_id``, ``text_key`` and sorted ``spans`` of
    word offsets, from ``start`` (inclusive) to ``end`` (exclusive). Repeats within a single id do
    not count, and rows with a null id are ignored. ``minimiser`` (a length in words) and
    ``bucket_strings`` affect only partitioning, not the result.
    """
    if min(window, minimiser, bucket_strings) < 1:
        raise ValueError(
            "the window, the minimiser and the bucket size must be positive"
        )
    ngram_size = min(minimiser, window)
    texts = select_keyed_texts(docs).dropna().withColumn("start", lit(0).cast("long"))
    dictionary = _build_compression_dictionary(texts)
    frequent = _find_frequent_minimisers(texts, window, ngram_size, bucket_strings)
    return _merge_spans(
        _find_bucket_duplicates(
            _build_bucketed_segments(texts, window, ngram_size, frequent, dictionary),
            window,
            dictionary,
        )
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove the words in ``spans`` from ``text``, along with the whitespace preceding each."""

    def join_remaining_words(words: Column) -> Column:
        starts = array_prepend(spans["end"], 0).cast("array<int>")
        ends = array_append(spans["start"], size(words)).cast("array<int>")
        parts = zip_with(
            starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
        )
        return regexp_replace(
            array_join(flatten(parts), ""), f"^{WHITESPACE_PATTERN}+", ""
        )

    words = regexp_extract_all(text, lit(rf"\G{WHITESPACE_PATTERN}*+{WORD_PATTERN}"), 0)
    return when(spans.isNull(), text).otherwise(let(words, join_remaining_words))


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    *,
    removed: str | None = "removed",
    **partition_options: int,
) -> DataFrame:
    """Remove the spans found by `find_repeated_spans` from ``text``, keeping first occurrences.

    All rows are preserved, and empty input gives empty output. Null texts and texts without
    duplicates are unchanged; fully duplicated texts become empty. Windows are matched against the
    original input texts, and duplicate rows get the same result. Unless ``removed`` is None, the
    spans are written to that column, replacing it if it exists. Other columns pass through.
    """
    annotation_col = temp_column_name()
    duplicate_spans = find_repeated_spans(docs, window, **partition_options)
    joined = join_annotations(
        docs, duplicate_spans, "left", annotation_col, **document_key()
    )
    spans = col(annotation_col)["spans"]
    columns = {"text": _remove_spans(col("text"), spans)}
    if removed:
        columns[removed] = coalesce(spans, array())
    return joined.withColumns(columns).drop(annotation_col)
