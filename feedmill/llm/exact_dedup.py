"""Streaming exact deduplication of a growing corpus, with disk-backed keyed state.

State is kept in Spark's RocksDB state store and never expires. For each digest it stores the
canonical document's id and a locator for its text: a file path and a row index. The text itself
is never stored in state or shuffled by the stream. Each *hit*, a document that shares its digest
with another, is then compared byte for byte with the text at that locator.

Only built-in functions run on the executors.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    sha2,
    struct,
    unhex,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from feedmill import storage
from feedmill.llm.corpus import text_or_empty
from feedmill.llm.facts import join_annotations
from feedmill.operators.joins import lookup
from feedmill.sources.feeds import get_max_delivery_bytes, parquet_feed
from feedmill.streaming.outputs import DeliveryLog, JobOutput

STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Upload only the keys changed by each delivery instead of the store's files.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Share one memory limit across all stores on an executor, and disable disk preallocation.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

# Duplicate groups are compared in salt buckets of this many bytes, capped at a few per partition.
BYTES_PER_COMPARISON = 2**18
PARTS_PER_PARTITION = 8

SOURCE_SCHEMA = "doc_id long, text string"
# An entry is either one document or, if ``copies`` is set, a digest's state after a delivery.
ENTRY_SCHEMA = "digest binary, doc_id long, file string, row long, copies long"


def sha256(text: Column) -> Column:
    return unhex(sha2(text, 256))


def _row_locator(rows: DataFrame) -> dict[str, Column]:
    metadata = rows.metadataColumn("_metadata")
    return {"file": metadata["file_path"], "row": metadata["row_index"]}


def _canonical_record() -> Column:
    """Select a group's canonical record: the largest id, with ties going to the last row."""
    return F.max(struct("doc_id", "file", "row")).alias("holder")


def _is_canonical() -> Column:
    return (col("file") == col("holder.file")) & (col("row") == col("holder.row"))


@contextmanager
def _use_disk_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply `STATE_ON_DISK` without overriding existing session settings."""
    unset_keys = [key for key in STATE_ON_DISK if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, STATE_ON_DISK[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class DigestLedger:
    """A digest index of the texts in the Parquet files at ``source``, persisted in ``folder``.

    The source is append-only: files may be added but not modified. Texts of any length are
    duplicates if all their bytes match; null is treated as empty. Among duplicates, the largest
    ``doc_id`` is kept. Null ids sort lowest, and exactly one of any identical rows is kept. An
    empty source produces no results. Columns other than ``doc_id`` and ``text`` are not read,
    regardless of their names.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        folder: str,
        digest: Callable[[Column], Column] = sha256,
    ):
        self._spark = spark
        self._source = source
        self._digest = digest
        self._output = JobOutput(
            spark, folder, "exact_dedup", source=source, by=digest.__name__
        )
        self._log = DeliveryLog(spark, f"{self._output.path}/entries", ENTRY_SCHEMA)

    def _located(self, rows: DataFrame) -> DataFrame:
        locator = (column.alias(name) for name, column in _row_locator(rows).items())
        return rows.select("doc_id", *locator, text_or_empty().alias("text"))

    def update(self, bytes_per_delivery: int | None = None) -> StreamingQuery:
        """Stream files added since the last update into the state store, then return."""
        feed = parquet_feed(
            self._spark,
            self._source,
            StructType.fromDDL(SOURCE_SCHEMA),
            bytes_per_delivery=bytes_per_delivery
            or get_max_delivery_bytes(self._spark),
        )
        docs = self._located(feed.rows).withColumn("digest", self._digest(col("text")))
        state = docs.groupBy("digest").agg(
            _canonical_record(), count("*").alias("copies")
        )
        entries = docs.drop("text").unionByName(
            state.select("digest", "holder.*", "copies"), allowMissingColumns=True
        )
        with _use_disk_state_store(self._spark):
            return feed.run(self._output.each_delivery(entries, self._log.write))[0]

    def _claims(self) -> DataFrame:
        """Return each document joined to the latest ``holder`` and ``copies`` for its digest."""
        entries = self._log.read()
        is_state = col("copies").isNotNull()
        # The canonical record and the count never decrease, so the maximum is the latest value.
        latest_aggs = [_canonical_record(), F.max("copies").alias("copies")]
        state = entries.filter(is_state).groupBy("digest").agg(*latest_aggs)
        docs = entries.filter(~is_state).select("digest", "doc_id", "file", "row")
        return lookup(docs, state, "digest", how="inner")

    def _with_bytes(self, records: DataFrame) -> DataFrame:
        """Look up each record's ``content`` by its locator, in a single scan of the source."""
        reader = self._spark.read.schema(SOURCE_SCHEMA).option(
            "recursiveFileLookup", True
        )
        docs = self._located(reader.parquet(self._source))
        joined = join_annotations(
            docs, records, "inner", "claim", file=col("file"), row=col("row")
        )
        return joined.select("claim.*", col("text").cast("binary").alias("content"))

    def verdicts(self) -> DataFrame:
        """Return one row per document streamed so far, after verifying all hits byte for byte.

        The columns are ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest``, ``file``
        and ``row``. Hits are verified here to avoid rereading older files on every delivery.
        Digest collisions are resolved by comparing the raw bytes.
        """
        is_hit = col("copies") > 1
        measured = storage.materialize_measured
        records, expected = measured(self._claims(), "claims", hits=count_if(is_hit))
        hits, actual = measured(
            self._with_bytes(records.filter(is_hit)), "hits", hits=count("*")
        )
        if actual != expected:
            raise ValueError(
                f"files at {self._source} were changed after they had been streamed"
            )
        collisions = storage.materialize(_find_digest_collisions(hits), "collisions")
        if not collisions.isEmpty():
            regrouped = _group_by_content(
                lookup(hits, collisions, "digest", how="semi")
            )
            records = lookup(records, collisions, "digest", how="anti").unionByName(
                regrouped
            )
        return records.select(
            "doc_id",
            col("holder.doc_id").alias("keep_id"),
            col("copies").alias("group_size"),
            _is_canonical().alias("kept"),
            "digest",
            "file",
            "row",
        )


def _find_digest_collisions(hits: DataFrame) -> DataFrame:
    """Return the digests for which any text differs from the canonical text.

    Each group is salted based on its exact size, and the canonical text is replicated to every
    salt bucket.
    """
    group_bytes = col("copies") * (octet_length("content") + octet_length("digest"))
    max_salts = PARTS_PER_PARTITION * int(
        hits.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_salts = least(
        ceil(group_bytes / BYTES_PER_COMPARISON), col("copies"), lit(max_salts)
    )
    all_salts = explode(sequence(lit(0), num_salts - 1)).alias("part")
    row_salt = pmod(xxhash64("file", "row"), num_salts).alias("part")
    canonical = hits.filter(_is_canonical()).select(
        "digest", all_salts, col("content").alias("held")
    )
    candidates = hits.filter(~_is_canonical()).select("digest", row_salt, "content")
    joined = candidates.join(canonical, ["digest", "part"], "left")
    return (
        joined.filter(~col("content").eqNullSafe(col("held")))
        .select("digest")
        .distinct()
    )


def _group_by_content(hits: DataFrame) -> DataFrame:
    members = hits.drop("holder", "copies")
    groups = members.groupBy("content").agg(
        _canonical_record(), count("*").alias("copies")
    )
    return lookup(members, groups, "content", how="inner").drop("content")


def find_exact_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Build a new index of the Parquet files at ``source`` and return `DigestLedger.verdicts`."""
    index = DigestLedger(spark, source, storage.scratch_folder(spark, "ledger"))
    index.update()
    return index.verdicts()


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate by text, leaving columns unchanged; see `DigestLedger` for which row is kept.

    Locators refer to files, so the rows are staged to storage first.
    """
    spark = docs.sparkSession
    source = storage.scratch_folder(spark, "landing")
    names = [name.lower() for name in docs.columns]
    safe_names = [
        name if name in ("doc_id", "text") else f"_{i}" for i, name in enumerate(names)
    ]
    staged = storage.save(docs.toDF(*safe_names), source, compression="zstd")
    duplicates = (
        find_exact_duplicates(spark, source).filter(~col("kept")).select("file", "row")
    )
    return join_annotations(staged, duplicates, "anti", **_row_locator(staged)).toDF(
        *docs.columns
    )
