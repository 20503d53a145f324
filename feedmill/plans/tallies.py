"""Parse, query and merge the hashtag count maps reported by remote collectors.

Reports arrive as raw arrays of entries. They may be duplicated, contain nulls or repeat a hashtag.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import map_contains_key, size

from feedmill.functions.maps import (
    get_count,
    sort_entries_by_count,
    sort_entries_by_key,
    top_n_entries,
)
from feedmill.operators.counting import sum_entries_by_key
from feedmill.sources.tables import read_table

WATCHED_HASHTAG = "glimvorax"


def parse_report_maps(tallies: DataFrame) -> DataFrame:
    """Deduplicate reports and return each with its batch ID and ``counts`` converted to a map."""
    reports = tallies.dropDuplicates(["report_id"])
    return sum_entries_by_key(
        reports, ["report_id", "batch_id"], "counts", "counts"
    ).drop("lists")


_REPORT_ENTRIES_SQL = """
reports AS (SELECT DISTINCT report_id, batch_id, counts FROM tallies),
entries AS (
    SELECT report_id, batch_id, entry.hashtag, CAST(sum(entry.count) AS BIGINT) AS count
    FROM (SELECT report_id, batch_id, unnest(counts) AS entry FROM reports)
    WHERE entry.hashtag IS NOT NULL AND entry.count IS NOT NULL GROUP BY ALL
)"""


def trim_reports(tallies: DataFrame, n: int = 5) -> DataFrame:
    """Limit each report's map to its top ``n`` entries by count."""
    return parse_report_maps(tallies).select(
        "report_id",
        size("counts").alias("map_size"),
        top_n_entries("counts", n).alias("top_counts"),
    )


def top_n_map(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each report's top five entries, sorted by descending count."""
    trimmed = trim_reports(read_table(spark, sf_dir, "tallies"))
    return trimmed.withColumn(
        "top_counts", sort_entries_by_count("top_counts", "hashtag")
    )


TOP_N_MAP_SQL = f"""
WITH {_REPORT_ENTRIES_SQL}
SELECT report_id, CAST(count(hashtag) AS INT) AS map_size,
       coalesce(list({{'hashtag': hashtag, 'count': count}} ORDER BY count DESC, hashtag)
                FILTER (hashtag IS NOT NULL), [])[:5] AS top_counts
FROM reports LEFT JOIN entries USING (report_id) GROUP BY report_id"""


def read_reported_count(
    tallies: DataFrame, hashtag: str = WATCHED_HASHTAG
) -> DataFrame:
    """Look up a hashtag's count in each report, defaulting to zero if it is missing."""
    matching_entries = F.filter("counts", lambda entry: entry["hashtag"] == hashtag)
    return parse_report_maps(tallies.withColumn("counts", matching_entries)).select(
        "report_id",
        "batch_id",
        map_contains_key("counts", hashtag).alias("present"),
        get_count("counts", hashtag).alias("count"),
    )


def map_get_default(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the count of ``WATCHED_HASHTAG`` in each report."""
    return read_reported_count(read_table(spark, sf_dir, "tallies"))


MAP_GET_DEFAULT_SQL = f"""
WITH {_REPORT_ENTRIES_SQL}
SELECT report_id, batch_id, count IS NOT NULL AS present, coalesce(count, 0) AS count
FROM reports LEFT JOIN (SELECT * FROM entries WHERE hashtag = '{WATCHED_HASHTAG}')
USING (report_id, batch_id)"""


def merge_reports(tallies: DataFrame) -> DataFrame:
    """Merge the partial maps reported by parallel tasks into one map per batch."""
    merged = sum_entries_by_key(
        tallies.dropDuplicates(["report_id"]), ["batch_id"], "counts", "merged"
    )
    return merged.withColumnRenamed("lists", "reports")


def merge_partial_maps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each batch's merged map entries, sorted by hashtag."""
    merged = merge_reports(read_table(spark, sf_dir, "tallies"))
    return merged.withColumn("merged", sort_entries_by_key("merged", "hashtag"))


MERGE_PARTIAL_MAPS_SQL = f"""
WITH {_REPORT_ENTRIES_SQL}
SELECT batch_id, reports, coalesce(merged, []) AS merged
FROM (SELECT batch_id, count(*) AS reports FROM reports GROUP BY batch_id) LEFT JOIN (
    SELECT batch_id, list({{'hashtag': hashtag, 'count': count}} ORDER BY hashtag) AS merged
    FROM (SELECT batch_id, hashtag, CAST(sum(count) AS BIGINT) AS count FROM entries GROUP BY ALL)
    GROUP BY batch_id
) USING (batch_id)"""
