"""Helpers for count maps stored as ``map<key, bigint>`` columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    map_entries,
    map_from_entries,
    sort_array,
    struct,
    transform,
    try_element_at,
)


def get_count(counts: Column | str, key: object, default: int = 0) -> Column:
    """Return the count for ``key``, or ``default`` if the key is missing."""
    return coalesce(try_element_at(counts, lit(key)), lit(default))


def sort_entries_by_key(counts: Column | str, key: str) -> Column:
    """Return an array of ``(key, count)`` structs sorted by key. ``key`` names the key field."""
    entries = transform(
        map_entries(counts),
        lambda entry: struct(entry["key"].alias(key), entry["value"].alias("count")),
    )
    return sort_array(entries)


def sort_entries_by_count(counts: Column | str, key: str) -> Column:
    """Return an array of ``(key, count)`` structs sorted by descending count, then by key."""
    sort_keys = transform(
        map_entries(counts),
        lambda entry: struct(
            (-entry["value"]).alias("negated"), entry["key"].alias("key")
        ),
    )
    return transform(
        sort_array(sort_keys),
        lambda entry: struct(
            entry["key"].alias(key), (-entry["negated"]).alias("count")
        ),
    )


def top_n_entries(counts: Column | str, n: int) -> Column:
    """Return a map of the top ``n`` entries by count, breaking ties by ascending key."""
    if n < 0:
        raise ValueError(f"n must not be negative, not {n}")
    return map_from_entries(F.slice(sort_entries_by_count(counts, "key"), 1, n))
