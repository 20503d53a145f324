"""Exactly-once upserts into a Parquet table, at a cost proportional to the size of the change.

The table also serves as the job's state store, so inactive rows use no memory and can still be
updated by arbitrarily late data.
"""

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from feedmill import storage

# An unordered table compacts its smaller parts once it reaches MAX_PARTS. After a run it compacts
# all parts, unless the largest exceeds BASE_TO_CHANGE_RATIO times the combined size of the rest.
MAX_PARTS = 12
BASE_TO_CHANGE_RATIO = 3

# An ordered write divides its key range into this many subranges and stores the last one as a
# separate part, since the next change is likely to overlap it.
RANGES_PER_CHANGE = 10

# Reduces rows to one per key. Reducing in several steps must give the same result.
Reducer = Callable[[DataFrame], DataFrame]


def make_agg_reducer(*keys: str, **measures: Callable[[str], Column]) -> Reducer:
    """Build a reducer that groups by ``keys`` and aggregates each column in ``measures``."""
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in measures.items()]
    return lambda df: df.groupBy(*keys).agg(*agg_exprs)


class Part(NamedTuple):
    """An immutable Parquet directory with unique keys in the range ``low`` to ``high``."""

    name: str
    rows: int
    low: int = -(2**63)
    high: int = 2**63 - 1


def _group_overlapping_parts(parts: Iterable[Part]) -> list[list[Part]]:
    groups, max_key = [], -(2**63)
    for part in sorted(parts, key=lambda part: part.low):
        if not groups or part.low > max_key:
            groups.append([])
        groups[-1].append(part)
        max_key = max(max_key, part.high)
    return groups


def _select_parts_to_compact(
    parts: Iterable[Part], num_rows: int, min_parts: int = 0
) -> list[Part]:
    """Select parts for size-tiered compaction, smallest first.

    A part qualifies if it is at most twice the size of ``num_rows`` plus the parts selected so far,
    so a row's part grows by a constant factor on each rewrite. The ``min_parts`` smallest parts
    and any part whose key range is a single value are always selected.
    """
    selected = []
    for part in sorted(parts, key=lambda part: part.rows):
        if (
            part.rows <= 2 * num_rows
            or len(selected) < min_parts
            or part.low == part.high
        ):
            selected.append(part)
            num_rows += part.rows
    return selected


class MergeTable:
    """A single-writer, merge-on-read table. Changes are appended as parts, which `read` merges.

    Set ``ordered_by`` to a non-null integer key that increases as the feed advances. Each change
    is then merged with the small parts that overlap its key range, and its highest keys are stored
    separately for the next change. A roughly ordered feed thus stores each key once and rewrites
    few rows.

    Parts are written to ``_staged``, committed atomically through one file in ``_versions``, and
    then renamed into place. Obsolete parts are deleted if this writer created them, and otherwise
    moved to ``_retired``, which is never read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        reducer: Reducer,
        ordered_by: str | None = None,
    ):
        self._spark = spark
        self._path = path
        self._reduce = reducer
        self._order = ordered_by
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._own: dict[str, storage.ManagedFolder] = {}
        self._is_recovered = False
        storage.make_folder(spark, path)
        names = storage.list_child_names(spark, f"{path}/_versions")
        self.version = max((int(name) for name in names if name.isdigit()), default=0)
        state = (
            storage.read_json(spark, f"{path}/_versions/{self.version}")
            if self.version
            else {}
        )
        self._parts = [Part(*part) for part in state.get("parts", [])]
        self._last_number = state.get("last_number", -1)
        self._names = state.get("names", [])

    def read(self) -> DataFrame:
        """Return the latest committed snapshot, with one row per key."""
        groups = _group_overlapping_parts(self._parts)
        disjoint_df = self._read(group[0] for group in groups if len(group) == 1)
        overlapping = [part for group in groups if len(group) > 1 for part in group]
        return (
            disjoint_df.unionByName(self._reduced(self._read(overlapping)))
            if overlapping
            else disjoint_df
        )

    def read_matching(
        self, keys_df: DataFrame, predicate: Column | None = None
    ) -> DataFrame:
        """Semi-join the table with ``keys_df`` on all its columns and reduce only the matches.

        Null keys never match. ``predicate``, a filter on the join keys, lets the scan skip rows.
        """
        stored_df = self._read(self._parts).filter(
            lit(True) if predicate is None else predicate
        )
        return self._reduced(stored_df.join(keys_df, keys_df.columns, "left_semi"))

    def has_applied(self, change_id: int | str | None) -> bool:
        """Return whether ``change_id`` has been applied. Integer IDs must arrive in order."""
        return (
            change_id <= self._last_number
            if isinstance(change_id, int)
            else change_id in self._names
        )

    def write(self, changes_df: DataFrame, change_id: int | str | None = None) -> None:
        """Upsert ``changes_df``, unless ``change_id`` has already been applied.

        ``changes_df`` must have unique keys. Missing columns are filled with nulls.
        """
        changes_df = changes_df.to(self.schema)
        self._recover()
        if self.has_applied(change_id):
            return
        if self._order and self._parts:
            with storage.cached(changes_df):
                self._write_in_order(changes_df, change_id)
        else:
            needs_compaction = len(self._parts) >= MAX_PARTS
            to_compact = (
                _select_parts_to_compact(self._parts, 0, MAX_PARTS // 2)
                if needs_compaction
                else []
            )
            self._commit(
                self._stage(self._with(to_compact, changes_df)), to_compact, change_id
            )

    def compact(self) -> None:
        """Merge overlapping parts so that any Parquet reader sees one row per key."""
        self._recover()
        for group in _group_overlapping_parts(self._parts):
            if len(group) > 1:
                max_key = max(part.high for part in group)
                self._commit(
                    self._stage(self._reduced(self._read(group)), max_key), group, None
                )

    def finish(self) -> DataFrame:
        """Compact and read the table at the end of a run.

        An unordered table skips compaction if its base part is much larger than the rest.
        """
        *change_sizes, base_size = sorted([0, *(part.rows for part in self._parts)])
        if self._order or base_size <= BASE_TO_CHANGE_RATIO * sum(change_sizes):
            self.compact()
        return self.read()

    def _write_in_order(
        self, changes_df: DataFrame, change_id: int | str | None
    ) -> None:
        num_rows, low, high = changes_df.agg(
            count("*"), F.min(self._order), F.max(self._order)
        ).first()
        if num_rows:
            overlapping = (
                part for part in self._parts if part.low <= high and low <= part.high
            )
            to_compact = _select_parts_to_compact(overlapping, num_rows)
            split_key = high - (high - low) // RANGES_PER_CHANGE
            self._commit(
                self._stage(self._with(to_compact, changes_df), split_key),
                to_compact,
                change_id,
            )

    def _reduced(self, df: DataFrame) -> DataFrame:
        return self._reduce(df).select(*self.schema.names)

    def _with(self, parts: Sequence[Part], changes_df: DataFrame) -> DataFrame:
        return (
            self._reduced(self._read(parts).unionByName(changes_df))
            if parts
            else changes_df
        )

    def _read(self, parts: Iterable[Part]) -> DataFrame:
        staged = set(storage.list_child_names(self._spark, f"{self._path}/_staged"))
        names = (
            f"_staged/{part.name}" if part.name in staged else part.name
            for part in parts
        )
        return storage.read_folders(
            self._spark, self.schema, (f"{self._path}/{n}" for n in names)
        )

    def _stage(self, df: DataFrame, split_key: int | None = None) -> list[Part]:
        """Stage ``df`` as a part. In an ordered table, keys >= ``split_key`` form a second part."""
        if self._order and split_key is not None:
            in_tail = col(self._order) >= split_key
            return self._stage(df.filter(~in_tail)) + self._stage(df.filter(in_tail))
        folder = storage.ManagedFolder(self._spark, f"{self._path}/_staged", "part=p")
        key_bounds = [F.min(self._order), F.max(self._order)] if self._order else []
        observation = Observation()
        df.observe(observation, count("*"), *key_bounds).write.parquet(folder.path)
        part = Part(folder.path.rpartition("/")[2], *observation.get.values())
        if not part.rows:
            folder.remove()
            return []
        self._own[part.name] = folder
        return [part]

    def _commit(
        self, added: list[Part], replaced: list[Part], change_id: int | str | None
    ) -> None:
        parts = [*(part for part in self._parts if part not in replaced), *added]
        last_number = change_id if isinstance(change_id, int) else self._last_number
        applied_names = (
            [*self._names, change_id] if isinstance(change_id, str) else self._names
        )
        state = {"parts": parts, "last_number": last_number, "names": applied_names}
        storage.write_json(
            self._spark, f"{self._path}/_versions/{self.version + 1}", state
        )
        self._parts, self._last_number, self._names = parts, last_number, applied_names
        self.version += 1
        for part in added:
            self._own[part.name].move(f"{self._path}/{part.name}")
        for part in replaced:
            if part.name in self._own:
                self._own.pop(part.name).remove()
            else:
                self._move(part.name, self._path, f"{self._path}/_retired")

    def _recover(self) -> None:
        """Reconcile part directories with the latest version before this writer's first write."""
        live_names = {part.name for part in self._parts}
        for parent in (
            () if self._is_recovered else (self._path, f"{self._path}/_staged")
        ):
            for name in list(storage.list_child_names(self._spark, parent)):
                target = self._path if name in live_names else f"{self._path}/_retired"
                if name.startswith("part=") and parent != target:
                    self._move(name, parent, target)
        self._is_recovered = True

    def _move(self, name: str, parent: str, target: str) -> None:
        storage.make_folder(self._spark, target)
        storage.rename(self._spark, f"{parent}/{name}", f"{target}/{name}")
