"""Apply user-defined Python functions to rows: filters, flat maps, folds and partition hooks.

Data is transferred in Arrow batches, and only the selected fields are converted to Python values.
Callbacks receive them as positional arguments, in the order given. Outputs are declared as a DDL
schema string, such as ``"position int, word string"``, and returned as tuples. Callbacks run again
when a task is retried.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain, groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, inline, isnotnull, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from feedmill.operators.partitioning import with_partition_index
from feedmill.operators.rows import validate_output_names
from feedmill.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

RESULTS_PER_BATCH = 10_000
MULTIPLICITY_COLUMN = "_copies"


def _to_python_values(column: pa.Array) -> list:
    # Converting via NumPy is much faster, but lossless only for strings and null-free integers.
    is_non_null_int = pa.types.is_integer(column.type) and not column.null_count
    if is_non_null_int or pa.types.is_string(column.type):
        return column.to_numpy(zero_copy_only=False).tolist()
    return column.to_pylist()


def _columns_to_tuples(columns: Iterable[pa.Array]) -> Iterator[tuple]:
    return zip(*map(_to_python_values, columns), strict=True)


def _rows(batch: pa.RecordBatch, names: Sequence[str]) -> Iterable[tuple]:
    return _columns_to_tuples(map(batch.column, names)) if names else [()] * len(batch)


def _tuples_to_arrays(tuples: Sequence[tuple], schema: pa.Schema) -> list[pa.Array]:
    columns = zip(*tuples, strict=True) if tuples else [()] * len(schema)
    return [
        pa.array(values, field.type)
        for values, field in zip(columns, schema, strict=True)
    ]


def _parse_output_schema(output_ddl: str, existing_cols: Iterable[str]) -> StructType:
    schema = StructType.fromDDL(output_ddl)
    validate_output_names(existing_cols, schema.names)
    return schema


@dataclass(frozen=True)
class PartitionHooks:
    """Setup and teardown callbacks that run once per partition.

    ``setup(partition_index)`` returns a context, and ``teardown(context)`` runs last, even if
    processing the partition fails.
    """

    setup: Callable[[int], Any]
    teardown: Callable[[Any], None]


@contextmanager
def _partition_context(hooks: PartitionHooks | None) -> Iterator[dict[str, Any]]:
    """Yield kwargs holding this partition's ``context``, or an empty dict if there are no hooks."""
    if hooks is None:
        yield {}
        return
    context = hooks.setup(TaskContext.get().partitionId())
    try:
        yield {"context": context}
    finally:
        hooks.teardown(context)


def filter_rows(
    rows: DataFrame,
    predicate: Callable[..., bool],
    fields: Sequence[str],
    /,
    **kwargs: Any,
) -> DataFrame:
    """Keep the rows for which ``predicate(*fields, **kwargs)`` is true.

    Rows with a null in ``fields`` are dropped without calling the predicate.
    """

    @arrow_udf("boolean")
    def predicate_udf(*columns: pa.Array) -> pa.Array:
        mask = [
            None not in row and bool(predicate(*row, **kwargs))
            for row in _columns_to_tuples(columns)
        ]
        return pa.array(mask, pa.bool_())

    for field in fields:
        rows = rows.where(isnotnull(field))
    return rows.where(predicate_udf(*fields))


def filter_rows_with_context(
    rows: DataFrame,
    predicate: Callable[..., bool],
    fields: Sequence[str],
    hooks: PartitionHooks,
) -> DataFrame:
    """Like `filter_rows`, but call ``predicate(*fields, context=...)`` with a partition context."""

    def filter_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _partition_context(hooks) as kwargs:
            for batch in batches:
                mask = [bool(predicate(*row, **kwargs)) for row in _rows(batch, fields)]
                yield batch.filter(pa.array(mask, pa.bool_()))

    for field in fields:
        rows = rows.where(isnotnull(field))
    return rows.mapInArrow(filter_partition, rows.schema)


def flat_map_rows(
    rows: DataFrame,
    func: Callable[..., Iterable[tuple]],
    fields: Sequence[str],
    output_ddl: str,
    /,
    **kwargs: Any,
) -> DataFrame:
    """Expand each row into one row per tuple yielded by ``func(*fields, **kwargs)``.

    The tuple's values are appended as new columns. Rows that yield nothing are dropped.
    """
    schema = _parse_output_schema(output_ddl, rows.columns)
    arrow_schema = to_arrow_schema(schema)

    @arrow_udf(ArrayType(schema))
    def flat_map_udf(*columns: pa.Array) -> pa.Array:
        results, offsets = [], [0]
        for row in _columns_to_tuples(columns):
            results.extend(func(*row, **kwargs))
            offsets.append(len(results))
        values = pa.array(results, pa.struct(arrow_schema))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)

    return rows.select("*", inline(flat_map_udf(*fields)))


def flat_map_rows_with_context(
    rows: DataFrame,
    func: Callable[..., Iterable[tuple]],
    fields: Sequence[str],
    output_ddl: str,
    hooks: PartitionHooks,
) -> DataFrame:
    """Like `flat_map_rows`, but call ``func(*fields, context=...)`` with a partition context."""
    schema = _parse_output_schema(output_ddl, rows.columns)
    arrow_schema = to_arrow_schema(schema)

    def flat_map_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with _partition_context(hooks) as kwargs:
            for batch in batches:
                indexed_rows = enumerate(_rows(batch, fields))
                results = (
                    (i, result)
                    for i, row in indexed_rows
                    for result in func(*row, **kwargs)
                )
                for chunk in batched(results, RESULTS_PER_BATCH):
                    indices, outputs = zip(*chunk, strict=True)
                    columns = batch.take(pa.array(indices)).columns + _tuples_to_arrays(
                        outputs, arrow_schema
                    )
                    yield pa.record_batch(
                        columns, names=batch.schema.names + arrow_schema.names
                    )

    return rows.mapInArrow(flat_map_partition, StructType([*rows.schema, *schema]))


@dataclass(frozen=True)
class Fold:
    """A sequential reduction over a group's rows that requires no merge function.

    ``start(*key)`` creates the initial state, ``step(state, *fields)`` returns the next state and
    ``finish(state)`` returns the output. The optional ``repeat(state, times, *fields)`` replaces
    ``times`` steps on the same row, so any number of duplicates takes a single call.

    If ``emits`` is set, each callback also receives an ``emit`` keyword argument, a function that
    takes the values of one output row. It may be called any number of times, and the return value
    of ``finish`` is ignored. If ``hooks`` is set, each callback receives the partition's
    ``context`` as a keyword argument.
    """

    start: Callable[..., Any]
    step: Callable[..., Any]
    finish: Callable[..., tuple | None]
    output: str
    repeat: Callable[..., Any] | None = None
    emits: bool = False
    hooks: PartitionHooks | None = None

    def run(
        self, rows: Iterable[tuple[tuple, int, tuple]], **kwargs: Any
    ) -> Iterator[tuple]:
        """Fold ``(key, count, fields)`` rows, sorted by key, into ``(*key, *output)`` tuples."""
        outputs: list[tuple] = []
        if self.emits:
            kwargs["emit"] = lambda *values: outputs.append(values)
        start, step, repeat, finish = (
            partial(callback, **kwargs) if callback and kwargs else callback
            for callback in (self.start, self.step, self.repeat, self.finish)
        )

        def flush_outputs(key: tuple) -> Iterator[tuple]:
            yield from ((*key, *values) for values in outputs)
            outputs.clear()

        for key, group in groupby(rows, itemgetter(0)):
            state = start(*key)
            for _, count, fields in group:
                use_repeat = count > 1 and repeat
                for _ in range(1 if use_repeat else count):
                    state = (
                        repeat(state, count, *fields)
                        if use_repeat
                        else step(state, *fields)
                    )
                    if outputs:
                        yield from flush_outputs(key)
            result = finish(state)
            yield from flush_outputs(key) if self.emits else [(*key, *result)]


def _fold_within_partitions(
    rows: DataFrame,
    fold: Fold,
    fields: Sequence[str],
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    schema = StructType(
        [*rows.select(*keys).schema, *_parse_output_schema(fold.output, keys)]
    )
    arrow_schema = to_arrow_schema(schema)

    def unpack_batch(batch: pa.RecordBatch) -> Iterator[tuple[tuple, int, tuple]]:
        counts = _to_python_values(batch.column(MULTIPLICITY_COLUMN))
        return zip(_rows(batch, keys), counts, _rows(batch, fields), strict=True)

    def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _partition_context(fold.hooks) as kwargs:
            results = fold.run(
                chain.from_iterable(map(unpack_batch, batches)), **kwargs
            )
            for chunk in batched(results, RESULTS_PER_BATCH):
                yield pa.record_batch(
                    _tuples_to_arrays(chunk, arrow_schema), schema=arrow_schema
                )

    required_cols = dict.fromkeys([*keys, MULTIPLICITY_COLUMN, *fields])
    sorted_rows = rows.sortWithinPartitions(*keys, *order).select(*required_cols)
    return sorted_rows.mapInArrow(fold_partition, schema)


def count_occurrences(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows by ``columns`` into `MULTIPLICITY_COLUMN`, summing existing counts if present."""
    count = (
        F.sum(MULTIPLICITY_COLUMN)
        if MULTIPLICITY_COLUMN in rows.columns
        else F.count("*")
    )
    return rows.groupBy(*dict.fromkeys(columns)).agg(count.alias(MULTIPLICITY_COLUMN))


def fold_counted(
    counted_rows: DataFrame,
    fold: Fold,
    fields: Sequence[str],
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Fold each group of rows returned by `count_occurrences`."""
    return _fold_within_partitions(
        counted_rows.repartition(*keys), fold, fields, keys, order
    )


def fold_batches(
    rows: DataFrame,
    fold: Fold,
    fields: Sequence[str],
    order: Sequence[str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Fold each batch in the given order, optionally grouped by ``keys``.

    Duplicates are collapsed into one row with a count before the shuffle. Groups are streamed
    from Spark's sort, so a whole group is never held in memory.
    """
    group_keys = ["batch_id", *keys]
    return fold_counted(
        count_occurrences(rows, [*group_keys, *order, *fields]),
        fold,
        fields,
        group_keys,
        order,
    )


def fold_partitions(
    rows: DataFrame, fold: Fold, fields: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Fold each batch within each partition, without shuffling or merging across partitions."""
    indexed_rows = with_partition_index(rows).withColumn(MULTIPLICITY_COLUMN, lit(1))
    return _fold_within_partitions(
        indexed_rows, fold, fields, ["batch_id", "partition_idx"], order
    )


@dataclass(frozen=True)
class PartitionCode:
    """A row function with per-partition setup and teardown.

    ``setup(partition_index)`` returns a context, ``row(context, *fields)`` returns one row's
    output, and ``teardown(context)`` runs last, even if the row function fails.
    """

    setup: Callable[[int], Any]
    row: Callable[..., tuple]
    teardown: Callable[[Any], None]
    output: str


def with_partition_code(
    rows: DataFrame, mapper: PartitionCode, fields: Sequence[str]
) -> DataFrame:
    """Append the output of ``mapper`` to every row, running its setup once per partition."""

    def map_row(*row: Any, context: Any) -> list[tuple]:
        return [mapper.row(context, *row)]

    return flat_map_rows_with_context(
        rows,
        map_row,
        fields,
        mapper.output,
        PartitionHooks(mapper.setup, mapper.teardown),
    )
