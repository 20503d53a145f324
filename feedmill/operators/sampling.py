"""Random sampling that is reproducible regardless of input partitioning and row order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    ceil,
    col,
    collect_list,
    dense_rank,
    element_at,
    explode,
    floor,
    get,
    greatest,
    isnan,
    isnotnull,
    least,
    length,
    lit,
    log2,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from feedmill.functions.randomness import exponential, random_bits
from feedmill.operators.joins import lookup, with_group_total
from feedmill.operators.ranking import top_n
from feedmill.operators.running import (
    preceding_sum,
    number_rows,
    with_preceding_aggregates,
)
from feedmill.storage import materialize, materialize_measured

MAX_PER_CELL = 64


def _scale_and_clamp(
    u: Column, scale: Column, lower_bound: float, upper_bound: Column
) -> Column:
    """Return ``u * scale`` clamped to the bounds, or null if ``u`` is null or NaN."""
    clamped = least(greatest(u * scale, lit(lower_bound)), upper_bound)
    return when(u.isNotNull() & ~isnan(u), clamped)


class UniformSampler:
    """Samples rows from a pool uniformly, with replacement."""

    def __init__(self, pool: DataFrame, order: Sequence[Column | str]):
        numbered = number_rows(pool, order, "_number")
        self._pool, metrics = materialize_measured(numbered, "pool", size=F.count("*"))
        self._size = lit(float(metrics["size"]))

    def pick(self, draws: DataFrame, u: Column) -> DataFrame:
        """Join each draw to the pool row at index ``floor(u * size)``, or nulls if there is none."""
        row_number = floor(_scale_and_clamp(u, self._size, 0.0, self._size - 1)) + 1
        numbered = draws.withColumn("_number", row_number)
        return lookup(numbered, self._pool, "_number", costly=True).drop("_number")


def _prepare_weights(candidates: DataFrame, weight: str) -> DataFrame:
    """Keep candidates with a positive weight, cast to a decimal ``_weight`` so sums don't overflow."""
    decimal_weight = col(weight).cast("decimal(28,0)")
    return (
        candidates.filter(col(weight) > 0)
        .withColumn("_weight", decimal_weight)
        .drop(weight)
    )


def _cell(column: str) -> Column:
    return floor(col(column) / F.pow(2.0, "_scale"))


def _refine_cells(rows: DataFrame) -> DataFrame:
    """Reduce ``_scale`` to the finer resolution for rows whose cell was subdivided."""
    return rows.withColumn("_scale", col("_scale") - zeroifnull("_halvings"))


class WeightedSampler:
    """Samples candidates in proportion to integer weights, globally or per group.

    Each candidate covers an interval of the cumulative weight. To find a draw's interval with an
    equi-join, the total weight is split into about as many equal-width cells as there are
    candidates, and each candidate is indexed by the cells it overlaps (the guide table of Chen and
    Asau, 1974). If skewed weights put too many candidates in one cell, that cell is subdivided,
    which bounds the number of candidates compared with each draw.
    """

    def __init__(
        self, candidates: DataFrame, index: str, weight: str, keys: Sequence[str] = ()
    ):
        self._keys = list(keys)
        self._address = [*keys, "_scale", "_cell"]
        self._chosen = [
            name for name in candidates.columns if name not in (*keys, weight)
        ]
        eligible = _prepare_weights(candidates, weight)
        total = F.sum("_weight").cast("double")
        size_aggregates = [
            total.alias("_total"),
            ceil(log2(total / F.count("*"))).alias("_scale"),
        ]
        if keys:
            self._sizes = materialize(
                eligible.groupBy(*keys).agg(*size_aggregates), "weights"
            )
        else:
            self._sizes = eligible.agg(*size_aggregates).first()

        intervals = with_preceding_aggregates(
            eligible, keys, [index], _low=preceding_sum("_weight")
        ).select(
            *keys,
            *self._chosen,
            col("_low").cast("double").alias("_low"),
            (col("_low") + col("_weight")).cast("double").alias("_high"),
        )
        overlapping_cells = explode(sequence(_cell("_low"), _cell("_high")))
        nonempty_intervals = self._with_sizes(
            intervals.filter(col("_low") < col("_high"))
        )
        self._guide = materialize(
            nonempty_intervals.withColumn("_cell", overlapping_cells), "guide"
        )
        self._cuts: list[DataFrame] = []
        self._cut_crowded_cells()

    def _with_sizes(self, rows: DataFrame) -> DataFrame:
        """Add the group's ``_total`` weight and the ``_scale`` of its cells, each 2**scale wide."""
        if self._keys:
            return lookup(rows, self._sizes, *self._keys, costly=True)
        total, scale = map(lit, self._sizes)
        return rows.withColumns(
            {"_total": total.cast("double"), "_scale": scale.cast("bigint")}
        )

    def _cut_crowded_cells(self) -> None:
        halvings = ceil(log2("count")).alias("_halvings")
        num_subcells = F.pow(2.0, zeroifnull("_halvings")).cast("bigint")
        first_cell = greatest(_cell("_low"), col("_cell") * num_subcells)
        last_cell = least(_cell("_high"), (col("_cell") + 1) * num_subcells - 1)
        while True:
            cell_counts = self._guide.groupBy(*self._address).count()
            oversized_cells = cell_counts.filter(col("count") > MAX_PER_CELL).select(
                *self._address, halvings
            )
            if oversized_cells.isEmpty():
                return
            self._cuts.append(materialize(oversized_cells, "cuts"))
            refined = _refine_cells(lookup(self._guide, self._cuts[-1], *self._address))
            reindexed = refined.withColumn(
                "_cell", explode(sequence(first_cell, last_cell))
            )
            self._guide = materialize(reindexed.drop("_halvings"), "guide")

    def pick(self, draws: DataFrame, u: Column) -> DataFrame:
        """Join each draw to the first candidate whose cumulative weight reaches ``u * total``.

        A draw gets nulls if ``u`` is null or NaN, or if its group has no candidates.
        """
        total = col("_total")
        target = col("_target")
        costly = bool(self._keys or self._cuts)
        indexed_draws = (
            self._with_sizes(draws)
            .withColumn("_target", _scale_and_clamp(u, total, 1.0, total))
            .withColumn("_cell", _cell("_target"))
        )
        for cell_splits in self._cuts:
            refined = _refine_cells(
                lookup(indexed_draws, cell_splits, *self._address, costly=costly)
            )
            indexed_draws = refined.withColumn("_cell", _cell("_target")).drop(
                "_halvings"
            )
        in_interval = (col("_low") < target) & (target <= col("_high"))
        return (
            lookup(indexed_draws, self._guide, *self._address, costly=costly)
            .filter(col("_cell").isNull() | in_interval)
            .select(*draws.columns, *self._chosen)
        )


def _count_below(sorted_values: Column, target: Column) -> Column:
    """Count the values below ``target`` in an ascending array, using binary search."""
    exponents = sequence(length(F.bin(size(sorted_values))) - 1, lit(0))

    def search_step(count: Column, exponent: Column) -> Column:
        next_count = count + call_function("shiftleft", lit(1), exponent)
        return when(get(sorted_values, next_count - 1) < target, next_count).otherwise(
            count
        )

    return aggregate(exponents, lit(0), search_step)


class ArrayWeightedSampler:
    """Equivalent to a per-group `WeightedSampler`, for groups whose size is bounded by a catalogue.

    Each group is stored as one row of cumulative weights, so a draw takes one join instead of two.
    """

    def __init__(
        self, candidates: DataFrame, index: str, weight: str, keys: Sequence[str]
    ):
        self._keys = list(keys)
        payload = struct(
            *(name for name in candidates.columns if name not in (*keys, weight))
        )
        cumulative_window = (
            Window.partitionBy(*keys)
            .orderBy(index)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        entries = sort_array(collect_list(struct("_high", payload.alias("_chosen"))))
        candidate_arrays = (
            _prepare_weights(candidates, weight)
            .withColumn("_high", F.sum("_weight").over(cumulative_window))
            .groupBy(*keys)
            .agg(entries.alias("_entries"))
            .select(*keys, "_entries._high", "_entries._chosen")
            .withColumn("_high", col("_high").cast("array<double>"))
        )
        self._lists = materialize(candidate_arrays, "lists")

    def groups(self) -> DataFrame:
        """Return the keys of each group that has at least one candidate."""
        return self._lists.select(*self._keys)

    def pick(self, draws: DataFrame, u: Column) -> DataFrame:
        """Join each draw to a candidate sampled from its group; see `WeightedSampler.pick`."""
        total = element_at("_high", -1)
        selected = get("_chosen", _count_below(col("_high"), col("_target")))
        return (
            lookup(draws, self._lists, *self._keys, costly=True)
            .withColumn("_target", _scale_and_clamp(u, total, 1.0, total))
            .withColumn("_chosen", when(isnotnull("_target"), selected))
            .select(*draws.columns, "_chosen.*")
        )


def with_dirichlet_weights(
    rows: DataFrame,
    item: str,
    seed: int,
    keys: Sequence[str] = (),
    name: str = "weight",
) -> DataFrame:
    """Add item weights that sum to 1 per group, drawn from a flat Dirichlet distribution."""
    variates = rows.withColumn(
        "_drawn", exponential(seed, f"share of {item}", *keys, item)
    )
    with_totals = with_group_total(variates, "_drawn", "_total", *keys)
    return with_totals.select(
        *rows.columns, (col("_drawn") / col("_total")).alias(name)
    )


def sample_per_group(
    rows: DataFrame, keys: Sequence[str], id_column: str, n: int, seed: int
) -> DataFrame:
    """Sample ``n`` rows per group without replacement, numbered by ``slot``.

    Rows with the same ``id_column`` value must be exact duplicates, and count as one candidate.
    Each task emits only its top ``n`` IDs per group; other columns are joined back after sampling.
    """
    order = [random_bits(seed, "sample", id_column), id_column]
    task_window = Window.partitionBy(*keys, "_task").orderBy(*order)
    candidates = (
        rows.select(*keys, id_column, spark_partition_id().alias("_task"))
        .withColumn("_place", dense_rank().over(task_window))
        .filter(col("_place") <= n)
        .select(*keys, id_column)
        .distinct()
    )
    sampled_ids = materialize(
        top_n(candidates, n, order, keys, "slot").select(id_column, "slot"), "sample"
    )
    return lookup(rows, sampled_ids, id_column, how="inner").distinct()
