"""Skew-aware window operations that stay parallel when one group holds a large share of the rows.

A Spark window processes each group in a single task, so `Groups` handles hot groups separately.
Ordinary groups use standard windows, which all share one shuffle. Hot groups are range-partitioned
by sort order into slices of roughly equal size. Each slice is its own window partition, and values
needed from other slices (a sum, the nearest non-null value) are joined from a summary table with
one row per slice. Both paths produce the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tsquality.functions.names import Expressions, as_columns, as_aliased_columns
from tsquality.operators.skew import (
    is_large,
    materialize_by_keys,
    compute_group_sizes,
    partitioned,
    get_small_group_threshold,
)
from tsquality.workspace import checkpoint, materialize, materialize_with

Transform = Callable[[DataFrame], DataFrame]
Combiner = Callable[[Column, Column], Column]

# A hot row's slice ID, and a position that increases monotonically with the sort order within the slice.
_SLICE_COL = "_slice"
_POSITION_COL = "_place"


@dataclass(frozen=True)
class Groups:
    """Rows grouped by non-null `keys` and sorted by `order`. Transformations return a new `Groups`.

    `ordinary` holds the rows of non-skewed groups and `hot` those of skewed groups, or None if there
    are none. Hot rows are split into `slices` range partitions when an operation first needs them
    sorted; with a single slice they use standard windows too. Once materialized, they can be read
    again without repeating a shuffle. `row_count` is the number of input rows, if they were counted.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    ordinary: DataFrame
    hot: DataFrame | None = None
    slices: int = 1
    descending: bool = False
    hot_is_stored: bool = False
    extent: int | None = None
    row_count: int = 0

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str] = (),
        largest: int | None = None,
        extent: Column | None = None,
    ) -> Groups:
        """Group `rows` by `keys`, separating hot groups from ordinary ones.

        Computes group sizes and the maximum `extent`, unless `largest` guarantees that all groups are small.
        """
        hot_groups, max_extent, row_count = compute_group_sizes(
            rows, keys, largest, extent
        )
        ordinary_df = rows if hot_groups is None else rows.where(~hot_groups.condition)
        if is_large(rows.sparkSession, row_count):
            ordinary_df = partitioned(ordinary_df, keys, row_count)
        groups = cls(
            tuple(keys),
            tuple(order),
            ordinary_df,
            extent=max_extent,
            row_count=row_count,
        )
        return (
            groups
            if hot_groups is None
            else replace(
                groups, hot=rows.where(hot_groups.condition), slices=hot_groups.slices
            )
        )

    @property
    def columns(self) -> list[str]:
        return self.ordinary.columns

    @property
    def rows(self) -> DataFrame:
        """The union of the ordinary and hot rows."""
        return (
            self.ordinary
            if self.hot is None
            else self.ordinary.unionByName(self.hot.drop(_SLICE_COL, _POSITION_COL))
        )

    def apart(self) -> list[Groups]:
        """Return ordinary and hot groups separately. Unlike `rows`, this preserves the partitioning of `ordinary`."""
        if self.hot is None:
            return [self]
        return [
            replace(self, hot=None, slices=1),
            replace(self, ordinary=self.ordinary.where("false")),
        ]

    def transform(self, step: Transform, hot_step: Transform | None = None) -> Groups:
        """Apply a transformation that preserves the grouping keys and sort order.

        `hot_step` is an optional pre-aggregating variant of `step` for hot groups.
        """
        transformed = replace(self, ordinary=step(self.ordinary))
        if self.hot is None:
            return transformed
        if hot_step is None:
            return replace(transformed, hot=step(self.hot))
        return replace(transformed, hot=hot_step(self.hot), hot_is_stored=False)

    def where(self, condition: Column | str) -> Groups:
        return self.transform(lambda rows: rows.where(condition))

    def with_columns(self, expressions: Expressions) -> Groups:
        columns = as_columns(expressions)
        return self.transform(lambda rows: rows.withColumns(columns))

    def subdivide(self, keys: Sequence[str], order: Sequence[str]) -> Groups:
        """Split each group by additional `keys`, without another count or shuffle."""
        unsliced = self.transform(lambda rows: rows.drop(_SLICE_COL, _POSITION_COL))
        return replace(unsliced, keys=(*self.keys, *keys), order=tuple(order))

    def reversed(self) -> Groups:
        """Return the same groups with the sort order reversed."""
        return replace(self, descending=not self.descending)

    def recount(self) -> Groups:
        """Materialize and count the hot rows, disabling slicing if few remain. Use after a step that may drop rows."""
        if self.slices == 1:
            return self
        hot_df, metrics = materialize_with(self.hot, rows="count(*)")
        is_small = metrics["rows"] <= get_small_group_threshold(hot_df.sparkSession)
        return replace(
            self, hot=hot_df, slices=1 if is_small else self.slices, hot_is_stored=True
        )

    def stored(self) -> Groups:
        """Eagerly materialize the rows. They stay grouped, so downstream operations need no new count or shuffle."""
        ordinary_df = materialize_by_keys(self.ordinary, self.keys, self.row_count)
        if self.hot is None:
            return replace(self, ordinary=ordinary_df)
        return replace(
            self, ordinary=ordinary_df, hot=materialize(self.hot), hot_is_stored=True
        )

    def aggregate(self, aggregates: Expressions) -> Groups:
        """Add aggregate columns computed over each row's entire group."""
        groups = self if self.hot_is_stored else self.recount()
        unbounded_window = self._window().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        windowed = groups.with_columns(_apply_window(aggregates, unbounded_window))
        if groups.slices == 1:
            return windowed
        group_aggs_df = groups.hot.groupBy(*self.keys).agg(
            *as_aliased_columns(aggregates)
        )
        return replace(
            windowed, hot=_join_small_table(groups.hot, group_aggs_df, self.keys)
        )

    def sum_before(self, expressions: Expressions) -> Groups:
        """Add running sums over the preceding rows in the group, or 0 if there are none."""
        summed = self._accumulate(
            expressions,
            F.sum,
            lambda local_sum, offset: F.zeroifnull(local_sum) + F.zeroifnull(offset),
        )
        return summed.with_columns({name: F.zeroifnull(name) for name in expressions})

    def max_before(self, expressions: Expressions) -> Groups:
        """Add running maximums over the preceding rows in the group, or null if there are none."""
        return self._accumulate(expressions, F.max, F.greatest)

    def numbered(self, name: str) -> Groups:
        """Add a zero-based row number within each group."""
        return self.sum_before({name: "1"})

    def neighbours(self, *names: str, **aliases: str) -> Groups:
        """Add `<name>_before` and `<name>_after`: the previous and next non-null values in the group.

        For a column passed by keyword, the keyword replaces the column name as the output prefix.
        """
        source_cols = {name: name for name in names} | aliases
        lag_cols = {f"{name}_before": source for name, source in source_cols.items()}
        lead_cols = {f"{name}_after": source for name, source in source_cols.items()}
        windowed = self._nearest(lag_cols, lead_cols)
        if self.slices == 1:
            return windowed
        # Propagate each slice's last non-null value to later slices, and its first to earlier slices.
        first_fn, last_fn = (
            ("max_by", "min_by") if self.descending else ("min_by", "max_by")
        )
        boundary_aggs = {
            alias: f"{last_fn}({name}, if({name} IS NULL, NULL, {_POSITION_COL}))"
            for alias, name in lag_cols.items()
        }
        boundary_aggs |= {
            alias: f"{first_fn}({name}, if({name} IS NULL, NULL, {_POSITION_COL}))"
            for alias, name in lead_cols.items()
        }
        sliced = self._sliced()
        cross_slice = self._per_slice(sliced, boundary_aggs)._nearest(
            {alias: alias for alias in lag_cols}, {alias: alias for alias in lead_cols}
        )
        return windowed._with_carries(
            sliced._nearest(lag_cols, lead_cols), cross_slice, boundary_aggs, F.coalesce
        )

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(
            *(map(F.desc, self.order) if self.descending else self.order)
        )

    def _nearest(self, lag_cols: dict[str, str], lead_cols: dict[str, str]) -> Groups:
        window_exprs = {
            name: f"lag({source}) IGNORE NULLS" for name, source in lag_cols.items()
        }
        window_exprs |= {
            name: f"lead({source}) IGNORE NULLS" for name, source in lead_cols.items()
        }
        return self.with_columns(_apply_window(window_exprs, self._window()))

    def _accumulate(
        self,
        expressions: Expressions,
        agg_fn: Callable[[Column], Column],
        combine_fn: Combiner,
    ) -> Groups:
        aggregates = {
            name: agg_fn(column) for name, column in as_columns(expressions).items()
        }
        windowed = self.with_columns(
            _apply_window(
                aggregates, self._window().rowsBetween(Window.unboundedPreceding, -1)
            )
        )
        if self.slices == 1:
            return windowed
        sliced = self._sliced()
        cross_slice = self._per_slice(sliced, aggregates)._accumulate(
            {name: name for name in expressions}, agg_fn, combine_fn
        )
        return windowed._with_carries(
            sliced._accumulate(expressions, agg_fn, combine_fn),
            cross_slice,
            expressions,
            combine_fn,
        )

    def _sliced(self) -> Groups:
        """Return each hot slice as an ordinary group. Slices are materialized once so their boundaries stay fixed."""
        hot_df = self.hot
        if _SLICE_COL not in hot_df.columns:
            partitioned_df = hot_df.repartitionByRange(
                self.slices, *self.keys, *self.order
            )
            sorted_df = partitioned_df.sortWithinPartitions(*self.keys, *self.order)
            id_cols = {
                _SLICE_COL: F.spark_partition_id(),
                _POSITION_COL: F.monotonically_increasing_id(),
            }
            hot_df = materialize(sorted_df.withColumns(id_cols))
        return Groups(
            (*self.keys, _SLICE_COL), self.order, hot_df, descending=self.descending
        )

    def _per_slice(self, sliced: Groups, aggregates: Expressions) -> Groups:
        """Aggregate each hot group into an ordinary group with one row per slice."""
        slice_aggs_df = sliced.ordinary.groupBy(*sliced.keys).agg(
            *as_aliased_columns(aggregates)
        )
        return Groups(
            self.keys, (_SLICE_COL,), slice_aggs_df, descending=self.descending
        )

    def _with_carries(
        self,
        within_slice: Groups,
        cross_slice: Groups,
        names: Collection[str],
        combine_fn: Combiner,
    ) -> Groups:
        """Combine each hot row's `within_slice` results with the `cross_slice` values carried from other slices."""
        carry_df = cross_slice.ordinary.select(
            *within_slice.keys, F.struct(*names).alias("_carried")
        )
        joined_df = _join_small_table(
            within_slice.ordinary, carry_df, within_slice.keys
        )
        hot_df = joined_df.withColumns(
            {
                name: combine_fn(F.expr(name), F.expr(f"_carried.{name}"))
                for name in names
            }
        )
        return replace(self, hot=hot_df.drop("_carried"), hot_is_stored=True)


def _apply_window(expressions: Expressions, window: WindowSpec) -> dict[str, Column]:
    return {
        name: column.over(window) for name, column in as_columns(expressions).items()
    }


def _join_small_table(
    rows: DataFrame, small_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Broadcast-join a table with one row per hot group or slice. The session's parallelism bounds its size."""
    return rows.join(F.broadcast(checkpoint(small_df)), list(keys))
