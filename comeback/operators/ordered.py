"""Skew-safe window functions for groups that may be too large for one task.

A standard window sends a whole group to one task, and a single shared account, model run or hour can hold a third of
a table. Skewed groups are instead range-partitioned by sort key into slices, each a fraction of an average partition.
The window runs within each slice, and a summary table with one row per slice propagates sums and lag/lead values
across slice boundaries. All other groups use a standard window.

Slice boundaries are chosen by sampling. They only affect load balancing: the results are exact for any boundaries.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comeback.functions.columns import alias_columns
from comeback.operators.frames import with_bin_number
from comeback.session import checkpoint_result

PARTITION_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)
MIN_SLICE_ROWS_SETTING = "spark.comeback.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 100_000
SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 20


@dataclass(frozen=True)
class ScanSpec:
    """The window columns to compute for each group. Each mapping is from output column name to source column name.

    `position` names a 1-based row number column. `running` defines cumulative sums including the current row, and
    `totals` defines sums over the whole group; both require non-null inputs. `previous` and `following` define lag
    and lead columns that ignore nulls.
    """

    position: str | None = None
    running: Mapping[str, str] = field(default_factory=dict)
    totals: Mapping[str, str] = field(default_factory=dict)
    previous: Mapping[str, str] = field(default_factory=dict)
    following: Mapping[str, str] = field(default_factory=dict)

    def over(
        self, partition_by: Sequence[str], order_by: Sequence[Column]
    ) -> dict[str, Column]:
        """Return a standard window expression for each output column."""
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return (
            (
                {self.position: F.count("*").over(running_window)}
                if self.position
                else {}
            )
            | {
                name: F.sum(source).over(running_window)
                for name, source in self.running.items()
            }
            | {
                name: F.sum(source).over(full_window)
                for name, source in self.totals.items()
            }
            | {
                name: F.expr(f"lag(`{source}`) IGNORE NULLS").over(window)
                for name, source in self.previous.items()
            }
            | {
                name: F.expr(f"lead(`{source}`) IGNORE NULLS").over(window)
                for name, source in self.following.items()
            }
        )


class OrderedGroups:
    """Rows grouped by the `group` columns and sorted ascending by `order_by`, which should be unique within a group.

    The constructor counts `reference` and, if it is large, samples it to detect skew. It should therefore be cheap to
    read: the input rows if they are materialized, or otherwise their source table.
    """

    def __init__(
        self, reference: DataFrame, group: Sequence[str], order_by: Sequence[Column]
    ):
        self._group = list(group)
        self._slice = [*group, "_slice"]
        self._order = list(order_by)
        self._key = F.struct(
            *[column.alias(f"key_{index}") for index, column in enumerate(order_by)]
        )
        self._partitions = max(
            int(reference.sparkSession.conf.get(setting) or 1)
            for setting in PARTITION_SETTINGS
        )
        self._cuts, self._most_cuts = self._choose_cuts(reference)

    def scan(
        self,
        rows: DataFrame,
        spec: ScanSpec,
        merge: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Add the window columns defined by `spec`.

        `merge` is an optional pre-aggregation within groups, such as deduplication. For unskewed groups it shares the
        window's shuffle. For skewed groups it runs before slicing.
        """
        unskewed = self._whole_groups(rows)
        if merge:
            unskewed = merge(unskewed.repartition(*self._group))
        windowed = unskewed.withColumns(spec.over(self._group, self._order))
        if not self._most_cuts:
            return windowed
        skewed = (
            merge(rows.join(F.broadcast(self._cuts), self._group, "left_semi"))
            if merge
            else rows
        )
        return windowed.unionByName(self._scan_slices(self._sliced(skewed), spec))

    def rows_at(self, rows: DataFrame, positions: Column) -> DataFrame:
        """Return the rows whose 1-based `position` within their group is in the group's `positions` array.

        For skewed groups, only the slices containing a requested position are shuffled and sorted.
        """
        position_spec = ScanSpec(position="position")
        numbered = self._whole_groups(rows).withColumns(
            position_spec.over(self._group, self._order)
        )
        if self._most_cuts:
            sliced = self._sliced(rows)
            offset = F.col("_earlier")
            size = F.col("count")
            matching_slices = (
                sliced.groupBy(*self._slice)
                .count()
                .withColumn(
                    "_earlier",
                    F.sum(size).over(Window.partitionBy(*self._group).orderBy("_slice"))
                    - size,
                )
                .filter(
                    F.exists(
                        positions, lambda position: (position - offset).between(1, size)
                    )
                )
                .drop("count")
            )
            numbered = numbered.unionByName(
                sliced.join(F.broadcast(matching_slices), self._slice)
                .withColumn(
                    "position",
                    offset + position_spec.over(self._slice, self._order)["position"],
                )
                .drop("_slice", "_earlier")
            )
        return numbered.filter(F.array_contains(positions, F.col("position")))

    def by_size(self, rows: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split the rows into unskewed and skewed groups. The second result is None if no group is skewed."""
        skewed = (
            rows.join(F.broadcast(self._cuts), self._group, "left_semi")
            if self._most_cuts
            else None
        )
        return self._whole_groups(rows), skewed

    def _choose_cuts(self, rows: DataFrame) -> tuple[DataFrame | None, int]:
        """Return the slice boundaries of each skewed group, and the maximum number of boundaries in any group.

        The slice count, and therefore the size of the sample and of every broadcast, scales with the number of
        shuffle partitions rather than the row count.
        """
        row_count = rows.count()
        min_slice_rows = int(
            rows.sparkSession.conf.get(
                MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)
            )
        )
        slice_rows = max(
            min_slice_rows, row_count / (SLICES_PER_PARTITION * self._partitions)
        )
        if row_count <= SLICES_PER_PARTITION * slice_rows:
            return None, 0

        sample = rows.sample(min(1.0, SAMPLES_PER_SLICE / slice_rows), 0).select(
            *self._group, self._key.alias("_key")
        )
        stride = min(SAMPLES_PER_SLICE, int(slice_rows))
        # Checkpoint so that downstream jobs and retried tasks all see the same boundaries.
        boundaries = checkpoint_result(
            sample.withColumn(
                "_number",
                F.row_number().over(Window.partitionBy(*self._group).orderBy("_key")),
            )
            .filter(F.col("_number") % stride == 0)
            .groupBy(*self._group)
            .agg(F.sort_array(F.collect_list("_key")).alias("_cuts"))
        )
        return boundaries, boundaries.agg(F.max(F.size("_cuts"))).first()[0] or 0

    def _whole_groups(self, rows: DataFrame) -> DataFrame:
        if not self._most_cuts:
            return rows
        return rows.join(F.broadcast(self._cuts), self._group, "left_anti").select(
            *rows.columns
        )

    def _sliced(self, rows: DataFrame) -> DataFrame:
        """Return the rows of skewed groups, each with its slice index."""
        keyed = rows.join(F.broadcast(self._cuts), self._group).withColumn(
            "_key", self._key
        )
        return with_bin_number(
            keyed, "_slice", F.col("_key"), F.col("_cuts"), self._most_cuts
        ).drop("_key", "_cuts")

    def _scan_slices(self, sliced: DataFrame, spec: ScanSpec) -> DataFrame:
        # Assign each group's slices to partitions round-robin; hash partitioning would distribute them unevenly.
        partition_id = F.pmod(
            F.pmod(F.hash(*self._group), self._partitions) + F.col("_slice"),
            self._partitions,
        )
        local = spec.over([*self._slice, "_task"], self._order)
        carry = F.col("_outside")
        lag_lead_cols = {*spec.previous, *spec.following}

        def apply_carry(name: str) -> Column:
            if name in spec.totals:
                return carry[name]
            return (
                F.coalesce(local[name], carry[name])
                if name in lag_lead_cols
                else local[name] + carry[name]
            )

        return (
            sliced.withColumn("_task", partition_id)
            .repartitionById(self._partitions, "_task")
            .join(F.broadcast(self._carried(sliced, spec)), self._slice)
            .withColumns({name: apply_carry(name) for name in local})
            .drop("_slice", "_task", "_outside")
        )

    def _carried(self, sliced: DataFrame, spec: ScanSpec) -> DataFrame:
        """Return one row per slice with its cross-slice carry: running offsets, group totals and lag/lead values."""
        sums = {name: F.sum(source) for name, source in spec.running.items()}
        if spec.position:
            sums[spec.position] = F.count("*")
        totals = {name: F.sum(source) for name, source in spec.totals.items()}
        lasts = {
            name: F.max_by(source, self._key_if_present(source))
            for name, source in spec.previous.items()
        }
        firsts = {
            name: F.min_by(source, self._key_if_present(source))
            for name, source in spec.following.items()
        }
        per_slice = sliced.groupBy(*self._slice).agg(
            *alias_columns(sums | totals | lasts | firsts)
        )

        running, totals, previous, following = (
            {name: name for name in aggs} for aggs in (sums, totals, lasts, firsts)
        )
        carry_exprs = ScanSpec(None, running, totals, previous, following).over(
            self._group, [F.col("_slice")]
        )
        carry_exprs |= {name: carry_exprs[name] - F.col(name) for name in running}
        return per_slice.select(
            *self._slice, F.struct(*alias_columns(carry_exprs)).alias("_outside")
        )

    def _key_if_present(self, column: str) -> Column:
        return F.when(F.col(column).isNotNull(), self._key)
