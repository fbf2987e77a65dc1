"""Skew-resistant window functions over ordered groups of any size.

A SQL window processes each group in a single task, and a catch-all club or placeholder player can
account for a third of a table. Such hot groups are range-partitioned into consecutive slices. The
window is evaluated per slice, then combined with a carry from the preceding slices, computed from
a small per-slice summary. Without hot groups, this reduces to a regular window.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake.functions.expressions import column_list, exprs, literal, quoted
from pitchlake.operators.joins import join_null_safe, join_lookup
from pitchlake.operators.rows import union_all
from pitchlake.scratch import checkpoint, materialize, materialize_with_count

# A group is hot if its row count exceeds both this and the average shuffle partition size.
MIN_HOT_ROWS = 20_000

_SLICE = "_slice"
_UNSLICED = -1
_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_FULL_PARTITION_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"

# SQL templates that combine a slice-local value with the cross-slice carry, which may be null.
_SUM_WITH_CARRY_SQL = "{own} + coalesce({carried}, 0)"
_MAX_WITH_CARRY_SQL = "greatest({own}, {carried})"
_COALESCE_WITH_CARRY_SQL = "coalesce({carried}, {own})"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and sorted ascending by `order`. Each method adds columns to `rows`.

    Except for `rank`, the sort key must be unique within a group.
    """

    keys: Sequence[str]
    order: Sequence[str]
    sliced: DataFrame
    has_hot_groups: bool

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Self:
        """Materialize the rows, detect hot groups and range-partition those into slices."""
        rows, row_count = materialize_with_count(rows)
        unsliced = rows.withColumn(_SLICE, F.lit(_UNSLICED))
        group_hash = F.expr(f"xxhash64({column_list(keys)})")
        hot_groups = _find_skewed_groups(rows, group_hash, row_count)
        if not hot_groups:
            return cls(keys, order, unsliced, has_hot_groups=False)
        is_hot = group_hash.isin(hot_groups)
        # Range boundaries are sampled, so materialize the slices to keep them stable across reads.
        slices = rows.filter(is_hot).repartitionByRange(*keys, *order)
        slices = materialize(slices.withColumn(_SLICE, F.spark_partition_id()))
        return cls(
            keys,
            order,
            unsliced.filter(~is_hot).unionByName(slices),
            has_hot_groups=True,
        )

    @property
    def rows(self) -> DataFrame:
        """The rows with all columns added so far."""
        return self.sliced.drop(_SLICE)

    def sum(self, **columns: str) -> Self:
        """Sum each expression over the whole group."""
        return self._aggregate(
            "sum",
            columns,
            _COALESCE_WITH_CARRY_SQL,
            _FULL_PARTITION_FRAME,
            _FULL_PARTITION_FRAME,
        )

    def running_sum(self, **columns: str) -> Self:
        """Add each expression's cumulative sum through the current row. Values must be non-null."""
        return self._aggregate(
            "sum", columns, _SUM_WITH_CARRY_SQL, _CUMULATIVE_FRAME, _PRECEDING_FRAME
        )

    def running_max(self, **columns: str) -> Self:
        """Add each expression's maximum non-null value up to and including the current row."""
        return self._aggregate(
            "max", columns, _MAX_WITH_CARRY_SQL, _CUMULATIVE_FRAME, _PRECEDING_FRAME
        )

    def earlier_max(self, **columns: str) -> Self:
        """Add each expression's maximum non-null value before the current row."""
        return self._aggregate(
            "max", columns, _MAX_WITH_CARRY_SQL, _PRECEDING_FRAME, _PRECEDING_FRAME
        )

    def rank(self, name: str) -> Self:
        """Add each row's rank within its group. Ties share a rank and leave a gap after it."""
        result = self._with_columns(
            self.sliced, {name: f"bigint(rank() {self._within_slice()})"}
        )
        if not self.has_hot_groups:
            return result
        slice_sizes = self._per_slice(self._hot_rows(), _size="count(*)")
        carry_exprs = {name: f"sum(_size) {self._across_slices(_PRECEDING_FRAME)}"}
        return result._carry_in(slice_sizes, carry_exprs, _SUM_WITH_CARRY_SQL)

    def preceding(self, name: str, value: str, count: int) -> Self:
        """Collect `value` (never null) from up to `count` preceding rows, oldest first."""
        frame = f"ROWS BETWEEN {count} PRECEDING AND 1 PRECEDING"
        local_sql = f"collect_list({value}) {self._within_slice(frame)}"
        result = self._with_columns(self.sliced, {name: local_sql})
        if not self.has_hot_groups:
            return result
        desc_order = ", ".join(f"{quoted(column)} DESC" for column in self.order)
        reverse_row_number = F.expr(
            f"row_number() {self._within_slice(order=desc_order)}"
        )
        numbered = self._hot_rows().withColumn("_from_end", reverse_row_number)
        tail_sql = f"sort_array(collect_list(struct(_from_end, {value} AS value)), false).value"
        tails = self._per_slice(
            numbered.filter(f"_from_end <= {count}"), _tail=tail_sql
        )
        carry_exprs = {
            name: f"flatten(collect_list(_tail) {self._across_slices(frame)})"
        }
        merged = "concat(coalesce({carried}, array()), {own})"
        return result._carry_in(
            tails, carry_exprs, f"reverse(slice(reverse({merged}), 1, {count}))"
        )

    def trailing_sum(self, name: str, value: str, day: str, days: int) -> Self:
        """Sum `value` per group over a rolling window of `days` days ending on the row's `day`."""
        epoch_day = f"unix_date({quoted(day)})"
        frame = f"RANGE BETWEEN {days - 1} PRECEDING AND CURRENT ROW"
        local_sql = f"sum({value}) {self._within_slice(frame, order=epoch_day)}"
        result = self._with_columns(self.sliced, {name: local_sql})
        if not self.has_hot_groups:
            return result
        # The frame may span many slices, so pre-aggregate hot groups down to one row per day.
        daily = (
            self._hot_rows().groupBy(*self.keys, day).agg(*exprs(_sum=f"sum({value})"))
        )
        window = (
            f"OVER (PARTITION BY {column_list(self.keys)} ORDER BY {epoch_day} {frame})"
        )
        sums = daily.select(*self.keys, day, *exprs(**{name: f"sum(_sum) {window}"}))
        hot = join_lookup(self._hot_rows(), sums, [*self.keys, day], null_safe=True)
        return replace(
            self,
            sliced=result.sliced.filter(f"{_SLICE} = {_UNSLICED}").unionByName(hot),
        )

    def _aggregate(
        self,
        func: str,
        columns: dict[str, str],
        combine_sql: str,
        row_frame: str,
        slice_frame: str,
    ) -> Self:
        """Aggregate over `row_frame` within each slice and over `slice_frame` across slices."""
        aggs = {name: f"{func}({sql})" for name, sql in columns.items()}
        local_exprs = {
            name: f"{agg} {self._within_slice(row_frame)}" for name, agg in aggs.items()
        }
        result = self._with_columns(self.sliced, local_exprs)
        if not self.has_hot_groups:
            return result
        carry_exprs = {
            n: f"{func}({quoted(n)}) {self._across_slices(slice_frame)}"
            for n in columns
        }
        return result._carry_in(
            self._per_slice(self._hot_rows(), **aggs), carry_exprs, combine_sql
        )

    def _carry_in(
        self, summary: DataFrame, carry_exprs: dict[str, str], combine_sql: str
    ) -> Self:
        """Combine slice-local columns with carry values computed from the per-slice summary."""
        aliases = {name: f"_carried_{name}" for name in carry_exprs}
        carries = summary.select(
            *self.keys,
            _SLICE,
            *exprs(**{aliases[name]: sql for name, sql in carry_exprs.items()}),
        )
        # Safe to broadcast: hot groups and range boundaries are each fewer than shuffle partitions.
        joined = join_null_safe(
            self.sliced, F.broadcast(carries), [*self.keys, _SLICE], "left"
        )
        combined = {
            n: combine_sql.format(own=quoted(n), carried=quoted(c))
            for n, c in aliases.items()
        }
        result = self._with_columns(joined, combined)
        return replace(result, sliced=result.sliced.drop(*aliases.values()))

    def _with_columns(self, rows: DataFrame, columns: dict[str, str]) -> Self:
        new_columns = {name: F.expr(sql) for name, sql in columns.items()}
        return replace(self, sliced=rows.withColumns(new_columns))

    def _hot_rows(self) -> DataFrame:
        return self.sliced.filter(f"{_SLICE} != {_UNSLICED}")

    def _per_slice(self, rows: DataFrame, **aggregates: str) -> DataFrame:
        return rows.groupBy(*self.keys, _SLICE).agg(*exprs(**aggregates))

    def _within_slice(self, frame: str = "", order: str = "") -> str:
        keys_sql = column_list([*self.keys, _SLICE])
        return f"OVER (PARTITION BY {keys_sql} ORDER BY {order or column_list(self.order)} {frame})"

    def _across_slices(self, frame: str) -> str:
        return f"OVER (PARTITION BY {column_list(self.keys)} ORDER BY {_SLICE} {frame})"


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _find_skewed_groups(
    rows: DataFrame, group_hash: Column, row_count: int
) -> list[int]:
    """Return the hashes of hot groups, which are always fewer than the shuffle partitions."""
    threshold = max(MIN_HOT_ROWS, row_count // _get_shuffle_partitions(rows))
    if row_count <= threshold:
        return []
    return [
        row[0]
        for row in rows.groupBy(group_hash)
        .count()
        .filter(f"count > {threshold}")
        .collect()
    ]


def as_of_join(
    facts: DataFrame, day: str, history: DataFrame, valid_from: str, key: str
) -> DataFrame:
    """Join each fact to the latest history row for its key dated on or before the fact's `day`.

    `history` must have one row per key and `valid_from` date. Its columns are null for facts that
    predate it. Both sides are unioned into one timeline, so the join never fans out.
    """
    value_cols = [
        valid_from,
        *(name for name in history.columns if name not in (key, valid_from)),
    ]
    history_rows = history.select(
        key,
        *exprs(
            _day=quoted(valid_from),
            _turn="-1L",
            _entry=f"struct({column_list(value_cols)})",
        ),
    )
    fact_rows = facts.select(
        "*", *exprs(_day=quoted(day), _turn="monotonically_increasing_id()")
    )
    timeline = OrderedGroups.of(
        union_all([fact_rows, history_rows]), [key], ["_day", "_turn"]
    )
    enriched = timeline.running_max(_latest="_entry").rows.filter("_turn >= 0")
    return enriched.select(*facts.columns, "_latest.*")


def add_row_numbers(
    rows: DataFrame,
    order: Sequence[Column | str],
    name: str,
    max_partitions: int | None = None,
) -> DataFrame:
    """Sort globally and add consecutive row numbers from 1. Partitions follow the sort order.

    Each partition numbers its rows locally, offset by the row count of the preceding partitions.
    """
    is_capped = max_partitions and max_partitions < _get_shuffle_partitions(rows)
    partition_args = [max_partitions] if is_capped else []
    # Break ties by source partition so that rows with equal sort keys do not skew a single range.
    sorted_df = checkpoint(
        rows.withColumn("_source", F.spark_partition_id())
        .repartitionByRange(*partition_args, *order, "_source")
        .sortWithinPartitions(*order)
        .withColumns(
            {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    ranges = (
        sorted_df.groupBy("_range")
        .agg(*exprs(size="count(*)", first_id="min(_id)"))
        .collect()
    )
    offsets = [0] * (1 + max((row["_range"] for row in ranges), default=0))
    next_row_number = 1
    for partition_id, size, first_id in sorted(ranges):
        offsets[partition_id] = next_row_number - first_id
        next_row_number += size
    return sorted_df.select(
        *exprs(**{name: f"_id + {literal(offsets)}[_range]"}), *rows.columns
    )
