"""Skew-tolerant ranking, row numbering, lag/lead and ordered text concatenation within groups.

A window function sorts each group in a single task, and ranking all students makes them one group.
Group sizes are therefore checked first. If any exceeds ``spark.rollbook.maxGroupRows`` rows, the
data is range-partitioned into evenly sized slices. The window is evaluated per slice, and the
results are then adjusted using aggregates from the group's other slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_first,
    asc_nulls_last,
    broadcast,
    coalesce,
    collect_list,
    count,
    explode,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    rank,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)

from rollbook.functions.columns import named
from rollbook.functions.statuses import sum_columns
from rollbook.operators.joins import lookup_join
from rollbook.session import max_group_rows, shuffle_partitions
from rollbook.sources.folders import stage

# _WHOLE is a constant column, used as the grouping key when the entire table is one group.
_WHOLE, _SLICE = "_whole", "_slice"

SortDirection = Callable[[Column], Column]
Renderer = Callable[[Column], Column]


@dataclass(frozen=True)
class OrderedRows:
    """Rows ordered within groups. Build with :func:`order_within_groups`; unwrap with ``rows()``."""

    _rows: DataFrame
    _group: tuple[str, ...]
    _order: tuple[Column, ...]
    _is_sliced: bool = False

    def rows(self) -> DataFrame:
        return self._rows.drop(_WHOLE, _SLICE)

    def where(self, condition: Column) -> OrderedRows:
        return replace(self, _rows=self._rows.where(condition))

    def row_number(self, name: str, copies: str | None = None) -> OrderedRows:
        """Number each group's rows from 1. Each row advances the count by ``copies``, if given."""
        weight = F.col(copies) if copies else lit(1)

        def sum_preceding(value: Column, window: WindowSpec) -> Column:
            return F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))

        df = self._carry(self._rows, F.sum(weight), sum_preceding)
        offsets = (sum_preceding(weight, self._in_slice()), F.col("_carried"))
        return self._add(
            df, name, 1 + sum(coalesce(offset, lit(0)) for offset in offsets)
        )

    def previous(self, name: str, value: Column) -> OrderedRows:
        """Add the previous row's ``value``, or null. Requires non-null values and no sort ties."""
        return self._neighbour(name, value, lag, max_by)

    def following(self, name: str, value: Column) -> OrderedRows:
        """Add the next row's ``value``, or null. Requires non-null values and no sort ties."""
        return self._neighbour(name, value, lead, min_by)

    def _neighbour(
        self, name: str, value: Column, offset_fn: Callable, boundary_agg: Callable
    ) -> OrderedRows:
        numbered = self._rows.withColumn(
            "_place", F.row_number().over(self._in_slice())
        )
        df = self._carry(
            numbered,
            boundary_agg(value, "_place"),
            lambda col, window: offset_fn(col).over(window),
        )
        return self._add(
            df, name, coalesce(offset_fn(value).over(self._in_slice()), "_carried")
        )

    def _carry(
        self,
        df: DataFrame,
        agg_expr: Column,
        window_fn: Callable[[Column, WindowSpec], Column],
    ) -> DataFrame:
        """Add ``_carried`` by applying ``window_fn`` to each group's per-slice aggregates."""
        if not self._is_sliced:
            return self._rows.withColumn("_carried", lit(None))
        keys = [*self._group, _SLICE]
        window = Window.partitionBy(*self._group).orderBy(_SLICE)
        slice_aggs = df.groupBy(keys).agg(agg_expr.alias("_summary"))
        carry_values = slice_aggs.select(
            *keys, window_fn(F.col("_summary"), window).alias("_carried")
        )
        # Safe to broadcast: only one group can span a boundary, so there is at most one row per slice.
        carry_lookup = broadcast(carry_values.where(F.col("_carried").isNotNull()))
        return lookup_join(self._rows, carry_lookup, keys, "left", nullable=self._group)

    def _in_slice(self) -> WindowSpec:
        return Window.partitionBy(*self._group, _SLICE).orderBy(*self._order)

    def _add(self, df: DataFrame, name: str, value: Column) -> OrderedRows:
        return replace(self, _rows=df.withColumn(name, value).drop("_carried"))

    def _large_groups(self) -> DataFrame:
        limit = max_group_rows(self._rows.sparkSession)
        sizes = self._rows.groupBy(*self._group).agg(count("*").alias("_rows"))
        return sizes.where(F.col("_rows") > limit).drop("_rows")

    def _has_large_group(self) -> bool:
        return not self._large_groups().isEmpty()

    def _sliced(self) -> OrderedRows:
        # Salting lets tied sort keys span slices. The salt is deterministic across task retries.
        salt = xxhash64("_metadata.file_name", "_metadata.row_index")
        partitioned = (
            self._rows.withColumn(_SLICE, salt)
            .repartitionByRange(*self._group, *self._order, _SLICE)
            .withColumn(_SLICE, spark_partition_id())
        )
        # Spark picks range boundaries by sampling. Staging keeps them consistent for all readers.
        return replace(self, _rows=stage(partitioned), _is_sliced=True)


def _order_unsliced(
    df: DataFrame,
    order_by: Sequence[str],
    within: Sequence[str],
    direction: SortDirection,
) -> OrderedRows:
    staged = stage(df.withColumns({_WHOLE: lit(0), _SLICE: lit(0)}))
    return OrderedRows(
        staged, tuple(within) or (_WHOLE,), tuple(direction(named(c)) for c in order_by)
    )


def order_within_groups(
    df: DataFrame,
    order_by: Sequence[str],
    within: Sequence[str] = (),
    direction: SortDirection = asc_nulls_last,
) -> OrderedRows:
    """Order rows by ``order_by`` in each ``within`` group, or globally if ``within`` is empty."""
    unsliced = _order_unsliced(df, order_by, within, direction)
    return unsliced._sliced() if unsliced._has_large_group() else unsliced


def order_in_slices(
    df: DataFrame, order_by: Sequence[str], within: Sequence[str] = ()
) -> OrderedRows:
    """Like :func:`order_within_groups`, but skip the size check for groups expected to be large."""
    return _order_unsliced(df, order_by, within, asc_nulls_last)._sliced()


def with_rank(
    df: DataFrame,
    name: str,
    order_by: Sequence[str],
    within: Sequence[str] = (),
    direction: SortDirection = asc_nulls_last,
) -> DataFrame:
    """Add each row's rank in its group: 1 plus the number of rows that sort strictly earlier.

    If any group is oversized, only the distinct sort keys are sorted, weighted by their row counts.
    """
    unsliced = _order_unsliced(df, order_by, within, direction)
    if not unsliced._has_large_group():
        return unsliced._add(
            unsliced._rows, name, rank().over(unsliced._in_slice()).cast("long")
        ).rows()
    keys = [*reversed(order_by), *within]
    key_counts = (
        unsliced.rows().groupBy(*map(named, keys)).agg(count("*").alias("_tied"))
    )
    ranks = order_within_groups(key_counts, order_by, within, direction).row_number(
        name, copies="_tied"
    )
    return lookup_join(unsliced.rows(), ranks.rows().drop("_tied"), keys, nullable=keys)


def expand_copies(df: DataFrame, number_col: str, copies: str) -> DataFrame:
    """Explode each row into ``copies`` rows, incrementing ``number_col`` for each.

    Only rows whose count exceeds the group size limit are split into chunks and repartitioned.
    """
    spark = df.sparkSession
    last_number = F.col("_last")
    chunk_size = lit(max_group_rows(spark)).cast("long")
    ranges = df.withColumn("_last", F.col(number_col) + F.col(copies) - 1)
    is_oversized = F.col(copies) > chunk_size
    chunks = (
        ranges.where(is_oversized)
        .withColumn(number_col, explode(sequence(number_col, last_number, chunk_size)))
        .repartition(shuffle_partitions(spark), *map(named, df.columns))
    )
    row_numbers = explode(
        sequence(number_col, least(last_number, F.col(number_col) + chunk_size - 1))
    )
    return (
        ranges.where(~is_oversized)
        .unionByName(chunks)
        .withColumn(number_col, row_numbers)
        .drop("_last", copies)
    )


def _concat_ordered_text(
    df: DataFrame,
    order_by: Sequence[str],
    within: Sequence[str],
    sum_cols: Sequence[str],
    render: Renderer | None = None,
) -> DataFrame:
    ordered = sort_array(
        collect_list(struct(*order_by) if render else struct(*order_by, "text"))
    )
    texts = transform(ordered, render) if render else ordered["text"]
    return df.groupBy(*within).agg(
        array_join(texts, "").alias("text"), *sum_columns(*sum_cols)
    )


def concat_text_chunks(
    df: DataFrame,
    order_by: Sequence[str],
    within: Sequence[str],
    sum_cols: Sequence[str] = (),
    render: Renderer | None = None,
) -> DataFrame:
    """Concatenate each group's ``text``, sorted by ``order_by`` nulls first, and sum ``sum_cols``.

    Oversized groups are split across tasks, each producing a chunk numbered by ``piece``. Other
    groups are shuffled once and produce chunk 0. With ``render``, the input needs no ``text``
    column: it is rendered after the shuffle from a struct of the ``order_by`` columns.
    """
    unsliced = _order_unsliced(df, order_by, within, asc_nulls_first)
    chunks = unsliced._rows
    if unsliced._has_large_group():
        large_groups = stage(unsliced._large_groups())
        keys = unsliced._group
        large_group_rows = lookup_join(
            chunks, large_groups, keys, "left_semi", nullable=keys
        )
        small_group_rows = lookup_join(
            chunks, large_groups, keys, "left_anti", nullable=keys
        )
        sliced = _order_unsliced(
            large_group_rows, order_by, within, asc_nulls_first
        )._sliced()
        chunks = small_group_rows.unionByName(sliced._rows)
    chunks = chunks.withColumn("piece", F.col(_SLICE))
    return _concat_ordered_text(chunks, order_by, [*within, "piece"], sum_cols, render)


def merge_text_chunks(
    chunks: DataFrame, within: Sequence[str], sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Merge :func:`concat_text_chunks` output into one row per group.

    This is the only step that holds all of an oversized group's text in a single task.
    """
    return _concat_ordered_text(chunks, ["piece"], within, sum_cols)
