"""Test that sliced window functions match native Spark windows regardless of slice boundaries."""

from __future__ import annotations

import random
from itertools import count

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    col,
    desc,
    lag,
    lead,
    rank,
    row_number,
)

from rollbook.operators.sequences import expand_copies, order_within_groups, with_rank
from rollbook.session import MAX_GROUP_ROWS_CONF
from tests.support import assert_same_table, create_df, collect_rows


@pytest.fixture(scope="module", params=["spark", "spark_at_scale"])
def rows(request):
    choice = random.Random(3).choice
    values = [
        (
            n,
            choice(["hot"] * 7 + ["a", "z", None]),
            choice([5] * 6 + [1, 9, None]),
            choice(["x", "x", "y", None]),
        )
        for n in range(400)
    ]
    return create_df(
        request.getfixturevalue(request.param),
        values,
        "id int, g string, a int, b string",
    )


@pytest.mark.parametrize(
    ("within", "direction"),
    [([], desc), (["g"], asc_nulls_last), (["g"], asc_nulls_first)],
)
def test_rank_matches_native_rank_with_many_ties(rows, within, direction):
    native_rank = rank().over(
        Window.partitionBy(*within).orderBy(direction("a"), direction("b"))
    )
    ranked_df = with_rank(rows, "rank", ["a", "b"], within, direction)
    assert_same_table(ranked_df, rows.withColumn("rank", native_rank.cast("long")))


def test_tied_rows_get_consecutive_numbers(rows):
    native_row_number = row_number().over(
        Window.partitionBy("g").orderBy(asc_nulls_last("a"))
    )
    tied_df = rows.select("g", "a")
    numbered_df = order_within_groups(tied_df, ["a"], ["g"]).row_number("n").rows()
    assert_same_table(
        numbered_df, tied_df.withColumn("n", native_row_number.cast("long"))
    )


def test_lag_and_lead_skip_slices_emptied_by_filter(rows):
    predicate = ~col("id").between(40, 360)
    window = Window.partitionBy("g").orderBy(desc("id"))
    ordered = order_within_groups(rows, ["id"], ["g"], desc).where(predicate)
    actual_df = (
        ordered.previous("before", col("id")).following("after", col("id")).rows()
    )
    native_cols = {"before": lag("id").over(window), "after": lead("id").over(window)}
    assert_same_table(actual_df, rows.where(predicate).withColumns(native_cols))


def test_expand_copies_handles_any_run_length(spark):
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS_CONF, "3")
    runs_df = create_df(
        session,
        [("a", 1, 1), ("b", 2, 3), ("c", 5, 7)],
        "key string, n bigint, copies bigint",
    )
    assert sorted(collect_rows(expand_copies(runs_df, "n", "copies"))) == list(
        zip("abbbccccccc", count(1))
    )
