"""Tests for skew-resistant operators against naive versions. One hot key has a third of the rows."""

import random
import statistics
from collections import defaultdict
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
)

from forgelens.operators.joins import skew_join, find_new_rows
from forgelens.operators.ranking import exact_median, row_numbers
from forgelens.operators.sequences import merge_spans, find_value_runs, with_next_time
from forgelens.operators.windows import with_rolling_day_sums, with_rolling_row_sums
from tests.builders import parse_utc, create_df, march, values
from tests.comparison import assert_same_rows

pytestmark = pytest.mark.usefixtures("as_if_large")

rng = random.Random(1)
ROWS = [
    {
        "key": "hot" if rng.random() < 1 / 3 else f"k{rng.randrange(60)}",
        "id": n,
        "day": march(rng.randint(1, 20)),
        "time": parse_utc("2024-03-01") + timedelta(minutes=5 * rng.randrange(60)),
        "amount": rng.choice([0, 1, 1, 2, 1000, 1001, 10**12]),
        "name": rng.choice("aaab"),
    }
    for n in range(400)
]


@pytest.fixture(scope="module")
def rows(spark):
    schema = (
        "key string, id bigint, day date, time timestamp, amount bigint, name string"
    )
    return create_df(spark, ROWS, schema)


def group_by_key(sort_key):
    groups = defaultdict(list)
    for row in sorted(ROWS, key=sort_key):
        groups[row["key"]].append(row)
    return groups


def test_row_numbers(rows):
    order_by = [desc("amount"), "id"]
    expected = (
        row_number().over(Window.partitionBy("key").orderBy(*order_by)).cast("bigint")
    )
    assert_same_rows(
        row_numbers(rows, ["key"], order_by, "n"), rows.withColumn("n", expected)
    )


@pytest.mark.parametrize("rows_per_task", [2, 25, 1000])
def test_rolling_row_sums(rows, rows_per_task):
    window = Window.partitionBy("key").orderBy("day", "id").rowsBetween(-6, 0)
    df = with_rolling_row_sums(
        rows, ["key"], ["day", "id"], 7, {"sum": "amount"}, rows_per_task
    )
    assert_same_rows(df, rows.withColumn("sum", F.sum("amount").over(window)))


@pytest.mark.parametrize("rows_per_task", [2, 1000])
def test_rolling_day_sums(rows, rows_per_task):
    def sum_trailing_week(row):
        same_key = (other for other in ROWS if other["key"] == row["key"])
        return sum(
            o["amount"] for o in same_key if 0 <= (row["day"] - o["day"]).days < 7
        )

    df = with_rolling_day_sums(
        rows, ["key"], "day", 7, {"sum": "amount"}, rows_per_task
    )
    assert values(df, "id", "sum") == [
        (row["id"], sum_trailing_week(row)) for row in ROWS
    ]


def test_exact_median(rows):
    expected = [
        (key, len(group), statistics.median(row["amount"] for row in group))
        for key, group in group_by_key(lambda row: row["key"]).items()
    ]
    assert (
        values(exact_median(rows, ["key"], "amount"), "key", "count", "median")
        == expected
    )


def test_find_value_runs(spark, rows):
    expected = []
    for key, group in group_by_key(lambda row: (row["time"], row["id"])).items():
        runs = [list(run) for _, run in groupby(group, lambda row: row["name"])]
        starts = [run[0]["time"] for run in runs] + [None]
        for n, run in enumerate(runs):
            expected.append(
                (key, n + 1, run[0]["name"], starts[n], starts[n + 1], len(run))
            )
    result_df = find_value_runs(rows, "key", "name", "time", "id")
    assert_same_rows(result_df, create_df(spark, expected, result_df.schema))


def test_with_next_time(spark, rows):
    def find_next_time(row):
        candidates = (
            o["time"] for o in ROWS if o["key"] == row["key"] and o["name"] == "b"
        )
        return min((time for time in candidates if time > row["time"]), default=None)

    result_df = with_next_time(rows, rows.where("name = 'b'"), ["key"], "time", "next")
    expected = [row | {"next": find_next_time(row)} for row in ROWS]
    assert_same_rows(result_df, create_df(spark, expected, result_df.schema))


def test_merge_spans_gap_threshold_is_inclusive(spark):
    times = [("10:00", "10:05"), ("10:35", "10:40"), ("11:10:00.000001", "11:20")]
    spans = [
        ("a", *(parse_utc(f"2024-03-01 {time}") for time in span), 1) for span in times
    ]
    spans_df = create_df(
        spark, spans, "key string, first_at timestamp, last_at timestamp, n long"
    )
    assert values(
        merge_spans(spans_df, ["key"], timedelta(minutes=30), ["n"]), "n"
    ) == [1, 2]


def test_find_new_rows_treats_nulls_as_equal(spark):
    incoming_df = create_df(
        spark, [(1, None), (2, None), (2, None), (None, 1)], "a int, b int"
    )
    existing_df = create_df(spark, [(1, None), (3, 3)], "a int, b int")
    assert values(find_new_rows(incoming_df, existing_df), "a", "b") == [
        (None, 1),
        (2, None),
    ]


def test_skew_join_splits_hot_key_when_joined_to_own_aggregate(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    facts_df = session.range(60_000, numPartitions=12).select(
        key.alias("key"), xxhash64("id")
    )
    joined_df = skew_join(facts_df, facts_df.groupBy("key").count(), "key")
    joined_pdf = joined_df.withColumn("task", spark_partition_id()).toPandas()
    assert len(joined_pdf) == 60_000
    assert joined_pdf[joined_pdf.key == 0].task.value_counts().max() < 6_000
