"""Tests comparing approximate aggregations with exact results."""

import pytest

from forgelens.jobs.reach_sketches import write_sketches
from forgelens.plans.estimates import rolling_reach
from forgelens.queries import estimates
from forgelens.queries.common_sql import with_common_ctes
from tests.builders import event, create_df, march, values
from tests.comparison import run_sql


@pytest.fixture(params=["large", "messy"])
def folder(request):
    return request.getfixturevalue(request.param)


def run_reference_sql(sql, data_dir):
    rows = run_sql(with_common_ctes(sql), data_dir).to_pylist()
    return sorted(tuple(row.values()) for row in rows)


def assert_counts_are_close(result_df, expected_rows, num_exact_cols):
    for actual, expected in zip(
        values(result_df, *result_df.columns), expected_rows, strict=True
    ):
        assert actual[:num_exact_cols] == expected[:num_exact_cols]
        assert actual[num_exact_cols:] == pytest.approx(
            expected[num_exact_cols:], rel=0.05, abs=2
        )


def test_monthly_volume(spark, folder):
    sql = """
        SELECT date_trunc('month', created_at)::DATE, count(*), count(DISTINCT event_id),
               count(DISTINCT actor_login), count(DISTINCT repo_name)
        FROM typed WHERE created_at IS NOT NULL GROUP BY 1
    """
    result_df = estimates.approx_monthly_volume(spark, folder)
    assert_counts_are_close(result_df, run_reference_sql(sql, folder), 2)


def test_rolling_reach(spark, folder):
    sql = """
        SELECT day + age, contributor_type,
               count(DISTINCT actor_login) FILTER (age < 7),
               count(DISTINCT repo_name) FILTER (age < 7),
               count(DISTINCT actor_login), count(DISTINCT repo_name)
        FROM (SELECT *, unnest(range(30))::INT AS age FROM signed) GROUP BY 1, 2 HAVING min(age) = 0
    """
    result_df = estimates.approx_rolling_reach(spark, folder)
    assert_counts_are_close(result_df, run_reference_sql(sql, folder), 2)


def test_sketches_can_be_recomputed_for_single_day(spark, warehouse):
    rows = [event(march(1)), event(march(8), actor_login="")]
    write_sketches(warehouse, create_df(spark, rows))
    backfill_rows = [rows[0], event(march(1), actor_login="tom")]
    sketches = write_sketches(warehouse, create_df(spark, backfill_rows), [march(1)])
    actual = values(
        rolling_reach(sketches.read()), "contributors_30d", "contributors_7d"
    )
    assert actual == [(2, 2), (3, 1)]


def test_heavy_hitters(spark, folder):
    sql = """
        SELECT kind, name, count(*)
        FROM (SELECT unnest(['repo', 'actor']) AS kind, unnest([repo_name, actor_login]) AS name
              FROM raw)
        WHERE name IS NOT NULL GROUP BY ALL
    """
    exact_counts = {
        (kind, name): count for kind, name, count in run_reference_sql(sql, folder)
    }
    ((total_rows,),) = run_reference_sql("SELECT count(*) FROM raw", folder)
    heavy_hitters = estimates.approx_heavy_hitters(spark, folder).collect()
    approx_counts = {(kind, name): count for kind, name, count in heavy_hitters}
    assert (
        approx_counts.keys()
        >= {key for key, count in exact_counts.items() if count >= 0.005 * total_rows}
        != set()
    )
    for key, count in approx_counts.items():
        assert exact_counts[key] >= 0.004 * total_rows
        assert count == pytest.approx(exact_counts[key], abs=0.001 * total_rows)


def test_score_quantiles(spark, folder):
    sql = """
        SELECT week_start, list(score ORDER BY score)
        FROM (SELECT week_start, repo_name, sum(points)::BIGINT AS score FROM named GROUP BY ALL)
        GROUP BY 1
    """
    actual = sorted(estimates.approx_score_quantiles(spark, folder).collect())
    for row, (week, scores) in zip(actual, run_reference_sql(sql, folder), strict=True):
        count = len(scores)
        assert (row.week_start, row.repos) == (week, count)
        for q, estimate in {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}.items():
            within_tolerance = {
                s
                for rank, s in enumerate(scores, 1)
                if abs(rank - q * count) <= 0.002 * count + 1
            }
            assert estimate in within_tolerance
