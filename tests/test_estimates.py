"""Approximate and nondeterministic queries stay within their error bounds of the exact result."""

from bisect import bisect_left, bisect_right

from heritally.plans import uploads
from heritally.plans.shared_sql import PAIRS, REGION_NAMES, parse_timestamp_sql
from tests.support import assert_estimates, run_sql

# CSV does not distinguish an empty author from a null one.
CSV_UPLOADS_CTE = (
    "uploads AS (SELECT * REPLACE (nullif(author, '') AS author) FROM main.uploads)"
)

CUMULATIVE_LEADERBOARD_SQL = f"""
{PAIRS}, {REGION_NAMES}
SELECT author, region, region_name, count(DISTINCT monument) AS monuments_pictured, count(*) AS pairs
FROM pairs LEFT JOIN region_names USING (region) GROUP BY ALL
"""


def expected_windowed_leaderboard(
    table_dir: str, arrival_order_expr: str, source_cte: str = CSV_UPLOADS_CTE
):
    """Return the exact windowed leaderboard for uploads arriving in `arrival_order_expr` order."""
    return run_sql(
        table_dir,
        f"""
        WITH {source_cte}, {PAIRS}, {REGION_NAMES},
        arrivals AS (SELECT *, {arrival_order_expr} AS arrival FROM timed),
        marks AS (SELECT arrival AS step, max(ts) - INTERVAL 1 DAY AS mark FROM arrivals GROUP BY arrival),
        closings AS (SELECT window_end, min(step) AS run_no FROM timed JOIN marks ON window_end <= mark GROUP BY 1)
        SELECT window_start, window_end, author, region, region_name,
               count(DISTINCT monument) AS monuments_pictured, count(*) AS pairs, run_no
        FROM arrivals JOIN closings USING (window_end) LEFT JOIN region_names USING (region)
        WHERE arrival <= run_no GROUP BY ALL
        """,
    )


def assert_sorted_descending(leaderboard_df):
    counts = [row.monuments_pictured for row in leaderboard_df.collect()]
    assert counts == sorted(counts, reverse=True)


def test_running_totals(spark, table_dir):
    exact_sql = f"""
    WITH {PAIRS},
    cells AS (SELECT region, window_start FROM timed UNION SELECT NULL, window_start FROM timed)
    SELECT c.region, c.window_start, count(*) AS pairs_so_far, count(DISTINCT monument) AS monuments_so_far,
           count(DISTINCT author) AS authors_so_far
    FROM cells c JOIN timed t ON t.window_start <= c.window_start AND t.region = coalesce(c.region, t.region)
    GROUP BY ALL
    """
    result_df = uploads.running_totals_from_summaries(spark, table_dir)
    assert_estimates(
        result_df, run_sql(table_dir, exact_sql), "monuments_so_far", "authors_so_far"
    )


def test_capture_lag_quantiles(spark, table_dir):
    exact_sql = f"""
    WITH times AS (SELECT {parse_timestamp_sql("upload_date")} AS uploaded, {parse_timestamp_sql("exif_date")} AS taken FROM uploads)
    SELECT year(uploaded), list_sort(list((epoch_us(uploaded) - epoch_us(taken)) // 1000000))
    FROM times WHERE taken <= uploaded GROUP BY ALL
    """
    lags_by_year = dict(run_sql(table_dir, exact_sql).fetchall())
    result_rows = uploads.capture_lag_quantiles(spark, table_dir).collect()

    assert sorted(row.contest_year for row in result_rows) == sorted(lags_by_year)
    for row in result_rows:
        lags = lags_by_year[row.contest_year]
        rank_tolerance = 0.005 * row.upload_rows + 1
        assert row.upload_rows == len(lags)
        for quantile, lag in (
            (0.5, row.lag_p50),
            (0.9, row.lag_p90),
            (0.99, row.lag_p99),
        ):
            assert lag in lags
            assert (
                bisect_left(lags, lag) + 1 - rank_tolerance
                <= quantile * len(lags)
                <= bisect_right(lags, lag) + rank_tolerance
            )
