"""Physical plans: pushdown and pruning reach the scans, fixed-size dimensions are
broadcast, rank filters become per-task group limits, and no job runs Python code
on the executors."""

import contextlib
import io

import pytest

from stratus.plans import people, rentals, stream, weather

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


JOBS = [weather.weather_readings, weather.daily_weather_rollup, weather.temperature_box_stats,
        weather.most_common_condition, weather.reading_constraint_violations,
        stream.sliding_city_stats, stream.weather_stream_windows, stream.temperature_anomalies,
        rentals.customer_film_spend, rentals.top_customers_per_country, rentals.genre_trends,
        people.shared_birthdays, people.people_profile]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_on_executors(spark, root, job):
    text = plan(job(spark, root))
    assert not any(node in text for node in PYTHON_NODES)


def test_series_filter_pushed_to_scan(spark, root):
    text = plan(weather.city_daily_series(spark, root))
    assert "PushedFilters: [IsNotNull(city), EqualTo(city,Varunagar)]" in text


def test_rollup_reads_only_needed_columns(spark, root):
    text = plan(weather.daily_weather_rollup(spark, root))
    scan = [line for line in text.splitlines() if line.strip().startswith("ReadSchema")][0]
    assert "payload" in scan and "error" not in scan and "city_id" not in scan


def test_dimensions_are_broadcast(spark, root):
    text = plan(rentals.rental_detail(spark, root))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_rank_filter_limits_groups_before_shuffle(spark, root):
    text = plan(rentals.top_customers_per_country(spark, root))
    assert "WindowGroupLimit" in text


def test_first_write_wins_combines_before_shuffle(spark, root):
    text = plan(weather.weather_readings(spark, root))
    assert "partial_min" in text
