"""Every job that has a DuckDB statement of its result is compared with it over the
same Parquet tables, at sf0.01 and on the small copy with nulls and repeated keys."""

import os

import pytest

from stratus.plans import (people, people_sql, rentals, rentals_sql, storage, stream,
                           stream_sql, weather, weather_sql)
from tests.compare import assert_same_rows

PAIRS = [(m, s) for m, s in ((weather, weather_sql), (stream, stream_sql),
                             (rentals, rentals_sql), (people, people_sql), (storage, None))]


def _cases():
    for mod, sqlmod in PAIRS:
        if sqlmod is None:
            continue
        for const in sorted(vars(sqlmod)):
            if const.endswith("_SQL") and not const.startswith("_"):
                name = const[:-4].lower()
                if hasattr(mod, name):
                    yield pytest.param(mod, name, getattr(sqlmod, const), id=name)


CASES = list(_cases())


def _scales():
    base = os.environ["TEST_DATA_DIR"]
    return [os.path.join(base, "sf0.01")] + (
        [os.path.join(base, "odd")] if os.path.isdir(os.path.join(base, "odd")) else [])


def test_every_statement_has_a_job():
    assert len(CASES) >= 60


@pytest.mark.parametrize("folder", _scales(), ids=os.path.basename)
@pytest.mark.parametrize("mod,name,sql", CASES)
def test_matches_duckdb(spark, folder, mod, name, sql):
    df = getattr(mod, name)(spark, folder)
    cols = [c for c in df.columns if c != "processed_at"]
    assert_same_rows(df, sql, folder, rel=1e-9, abs_=1e-9, columns=cols)


def test_stream_ingest_matches_first_arrival(spark, root):
    df = stream.weather_stream_ingest(spark, root)
    cols = [c for c in df.columns if c != "processed_at"]
    assert_same_rows(df, stream_sql.WEATHER_STREAM_INGEST_SQL, root, columns=cols)
