"""Batch jobs with outputs against their DuckDB statements, plus the reload rule of the trip load."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows
from gridpulse.plans import jobs, market
from gridpulse.session import fresh_dir

CHECKED = [
    "heat_fragments_query",
    "batch_congestion_heat_job_query",
    "calendar_congestion_heat_job_query",
    "trip_csv_ingest_query",
]


@pytest.mark.parametrize("name", CHECKED)
def test_matches_sql(spark, sf_small, duck_small, name):
    sql = getattr(jobs, name.removesuffix("_query").upper() + "_SQL")
    assert assert_same_rows(getattr(jobs, name)(spark, sf_small), duck_small, sql) > 0


def test_flow_vs_congestion_matches_sql(spark, sf_small, duck_small):
    assert assert_same_rows(market.flow_vs_congestion(spark, sf_small), duck_small, market.FLOW_VS_CONGESTION_SQL) > 0


def test_reloading_a_file_replaces_its_rows(spark, sf_small):
    root = fresh_dir(spark, "ingest-reload")
    paths = jobs.IngestPaths(table=f"{root}/trips", quarantine=f"{root}/quarantine")
    source = jobs._trip_rows_path(sf_small)
    first = {r.source_file: (r.n_loaded, r.n_quarantined) for r in jobs.trip_csv_ingest(spark, source, paths, "parquet").collect()}
    again = {r.source_file: (r.n_loaded, r.n_quarantined) for r in jobs.trip_csv_ingest(spark, source, paths, "parquet").collect()}
    assert first and first == again
    assert jobs.read_ingested(spark, paths.table).count() == sum(n for n, _ in first.values())


def test_heat_job_refuses_an_existing_output(spark, sf_small):
    out = fresh_dir(spark, "heat-job")
    source = jobs._trip_rows_path(sf_small)
    jobs.batch_congestion_heat_job(spark, source, "2015-01-01", "2016-01-01", 300.0, out, fmt="parquet")
    with pytest.raises(FileExistsError):
        jobs.batch_congestion_heat_job(spark, source, "2015-01-01", "2016-01-01", 300.0, out, fmt="parquet")
