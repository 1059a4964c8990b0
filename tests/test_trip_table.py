"""Congestion from kept trip tables: against SQL, under corrected files, and in what it reads."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows
from gridpulse.plans import jobs, trip_table
from gridpulse.session import fresh_dir
from gridpulse.sources.tables import TRIP_TEXT_COLUMNS, read_trip_rows


@pytest.mark.parametrize(
    ("module", "name"), [(trip_table, "trip_table_congestion_job"), (trip_table, "monthly_congestion_job"), (jobs, "heat_map_migration_job")]
)
def test_matches_sql(spark, sf_small, duck_small, module, name):
    assert assert_same_rows(getattr(module, f"{name}_query")(spark, sf_small), duck_small, getattr(module, f"{name.upper()}_SQL")) > 0


def trip(pickup: str, dropoff: str) -> str:
    """A made-up trip within one cell. A trip that ends where it began has no route."""
    return f"{pickup},{dropoff},-73.9925,40.7510,-73.9915,40.7515,1,0.5"


def write_export(folder, name: str, *trips: str) -> None:
    (folder / name).write_text("\n".join([",".join(TRIP_TEXT_COLUMNS), *trips]) + "\n")


def test_corrected_file_changes_only_its_own_months(spark, tmp_path):
    exports, table = tmp_path / "exports", str(tmp_path / "table")
    exports.mkdir()
    write_export(exports, "jan.csv", trip("2015-01-05 10:00:00", "2015-01-05 10:01:40"), trip("2015-02-01 10:00:00", "2015-02-01 10:05:00"))
    write_export(exports, "next.csv", trip("2016-01-05 10:00:00", "2016-01-05 10:03:20"), trip("2016-01-31 23:59:00", "2016-02-01 00:01:00"))

    def rows() -> dict:
        found = trip_table.monthly_congestion_job(spark, str(exports), table).collect()
        return {str(r["month"]): (r["avg_block_time"], r["n_trips"], r["year_ago_avg"]) for r in found}

    def loads() -> dict:
        return {str(r["month"]): r["load"] for r in trip_table._newest(spark.read.parquet(f"{table}/loads"), "month").collect()}

    assert rows() == {"2015-01-01": (100.0, 1, None), "2015-02-01": (300.0, 1, None), "2016-01-01": (200.0, 1, 100.0)}
    before = loads()
    assert rows() and loads() == before
    write_export(exports, "jan.csv", trip("2015-01-05 10:00:00", "2015-01-05 10:00:50"), trip("2015-01-06 10:00:00", "2015-01-06 10:01:10"))
    assert rows() == {"2015-01-01": (60.0, 2, None), "2016-01-01": (200.0, 1, 60.0)}
    after = loads()
    assert after["2016-01-01"] == before["2016-01-01"] and after["2015-01-01"] > before["2015-01-01"]


def test_a_question_about_one_month_reads_one_month(spark, sf_small):
    root = fresh_dir(spark, "pruned")
    paths = jobs.IngestPaths(table=f"{root}/trips", quarantine=f"{root}/quarantine")
    jobs.trip_csv_ingest(spark, jobs._trip_rows_path(sf_small), paths, "parquet")
    trips = trip_table.period_trips(spark, paths.table, [("2015-03-01", "2015-04-01")])
    assert "pickup_month" in trips._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: [")[1].split("]")[0]
    files = trips.inputFiles()
    assert files and trips.count() > 0


def test_number_of_spark_jobs_does_not_depend_on_the_number_of_files(spark, tmp_path):
    for i in range(60):
        write_export(tmp_path, f"{i}.csv", trip("2015-01-05 10:00:00", "2015-01-05 10:01:40"))
    spark.sparkContext.setJobGroup("headers", "reading headers")
    rows = read_trip_rows(spark, str(tmp_path))
    jobs_run = len(spark.sparkContext.statusTracker().getJobIdsForGroup("headers"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert rows.count() == 60
    assert jobs_run < 10
