"""Each job against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from tripweave.plans import core, reports, reference_sql, runs
from tests.compare import norm_rows, same_rows, spark_rows

JOBS = {**{n: getattr(core, n) for n in dir(core)}, **{n: getattr(reports, n) for n in dir(reports)},
        **{n: getattr(runs, n) for n in dir(runs)}}
TABLES = ["admin_moves", "tile_moves", "population_points", "district_shapes", "city_catalog",
          "city_centres", "pings"]
# The whole runs write many partitions; they are compared on one folder only.
SLOW = {"mobility_batch_run", "mobility_incremental_refresh", "merge_trip_partitions",
        "publish_dashboard_tables", "ingest_admin_moves", "ingest_tile_moves"}


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return norm_rows(con.execute(sql).fetchall())


def folders(root: str) -> list[str]:
    return [f for f in (os.path.join(root, "odd"), os.path.join(root, "sf0.001")) if os.path.isdir(f)]


@pytest.mark.parametrize("name", sorted(reference_sql.ALL))
def test_job_matches_reference_sql(spark, tables_root, name):
    chosen = folders(tables_root)
    if name in SLOW:
        chosen = chosen[:1]
    for folder in chosen:
        got = spark_rows(JOBS[name](spark, folder))
        want = duck_rows(folder, reference_sql.ALL[name])
        problem = same_rows(got, want)
        assert problem is None, f"{name} on {folder}: {problem}"
