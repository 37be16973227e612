"""Helpers for comparing Spark results with each query's reference SQL."""

import inspect
import math
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from fillscope.queries.catalogue import QUERIES

_SPARK_TYPES = {
    "VARCHAR": "string",
    "TIMESTAMP": "timestamp_ntz",
    "DATE": "date",
    "DOUBLE": "double",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "BOOLEAN": "boolean",
}

REFERENCE_SQL = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


def connect_duckdb(folder: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the dataset."""
    conn = duckdb.connect()
    for table_path in Path(folder).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        conn.read_parquet(str(file_pattern)).create_view(table_path.stem)
    return conn


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including scan details."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


def count_scanned_rows(df: DataFrame) -> int:
    """Execute a shuffle-free DataFrame and sum ``numOutputRows`` across its scans."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    scan_metrics = (scans.apply(i).metrics() for i in range(scans.size()))
    return sum(metrics.apply("numOutputRows").value() for metrics in scan_metrics)


def collect_job_metrics(spark: SparkSession, job: Callable[[], object]) -> Counter:
    """Run a job and count its input (``read``) and shuffle write (``shuffled``) records."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker, metrics = sc.statusTracker(), Counter()
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job_info in job_infos for stage_id in job_info.stageIds}
    # Skipped stages may already have been evicted from the status store.
    for stage_id in filter(tracker.getStageInfo, stage_ids):
        stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        metrics.update(read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords())
    return metrics


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as plain tuples."""
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
):
    """Assert that the rows match in any order, counting duplicates and allowing float tolerance."""
    unmatched, unexpected = defaultdict(list), []
    for row in _sort_rows(expected):
        unmatched[_exact_match_key(row)].append(row)
    for row in reversed(_sort_rows(actual)):
        candidates = unmatched[_exact_match_key(row)]
        match_index = next(
            (
                i
                for i in reversed(range(len(candidates)))
                if _floats_are_close(row, candidates[i])
            ),
            None,
        )
        if match_index is None:
            unexpected.append(row)
        else:
            candidates.pop(match_index)
    missing = _sort_rows(row for candidates in unmatched.values() for row in candidates)
    assert not unexpected and not missing, (
        f"{len(unexpected)} unexpected rows, such as {_sort_rows(unexpected)[:3]}; "
        f"{len(missing)} missing rows, such as {missing[:3]}"
    )


def assert_matches_sql(df: DataFrame, sql: str, folder: Path | str):
    """Assert that ``df`` has the same schema and rows as ``sql`` run on the dataset in DuckDB."""
    with connect_duckdb(folder) as conn:
        expected = conn.sql(sql)
        spark_types = [_SPARK_TYPES[str(duckdb_type)] for duckdb_type in expected.types]
        assert df.dtypes == list(zip(expected.columns, spark_types, strict=True))
        assert_same_rows(df, expected.fetchall())


def _sort_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    rows = collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows)
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _exact_match_key(row: tuple) -> tuple:
    return tuple(float if isinstance(value, float) else value for value in row)


def _floats_are_close(row: tuple, other: tuple) -> bool:
    return all(
        math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-10)
        or (math.isnan(a) and math.isnan(b))
        for a, b in zip(row, other, strict=True)
        if isinstance(a, float)
    )
