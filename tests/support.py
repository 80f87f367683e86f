"""Shared test helpers for sample data, DuckDB queries and building small inputs."""

import inspect
import math
import os
from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from toposift.schemas import (
    COUNTRY_COLUMNS,
    DUMP_COLUMNS,
    ID_COLUMNS,
    SUBDIVISION_COLUMNS,
)

_DUMP_SCHEMA = ", ".join(
    f"{c} {'bigint' if c in ID_COLUMNS else 'string'}" for c in DUMP_COLUMNS
)
_REQUEST_SCHEMA = "request_id bigint, requested_at timestamp, caller_id bigint"

SCHEMAS = {
    "admin_names": f"line_no bigint, {_DUMP_SCHEMA}",
    "locality_names": f"line_no bigint, {_DUMP_SCHEMA}",
    "country_codes": ", ".join(f"{name} string" for name in COUNTRY_COLUMNS),
    "subdivision_codes": ", ".join(f"{name} string" for name in SUBDIVISION_COLUMNS),
    "dump_lines": "line_id bigint, file_name string, line_text string",
    "name_changes": (
        f"change_id bigint, changed_at timestamp, published_at timestamp, op string, {_DUMP_SCHEMA}"
    ),
    "place_records": (
        "record_id bigint, country_code string, place_text string, latitude double, "
        "longitude double, verified_ufi bigint"
    ),
    "division_requests": f"{_REQUEST_SCHEMA}, req_country string, req_level string, req_name string",
    "country_requests": f"{_REQUEST_SCHEMA}, query_text string",
}


def sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise LookupError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def run_params_concurrently(request, func: Callable) -> Iterator[dict[tuple, Future]]:
    """Submit `func` with the parameters of each selected test that uses the calling fixture.

    Cases run concurrently because Spark jobs on small tables mostly wait for the scheduler.
    """
    items = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    param_names = inspect.signature(func).parameters
    cases = [
        tuple(item.callspec.params[name] for name in param_names) for item in items
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(func, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB with the raw tables in `data_dir` registered as views."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return conn.sql(statement).to_arrow_table()


def _to_hashable(value):
    if isinstance(value, float):
        return f"{value + 0.0:.12g}"
    return tuple(value) if isinstance(value, list) else value


def _type_name(field: pa.Field) -> str:
    if pa.types.is_list(field.type):
        return f"list of {field.type.value_type}"
    return "timestamp" if pa.types.is_timestamp(field.type) else str(field.type)


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same schema and rows, including duplicates, in any order."""
    schemas = [
        [(field.name, _type_name(field)) for field in t.schema]
        for t in (actual, expected)
    ]
    assert schemas[0] == schemas[1], schemas
    actual_counts, expected_counts = (
        Counter(tuple(map(_to_hashable, row.values())) for row in table.to_pylist())
        for table in (actual, expected)
    )
    extra = actual_counts - expected_counts
    missing = expected_counts - actual_counts
    assert not extra and not missing, (
        f"{extra.total()} surplus rows such as {list(extra)[:3]}, "
        f"{missing.total()} missing rows such as {list(missing)[:3]}"
    )


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert_same_table(actual.toArrow(), expected.toArrow())


def _walk_plan(node) -> Iterator:
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from _walk_plan(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from _walk_plan(node.plan())
    for i in range(node.children().size()):
        yield from _walk_plan(node.children().apply(i))


def _sum_plan_metric(df: DataFrame, operator: str, column: str, metric: str) -> int:
    nodes = _walk_plan(df._jdf.queryExecution().executedPlan())
    return sum(
        node.metrics().apply(metric).value()
        for node in nodes
        if operator in node.nodeName() and node.metrics().contains(metric)
        if column in list(node.schema().fieldNames())
    )


def rows_scanned(df: DataFrame, column: str) -> int:
    """Return the total output rows of scans that read `column`. Collect `df` first."""
    return _sum_plan_metric(df, "Scan", column, "numOutputRows")


def rows_joined(df: DataFrame, column: str) -> int:
    """Return the total output rows of joins whose schema includes `column`. Collect `df` first."""
    return _sum_plan_metric(df, "Join", column, "numOutputRows")


def rows_shuffled(df: DataFrame, column: str) -> int:
    """Return the total rows written by shuffles that include `column`. Collect `df` first."""
    return _sum_plan_metric(df, "Exchange", column, "shuffleRecordsWritten")


def _to_arrow_table(schema: str, rows) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples or dicts; `schema` is a DDL string or a raw table name."""
    return spark.createDataFrame(_to_arrow_table(SCHEMAS.get(schema, schema), rows))


def write_tables(data_dir: Path, **tables) -> str:
    """Write all raw tables to `data_dir` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table, schema in SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(schema, tables.get(table, [])),
            data_dir / f"{table}.parquet",
        )
    return str(data_dir)


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted with nulls last, optionally selecting only `columns`."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()), key=lambda row: [(v is None, v) for v in row]
    )


def name(ufi: int | None, full_name: str | None, **overrides) -> dict:
    """Build a dump row with defaults that pass every filter, then apply `overrides`."""
    defaults = {
        "nt": "N",
        "lat_dd": "10",
        "long_dd": "20",
        "desig_cd": "ADM2",
        "display": "Y",
    }
    defaults |= {"cc_ft": "AAA", "name_rank": "1"}
    return {"ufi": ufi, "full_name": full_name, **defaults, **overrides}


def make_dump(*rows: dict) -> list[dict]:
    """Assign sequential line numbers to dump rows. The name id `uni` defaults to 100 + `line_no`."""
    return [
        {"line_no": line_no, "uni": 100 + line_no, **row}
        for line_no, row in enumerate(rows, 1)
    ]


def utc_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def haversine_m(point1: tuple[float, float], point2: tuple[float, float]) -> int:
    lat1, lon1, lat2, lon2 = map(math.radians, (*point1, *point2))
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon1 - lon2) / 2) ** 2
    half_chord = math.sqrt(math.sin((lat1 - lat2) / 2) ** 2 + lon_term)
    return round(2 * 6_371_000 * math.asin(min(1.0, half_chord)))
