"""Helpers for building small archives and comparing results."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moodline.catalog import get_reference_sql
from moodline.sources.schemas import TABLE_SCHEMAS

START = datetime(2024, 2, 28)

LEXICON = {
    "happy": 2.7,
    "good": 1.9,
    "kind": 2.4,
    "bad": -1.9,
    "sad": -2.1,
    "meh": -0.2,
    "naïve": -0.8,
    "σοφός": 1.5,
    "zero": 0.0,
    "super": 2.9,
    "x": 3.0,
    ":)": 1.1,
    ":d": 1.4,
    "</3": -1.1,
}

RULE_WORDS = {
    "very": "booster",
    "so": "booster",
    "super": "booster",
    "barely": "dampener",
    "not": "negator",
    "never": "negator",
    "isn't": "negator",
}

_DUCKDB_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BLOB": "binary",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp",
}


def at(seconds: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from ``START`` (midnight UTC)."""
    return START + timedelta(seconds=seconds, **timedelta_kwargs)


def make_post(post_id: int, text: str | None, seconds: float = 0, **fields) -> dict:
    """Build an English post with no ingestion delay. ``fields`` overrides the defaults."""
    timestamps = {"ts": at(seconds), "received_at": at(seconds)}
    return (
        {"post_id": post_id, "text": text, "lang": "en", "author_id": post_id}
        | timestamps
        | fields
    )


def record(
    topic: str, offset: int, value: object, seconds: float = 0, partition: int = 0
) -> dict:
    """Build a topic record. Values other than bytes or None are encoded as UTF-8 strings."""
    payload = (
        value if value is None or isinstance(value, bytes) else str(value).encode()
    )
    position = {"topic": topic, "partition_no": partition, "msg_offset": offset}
    return position | {"ts": at(seconds), "msg_value": payload}


def make_status_line(line_id: int, text: str, seconds: float = 0, **fields) -> dict:
    """Build a feed line with an English status. Its ID is ``line_id`` unless set in ``fields``."""
    status = {"id": line_id, "text": text, "lang": "en"} | fields
    return make_raw_line(line_id, json.dumps(status), seconds)


def make_raw_line(line_id: int, payload: str | None, seconds: float = 0) -> dict:
    """Build a feed line with an arbitrary payload."""
    return {"line_id": line_id, "received_at": at(seconds), "payload": payload}


def make_terms(*terms: str) -> list[dict]:
    """Build tracked term rows with IDs starting at 1."""
    return [{"term_id": term_id, "term": term} for term_id, term in enumerate(terms, 1)]


def make_edit(
    edit_id: int, token: str, valence: float | None, seconds: float = 0
) -> dict:
    """Build a lexicon edit row."""
    return {
        "edit_id": edit_id,
        "edited_at": at(seconds),
        "token": token,
        "valence": valence,
    }


def frame(spark: SparkSession, table: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from ``rows`` using the archive table's schema."""
    return spark.createDataFrame(list(rows), TABLE_SCHEMAS[table])


def append_to_archive(archive_dir: Path, table: str, rows: Iterable[dict]) -> None:
    """Append ``rows`` to a table in ``archive_dir`` as a new Parquet part file."""
    table_dir = archive_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table]))
    part_file = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(pa.Table.from_pylist(list(rows), schema), part_file)


def query(archive_dir: str | Path, sql: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query against the tables of an archive."""
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        path = Path(archive_dir) / f"{table}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
    return connection.sql(sql)


def run_checks_concurrently(
    request: pytest.FixtureRequest, check: Callable
) -> dict[str, Future]:
    """Run a check for the job ``name`` of each selected test that uses the requesting fixture.

    Each job uses only about one core on these small inputs, so several run concurrently.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    job_names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {name: pool.submit(check, name) for name in job_names}


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [round(value, 7) for value in row if isinstance(value, float)]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats with a tolerance."""
    actual_rows = sorted(
        actual.collect() if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(
    result: DataFrame, job_name: str, archive_dir: str | Path
) -> int:
    """Assert that a job's schema and rows match its reference SQL, and return the row count."""
    expected = query(archive_dir, get_reference_sql(job_name))
    types = [_DUCKDB_TYPES[str(dtype)] for dtype in expected.types]
    assert result.dtypes == list(zip(expected.columns, types))
    rows = expected.fetchall()
    assert_rows_equal(result, rows)
    return len(rows)
