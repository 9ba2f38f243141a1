"""Test helpers for building small raw tables and comparing results."""

import json
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from erario.queries import statements
from erario.sources import schemas
from erario.sources.lake import Table

RAW_SCHEMAS = {
    "raw_despesas": schemas.RAW_EXPENSES,
    "raw_deputados": schemas.RAW_DEPUTIES,
    "raw_empresas": schemas.RAW_COMPANIES,
    "raw_emendas": schemas.RAW_AMENDMENTS,
    "raw_ceis": schemas.RAW_SANCTIONS,
    "raw_cnep": schemas.RAW_SANCTIONS,
    "raw_contratos": schemas.RAW_CONTRACTS,
    "raw_servidores": schemas.RAW_SERVANTS,
    "api_responses": schemas.RESPONSES,
    "bronze_files": schemas.BRONZE_FILES,
    "watchlist": schemas.WATCHLIST,
}
FETCHED_AT = datetime(2024, 6, 1, 12)


def append_parquet_file(folder: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Append one Parquet file to a raw table, filling missing columns with null."""
    table_dir = folder / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(RAW_SCHEMAS[table]))
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema),
        table_dir / f"{len(list(table_dir.iterdir())):04d}.parquet",
    )


def create_raw_folder(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all raw tables to ``folder`` and return its path. Omitted tables are created empty."""
    for table in RAW_SCHEMAS:
        append_parquet_file(folder, table, tables.get(table, ()))
    return str(folder)


def expense(seq: int, amount: str | int | None = 100, **fields) -> dict:
    """Build a raw expense record. The document code defaults to ``seq``."""
    decimal_amount = None if amount is None else Decimal(amount)
    defaults = {
        "fetched_at": FETCHED_AT,
        "coddocumento": seq,
        "deputado_id": 1,
        "ano": 2024,
        "mes": 1,
    }
    return {
        "seq": seq,
        "valordocumento": decimal_amount,
        "valorliquido": decimal_amount,
        **defaults,
        **fields,
    }


def deputy(deputy_id: int, name: str | None = "Ana", **fields) -> dict:
    return {
        "seq": deputy_id,
        "fetched_at": FETCHED_AT,
        "id": deputy_id,
        "nome": name,
        **fields,
    }


def cnpj(number: int) -> str:
    return f"{number:014d}"


def company(number: int, **fields) -> dict:
    return {"seq": number, "fetched_at": FETCHED_AT, "cnpj": cnpj(number), **fields}


def make_api_response(records: list, last_page: int | None = None) -> str:
    links = (
        [{"rel": "last", "href": f"https://api.example/list?pagina={last_page}"}]
        if last_page is not None
        else []
    )
    return json.dumps({"dados": records, "links": links}, ensure_ascii=False)


def response(
    response_id: int, request_id: int, page: int, body: str | None, **fields
) -> dict:
    defaults = {
        "connector": "despesas",
        "deputado_id": 1,
        "fetched_at": FETCHED_AT,
        "http_status": 200,
    }
    return {
        "response_id": response_id,
        "request_id": request_id,
        "pagina": page,
        "body": body,
        **defaults,
        **fields,
    }


@contextmanager
def stop_at(table: str, label: str = "") -> Iterator[None]:
    """Inject a failure before writing to the table whose path ends in ``table``, and assert that it is raised."""
    original_write = Table._write

    def failing_write(
        self: Table,
        df: DataFrame,
        kind: str,
        write_label: str | None,
        *partition_by: str,
    ) -> DataFrame:
        if self.path.endswith(table) and (write_label or "").startswith(label):
            raise OSError("stopped by the test")
        return original_write(self, df, kind, write_label, *partition_by)

    with patch.object(Table, "_write", failing_write), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. Once ``df`` has been collected, this is the final AQE plan."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every Parquet write and checkpoint in the context, from any thread."""
    plans = []
    original_write = DataFrameWriter.parquet
    original_checkpoint = ClassicDataFrame.checkpoint

    def recording_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    def recording_checkpoint(df: DataFrame) -> DataFrame:
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    with (
        patch.object(DataFrameWriter, "parquet", recording_write),
        patch.object(ClassicDataFrame, "checkpoint", recording_checkpoint),
    ):
        yield plans


def run_duckdb_query(name: str, data_dir: str | Path) -> pa.Table:
    """Run the library's DuckDB query ``name`` against the raw tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in RAW_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(statements.load_sql(name)).to_arrow_table()


def get_sorted_rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as tuples sorted by value, optionally selecting only ``columns``."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    values = [table[name].to_pylist() for name in columns or table.column_names]
    return sorted(
        zip(*values),
        key=lambda row: [_normalize_for_comparison(value) for value in row],
    )


def _normalize_for_comparison(value: object) -> tuple:
    if isinstance(value, list):
        value = repr(value)
    return value is None, float(f"{value:.6g}") if isinstance(value, float) else value


def _get_schema_string(table: DataFrame | pa.Table) -> str:
    schema = (
        table.schema
        if isinstance(table, DataFrame)
        else from_arrow_schema(table.schema, True)
    )
    return schema.simpleString()


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and allowing a small floating-point tolerance."""
    assert _get_schema_string(actual) == _get_schema_string(expected)
    expected_rows = [
        tuple(
            (
                pytest.approx(value, rel=1e-9, abs=1e-9)
                if isinstance(value, float)
                else value
            )
            for value in row
        )
        for row in get_sorted_rows(expected)
    ]
    assert get_sorted_rows(actual) == expected_rows
