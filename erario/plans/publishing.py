"""Publish copies of the silver and gold tables to stable paths, for tools unaware of the lake's versioning."""

from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from erario.functions.money import AMOUNT_TYPE, total
from erario.operators.frames import empty, union_all
from erario.plans import gold, silver
from erario.sources import files
from erario.sources.lake import PARQUET_OPTIONS, Lake
from erario.workspace import run_concurrently

_GOLD_LOCATIONS = (
    *(dimension.location for dimension in gold.DIMENSIONS),
    gold.FACT_LOCATION,
)
_LOCATIONS = (*(table.location for table in silver.TABLES), *_GOLD_LOCATIONS)
_FORMAT_OPTIONS = {
    "parquet": PARQUET_OPTIONS,
    "csv": {"header": "true", "multiLine": "true", "escape": '"'},
}


@dataclass(frozen=True)
class TablePublisher:
    """Publishes tables to ``root/layer/table`` in any ``table_format`` that Spark can write.

    A folder only ever contains one complete version. A refresh stages all tables under ``root/_versions``
    and then swaps them in. Replaced versions are kept there for a retention job to remove.
    """

    spark: SparkSession
    root: str
    table_format: str = "parquet"

    def refresh(self, lake: Lake) -> None:
        """Publish the current silver and gold tables of ``lake``."""
        version_dir = (
            f"{self.root}/_versions/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"
        )
        tables = {
            table.location: table.read(lake).drop("seq") for table in silver.TABLES
        }
        tables |= {
            location: lake.table(location).read() for location in _GOLD_LOCATIONS
        }

        def stage_table(location: str) -> None:
            tables[location].write.save(
                f"{version_dir}/new/{location}", self.table_format, **self._options
            )

        run_concurrently(
            self.spark,
            {location: partial(stage_table, location) for location in tables},
        )
        for location in tables:
            if self._holds(location):
                files.move(
                    self.spark,
                    f"{self.root}/{location}",
                    f"{version_dir}/replaced/{location}",
                )
            files.move(
                self.spark, f"{version_dir}/new/{location}", f"{self.root}/{location}"
            )

    def folders(self) -> DataFrame:
        """Return the ``folder`` of each published table without reading any data."""
        published = [
            (location, f"{self.root}/{location}")
            for location in _LOCATIONS
            if self._holds(location)
        ]
        return self.spark.createDataFrame(published, "table_name string, folder string")

    def catalogue(self) -> DataFrame:
        """Return each table's relative folder, with the row count and total net amount read from its published files."""
        return union_all(
            run_concurrently(
                self.spark, {loc: partial(self._entry, loc) for loc in _LOCATIONS}
            ).values()
        )

    @property
    def _options(self) -> dict[str, str]:
        return _FORMAT_OPTIONS.get(self.table_format, {})

    def _holds(self, location: str) -> bool:
        return files.exists(self.spark, f"{self.root}/{location}")

    def _entry(self, location: str) -> DataFrame:
        df = empty(self.spark, f"valor_liquido {AMOUNT_TYPE}")
        if self._holds(location):
            folder = files.escape_glob(f"{self.root}/{location}")
            df = self.spark.read.load(folder, self.table_format, **self._options)
        layer, name = location.split("/")
        metadata = {
            "table_name": name,
            "layer": layer,
            "folder": location,
            "format": self.table_format,
        }
        amount = col("valor_liquido") if "valor_liquido" in df.columns else lit(None)
        return df.agg(
            *(lit(value).alias(column) for column, value in metadata.items()),
            count("*").alias("row_count"),
            total(amount.cast(AMOUNT_TYPE)).alias("valor_liquido"),
        )
