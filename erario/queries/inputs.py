"""Helpers for loading cleaned query inputs from stored or raw data and for opening the output lake."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from erario.plans import gold, ownership, registers, silver
from erario.sources import bronze
from erario.sources.lake import Lake
from erario.sources.raw import RawTables
from erario.workspace import checkpoint, create_scratch_folder

INCREMENT_START = date(2025, 1, 1)


class QueryInputs:
    """Reader for the silver tables in ``lake_dir``. Missing tables are derived from ``data_dir`` on read."""

    def __init__(self, spark: SparkSession, data_dir: str, lake_dir: str | None = None):
        self.raw = RawTables(spark, data_dir)
        self._lake = Lake(spark, lake_dir) if lake_dir else None

    def expenses(self) -> DataFrame:
        return self._silver(silver.EXPENSES, self.raw.expenses)

    def some_expenses(
        self, filter_fn: Callable[[DataFrame], DataFrame], *columns: str
    ) -> DataFrame:
        """Return the expenses selected by ``filter_fn``, with at least ``columns``.

        Intended for selective filters: rows that are filtered out are not cleaned.
        """
        if self._is_stored(silver.EXPENSES):
            return filter_fn(self.expenses())
        return silver.EXPENSES.clean_some(self.raw.expenses(), filter_fn, *columns)

    def shared_expenses(self, *columns: str) -> DataFrame:
        """Select expense columns for repeated reads, checkpointing unless already stored so cleaning runs once."""
        expenses = self.expenses().select(*columns)
        return expenses if self._is_stored(silver.EXPENSES) else checkpoint(expenses)

    def deputies(self) -> DataFrame:
        return self._silver(silver.DEPUTIES, self.raw.deputies)

    def companies(self) -> DataFrame:
        return self._silver(silver.COMPANIES, self.raw.companies)

    def partners(self) -> DataFrame:
        return self._silver(silver.PARTNERS, self.raw.companies)

    def amendments(self) -> DataFrame:
        return self._silver(silver.AMENDMENTS, self.raw.amendments)

    def star(self) -> gold.StarSchema | None:
        """Return the stored star schema, or ``None`` if it does not exist."""
        return (
            gold.StarSchema.read(self._lake)
            if self._lake and gold.StarSchema.exists(self._lake)
            else None
        )

    def partner_lists(self) -> DataFrame:
        return ownership.partner_lists(self.raw.companies())

    def sanctions(self) -> DataFrame:
        return registers.sanctions(self.raw.barred_list(), self.raw.punished_list())

    def contracts(self) -> DataFrame:
        return registers.deduplicate_contracts(
            registers.parse_contract_records(self.raw.contracts())
        )

    def _is_stored(self, table: silver.SilverTable) -> bool:
        return self._lake is not None and table.exists(self._lake)

    def _silver(
        self, table: silver.SilverTable, read_raw: Callable[[], DataFrame]
    ) -> DataFrame:
        return (
            table.read(self._lake)
            if self._is_stored(table)
            else table.clean(read_raw())
        )


def read_bronze_files(
    spark: SparkSession, data_dir: str, bronze_dir: str | None
) -> DataFrame:
    """Read the JSON files under ``bronze_dir`` if it is set, otherwise those archived in the raw tables."""
    return (
        bronze.read_folder(spark, bronze_dir)
        if bronze_dir
        else RawTables(spark, data_dir).bronze_files()
    )


def open_lake(
    spark: SparkSession, lake_dir: str | None, run_id: str | None = None
) -> Lake:
    """Open the lake at ``lake_dir`` if it is set, otherwise create one in the shared scratch space."""
    return Lake(spark, lake_dir or create_scratch_folder(spark), run_id)


def write_star(data_dir: str, lake: Lake) -> DataFrame:
    """Write the star schema from the lake's silver tables, falling back to raw records, and return the fact table."""
    inputs = QueryInputs(lake.spark, data_dir, lake.root)
    if silver.EXPENSES.exists(lake):
        return gold.write_layer(
            lake, silver.EXPENSES.read_with_places(lake), inputs.deputies()
        )
    return gold.write_layer(
        lake, inputs.shared_expenses(*gold.EXPENSE_COLUMNS), inputs.deputies()
    )
