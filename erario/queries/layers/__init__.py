"""Queries that write the silver and gold layers and return the results."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from erario.functions.money import total
from erario.plans import gold, incremental, investigation, publishing, silver
from erario.queries.inputs import (
    INCREMENT_START,
    QueryInputs,
    read_bronze_files,
    open_lake,
    write_star,
)
from erario.sources.raw import RawTables, fetched_before
from erario.workspace import spool


def transform_silver(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    bronze_dir: str | None = None,
) -> DataFrame:
    """Transform the bronze JSON files into the five silver tables and return the run log.

    A table whose source has no records is skipped with a warning; the remaining tables are still built.
    """
    return silver.build_from_bronze(
        open_lake(spark, lake_dir), read_bronze_files(spark, data_dir, bronze_dir)
    )


def silver_expenses(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the silver expenses table with typed columns, keeping the first record per document."""
    return silver.EXPENSES.write(
        open_lake(spark, lake_dir), RawTables(spark, data_dir).expenses()
    ).drop("seq")


def silver_deputies(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the silver deputies table, keeping the first record per deputy."""
    return silver.DEPUTIES.write(
        open_lake(spark, lake_dir), RawTables(spark, data_dir).deputies()
    ).drop("seq")


def silver_companies(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the silver companies table, keeping the first registry record per company."""
    return silver.COMPANIES.write(
        open_lake(spark, lake_dir), RawTables(spark, data_dir).companies()
    ).drop("seq")


def silver_partners(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the silver partners table, deduplicated across all registry records. Skip the write if it is empty."""
    return silver.PARTNERS.write(
        open_lake(spark, lake_dir),
        RawTables(spark, data_dir).companies(),
        skip_empty=True,
    )


def silver_amendments(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the silver amendments table with parsed amounts, keeping the first record per amendment."""
    return silver.AMENDMENTS.write(
        open_lake(spark, lake_dir), RawTables(spark, data_dir).amendments()
    ).drop("seq")


def gold_dim_deputy(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the deputy dimension, assigning surrogate keys in name order."""
    return gold.DIM_DEPUTY.write(
        open_lake(spark, lake_dir), QueryInputs(spark, data_dir, lake_dir).deputies()
    )


def gold_dim_supplier(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the supplier dimension, taking each supplier's name and surrogate key order from its first expense."""
    return gold.DIM_SUPPLIER.write(
        open_lake(spark, lake_dir), QueryInputs(spark, data_dir, lake_dir).expenses()
    )


def gold_dim_category(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the category dimension, assigning surrogate keys in order of each category's first expense."""
    return gold.DIM_CATEGORY.write(
        open_lake(spark, lake_dir), QueryInputs(spark, data_dir, lake_dir).expenses()
    )


def gold_fact_expenses(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the star schema and return the expense fact table."""
    return write_star(data_dir, open_lake(spark, lake_dir))


def transform_gold(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the star schema and return a reconciliation of its four tables.

    It shows whether the keys are contiguous, how many expenses have no matching deputy, and the fact table's
    total amount.
    """
    lake = open_lake(spark, lake_dir)
    write_star(data_dir, lake)
    return gold.reconcile(lake)


def upsert_expenses(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    cutoff: date = INCREMENT_START,
) -> DataFrame:
    """Load the expenses fetched before ``cutoff``, then upsert the later ones as corrections.

    Unlike standard silver deduplication, this keeps the latest version of each document. Returns the merged
    table with each row's merge action.
    """
    records = RawTables(spark, data_dir).expenses()
    lake = open_lake(spark, lake_dir)
    incremental.upsert_expenses(lake, records.filter(fetched_before(cutoff)))
    return incremental.upsert_expenses(
        lake, records.filter(~fetched_before(cutoff))
    ).select(
        "cod_documento",
        "merge_action",
        "seq",
        "deputado_id",
        "nome_fornecedor",
        "cnpj_cpf_fornecedor",
        "valor_liquido",
        "valor_glosa",
    )


def gold_incremental_load(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    cutoff: date = INCREMENT_START,
) -> DataFrame:
    """Load the star schema in two batches split at ``cutoff`` and return each supplier's key, first load and totals.

    The second load is append-only, so existing foreign key references remain valid.
    """
    raw = RawTables(spark, data_dir)
    lake = open_lake(spark, lake_dir)
    deputies = silver.DEPUTIES.clean(raw.deputies(optional=True))
    for load_id, predicate in enumerate(
        [fetched_before(cutoff), ~fetched_before(cutoff)], 1
    ):
        incremental.load_star_increment(
            lake,
            load_id,
            silver.EXPENSES.clean(raw.expenses().filter(predicate)),
            deputies,
        )

    invoices_by_supplier = gold.read_fact(lake).groupBy(gold.DIM_SUPPLIER.key)
    totals = invoices_by_supplier.agg(
        count("*").alias("qtd_notas"), total("valor_liquido").alias("total")
    )
    return incremental.read_dimension_with_first_load(lake, gold.DIM_SUPPLIER).join(
        totals, gold.DIM_SUPPLIER.key
    )


def publish_tables(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    root: str | None = None,
    table_format: str = "parquet",
    cutoff: date = INCREMENT_START,
) -> DataFrame:
    """Publish silver and gold tables for downstream tools as of ``cutoff``, refresh them and return the catalogue.

    Each table has a fixed folder under ``root``, which defaults to the lake's ``published`` folder. Total
    amounts and the row counts before and after the refresh are read back from the published tables.
    """
    lake = open_lake(spark, lake_dir)
    publisher = publishing.TablePublisher(
        spark, root or f"{lake.root}/published", table_format
    )

    def refresh(as_of: date | None) -> DataFrame:
        investigation.build_silver_from_records(lake, RawTables(spark, data_dir, as_of))
        gold.build_from_silver(lake)
        publisher.refresh(lake)
        return spool(publisher.catalogue())

    counts_before = refresh(cutoff).select(
        "table_name", col("row_count").alias("rows_before")
    )
    columns = (
        "table_name",
        "layer",
        "folder",
        "format",
        "rows_before",
        "row_count",
        "valor_liquido",
    )
    return refresh(None).join(counts_before, "table_name").select(*columns)
