"""Idempotent incremental loads that update the stored layers without a full rebuild."""

from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from erario.operators.frames import union_all
from erario.operators.joins import join_on
from erario.plans import gold, silver
from erario.sources.keyed import make_scope_filter
from erario.sources.lake import Lake, Table
from erario.streaming.job import has_streaming_writes
from erario.workspace import checkpoint, run_concurrently, spool

_LOAD_PREFIX = "load"


def upsert_expenses(lake: Lake, records: DataFrame) -> DataFrame:
    """Upsert raw ``records`` into the silver expenses, keeping the latest version of each document.

    Only changed documents are written. Returns the merged table with a ``merge_action`` per row:
    inserted, updated or kept. Raises ``ValueError`` if the table has streaming writes.
    """
    target = silver.EXPENSES.stored(lake)
    if has_streaming_writes(target.table):
        raise ValueError(
            f"{target.table.path} keeps the first version of each document, and corrections the last"
        )
    existing = silver.EXPENSES.read(lake)
    changes = target.keep_last(
        silver.EXPENSES.typed(records),
        ["seq"],
        f"{silver.CORRECTIONS_LABEL}{uuid4().hex}",
    )
    updated_keys = spool(changes.filter(col("sign") < 0).select("cod_documento"))
    unchanged = join_on(
        existing, updated_keys, "cod_documento", "left_anti"
    ).withColumn("merge_action", lit("kept"))
    new_versions = changes.filter(col("sign") > 0).drop("sign")
    upserted = join_on(
        new_versions,
        updated_keys.withColumn("merge_action", lit("updated")),
        "cod_documento",
        "left",
    )
    return unchanged.unionByName(upserted.fillna("inserted", "merge_action"))


def load_star_increment(
    lake: Lake, load: int, expenses: DataFrame, deputies: DataFrame
) -> None:
    """Append new silver ``expenses`` and dimension members to the star schema, using the next surrogate keys.

    Existing keys and names never change. Dimensions are written before the fact table to preserve
    referential integrity. Tables that already contain this ``load`` are skipped.
    """
    fact = lake.table(gold.FACT_LOCATION)
    if fact.has(_format_load_label(load)):
        return
    new_expenses = checkpoint(
        _filter_new_documents(expenses.select(*gold.EXPENSE_COLUMNS), fact)
    )
    sources = {
        gold.DIM_DEPUTY: deputies,
        gold.DIM_SUPPLIER: new_expenses,
        gold.DIM_CATEGORY: new_expenses,
    }
    jobs = {
        dimension: partial(_append_new_members, lake, load, dimension, source)
        for dimension, source in sources.items()
    }
    dimensions = run_concurrently(lake.spark, jobs)
    fact.append(
        gold.build_expense_fact(
            new_expenses, dimensions, _get_next_surrogate_key(fact, gold.FACT_KEY)
        ),
        _format_load_label(load),
    )


def read_dimension_with_first_load(lake: Lake, dimension: gold.Dimension) -> DataFrame:
    """Read a dimension with each member's ``first_load``, which is null for members from a full build."""
    table = lake.table(dimension.location)
    load_by_write = {
        write: lit(write.label.removeprefix(_LOAD_PREFIX)).try_cast("int")
        for write in table.writes()
    }
    return union_all(
        table.read([write]).withColumn("first_load", load)
        for write, load in load_by_write.items()
    )


def _format_load_label(load: int) -> str:
    return f"{_LOAD_PREFIX}{load}"


def _append_new_members(
    lake: Lake, load: int, dimension: gold.Dimension, source: DataFrame
) -> DataFrame:
    table = lake.table(dimension.location)
    if not table.has(_format_load_label(load)):
        members = dimension.members(source)
        if table.exists():
            members = join_on(members, table.read(), dimension.natural_key, "left_anti")
        table.append(
            dimension.with_keys(members, _get_next_surrogate_key(table, dimension.key)),
            _format_load_label(load),
        )
    return table.read()


def _get_next_surrogate_key(table: Table, key: str) -> int:
    return (table.read().agg(F.max(key)).first()[0] or 0) + 1 if table.exists() else 1


def _filter_new_documents(expenses: DataFrame, fact: Table) -> DataFrame:
    """Return expenses not in ``fact``, pre-filtering it to this load's document codes so small loads avoid shuffling it."""
    if not fact.exists():
        return expenses
    filter_to_load = make_scope_filter(expenses.select("cod_documento"))
    return join_on(
        expenses,
        spool(filter_to_load(fact.read().select("cod_documento"))),
        "cod_documento",
        "left_anti",
    )
