"""The gold layer: a star schema with three dimensions and the expense fact table.

Surrogate keys are consecutive from 1 and assigned in a deterministic order, so the same input
always gets the same keys. A null supplier or category gets its own dimension member; only a
deputy missing from the dimension produces a null foreign key in the fact table.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, isnull, lit, struct

from erario.functions.money import TOTAL_TYPE, total
from erario.operators.frames import union_all
from erario.operators.joins import join_on
from erario.operators.ordered import ROW_ID_COLUMN, RowNumbering, numbered
from erario.plans import silver
from erario.sources.lake import Lake
from erario.workspace import run_concurrently

FACT_NAME = "fact_despesas_ceap"
FACT_LOCATION = f"gold/{FACT_NAME}"
FACT_KEY = "despesa_key"
FACT_ATTRIBUTES = (
    "cod_documento",
    "num_documento",
    "data_documento",
    "ano_referencia",
    "mes_referencia",
    "valor_documento",
    "valor_liquido",
    "valor_glosa",
    "tipo_documento",
    "url_documento",
)


@dataclass(frozen=True)
class Dimension:
    """A dimension whose ``natural_key`` joins to ``expense_column`` in the silver expenses.

    ``members`` builds its rows, including the ``rank`` that orders surrogate ``key`` assignment.
    """

    name: str
    key: str
    natural_key: str
    expense_column: str
    members: Callable[[DataFrame], DataFrame]

    @property
    def location(self) -> str:
        return f"gold/{self.name}"

    def with_keys(self, members: DataFrame, start: int = 1) -> DataFrame:
        return numbered(members, ["rank"], self.key, start).select(
            self.key, *members.drop("rank").columns
        )

    def write(self, lake: Lake, source: DataFrame) -> DataFrame:
        """Overwrite the dimension table with members built from the silver table ``source``."""
        return lake.publish(self.location, lambda: self.with_keys(self.members(source)))

    def read(self, lake: Lake) -> DataFrame:
        return lake.table(self.location).read()


def _build_deputy_members(deputies: DataFrame) -> DataFrame:
    sort_key = struct(
        isnull("nome_parlamentar").alias("no_name"), "nome_parlamentar", "deputado_id"
    )
    return deputies.select(
        "deputado_id",
        "nome_parlamentar",
        "sigla_partido",
        "sigla_uf",
        "id_legislatura",
        "email",
        sort_key.alias("rank"),
    )


def _build_supplier_members(expenses: DataFrame) -> DataFrame:
    first_occurrence = F.min(
        struct(silver.expense_sort_key().alias("rank"), "nome_fornecedor")
    )
    return (
        expenses.groupBy("cnpj_cpf_fornecedor")
        .agg(first_occurrence.alias("first"))
        .select("cnpj_cpf_fornecedor", "first.*")
    )


def _build_category_members(expenses: DataFrame) -> DataFrame:
    """Build category members, hash-aggregating by category and month first because comparing ranks needs a sort."""
    monthly = expenses.groupBy("tipo_despesa", "ano_referencia", "mes_referencia").agg(
        F.min("seq").alias("seq")
    )
    categories = monthly.groupBy(col("tipo_despesa").alias("descricao_despesa"))
    return categories.agg(F.min(silver.expense_sort_key()).alias("rank"))


DIM_DEPUTY = Dimension(
    "dim_parlamentar",
    "parlamentar_key",
    "deputado_id",
    "deputado_id",
    _build_deputy_members,
)
DIM_SUPPLIER = Dimension(
    "dim_fornecedor",
    "fornecedor_key",
    "cnpj_cpf_fornecedor",
    "cnpj_cpf_fornecedor",
    _build_supplier_members,
)
DIM_CATEGORY = Dimension(
    "dim_categoria_despesa",
    "categoria_key",
    "descricao_despesa",
    "tipo_despesa",
    _build_category_members,
)
DIMENSIONS = (DIM_DEPUTY, DIM_SUPPLIER, DIM_CATEGORY)

# Silver expense columns required by the star schema.
EXPENSE_COLUMNS = (
    *(dim.expense_column for dim in DIMENSIONS),
    "nome_fornecedor",
    *FACT_ATTRIBUTES,
    "seq",
)


def build_expense_fact(
    expenses: DataFrame, dimensions: Mapping[Dimension, DataFrame], start: int = 1
) -> DataFrame:
    """Build one fact row per silver expense, sorted by period and numbered from ``start``.

    Expenses stored with row IDs are not sorted again. Only their natural keys are joined to the
    dimensions, so the other columns are shuffled once, however many dimensions are too large to broadcast.
    """
    columns = [*(dim.key for dim in DIMENSIONS), *FACT_ATTRIBUTES]
    if ROW_ID_COLUMN in expenses.columns:
        surrogate_keys = _with_surrogate_keys(
            expenses.select(ROW_ID_COLUMN, *(dim.expense_column for dim in dimensions)),
            dimensions,
        )
        fact = RowNumbering(expenses).join_in_order(
            expenses.select(ROW_ID_COLUMN, *FACT_ATTRIBUTES),
            surrogate_keys,
            FACT_KEY,
            start,
        )
    else:
        keyed_expenses = _with_surrogate_keys(expenses, dimensions).select(
            *columns, "seq"
        )
        fact = numbered(keyed_expenses, silver.expense_order(), FACT_KEY, start)
    return fact.select(FACT_KEY, *columns)


def _with_surrogate_keys(
    expenses: DataFrame, dimensions: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Replace each dimension's natural key in ``expenses`` with its surrogate key.

    Suppliers are the first to exceed the broadcast threshold, so they are joined last, when rows are narrowest.
    """
    for dimension, members in sorted(
        dimensions.items(), key=lambda entry: entry[0] is DIM_SUPPLIER
    ):
        key_lookup = members.select(
            col(dimension.natural_key).alias(dimension.expense_column), dimension.key
        )
        expenses = join_on(expenses, key_lookup, dimension.expense_column, "left").drop(
            dimension.expense_column
        )
    return expenses


def write_dimensions(
    lake: Lake, expenses: DataFrame, deputies: DataFrame
) -> dict[Dimension, DataFrame]:
    """Write the three dimensions from the silver ``expenses`` and ``deputies``, and return the stored tables."""
    sources = {DIM_DEPUTY: deputies, DIM_SUPPLIER: expenses, DIM_CATEGORY: expenses}
    return run_concurrently(
        lake.spark,
        {dim: partial(dim.write, lake, source) for dim, source in sources.items()},
    )


def write_fact(
    lake: Lake, expenses: DataFrame, dimensions: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Write the fact table from the silver ``expenses``, using surrogate keys from the stored ``dimensions``."""
    return lake.publish(FACT_LOCATION, lambda: build_expense_fact(expenses, dimensions))


def write_layer(lake: Lake, expenses: DataFrame, deputies: DataFrame) -> DataFrame:
    """Write the dimensions, then write and return the fact table.

    ``expenses`` is read three times, so it should be a stored table or a checkpoint.
    """
    return write_fact(lake, expenses, write_dimensions(lake, expenses, deputies))


def build_from_silver(lake: Lake) -> None:
    """Build and write the star schema from the stored silver tables."""
    write_layer(
        lake, silver.EXPENSES.read_with_places(lake), silver.DEPUTIES.read(lake)
    )


def read_fact(lake: Lake) -> DataFrame:
    return lake.table(FACT_LOCATION).read()


@dataclass(frozen=True)
class StarSchema:
    """The stored star schema. Queries aggregate ``fact`` by its keys before joining to the dimensions."""

    fact: DataFrame
    members: Mapping[Dimension, DataFrame]

    @staticmethod
    def exists(lake: Lake) -> bool:
        """Check whether the fact table exists. It is written last, so its presence means the schema is complete."""
        return lake.table(FACT_LOCATION).exists()

    @classmethod
    def read(cls, lake: Lake) -> StarSchema:
        return cls(read_fact(lake), {dim: dim.read(lake) for dim in DIMENSIONS})

    def look_up(
        self, df: DataFrame, dimension: Dimension, *columns: str, how: str = "inner"
    ) -> DataFrame:
        """Add ``columns`` from ``dimension`` to ``df`` by joining on the surrogate key."""
        return join_on(
            df,
            self.members[dimension].select(dimension.key, *columns),
            dimension.key,
            how,
        )


def reconcile(lake: Lake) -> DataFrame:
    """Return each table's row count and key range, plus the fact table's unmatched row count and net total."""

    def summarize_table(
        name: str, df: DataFrame, key: str, is_unmatched: Column, amount: Column
    ) -> DataFrame:
        return df.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            F.min(key).alias("min_key"),
            F.max(key).alias("max_key"),
            count_if(is_unmatched).alias("unmatched"),
            total(amount).alias("valor_liquido"),
        )

    has_null_key = greatest(*(isnull(dim.key) for dim in DIMENSIONS))
    null_amount = lit(None).cast(TOTAL_TYPE)
    dimension_stats = [
        summarize_table(dim.name, dim.read(lake), dim.key, lit(False), null_amount)
        for dim in DIMENSIONS
    ]
    return union_all(
        [
            *dimension_stats,
            summarize_table(
                FACT_NAME, read_fact(lake), FACT_KEY, has_null_key, col("valor_liquido")
            ),
        ]
    )
