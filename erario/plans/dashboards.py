"""Aggregates of spending and amendments for dashboards."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    first,
    grouping_id,
    isnotnull,
    struct,
    when,
)

from erario.functions.dates import calendar_months, parse_iso_date, month_index
from erario.functions.money import TOTAL_TYPE, null_to_zero, ratio, total
from erario.operators.joins import join_on
from erario.plans.gold import DIM_CATEGORY, DIM_DEPUTY, DIM_SUPPLIER, StarSchema
from erario.plans.rules import MIN_COMPANY_MONTHS
from erario.plans.spending import with_short_names


def spend_by_deputy_name(
    expenses: DataFrame, deputies: DataFrame, join_key: str = "deputado_id"
) -> DataFrame:
    """Sum spending by name for deputies matched on ``join_key``. Deputies with the same name share a row."""
    deputy_totals = expenses.groupBy(join_key).agg(
        total("valor_liquido").alias("total")
    )
    return (
        deputy_totals.join(deputies, join_key)
        .groupBy("nome_parlamentar")
        .agg(total("total").alias("total"))
    )


def aggregate_yearly(expenses: DataFrame, *keys: str) -> DataFrame:
    """Count invoices and sum paid and disallowed amounts by year and ``keys``."""
    return expenses.groupBy(col("ano_referencia").alias("ano"), *keys).agg(
        count("*").alias("qtd_notas"),
        total("valor_liquido").alias("liquido"),
        total("valor_glosa").alias("glosa"),
    )


def aggregate_yearly_from_star(star: StarSchema, claimants: DataFrame) -> DataFrame:
    """Apply :func:`aggregate_yearly` to the fact table by deputy and category.

    Deputies missing from the dimension all have a null key, so their IDs are looked up by document in ``claimants``.
    """
    has_deputy_key = col(DIM_DEPUTY.key).isNotNull()
    matched_totals = star.look_up(
        aggregate_yearly(
            star.fact.filter(has_deputy_key), DIM_DEPUTY.key, DIM_CATEGORY.key
        ),
        DIM_DEPUTY,
        "deputado_id",
    )
    claimants = claimants.select("cod_documento", "deputado_id")
    unmatched_expenses = join_on(
        star.fact.filter(~has_deputy_key), claimants, "cod_documento", "left"
    )
    yearly_totals = matched_totals.drop(DIM_DEPUTY.key).unionByName(
        aggregate_yearly(unmatched_expenses, "deputado_id", DIM_CATEGORY.key)
    )
    return star.look_up(
        yearly_totals, DIM_CATEGORY, "descricao_despesa"
    ).withColumnRenamed("descricao_despesa", "tipo_despesa")


def category_leaders(star: StarSchema) -> DataFrame:
    """Return the top supplier by spend per year and category, with its share and its deputy and party counts.

    Expenses without a supplier ID or deputy key are excluded, null amounts count as 0, and ties go to the
    smaller ID. The top supplier is selected by aggregation to avoid sorting a whole category in one task.
    """
    group_keys = ["ano", DIM_CATEGORY.key]
    deputy_totals = star.look_up(
        aggregate_yearly(star.fact, DIM_CATEGORY.key, DIM_SUPPLIER.key, DIM_DEPUTY.key),
        DIM_DEPUTY,
        "sigla_partido",
    )
    party_totals = deputy_totals.groupBy(
        *group_keys, DIM_SUPPLIER.key, "sigla_partido"
    ).agg(count("*").alias("deputados"), total("liquido").alias("liquido"))
    supplier_totals = party_totals.groupBy(*group_keys, DIM_SUPPLIER.key).agg(
        null_to_zero(F.sum("liquido")).alias("total_fornecedor"),
        F.sum("deputados").alias("deputados"),
        count("sigla_partido").alias("partidos"),
    )
    enriched_totals = with_short_names(
        star.look_up(
            supplier_totals, DIM_SUPPLIER, "cnpj_cpf_fornecedor", "nome_fornecedor"
        )
    )
    ranking_struct = struct(
        -col("total_fornecedor"),
        "cnpj_cpf",
        "fornecedor",
        "total_fornecedor",
        "deputados",
        "partidos",
    )
    category_totals = (
        enriched_totals.dropna(subset="cnpj_cpf")
        .groupBy(*group_keys)
        .agg(
            count("*").alias("fornecedores"),
            total("total_fornecedor").alias("total"),
            F.min(ranking_struct).alias("leader"),
        )
    )
    return star.look_up(category_totals, DIM_CATEGORY, "descricao_despesa").select(
        "ano",
        col("descricao_despesa").alias("tipo_despesa"),
        "fornecedores",
        "total",
        "leader.cnpj_cpf",
        "leader.fornecedor",
        "leader.total_fornecedor",
        ratio(col("leader.total_fornecedor"), col("total")).alias("share"),
        "leader.deputados",
        "leader.partidos",
    )


def spend_rollup(yearly_totals: DataFrame, deputies: DataFrame) -> DataFrame:
    """Roll up spending by year, party and category; ``depth`` is the number of grouping columns in use.

    ``yearly_totals`` is :func:`aggregate_yearly` output by deputy and category, keeping the join and four-level rollup small.
    """
    levels = ("ano", "sigla_partido", "tipo_despesa")
    return (
        join_on(
            yearly_totals,
            deputies.select("deputado_id", "sigla_partido"),
            "deputado_id",
            "left",
        )
        .rollup(*levels)
        .agg(
            (len(levels) - bit_count(grouping_id())).alias("depth"),
            F.sum("qtd_notas").alias("qtd_notas"),
            count_distinct("deputado_id").alias("deputados"),
            total("liquido").alias("total_liquido"),
            total("glosa").alias("total_glosa"),
        )
        .select(
            "depth", *levels, "qtd_notas", "deputados", "total_liquido", "total_glosa"
        )
    )


def compute_monthly_trend(expenses: DataFrame) -> DataFrame:
    """Compute each deputy's monthly spending, year-to-date total and month-over-month change.

    The windows run on one row per deputy and month, so partition size is bounded by the number of months.
    """
    monthly_totals = (
        expenses.withColumnsRenamed({"ano_referencia": "ano", "mes_referencia": "mes"})
        .filter(isnotnull("ano") & col("mes").between(1, 12))
        .groupBy("deputado_id", "ano", "mes")
        .agg(
            count("*").alias("qtd_notas"),
            null_to_zero(F.sum("valor_liquido")).alias("total"),
        )
    )
    month_window = Window.partitionBy("deputado_id").orderBy(
        month_index(col("ano"), col("mes"))
    )
    previous_month_total = first("total").over(month_window.rangeBetween(-1, -1))
    year_to_date = F.sum("total").over(
        Window.partitionBy("deputado_id", "ano").orderBy("mes")
    )
    changes = monthly_totals.withColumn(
        "month_change", (col("total") - previous_month_total).cast(TOTAL_TYPE)
    )
    return changes.select(
        *monthly_totals.columns,
        year_to_date.cast(TOTAL_TYPE).alias("year_to_date"),
        "month_change"
    )


def compute_recent_supplier_spend(
    expenses: DataFrame,
    deputies: DataFrame,
    companies: DataFrame,
    months: int = MIN_COMPANY_MONTHS,
) -> DataFrame:
    """For each deputy in ``deputies``, sum spending with companies under ``months`` old on the expense date."""
    opening_dates = companies.select(
        col("cnpj").alias("cnpj_cpf_fornecedor"),
        parse_iso_date(col("data_abertura")).alias("opened"),
    ).dropna()
    is_recent = calendar_months(col("opened"), col("data_documento")) < months
    return (
        join_on(expenses, opening_dates, "cnpj_cpf_fornecedor", "left")
        .withColumn("recent_company", when(is_recent, col("cnpj_cpf_fornecedor")))
        .groupBy("deputado_id")
        .agg(
            count("recent_company").alias("qtd_notas"),
            count_distinct("recent_company").alias("fornecedores"),
            total(when(isnotnull("recent_company"), col("valor_liquido"))).alias(
                "total_recente"
            ),
            total("valor_liquido").alias("total_gasto"),
        )
        .filter(col("qtd_notas") > 0)
        .join(deputies, "deputado_id", "left_semi")
    )


def amendment_execution(amendments: DataFrame) -> DataFrame:
    """Aggregate committed, settled and paid amendment amounts by year and policy area."""
    return amendments.groupBy("ano", "funcao").agg(
        count("*").alias("emendas"),
        total("valor_empenhado").alias("empenhado"),
        total("valor_liquidado").alias("liquidado"),
        total("valor_pago").alias("pago"),
        total("valor_resto_pago").alias("resto_pago"),
        ratio(total("valor_pago"), total("valor_empenhado")).alias("paid_share"),
        count_if(col("valor_pago") == 0).alias("unpaid"),
    )
