"""Aggregates for dashboards."""

from pyspark.sql import DataFrame, SparkSession

from erario.operators.joins import join_on
from erario.plans import dashboards, gold
from erario.queries.inputs import QueryInputs, open_lake, write_star


def spend_by_deputy_name(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return total spending by deputy name, using the stored star schema if available."""
    inputs = QueryInputs(spark, data_dir, lake_dir)
    if star := inputs.star():
        return dashboards.spend_by_deputy_name(
            star.fact, star.members[gold.DIM_DEPUTY], gold.DIM_DEPUTY.key
        )
    return dashboards.spend_by_deputy_name(inputs.expenses(), inputs.deputies())


def spend_rollup(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Roll up spending by year, party and category with all subtotals, using the stored star schema if available."""
    inputs = QueryInputs(spark, data_dir, lake_dir)
    if star := inputs.star():
        deputies = star.members[gold.DIM_DEPUTY]
        deputy_ids = deputies.select("deputado_id")
        unmatched = inputs.some_expenses(
            lambda df: join_on(df, deputy_ids, "deputado_id", "left_anti"),
            "deputado_id",
        )
        return dashboards.spend_rollup(
            dashboards.aggregate_yearly_from_star(star, unmatched), deputies
        )
    yearly_spend = dashboards.aggregate_yearly(
        inputs.expenses(), "deputado_id", "tipo_despesa"
    )
    return dashboards.spend_rollup(yearly_spend, inputs.deputies())


def category_leaders(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return the top supplier per category and year, with the number of deputies and parties that paid it.

    Reads only the star schema, building it first if it is missing from the lake.
    """
    lake = open_lake(spark, lake_dir)
    if not gold.StarSchema.exists(lake):
        write_star(data_dir, lake)
    return dashboards.category_leaders(gold.StarSchema.read(lake))


def monthly_spend_trend(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return each deputy's monthly spending, year-to-date total and month-over-month change."""
    return dashboards.compute_monthly_trend(
        QueryInputs(spark, data_dir, lake_dir).expenses()
    )


def spend_with_recent_suppliers(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return each deputy's spending with companies that were under twelve months old at the time."""
    inputs = QueryInputs(spark, data_dir, lake_dir)
    return dashboards.compute_recent_supplier_spend(
        inputs.expenses(), inputs.deputies(), inputs.companies()
    )


def amendment_execution(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Compare the committed, settled and paid amounts of amendments by year and policy area."""
    return dashboards.amendment_execution(
        QueryInputs(spark, data_dir, lake_dir).amendments()
    )
