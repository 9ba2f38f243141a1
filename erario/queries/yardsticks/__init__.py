"""Approximate statistics and outlier thresholds used as baselines for auditing invoices and deputies."""

from pyspark.sql import DataFrame, SparkSession

from erario.plans import yardsticks
from erario.queries.inputs import QueryInputs, open_lake


def approx_distinct_suppliers(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Store a supplier sketch per year and category, and return the estimated distinct counts."""
    sketches = yardsticks.supplier_sketches(
        QueryInputs(spark, data_dir, lake_dir).expenses()
    )
    stored_sketches = (
        open_lake(spark, lake_dir).table(yardsticks.SUPPLIER_SKETCHES).replace(sketches)
    )
    return yardsticks.estimate_distinct_suppliers(stored_sketches)


def approx_amount_quantiles(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Estimate the median and upper percentiles of invoice amounts per category and year.

    These give auditors a price baseline. Each estimate is an observed amount within 0.5% of the true rank.
    """
    return yardsticks.estimate_amount_quantiles(
        QueryInputs(spark, data_dir, lake_dir).expenses()
    )


def approx_frequent_suppliers(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return the suppliers that issue at least 1% of a year's invoices, with estimated counts."""
    return yardsticks.estimate_frequent_suppliers(
        QueryInputs(spark, data_dir, lake_dir).expenses()
    )


def approx_similar_deputies(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Find pairs of deputies with similar supplier sets.

    Overlap may indicate a shared office or collusion. A pair needs at least ten suppliers each and a
    Jaccard similarity of at least 0.5. Recall is at least 98% for pairs with a similarity of 0.6.
    """
    return yardsticks.find_similar_deputies(
        QueryInputs(spark, data_dir, lake_dir).expenses()
    )


def clipped_outlier_limits(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Compute an outlier threshold per category, using sigma clipping so that outliers do not inflate it.

    Invoices above three standard deviations are dropped and the threshold is recomputed until none exceed it.
    """
    return yardsticks.compute_sigma_clipped_limits(
        QueryInputs(spark, data_dir, lake_dir).expenses()
    )
