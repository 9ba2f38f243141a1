"""Queries that train a model and apply it. Models that can score later expenses are stored in ``lake_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from erario.models import anomalies, category, disallowance, profiles
from erario.queries.inputs import QueryInputs, open_lake

LAST_TRAINING_YEAR = 2023


def learn_disallowance(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    train_until: int = LAST_TRAINING_YEAR,
) -> DataFrame:
    """Train a model on past reviews to predict partial disallowance, then score later invoices.

    The score helps prioritize invoices for review.
    """
    inputs = QueryInputs(spark, data_dir, lake_dir)
    year = col("ano_referencia")
    expenses = inputs.shared_expenses(
        "cod_documento", "deputado_id", "ano_referencia", *disallowance.COLUMNS
    )
    model = disallowance.DisallowanceModel.fit(
        expenses.filter(year <= train_until), open_lake(spark, lake_dir)
    )
    scored = model.score(expenses.filter(year > train_until)).withColumn(
        "disallowed", disallowance.is_disallowed()
    )
    return scored.select("cod_documento", "deputado_id", "disallowed", "probability")


def learn_expense_category(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    train_until: int = LAST_TRAINING_YEAR,
) -> DataFrame:
    """Train a category classifier on supplier and amount, then score later and uncategorized expenses.

    A high-confidence prediction can impute a missing category or flag a possibly mislabelled one.
    """
    inputs = QueryInputs(spark, data_dir, lake_dir)
    year = col("ano_referencia")
    expenses = inputs.shared_expenses(
        "cod_documento", "ano_referencia", *category.COLUMNS
    )
    model = category.CategoryModel.fit(
        expenses.filter(year <= train_until), open_lake(spark, lake_dir)
    )
    scored = model.score(expenses.filter((year > train_until) | isnull("tipo_despesa")))
    return scored.select("cod_documento", "tipo_despesa", "predicted", "confidence")


def learn_spending_profiles(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    k: int = profiles.NUM_PROFILES,
) -> DataFrame:
    """Cluster deputies into ``k`` peer groups (five by default) by their share of spending per category.

    A deputy far from the cluster centroid spends differently from even their closest peers.
    """
    return profiles.spending_profiles(
        QueryInputs(spark, data_dir, lake_dir).expenses(), k
    )


def learn_anomaly_ranking(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Rank all expenses by an anomaly score that combines amount, timing, category and company features.

    The top-ranked expenses include cases that no single rule flags. ``main_reason`` identifies each expense's
    most anomalous feature.
    """
    inputs = QueryInputs(spark, data_dir, lake_dir)
    return anomalies.rank_anomalies(inputs.expenses(), inputs.companies())
