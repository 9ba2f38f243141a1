"""Cluster deputies into peer groups by their spending distribution across categories."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    from_json,
    greatest,
    lit,
    sort_array,
    sqrt,
    struct,
    to_json,
    transform,
)
from pyspark.sql.types import StructType

from erario.functions.money import TOTAL_TYPE, ratio, total
from erario.functions.text import null_to_blank
from erario.operators.frames import empty
from erario.operators.joins import join_on
from erario.operators.ordered import numbered
from erario.workspace import checkpoint, run_concurrently, spool

NUM_PROFILES = 5

_NUM_INITS = 3
# K-means has converged once centroids move by less than this share of spending.
_TOLERANCE = 0.005


def spending_profiles(expenses: DataFrame, k: int = NUM_PROFILES) -> DataFrame:
    """Return each deputy's ``total`` positive spending, k-means ``profile`` and ``distance`` to its centroid.

    Each deputy is represented by a sparse vector of category shares, so clustering runs on one row
    per deputy. There are fewer than ``k`` profiles only if there are fewer than ``k`` distinct vectors.
    """
    spending = checkpoint(
        expenses.filter(col("valor_liquido") > 0)
        .groupBy("deputado_id", null_to_blank("tipo_despesa").alias("category"))
        .agg(total("valor_liquido").alias("spent"))
    )
    category_index = numbered(
        spending.select("category").distinct(), ["category"], "axis", start=0
    )
    if not (num_features := category_index.count()):
        return empty(
            expenses.sparkSession,
            f"deputado_id bigint, total {TOTAL_TYPE}, profile int, distance double",
        )
    deputies = _with_profile(
        _build_feature_vectors(
            join_on(spending, category_index, "category"), num_features
        ),
        k,
    )
    return _with_distance(deputies, spending)


def _build_feature_vectors(spending: DataFrame, num_features: int) -> DataFrame:
    """Return each deputy's ``total`` and a ``features`` vector of spending shares indexed by ``axis``."""
    category_amounts = sort_array(collect_list(struct("axis", "spent")))
    shares = transform("parts.spent", lambda amount: ratio(amount, col("total")))
    fields = {
        "type": lit(0),
        "size": lit(num_features),
        "indices": col("parts.axis"),
        "values": shares,
    }
    vector_struct = struct(
        *(value.alias(name) for name, value in fields.items())
    ).alias("features")
    # No built-in function creates a sparse vector, but from_json can parse one from VectorUDT's underlying fields.
    features = from_json(
        to_json(struct(vector_struct)), StructType().add("features", VectorUDT())
    )["features"]
    deputies = spending.groupBy("deputado_id").agg(
        total("spent").alias("total"), category_amounts.alias("parts")
    )
    return checkpoint(
        deputies.select("deputado_id", "total", features.alias("features"))
    )


def _with_profile(deputies: DataFrame, k: int) -> DataFrame:
    """Assign ``profile`` from the lowest-cost of several k-means runs, since one run can hit a poor local optimum."""
    k = deputies.select("features").distinct().limit(k).count()
    if k == 1:
        return deputies.withColumn("profile", lit(0)).drop("features")
    params = {"k": k, "maxIter": 100, "tol": _TOLERANCE, "predictionCol": "profile"}
    fit_tasks = {
        seed: partial(KMeans(seed=seed, **params).fit, deputies)
        for seed in range(_NUM_INITS)
    }
    best_model = min(
        run_concurrently(deputies.sparkSession, fit_tasks).values(),
        key=lambda model: model.summary.trainingCost,
    )
    return checkpoint(best_model.transform(deputies).drop("features"))


def _with_distance(deputies: DataFrame, spending: DataFrame) -> DataFrame:
    """Add each deputy's Euclidean ``distance`` to the profile centroid.

    The squared distance is the centroid's squared norm plus a correction for the deputy's non-zero categories.
    """
    share = ratio(col("spent"), col("total"))
    mean = col("mean")
    deputy_spending = join_on(spending, deputies, "deputado_id")
    centroids = spool(
        deputy_spending.groupBy("profile", "category")
        .agg(F.sum(share).alias("shares"))
        .transform(join_on, deputies.groupBy("profile").count(), "profile")
        .selectExpr("profile", "category", "shares / count AS mean")
    )
    squared_norms = centroids.groupBy("profile").agg(
        F.sum(mean * mean).alias("squared_length")
    )
    distance = sqrt(greatest(col("squared_length") + col("correction"), lit(0.0)))
    return (
        join_on(deputy_spending, centroids, ["profile", "category"])
        .groupBy("deputado_id", "total", "profile")
        .agg(F.sum(share * (share - 2 * mean)).alias("correction"))
        .transform(join_on, squared_norms, "profile")
        .select("deputado_id", "total", "profile", distance.alias("distance"))
    )
