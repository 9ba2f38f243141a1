"""Risk classification of deputies from their alerts, with aggregations by party and supplier."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    struct,
    when,
)

from erario.operators.joins import join_on
from erario.plans.alerts import COMPANY_RULES, RULES
from erario.plans.spending import deputy_count

# Maximum score (inclusive) of each risk class; the last class has no upper bound.
RISK_CLASSES = {"BAIXO": 3, "MÉDIO": 7, "ALTO": 12, "CRÍTICO": None}
_CLASS_COLUMNS = ("baixo", "medio", "alto", "critico")


def risk_class(score: Column) -> Column:
    """Return the risk class for a total score, or null if the score is null."""
    return coalesce(
        *(
            when(score.isNotNull() if max_score is None else score <= max_score, name)
            for name, max_score in RISK_CLASSES.items()
        )
    )


def _alert_aggs() -> list[Column]:
    """Return aggregate expressions for the alert count per rule, overall alert count and total score."""
    rule_counts = [
        count_if(col("code") == rule.code).alias(rule.code.lower().replace("-", "_"))
        for rule in RULES
    ]
    return [
        *rule_counts,
        count("*").alias("alertas"),
        F.sum("score").alias("score_total"),
    ]


def classify(alerts: DataFrame) -> DataFrame:
    """Compute per-rule and overall alert counts, total score and risk class for each deputy with alerts."""
    scores = alerts.groupBy("deputado_id").agg(*_alert_aggs())
    return scores.withColumn("classificacao", risk_class(col("score_total")))


def aggregate_by_supplier(alerts: DataFrame) -> DataFrame:
    """Compute the deputy count, alert counts and total score for each supplier id with alerts."""
    return (
        alerts.dropna(subset="cnpj_cpf")
        .groupBy("cnpj_cpf")
        .agg(deputy_count(), *_alert_aggs())
    )


def with_risk(deputies: DataFrame, risks: DataFrame) -> DataFrame:
    """Add the alert count, score and class from :func:`classify`; deputies without alerts get 0, 0 and null."""
    risk_scores = risks.select("deputado_id", "alertas", "score_total", "classificacao")
    return deputies.join(risk_scores, "deputado_id", "left").fillna(
        0, ["alertas", "score_total"]
    )


def diff_alerts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the ``new`` and ``withdrawn`` alerts between two runs, with the deputy's score and class in each run.

    Changes to an alert's measure or supplier display name are ignored. The company rules evaluate
    each spelling of the name separately, so for their alerts the name is part of the join key.
    """
    alert_columns = ["deputado_id", "code", "cnpj_cpf", "fornecedor", "cod_documento"]
    spelling = when(
        col("code").isin(*(rule.code for rule in COMPANY_RULES)), col("fornecedor")
    )
    join_keys = [*(name for name in alert_columns if name != "fornecedor"), "spelling"]

    def find_unmatched(
        left: DataFrame, right: DataFrame, change_type: str
    ) -> DataFrame:
        left = left.withColumn("spelling", spelling)
        right = right.withColumn("spelling", spelling).select(*join_keys)
        return join_on(left, right, join_keys, "left_anti").select(
            *alert_columns, lit(change_type).alias("change"), "measure"
        )

    changes = find_unmatched(after, before, "new").union(
        find_unmatched(before, after, "withdrawn")
    )
    for suffix, run_alerts in {"before": before, "after": after}.items():
        risk_exprs = (
            f"score_total AS score_{suffix}",
            f"classificacao AS class_{suffix}",
        )
        risk_scores = classify(run_alerts).selectExpr("deputado_id", *risk_exprs)
        changes = join_on(changes, risk_scores, "deputado_id", "left").fillna(
            0, f"score_{suffix}"
        )
    return changes


def aggregate_by_party(deputies: DataFrame, risks: DataFrame) -> DataFrame:
    """Compute the risk class distribution, mean score and highest-scoring deputy per party and state."""
    score = col("score_total")
    class_counts = [
        count_if(col("classificacao") == name).alias(column)
        for name, column in zip(RISK_CLASSES, _CLASS_COLUMNS)
    ]
    return (
        with_risk(deputies, risks)
        .groupBy("sigla_partido", "sigla_uf")
        .agg(
            count("*").alias("deputados"),
            count_if(score == 0).alias("sem_alerta"),
            *class_counts,
            avg(score).alias("mean_score"),
            min_by("deputado_id", struct(-score, "deputado_id")).alias(
                "top_deputado_id"
            ),
        )
    )
