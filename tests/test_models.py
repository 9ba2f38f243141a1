"""Test the models on held-out years and on synthetic data with known results."""

from collections import Counter
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from erario.models.category import CategoryModel
from erario.models.disallowance import DisallowanceModel
from erario.models.profiles import spending_profiles
from erario.queries import learned
from erario.queries.inputs import QueryInputs
from erario.sources.lake import Lake
from tests.support import (
    assert_tables_equal,
    cnpj,
    company,
    expense,
    create_raw_folder,
    get_sorted_rows,
    run_duckdb_query,
)


@pytest.fixture(scope="module")
def data_dir(sample_tables) -> str:
    return str(sample_tables / "sf0.01")


@pytest.fixture(scope="module")
def expenses(data_dir) -> pd.DataFrame:
    return run_duckdb_query("silver_expenses", data_dir).to_pandas()


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def test_disallowance_model_beats_category_baseline_and_is_calibrated(
    spark, data_dir, expenses, lake
):
    scored = learned.learn_disallowance(spark, data_dir, lake.root)

    labelled = expenses.dropna(subset="valor_glosa").assign(
        cut=lambda df: df.valor_glosa > 0
    )
    training = labelled[labelled.ano_referencia <= 2023]
    held_out = labelled.merge(scored.toPandas(), on="cod_documento")
    baseline = held_out.tipo_despesa.map(
        training.groupby("tipo_despesa").cut.mean()
    ).fillna(training.cut.mean())
    assert scored.count() == (expenses.ano_referencia >= 2024).sum()
    assert (
        compute_roc_auc(held_out.cut, held_out.probability)
        > compute_roc_auc(held_out.cut, baseline) + 0.01
    )
    assert held_out.probability.mean() == pytest.approx(held_out.cut.mean(), abs=0.03)

    unlabelled = (
        QueryInputs(spark, data_dir)
        .expenses()
        .where("ano_referencia >= 2024")
        .drop("valor_glosa", "valor_liquido")
    )
    rescored = DisallowanceModel.load(Lake(spark, lake.root)).score(unlabelled)
    assert_tables_equal(
        rescored.select("cod_documento", "probability"),
        scored.select("cod_documento", "probability"),
    )


def test_category_model_beats_majority_class_baseline(spark, data_dir, expenses, lake):
    scored = learned.learn_expense_category(spark, data_dir, lake.root)

    labelled = scored.toPandas().dropna(subset="tipo_despesa")
    majority_class = expenses[expenses.ano_referencia <= 2023].tipo_despesa.mode()[0]
    assert (
        scored.count()
        == ((expenses.ano_referencia >= 2024) | expenses.tipo_despesa.isna()).sum()
    )
    assert (labelled.predicted == labelled.tipo_despesa).mean() > (
        labelled.tipo_despesa == majority_class
    ).mean() + 0.6

    unlabelled = QueryInputs(spark, data_dir).expenses().drop("tipo_despesa")
    rescored = CategoryModel.load(Lake(spark, lake.root)).score(unlabelled)
    columns = "cod_documento", "predicted", "confidence"
    assert set(get_sorted_rows(scored, *columns)) <= set(
        get_sorted_rows(rescored, *columns)
    )


@pytest.mark.parametrize(
    "history", [[], [expense(1, ano=2020, tipodespesa="HOTEL", valorglosa=Decimal(0))]]
)
def test_expense_without_features_is_still_scored(spark, tmp_path, history):
    data_dir = create_raw_folder(
        tmp_path, raw_despesas=[*history, expense(2, None, coddocumento=None)]
    )
    [(probability,)] = get_sorted_rows(
        learned.learn_disallowance(spark, data_dir), "probability"
    )
    assert 0 < probability <= 0.5
    assert get_sorted_rows(
        learned.learn_expense_category(spark, data_dir), "predicted"
    ) == [("HOTEL" if history else None,)]


def test_profile_clusters_are_compact_and_converged(spark, data_dir, expenses):
    profiles = spending_profiles(QueryInputs(spark, data_dir).expenses())
    result = profiles.toPandas().set_index("deputado_id").sort_index()

    spending = (
        expenses.astype({"valor_liquido": float})
        .fillna({"tipo_despesa": ""})
        .query("valor_liquido > 0")
    )
    totals = spending.pivot_table(
        "valor_liquido", "deputado_id", "tipo_despesa", "sum", fill_value=0
    )
    shares = totals.div(totals.sum(axis=1), axis=0)
    centroids = shares.groupby(result.profile).mean()
    distances = np.linalg.norm(
        shares.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(result.index) == list(shares.index)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert result.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(result)), result.profile]
    )
    assert (distances.argmin(axis=1) == result.profile).mean() >= 0.95
    assert (result.distance**2).sum() <= 0.7 * (
        (shares - shares.mean()) ** 2
    ).to_numpy().sum()


def test_profiles_capture_high_spend_categories_among_many_frequent_ones(spark):
    small_claims = [
        (deputy_id, f"small {category}", 1)
        for deputy_id in range(100)
        for category in range(256)
    ]
    claims = [
        *small_claims,
        *((deputy_id, f"large {deputy_id % 5}", 10_000) for deputy_id in range(100)),
    ]
    claims = spark.createDataFrame(
        claims, "deputado_id bigint, tipo_despesa string, valor_liquido bigint"
    )
    result = get_sorted_rows(
        spending_profiles(claims), "deputado_id", "profile", "distance"
    )
    assert (
        len({(deputy_id % 5, profile) for deputy_id, profile, _ in result})
        == len({row[1] for row in result})
        == 5
    )
    assert max(distance for _, _, distance in result) < 1e-6


@pytest.mark.parametrize("kinds", [1, 2, 3, 4])
def test_few_distinct_spending_patterns_get_one_profile_each(spark, kinds):
    claims = [(deputy_id, str(deputy_id % kinds), 5) for deputy_id in range(6)]
    claims = spark.createDataFrame(
        claims, "deputado_id bigint, tipo_despesa string, valor_liquido bigint"
    )
    result = get_sorted_rows(spending_profiles(claims), "profile", "distance")
    assert len(result) == 6 and set(result) == {
        (profile, 0) for profile in range(kinds)
    }


def test_invoice_with_multiple_anomalies_ranks_first(spark, tmp_path):
    def make_invoice(
        seq: int, amount: str, supplier_id: int = 1, day: str = "2024-01-10"
    ) -> dict:
        return expense(
            seq,
            amount,
            tipodespesa="HOTEL",
            cnpjcpffornecedor=cnpj(supplier_id),
            datadocumento=day,
        )

    def make_company(
        company_id: int, opening_date: str, capital: int, status: str
    ) -> dict:
        fields = {
            "data_inicio_atividade": opening_date,
            "descricao_situacao_cadastral": status,
        }
        return company(company_id, capital_social=Decimal(capital), **fields)

    inliers = [make_invoice(seq, "210.50") for seq in range(200)]
    data_dir = create_raw_folder(
        tmp_path,
        raw_despesas=[
            *inliers,
            make_invoice(200, "9000.50"),
            make_invoice(201, "900", 2, "2024-01-07"),
            expense(202, None),
        ],
        raw_empresas=[
            make_company(1, "2001-01-01", 10**6, "ATIVA"),
            make_company(2, "2023-12-20", 1000, "BAIXADA"),
        ],
    )
    ranking = get_sorted_rows(
        learned.learn_anomaly_ranking(spark, data_dir),
        "posicao",
        "cod_documento",
        "main_reason",
    )

    assert [rank for rank, _, _ in ranking] == list(range(1, 204))
    assert [code for _, code, _ in ranking[:2]] == [201, 200]
    assert Counter(reason for _, _, reason in ranking[1:]) == {"amount": 1, None: 201}
