"""Test the physical plan properties that keep queries efficient on large tables."""

import re

import pytest

from erario.plans import gold, investigation
from erario.queries import audit, dashboards, ingestion, layers, networks, searches
from erario.sources.raw import RawTables
from tests.support import get_physical_plan, recorded_plans

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(autouse=True)
def whole_scan_descriptions(configure):
    configure({"spark.sql.maxMetadataStringLength": "10000"})


def get_scanned_columns(plan: str) -> set[str]:
    return {
        name
        for schema in re.findall(r"ReadSchema: (.*)", plan)
        for name in re.findall(r"(\w+):", schema)
    }


def test_cleaning_preserves_column_pruning(spark, odd_dir):
    plan = get_physical_plan(dashboards.monthly_spend_trend(spark, odd_dir))
    assert get_scanned_columns(plan) == {
        "seq",
        "coddocumento",
        "deputado_id",
        "ano",
        "mes",
        "valorliquido",
    }


def test_filters_are_pushed_down_to_scan(spark, odd_dir):
    assert "EqualTo(connector,despesas)" in get_physical_plan(
        ingestion.read_expense_files(spark, odd_dir)
    )
    assert "EqualTo(orgaoservidorexercicio,A)" in get_physical_plan(
        searches.search_servants(spark, odd_dir, agency="A")
    )


@pytest.mark.parametrize(
    "query", [ingestion.read_expense_files, ingestion.read_company_files]
)
def test_json_is_reparsed_only_on_schema_mismatch(spark, odd_dir, query):
    [parse_node] = [
        line
        for line in get_physical_plan(query(spark, odd_dir)).splitlines()
        if "from_json" in line
    ]
    assert re.findall(r"coalesce|from_json", parse_node)[-3:] == [
        "coalesce",
        "from_json",
        "from_json",
    ]
    assert parse_node.count("from_json") == 2


def test_supplier_totals_and_deputy_totals_share_one_shuffle(spark, odd_dir):
    result = audit.alert_supplier_concentration(spark, odd_dir)
    result.collect()
    assert re.search(
        r"ReusedExchange \[cnpj_cpf#\d+, deputado_id#", get_physical_plan(result)
    )


def test_stored_expenses_are_not_deduplicated_again(spark, odd_dir, lake):
    layers.silver_expenses(spark, odd_dir, lake.root)
    assert "Window" not in get_physical_plan(
        audit.outliers_per_deputy(spark, odd_dir, lake.root)
    )


def test_investigate_all_sorts_expenses_once_and_watchlist_pushes_down_deputy_filter(
    spark, odd_dir, lake
):
    with recorded_plans() as plans:
        audit.investigate_all(spark, odd_dir, lake.root)
    assert sum("rangepartitioning(ano_referencia" in plan for plan in plans) == 1

    with recorded_plans() as plans:
        plans.append(
            get_physical_plan(audit.investigate_watchlist(spark, odd_dir, lake.root))
        )
    [scan] = [
        line
        for plan in plans
        for line in plan.splitlines()
        if "FileScan" in line and "ceap_despesas" in line
    ]
    assert "PushedFilters: [In(deputado_id" in scan


def test_single_supplier_partners_are_filtered_out_before_collect_list(spark, odd_dir):
    plan = get_physical_plan(networks.shared_partner_suppliers(spark, odd_dir))
    upstream_plan = plan[plan.rindex("collect_list") :]
    assert "Join" in upstream_plan and re.search(
        r"Filter \(empresas#\d+L > 1\)", upstream_plan
    )


def test_dimension_lookups_scan_only_natural_keys_of_fact_table(spark, odd_dir, lake):
    investigation.build_silver_from_records(
        lake, RawTables(spark, odd_dir), investigation.RULE_TABLES
    )
    with recorded_plans() as plans:
        gold.build_from_silver(lake)
    lookup_plan = plans[-1][plans[-1].index("LeftOuter") :]
    assert "cnpj_cpf_fornecedor" in get_scanned_columns(lookup_plan)
    assert not get_scanned_columns(lookup_plan) & set(gold.FACT_ATTRIBUTES)


def test_report_lines_are_numbered_and_sorted_in_one_shuffle(spark, odd_dir, lake):
    with recorded_plans() as plans:
        audit.export_reports(spark, odd_dir, lake.root)
    assert re.findall(r"Exchange (\w+)partitioning", plans[-1]) == ["range"]
