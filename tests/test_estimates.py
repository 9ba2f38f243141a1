"""Check that sketch estimates match exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from erario.plans.yardsticks import SUPPLIER_SKETCHES, estimate_distinct_suppliers
from erario.queries import yardsticks
from tests.support import get_sorted_rows, run_duckdb_query


@pytest.fixture(scope="module", params=["sf0.1", "odd"])
def data_dir(request, sample_tables, odd_dir) -> str:
    return odd_dir if request.param == "odd" else str(sample_tables / request.param)


@pytest.fixture(scope="module")
def expenses(data_dir) -> list[tuple]:
    columns = "ano_referencia", "tipo_despesa", "cnpj_cpf_fornecedor", "valor_liquido"
    return get_sorted_rows(run_duckdb_query("silver_expenses", data_dir), *columns)


def test_estimates_distinct_suppliers_from_stored_sketches(
    spark, data_dir, expenses, lake
):
    suppliers = defaultdict(list)
    for year, category, supplier, _ in expenses:
        for group in ((2, year, category), (1, year, None), (0, None, None)):
            suppliers[group].append(supplier)

    yardsticks.approx_distinct_suppliers(spark, data_dir, lake.root)
    estimates = {
        row[:3]: row[3:]
        for row in get_sorted_rows(
            estimate_distinct_suppliers(lake.table(SUPPLIER_SKETCHES).read())
        )
    }

    assert estimates.keys() == suppliers.keys()
    for group, (invoice_count, estimate) in estimates.items():
        assert invoice_count == len(suppliers[group])
        assert estimate == pytest.approx(
            len(set(suppliers[group]) - {None}), rel=0.05, abs=2
        )


def test_quantiles_are_within_rank_error_bounds(spark, data_dir, expenses):
    amounts = defaultdict(list)
    for year, category, _, amount in expenses:
        if amount is not None:
            amounts[category, year].append(amount)

    estimates = {
        row[:2]: row[2:]
        for row in get_sorted_rows(yardsticks.approx_amount_quantiles(spark, data_dir))
    }

    assert estimates.keys() == amounts.keys()
    for group, (count, *quantiles) in estimates.items():
        values = sorted(amounts[group])
        tolerance = 0.005 * count + 1
        assert count == len(values)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert estimate in values
            assert (
                bisect_left(values, estimate) + 1 - tolerance
                <= probability * count
                <= bisect_right(values, estimate) + tolerance
            )


def test_finds_all_frequent_suppliers_and_excludes_rare_ones(spark, data_dir, expenses):
    invoice_counts = Counter(
        (year, supplier) for year, _, supplier, _ in expenses if supplier
    )
    yearly_totals = Counter(year for year, _ in invoice_counts.elements())

    estimates = {
        row[:2]: row[2:]
        for row in get_sorted_rows(
            yardsticks.approx_frequent_suppliers(spark, data_dir)
        )
    }

    assert estimates.keys() >= {
        key
        for key, count in invoice_counts.items()
        if count >= 0.01 * yearly_totals[key[0]]
    }
    for (year, supplier), (estimate, total) in estimates.items():
        assert total == yearly_totals[year]
        assert invoice_counts[year, supplier] >= 0.005 * total
        assert estimate == pytest.approx(
            invoice_counts[year, supplier], abs=0.005 * total
        )
