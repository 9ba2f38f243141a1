"""Queries for supplier entity resolution and ownership graph analysis."""

from pyspark.sql import DataFrame, SparkSession

from erario.plans import identity, ownership, rules, spending
from erario.queries.inputs import QueryInputs
from erario.workspace import checkpoint, run_concurrently


def resolve_supplier_identity(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Resolve each id and name variant on invoices to a canonical supplier.

    ``supplier_id`` is the same for all variants of a supplier, and ``matched_by`` records the matching
    criterion.
    """
    inputs = QueryInputs(spark, data_dir, lake_dir)
    return identity.resolve_suppliers(inputs.expenses(), inputs.companies())


def resolved_supplier_concentration(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Apply the 40% concentration rule after entity resolution, so id variants cannot hide concentration."""
    inputs = QueryInputs(spark, data_dir, lake_dir)
    expenses = inputs.shared_expenses(
        "deputado_id", "cnpj_cpf_fornecedor", "nome_fornecedor", "valor_liquido"
    )
    resolved_expenses = identity.with_resolved_ids(
        expenses, identity.resolve_suppliers(expenses, inputs.companies())
    )
    return rules.dominant_suppliers(
        checkpoint(spending.by_supplier(resolved_expenses, "deputado_id"))
    )


def shared_partner_suppliers(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Find partners shared by two or more suppliers of the same deputy.

    Such suppliers appear independent but may be a single business.
    """
    inputs = QueryInputs(spark, data_dir, lake_dir)
    supplier_spend = spending.by_supplier(inputs.expenses(), "deputado_id")
    return ownership.shared_partner_suppliers(supplier_spend, inputs.partner_lists())


def supplier_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group companies into connected components linked by shared partners or ownership.

    Each group is identified by its smallest company id; an isolated company forms its own group.
    """
    return ownership.find_company_groups(QueryInputs(spark, data_dir).partner_lists())


def group_concentration(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Find groups of connected companies that together account for more than 40% of a deputy's spending.

    This detects spending split among related suppliers to stay below the SPD-001 threshold.
    """
    inputs = QueryInputs(spark, data_dir, lake_dir)
    jobs = {
        "spending": lambda: checkpoint(
            spending.by_supplier(inputs.expenses(), "deputado_id")
        ),
        "groups": lambda: ownership.find_company_groups(inputs.partner_lists()),
    }
    return ownership.group_concentration(**run_concurrently(spark, jobs))


def ultimate_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the individuals who own each company, directly or through any chain of corporate partners.

    ``depth`` is 1 for a direct partner and increases by one for each holding company on the shortest path.
    """
    return ownership.find_ultimate_owners(QueryInputs(spark, data_dir).partner_lists())


def sanction_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of partner links from each company to the nearest sanctioned company.

    A company close to a sanctioned one may be a front for it. Companies with no path to one are omitted.
    """
    inputs = QueryInputs(spark, data_dir)
    return ownership.compute_sanction_distance(
        inputs.partner_lists(), inputs.sanctions()
    )
