"""Cross-checks of expenses against each other and the company, sanction, contract and civil servant registries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    date_sub,
    desc,
    lit,
    min_by,
    trim,
    upper,
    when,
    xxhash64,
)

from erario.functions.dates import parse_day_first_date
from erario.functions.ids import (
    CPF_LENGTH,
    pad_cnpj,
    normalize_cpf,
    is_company_id,
    is_digits,
    mask_cpf,
    repaired_id,
)
from erario.functions.money import TOTAL_TYPE, total
from erario.functions.text import blank_to_null
from erario.operators.intervals import filter_within_periods
from erario.operators.joins import join_on
from erario.operators.ordered import OrderedGroups
from erario.plans import ownership, spending
from erario.plans.registers import DEBARRED_LIST, PENALIZED_LIST
from erario.workspace import spool

# Composite key that identifies the same invoice across claims.
INVOICE_KEY = ("cnpj_cpf_fornecedor", "num_documento", "valor_documento")
ACTIVE_STATUS = "ATIVA"
MIN_CAPTIVE_INVOICES = 10


def _filter_identifiable_invoices(expenses: DataFrame) -> DataFrame:
    supplier_id, invoice_number, amount = map(col, INVOICE_KEY)
    return expenses.filter(
        supplier_id.isNotNull() & invoice_number.rlike("[0-9]") & (amount > 0)
    )


def possible_duplicates(expenses: DataFrame) -> DataFrame:
    """Return expenses, cleaned or not, whose invoice key hash matches that of another document.

    The candidates include all :func:`duplicate_invoices`, and finding them shuffles only three numbers per invoice.
    """
    hashed = _filter_identifiable_invoices(expenses).withColumn(
        "invoice", xxhash64(*INVOICE_KEY)
    )
    code = col("cod_documento")
    has_multiple_codes = (F.min(code) < F.max(code)) | (
        bool_or(code.isNull()) & F.min(code).isNotNull()
    )
    candidate_hashes = spool(
        hashed.groupBy("invoice")
        .agg(has_multiple_codes.alias("several"))
        .filter("several")
        .select("invoice")
    )
    return hashed.join(candidate_hashes, "invoice", "left_semi").drop("invoice")


def duplicate_invoices(expenses: DataFrame) -> DataFrame:
    """Find invoices claimed under multiple document codes, matching on supplier, number and gross amount."""
    first_amount = col("first_amount")
    duplicate_amount = when(
        col("amounts") > first_amount.isNotNull().cast("int"),
        col("paid") - coalesce(first_amount, lit(0)),
    )
    return (
        _filter_identifiable_invoices(expenses)
        .groupBy(*INVOICE_KEY)
        .agg(
            count("*").alias("claims"),
            count_distinct("deputado_id").alias("deputados"),
            count("valor_liquido").alias("amounts"),
            total("valor_liquido").alias("paid"),
            min_by("cod_documento", "seq").alias("first_cod_documento"),
            min_by("valor_liquido", "seq").alias("first_amount"),
        )
        .filter(col("claims") > 1)
        .select(
            *INVOICE_KEY,
            "claims",
            "deputados",
            "first_cod_documento",
            duplicate_amount.cast(TOTAL_TYPE).alias("repeated_liquido"),
        )
        .transform(spending.with_short_names)
    )


def captive_suppliers(
    expenses: DataFrame, min_invoices: int = MIN_CAPTIVE_INVOICES
) -> DataFrame:
    """Find companies, grouped by normalized ID, with at least ``min_invoices`` expenses, all from a single deputy."""
    deputy_id_bounds = [
        F.min("deputado_id").alias("first_payer"),
        F.max("deputado_id").alias("last_payer"),
    ]
    return (
        spending.by_supplier(expenses, also=deputy_id_bounds)
        .withColumn("repaired", repaired_id("cnpj_cpf"))
        .groupBy(pad_cnpj("repaired").alias("cnpj"))
        .agg(
            F.min("first_payer").alias("deputado_id"),
            F.sum("qtd_notas").alias("qtd_notas"),
            total("total_recebido").alias("total_recebido"),
            (
                bool_or(is_company_id("repaired"))
                & (F.min("first_payer") == F.max("last_payer"))
            ).alias("captive"),
        )
        .filter(col("captive") & (col("qtd_notas") >= min_invoices))
        .drop("captive")
    )


def _get_sanction_periods(sanctions: DataFrame) -> DataFrame:
    """Parse sanction dates. An unparseable start means never in force; an unparseable end means open-ended."""
    return sanctions.withColumns(
        {
            "first_day": parse_day_first_date(col("data_inicio")),
            "last_day": parse_day_first_date(col("data_fim")),
        }
    )


def _select_company_payments(expenses: DataFrame) -> DataFrame:
    return spending.filter_company_expenses(expenses).select(
        "cod_documento",
        "deputado_id",
        col("cnpj_cpf_fornecedor").alias("cnpj_cpf"),
        col("data_documento").cast("date"),
        "valor_liquido",
    )


def find_payments_under_sanction(
    expenses: DataFrame, sanctions: DataFrame
) -> DataFrame:
    """Find expenses dated within a company's sanction period, with the number of active entries per list."""
    list_conditions = {
        f"{name}_entries": col("lista") == name
        for name in (DEBARRED_LIST, PENALIZED_LIST)
    }
    matched = filter_within_periods(
        _select_company_payments(expenses),
        _get_sanction_periods(sanctions),
        "cnpj_cpf",
        "data_documento",
        list_conditions,
    )
    return matched.withColumnsRenamed(
        {"cnpj_cpf": "cnpj", "covered_since": "sanctioned_since"}
    )


def get_inactive_periods(records: DataFrame) -> DataFrame:
    """Return a period for each inactive raw registry record, ending the day before the company's next record."""
    status_history = records.filter(
        (col("cnpj") != "") & (col("descricao_situacao_cadastral") != "")
    ).selectExpr(
        "cnpj AS cnpj_cpf",
        "descricao_situacao_cadastral AS status",
        "date(fetched_at) AS first_day",
        "fetched_at",
        "seq",
    )
    latest_first = OrderedGroups.of(
        status_history, ["cnpj_cpf"], [desc("fetched_at"), desc("seq")]
    )
    periods = latest_first.with_previous("last_day", date_sub("first_day", 1)).rows
    return periods.filter(col("status") != ACTIVE_STATUS).select(
        "cnpj_cpf", "first_day", "last_day"
    )


def payments_to_inactive_companies(
    expenses: DataFrame, periods: DataFrame
) -> DataFrame:
    """Find expenses dated within a company's period from :func:`get_inactive_periods`, with its start date."""
    matched = filter_within_periods(
        _select_company_payments(expenses), periods, "cnpj_cpf", "data_documento", {}
    )
    return matched.withColumnsRenamed(
        {"cnpj_cpf": "cnpj", "covered_since": "seen_inactive_on"}
    )


def find_contracts_under_sanction(
    contracts: DataFrame, sanctions: DataFrame
) -> DataFrame:
    """Find contracts signed while the contractor (company or individual) was under a sanction."""
    signed_contracts = contracts.select(
        "codigo_orgao", "numero", "cnpj_cpf", "data_assinatura", "valor"
    )
    matched = filter_within_periods(
        signed_contracts,
        _get_sanction_periods(sanctions),
        "cnpj_cpf",
        "data_assinatura",
        {"entries": lit(True)},
    )
    return matched.withColumnRenamed("covered_since", "sanctioned_since")


def find_suppliers_with_contracts(
    expenses: DataFrame, contracts: DataFrame
) -> DataFrame:
    """Find companies paid by deputies that also hold agency contracts, with totals from both sources."""
    expense_totals = spending.by_supplier(
        spending.filter_company_expenses(expenses), also=[spending.deputy_count()]
    ).select(
        "cnpj_cpf",
        "qtd_notas",
        "deputados",
        col("total_recebido").alias("total_despesas"),
    )
    contract_totals = contracts.groupBy("cnpj_cpf").agg(
        count("*").alias("contratos"),
        count_distinct("codigo_orgao").alias("orgaos"),
        total("valor").alias("total_contratos"),
    )
    return expense_totals.join(contract_totals, "cnpj_cpf").withColumnRenamed(
        "cnpj_cpf", "cnpj"
    )


def find_servant_partners(companies: DataFrame, servants: DataFrame) -> DataFrame:
    """Match the partners of each company (``cnpj_cpf``) to civil servants by name and unmasked CPF digits.

    ``companies`` is the result of :func:`erario.plans.ownership.partner_lists`.
    """

    def normalize_name(column: str) -> Column:
        return blank_to_null(upper(trim(column))).alias("name")

    partners = ownership.get_memberships(companies).select(
        "cnpj", "cnpj_cpf_do_socio", normalize_name("nome_socio")
    )
    servant_post_counts = (
        servants.filter(is_digits(normalize_cpf("cpf"), CPF_LENGTH))
        .distinct()
        .groupBy(normalize_cpf("cpf").alias("cpf"), normalize_name("nome"))
        .agg(count("*").alias("postos"))
        .withColumn("cnpj_cpf_do_socio", mask_cpf("cpf"))
    )
    return (
        join_on(
            partners.dropna().distinct(),
            servant_post_counts,
            ["cnpj_cpf_do_socio", "name"],
        )
        .groupBy(col("cnpj").alias("cnpj_cpf"), "cpf")
        .agg(F.sum("postos").alias("postos"))
    )


def find_paid_servant_partners(expenses: DataFrame, partners: DataFrame) -> DataFrame:
    """Filter :func:`find_servant_partners` results to paid companies, adding the deputy count and total paid."""
    expense_totals = spending.by_supplier(
        expenses, also=[spending.deputy_count()]
    ).select("cnpj_cpf", "deputados", "total_recebido")
    return join_on(partners, expense_totals, "cnpj_cpf").withColumnRenamed(
        "cnpj_cpf", "cnpj"
    )
