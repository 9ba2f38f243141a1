"""Queries that run the anomaly rules, score their alerts and investigate deputies."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from erario.functions.dates import completed_months
from erario.functions.statistics import STDDEV_THRESHOLD
from erario.plans import alerts, investigation, risk, rules, silver, spending
from erario.plans.registers import DEBARRED_LIST, PENALIZED_LIST
from erario.queries.inputs import INCREMENT_START, QueryInputs, open_lake
from erario.sources.raw import RawTables


def investigate_all(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Clean and model the data, run the six rules, write the report and return each deputy's verdict.

    Every listed deputy gets a row; deputies without alerts have no risk class. Restarting with the same
    ``run_id`` skips completed tables.
    """
    inputs = QueryInputs(spark, data_dir)
    lake = open_lake(spark, lake_dir, run_id)
    investigation.build_silver_from_records(lake, inputs.raw)
    return investigation.investigate_all(lake, inputs.sanctions())


def investigate_responses(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Ingest the HTTP responses into the bronze layer, run the full investigation and return the verdicts."""
    inputs = QueryInputs(spark, data_dir)
    lake = open_lake(spark, lake_dir, run_id)
    investigation.build_silver_from_responses(lake, inputs.raw.responses())
    return investigation.investigate_all(lake, inputs.sanctions())


def investigate_watchlist(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return the verdict for each deputy on the auditors' watchlist, reusing stored layers when available.

    Numeric search terms match an id; other terms match a substring of a name. A term with no match or
    multiple matches gets an outcome but no verdict.
    """
    inputs = QueryInputs(spark, data_dir)
    lake = open_lake(spark, lake_dir)
    investigation.ensure_layers(lake, inputs.raw)
    return investigation.investigate_terms(
        lake, inputs.sanctions(), inputs.raw.watchlist("deputado")
    )


def export_reports(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    deputy_id: int | None = None,
) -> DataFrame:
    """Write each deputy's full report as numbered lines, with each rule's most severe alerts first.

    Only layers missing from the lake are built. The table stored in the lake's ``exports`` folder also
    includes all columns of each section and the alert messages.
    """
    inputs = QueryInputs(spark, data_dir)
    lake = open_lake(spark, lake_dir)
    investigation.ensure_layers(lake, inputs.raw, silver.TABLES)
    lines = investigation.export_reports(lake, inputs.sanctions(), deputy_id)
    return lines.select(
        "deputado_id",
        "linha",
        "secao",
        "code",
        "chave",
        "cod_documento",
        "texto",
        "valor",
    )


def alert_changes(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    cutoff: date = INCREMENT_START,
) -> DataFrame:
    """Return the alerts raised or withdrawn by data fetched since ``cutoff``, with risk class changes.

    The baseline run's alerts are persisted in the lake, so subsequent calls recompute only the latest run.
    """
    inputs = QueryInputs(spark, data_dir)
    lake = open_lake(spark, lake_dir)
    baseline_run = f"before-{cutoff}"
    if not lake.table(f"runs/{baseline_run}").exists():
        investigation.record_run(
            lake, RawTables(spark, data_dir, cutoff), inputs.sanctions(), baseline_run
        )
    latest_alerts = investigation.record_run(
        lake, inputs.raw, inputs.sanctions(), "latest"
    )
    return lake.table("runs/changes").replace(
        risk.diff_alerts(lake.table(f"runs/{baseline_run}").read(), latest_alerts)
    )


def alert_supplier_concentration(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    share: float = rules.MAX_SUPPLIER_SHARE,
) -> DataFrame:
    """SPD-001: Flag suppliers that account for more than 40% of a deputy's spending.

    High concentration may indicate favouritism. Refunds are included, a zero total never triggers an alert,
    and expenses without a supplier id are grouped as one supplier.
    """
    inputs = QueryInputs(spark, data_dir, lake_dir)
    expenses = inputs.shared_expenses(
        "deputado_id", "valor_liquido", *spending.NAME_COLUMNS
    )
    flagged = rules.find_supplier_concentration(
        spending.by_supplier(expenses, "deputado_id"), inputs.deputies(), share
    )
    return alerts.CONCENTRATION.table(
        spending.with_supplier_name(flagged, spending.supplier_names(expenses))
    )


def alert_outlier_invoice(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    deviations: float = STDDEV_THRESHOLD,
) -> DataFrame:
    """SPD-002: Flag invoices more than three standard deviations above the mean of all expenses.

    Outliers may indicate overbilling. Only listed deputies get alerts, but the threshold uses all expenses.
    """
    inputs = QueryInputs(spark, data_dir, lake_dir)
    expenses = inputs.shared_expenses(
        "cod_documento", "deputado_id", "valor_liquido", *spending.NAME_COLUMNS
    )
    flagged = rules.find_outlier_invoices(
        expenses, rules.compute_global_limit(expenses, deviations), inputs.deputies()
    )
    return alerts.OUTLIER.table(
        spending.with_supplier_name(flagged, spending.supplier_names(expenses))
    )


def alert_recent_supplier(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    months: int = rules.MIN_COMPANY_MONTHS,
) -> DataFrame:
    """SUP-001: Flag companies opened less than twelve months before a deputy's first expense with them.

    They may have been set up to receive the payment. Age is measured in calendar months, and each spelling
    of a company's name is evaluated separately.
    """
    inputs = QueryInputs(spark, data_dir, lake_dir)
    payments = rules.enrich_company_payments(
        spending.by_spelling(inputs.expenses()), inputs.companies()
    )
    return alerts.RECENT_SUPPLIER.table(payments.filter(rules.is_recent(months)))


def alert_capital_mismatch(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """SUP-002: Flag companies that received more from one deputy than their declared capital.

    They may be too small for the amounts they bill. Zero capital is treated as undeclared, and each spelling
    of a company's name is evaluated separately.
    """
    inputs = QueryInputs(spark, data_dir, lake_dir)
    payments = rules.enrich_company_payments(
        spending.by_spelling(inputs.expenses()), inputs.companies()
    )
    return alerts.CAPITAL_MISMATCH.table(payments.filter(rules.exceeds_capital()))


def _get_sanctioned_expenses(inputs: QueryInputs, sanctions: DataFrame) -> DataFrame:
    columns = "deputado_id", "valor_liquido", *spending.NAME_COLUMNS
    return inputs.some_expenses(
        partial(spending.paid_to, suppliers=sanctions), *columns
    )


def _get_sanctioned_suppliers(inputs: QueryInputs, sanction_list: str) -> DataFrame:
    sanctions = inputs.sanctions().filter(col("lista") == sanction_list)
    return rules.find_sanctioned_suppliers(
        _get_sanctioned_expenses(inputs, sanctions), sanctions
    )


def alert_ceis_supplier(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """SUP-003: Flag each deputy's suppliers that are on the CEIS list of debarred companies.

    Sanction dates are ignored; use the ``payments_under_sanction`` query to also match on the expense date.
    """
    return alerts.DEBARRED_SUPPLIER.table(
        _get_sanctioned_suppliers(QueryInputs(spark, data_dir, lake_dir), DEBARRED_LIST)
    )


def alert_cnep_supplier(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """SUP-004: Flag each deputy's suppliers that are on the CNEP list of penalized companies."""
    return alerts.PENALIZED_SUPPLIER.table(
        _get_sanctioned_suppliers(
            QueryInputs(spark, data_dir, lake_dir), PENALIZED_LIST
        )
    )


def _load_rule_inputs(
    spark: SparkSession, data_dir: str, lake_dir: str | None
) -> alerts.RuleInputs:
    inputs = QueryInputs(spark, data_dir, lake_dir)
    expenses = inputs.shared_expenses(*alerts.RULE_COLUMNS)
    return alerts.RuleInputs.gather(
        expenses, inputs.deputies(), inputs.companies(), inputs.sanctions()
    )


def alerts_all(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the alerts from all six rules with their details and return the common columns."""
    alerts_df = alerts.all_alerts(_load_rule_inputs(spark, data_dir, lake_dir))
    stored_alerts = open_lake(spark, lake_dir).table("report/alerts").replace(alerts_df)
    return stored_alerts.drop("descricao", "detalhe", "details")


def alert_messages(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return every alert with its description and a short detail message."""
    return alerts.all_alerts(_load_rule_inputs(spark, data_dir, lake_dir)).drop(
        "score", "measure", "details"
    )


def risk_classification(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return each deputy's alert count per rule, total score and risk class.

    The risk class helps auditors prioritize reviews. Deputies without alerts are omitted.
    """
    return risk.classify(alerts.findings(_load_rule_inputs(spark, data_dir, lake_dir)))


def risk_by_party(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return the distribution of deputies across risk classes by party and state."""
    rule_inputs = _load_rule_inputs(spark, data_dir, lake_dir)
    return risk.aggregate_by_party(
        rule_inputs.deputies, risk.classify(alerts.findings(rule_inputs))
    )


def risk_by_supplier(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return each supplier's alert count per rule and score across all deputies.

    Investigating one supplier that triggers alerts for many deputies can resolve all of their cases.
    """
    return risk.aggregate_by_supplier(
        alerts.findings(_load_rule_inputs(spark, data_dir, lake_dir))
    )


def _aggregate_company_payments(inputs: QueryInputs) -> DataFrame:
    return spending.by_supplier(
        spending.filter_company_expenses(inputs.expenses()),
        also=[spending.earliest_date()],
    )


def recent_suppliers_overall(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    months: int = rules.MIN_COMPANY_MONTHS,
) -> DataFrame:
    """Apply SUP-001 across all deputies combined, measuring company age in completed months."""
    inputs = QueryInputs(spark, data_dir, lake_dir)
    payments = rules.enrich_company_payments(
        _aggregate_company_payments(inputs), inputs.companies(), completed_months
    )
    payments_with_date = payments.withColumn(
        "primeira_despesa", col("primeira_despesa").cast("date")
    )
    return payments_with_date.filter(rules.is_recent(months)).select(
        "cnpj", *alerts.RECENT_SUPPLIER.details
    )


def capital_mismatch_overall(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Apply SUP-002 across all deputies combined.

    This also flags companies whose payments exceed their capital only when summed across deputies.
    """
    inputs = QueryInputs(spark, data_dir, lake_dir)
    payments = rules.enrich_company_payments(
        _aggregate_company_payments(inputs), inputs.companies()
    )
    return payments.filter(rules.exceeds_capital()).select(
        "cnpj", "razao_social", *alerts.CAPITAL_MISMATCH.details
    )


def sanctioned_suppliers_overall(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Apply SUP-003 and SUP-004 across all deputies combined, returning the total paid to each sanctioned company."""
    inputs = QueryInputs(spark, data_dir, lake_dir)
    sanctions = inputs.sanctions()
    flagged = rules.find_sanctioned_suppliers(
        _get_sanctioned_expenses(inputs, sanctions), sanctions, per=()
    )
    return flagged.select(
        "cnpj",
        alerts.sanction_rule_code().alias("code"),
        "qtd_notas",
        *alerts.DEBARRED_SUPPLIER.details,
    )


def outliers_per_deputy(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    deviations: float = STDDEV_THRESHOLD,
) -> DataFrame:
    """Find invoices more than three standard deviations above their own deputy's mean.

    This catches outliers for low-spending deputies that fall below the global SPD-002 threshold.
    """
    return rules.find_outliers_per_deputy(
        QueryInputs(spark, data_dir, lake_dir).expenses(), deviations
    )
