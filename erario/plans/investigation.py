"""End-to-end audit pipeline: source records to silver, gold, alerts and the report."""

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, when

from erario.operators.frames import filter_by_values
from erario.operators.joins import among, join_on
from erario.plans import (
    alerts,
    gold,
    ingest,
    lookups,
    report,
    risk,
    rules,
    silver,
    spending,
)
from erario.sources import bronze
from erario.sources.connectors import AMENDMENTS, COMPANIES, DEPUTIES, EXPENSES
from erario.sources.lake import Lake
from erario.sources.raw import RawTables
from erario.workspace import Result, checkpoint, run_concurrently, spool

log = logging.getLogger(__name__)

RULE_TABLES = (silver.EXPENSES, silver.DEPUTIES, silver.COMPANIES)

_LIMIT_LOCATION = "models/outlier_limit"
_OPTIONAL_SECTIONS = ("partners", "amendments")


def build_silver_from_records(
    lake: Lake, raw: RawTables, tables: Sequence[silver.SilverTable] = silver.TABLES
) -> None:
    """Write the given silver ``tables`` (all by default) from the raw records."""
    readers = {
        EXPENSES: raw.expenses,
        DEPUTIES: raw.deputies,
        COMPANIES: raw.companies,
        AMENDMENTS: raw.amendments,
    }
    silver.write_layer(
        lake, {table.connector: readers[table.connector]() for table in tables}, tables
    )


def build_silver_from_responses(lake: Lake, responses: DataFrame) -> None:
    """Ingest the valid HTTP ``responses`` and build the silver layer from the entire bronze layer.

    Companies are ingested last, because the cleaned expenses determine which ones are needed.
    """
    spark = lake.spark
    jobs = {
        EXPENSES: ingest.ingest_expenses,
        DEPUTIES: ingest.ingest_deputies,
        AMENDMENTS: ingest.ingest_amendments,
    }
    run_concurrently(
        spark,
        {source: partial(job, responses, lake.bronze) for source, job in jobs.items()},
    )
    silver.build_from_bronze(
        lake, bronze.read_folder(spark, lake.bronze, jobs), jobs, skip_empty=False
    )
    ingest.ingest_suppliers(silver.EXPENSES.read(lake), responses, lake.bronze)
    silver.build_from_bronze(
        lake,
        bronze.read_folder(spark, lake.bronze, [COMPANIES]),
        [COMPANIES],
        skip_empty=False,
    )


def has_layers(lake: Lake) -> bool:
    """Return whether a previous run completed the silver and gold layers."""
    return silver.EXPENSES.exists(lake) and gold.StarSchema.exists(lake)


def ensure_layers(
    lake: Lake, raw: RawTables, tables: Sequence[silver.SilverTable] = RULE_TABLES
) -> None:
    """Write any missing silver ``tables``, and build the star schema if it or its source table was missing."""
    layers_exist = has_layers(lake)
    build_silver_from_records(
        lake, raw, [table for table in tables if not table.exists(lake)]
    )
    if not layers_exist:
        gold.build_from_silver(lake)


def stored_limit(lake: Lake) -> DataFrame:
    """Return the outlier limit of the silver expenses, computed once per table version and cached in the lake."""
    table = lake.table(_LIMIT_LOCATION)
    version = silver.EXPENSES.version(lake)
    if table.exists() and (cached_limit := table.read()).first().version == version:
        return cached_limit
    limit = rules.compute_global_limit(silver.EXPENSES.read(lake))
    return table.replace(limit.withColumn("version", lit(version)), lake.run_id)


def _filter_supplier_sanctions(lake: Lake, sanctions: DataFrame) -> DataFrame:
    """Filter ``sanctions`` to those that match a supplier.

    The result is materialized so that Spark knows it is small and broadcasts it instead of shuffling the expenses.
    """
    suppliers = spending.with_short_names(gold.DIM_SUPPLIER.read(lake)).select(
        "cnpj_cpf"
    )
    return spool(join_on(sanctions, suppliers, "cnpj_cpf", "left_semi"))


def stored_evidence(
    lake: Lake,
    sanctions: DataFrame,
    subjects: DataFrame | None = None,
    year: int | None = None,
) -> alerts.RuleInputs:
    """Load the rule inputs from the stored layers, optionally filtered by ``subjects`` (``deputado_id``) and ``year``.

    Expenses are filtered at scan time, before aggregation. Supplier names and the outlier limit
    still come from all expenses, so a deputy gets the same alerts in a single-deputy run as in a full run.
    """
    expenses, deputies = lookups.filter_expenses(
        silver.EXPENSES.read(lake), year
    ), gold.DIM_DEPUTY.read(lake)
    if subjects is not None:
        deputy_ids = subjects.select("deputado_id")
        expenses = spool(among(expenses.select(*alerts.RULE_COLUMNS), deputy_ids))
        deputies = join_on(deputies, deputy_ids, "deputado_id", "left_semi")
    jobs = {
        "limit": partial(stored_limit, lake),
        "sums": lambda: checkpoint(spending.by_spelling(expenses)),
    }
    limit, totals_by_spelling = run_concurrently(lake.spark, jobs).values()
    return alerts.RuleInputs(
        expenses=expenses,
        invoices=expenses,
        spending=checkpoint(spending.roll_up_totals(totals_by_spelling, "deputado_id")),
        by_spelling=totals_by_spelling,
        deputies=deputies,
        companies=silver.COMPANIES.read(lake),
        sanctions=_filter_supplier_sanctions(lake, sanctions),
        supplier_names=spending.with_short_names(gold.DIM_SUPPLIER.read(lake)),
        limit=limit,
    )


def star_evidence(
    lake: Lake, sanctions: DataFrame, deputy_id: int | None = None
) -> alerts.RuleInputs:
    """Load the rule inputs for one or all listed deputies, reading spending and invoices from the fact table."""
    star = gold.StarSchema.read(lake)
    expenses = lookups.filter_expenses(silver.EXPENSES.read(lake), deputy_id=deputy_id)
    fact = star.fact
    deputies = filter_by_values(star.members[gold.DIM_DEPUTY], deputado_id=deputy_id)
    if deputy_id is not None:
        fact = among(fact, deputies.select(gold.DIM_DEPUTY.key))

    def add_natural_keys(df: DataFrame) -> DataFrame:
        return star.look_up(
            star.look_up(df, gold.DIM_DEPUTY, "deputado_id"),
            gold.DIM_SUPPLIER,
            "cnpj_cpf_fornecedor",
        )

    totals = fact.groupBy(gold.DIM_DEPUTY.key, gold.DIM_SUPPLIER.key).agg(
        *spending.invoice_totals()
    )
    return alerts.RuleInputs(
        expenses=expenses,
        invoices=add_natural_keys(fact),
        spending=checkpoint(spending.with_short_names(add_natural_keys(totals))),
        by_spelling=spending.by_spelling(expenses),
        deputies=deputies,
        companies=silver.COMPANIES.read(lake),
        sanctions=_filter_supplier_sanctions(lake, sanctions),
        supplier_names=spending.with_short_names(star.members[gold.DIM_SUPPLIER]),
        limit=rules.compute_global_limit(star.fact),
    )


def _get_section_builders(
    lake: Lake, rule_inputs: alerts.RuleInputs
) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder per report section, skipping partners or amendments if their silver table is empty."""
    totals = rule_inputs.spending
    deputies = rule_inputs.deputies
    partners = silver.PARTNERS.read(lake)
    amendments = silver.AMENDMENTS.read(lake)
    builders = {
        "summary": partial(report.summary, totals, deputies),
        "top_suppliers": partial(
            report.top_suppliers, totals, deputies, rule_inputs.supplier_names
        ),
        "partners": partial(
            report.supplier_partners, totals, deputies, rule_inputs.companies, partners
        ),
        "amendments": partial(report.paid_amendments, amendments, deputies),
        "alerts": partial(alerts.all_alerts, rule_inputs),
    }
    for name, source in zip(_OPTIONAL_SECTIONS, (partners, amendments)):
        if source.isEmpty():
            log.warning(
                "%s holds no silver %s: the section is left out", lake.root, name
            )
            del builders[name]
    return builders


def write_report(
    lake: Lake, rule_inputs: alerts.RuleInputs, folder: str = "report"
) -> dict[str, DataFrame]:
    """Write the report sections and alerts under ``folder``, and return them by name.

    The tables of skipped sections are retired, so that no stale data from a previous report remains.
    """
    builders = _get_section_builders(lake, rule_inputs)
    for name in _OPTIONAL_SECTIONS - builders.keys():
        lake.table(f"{folder}/{name}").retire(lake.run_id)
    sections = run_concurrently(
        lake.spark,
        {
            name: partial(lake.publish, f"{folder}/{name}", build)
            for name, build in builders.items()
        },
    )
    sections["risk"] = lake.publish(
        f"{folder}/risk", partial(risk.classify, sections["alerts"])
    )
    return sections


def export_reports(
    lake: Lake, sanctions: DataFrame, deputy_id: int | None = None
) -> DataFrame:
    """Export the report for one or all listed deputies from the stored layers, with one row per line."""
    builders = _get_section_builders(lake, star_evidence(lake, sanctions, deputy_id))
    sections = run_concurrently(
        lake.spark,
        {name: lambda build=build: spool(build()) for name, build in builders.items()},
    )
    lines = report.build_report_lines(
        sections | {"risk": risk.classify(sections["alerts"])}
    )
    table = lake.table(
        "exports/reports" if deputy_id is None else f"exports/report_{deputy_id}"
    )
    return table.compressed().replace(lines)


def record_run(
    lake: Lake, raw: RawTables, sanctions: DataFrame, name: str
) -> DataFrame:
    """Rebuild the tables that the rules need from ``raw``, and save the alerts to ``runs/<name>``."""
    build_silver_from_records(lake, raw, RULE_TABLES)
    write_alerts = lake.table(f"runs/{name}").compressed().replace
    return _run_alongside_star_write(
        lake, lambda: write_alerts(alerts.all_alerts(stored_evidence(lake, sanctions)))
    )


def _run_alongside_star_write(lake: Lake, job: Callable[[], Result]) -> Result:
    """Write the dimensions, then run ``job``, which may read them, concurrently with the fact table write."""
    expenses = silver.EXPENSES.read_with_places(lake)
    dimensions = gold.write_dimensions(lake, expenses, silver.DEPUTIES.read(lake))
    return run_concurrently(
        lake.spark,
        {"fact": lambda: gold.write_fact(lake, expenses, dimensions), "job": job},
    )["job"]


def investigate_all(lake: Lake, sanctions: DataFrame) -> DataFrame:
    """Write the star schema and the report from the stored silver layer; return each deputy's risk assessment."""
    sections = _run_alongside_star_write(
        lake, lambda: write_report(lake, stored_evidence(lake, sanctions))
    )
    return risk.with_risk(sections["summary"].drop("media_gasto"), sections["risk"])


def resolve_subjects(terms: DataFrame, deputies: DataFrame) -> DataFrame:
    """Return each search term's ``outcome`` (resolved, ambiguous or not_found) and, if resolved, its ``deputado_id``."""
    is_unique_match = count("*") == 1
    matches = (
        lookups.match_deputies(terms, deputies)
        .groupBy("watch_id")
        .agg(
            when(is_unique_match, "resolved").otherwise("ambiguous").alias("outcome"),
            when(is_unique_match, F.min("deputado_id")).alias("deputado_id"),
        )
    )
    return spool(
        terms.select("watch_id")
        .join(matches, "watch_id", "left")
        .fillna("not_found", "outcome")
    )


def write_inquiry(
    lake: Lake,
    sanctions: DataFrame,
    terms: DataFrame | None = None,
    year: int | None = None,
    deputy_ids: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Write a report from the stored layers, filtered to the deputies matching ``terms``, to one ``year``, or both.

    ``deputy_ids``, a DataFrame of ``deputado_id``, restricts the name search to those deputies; without
    ``terms``, the report covers all of them. Output goes to the ``inquiry`` folder and leaves the full
    report unchanged. With ``terms``, the result also includes each term's outcome and the candidate
    ``matches`` for resolving ambiguous terms.
    """
    subjects, resolution = deputy_ids, {}
    if terms is not None:
        deputies = (
            gold.DIM_DEPUTY.read(lake)
            if deputy_ids is None
            else among(gold.DIM_DEPUTY.read(lake), deputy_ids)
        )
        subjects = resolve_subjects(terms, deputies)
        resolution = {
            "terms": terms.join(subjects, "watch_id"),
            "matches": lookups.list_deputy_candidates(terms, deputies),
        }
    # Different inquiries can share a run id, so omit it to always rewrite the output.
    inquiry_lake = Lake(lake.spark, lake.root)
    return resolution | write_report(
        inquiry_lake, stored_evidence(lake, sanctions, subjects, year), "inquiry"
    )


def investigate_terms(lake: Lake, sanctions: DataFrame, terms: DataFrame) -> DataFrame:
    """Assess the risk of the deputy matching each search term (an id or partial name), using the stored layers."""
    subjects = resolve_subjects(terms, gold.DIM_DEPUTY.read(lake))
    rule_inputs = stored_evidence(lake, sanctions, subjects)
    summary = report.summary(rule_inputs.spending, rule_inputs.deputies)
    totals = summary.select("deputado_id", "total_despesas", "total_gasto")
    resolved = (
        subjects.select("deputado_id")
        .dropna()
        .distinct()
        .join(totals, "deputado_id", "left")
    )
    assessments = risk.with_risk(
        resolved.fillna(0, "total_despesas"),
        risk.classify(alerts.findings(rule_inputs)),
    )
    return join_on(subjects, assessments, "deputado_id", "left")
