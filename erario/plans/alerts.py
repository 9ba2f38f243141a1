"""Definitions of the six alert rules, and the union of their findings as a single alerts table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache
from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    asc,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    explode,
    lit,
    struct,
    to_json,
    when,
)

from erario.functions.money import money_text, percent_text
from erario.functions.text import null_to_blank
from erario.operators.frames import union_all
from erario.plans import rules, spending
from erario.plans.registers import DEBARRED_LIST

# Silver expense columns required by the rules.
RULE_COLUMNS = (
    "cod_documento",
    "deputado_id",
    "valor_liquido",
    "data_documento",
    *spending.NAME_COLUMNS,
)

_FORMATS: dict[str, Callable[[Column], Column]] = {
    "": lambda value: null_to_blank(value.cast("string")),
    "money": money_text,
    "percent": percent_text,
}


@dataclass(frozen=True)
class Rule:
    """The score, output columns and message templates of an alert rule.

    ``key`` identifies a finding, ``details`` lists its supporting columns and ``measure`` is the metric
    to sort by. ``description`` and ``summary`` are templates that reference the finding's columns.
    """

    code: str
    score: int
    key: tuple[str, ...]
    details: tuple[str, ...]
    measure: str
    description: str
    summary: str

    def table(self, findings: DataFrame) -> DataFrame:
        """Select this rule's key and detail columns from ``findings``, adding its code and score."""
        rule_columns = lit(self.code).alias("code"), lit(self.score).alias("score")
        return findings.select(*self.key, *rule_columns, *self.details)


# Auditors identify alerts by these codes, scores and Portuguese messages.
CONCENTRATION = Rule(
    code="SPD-001",
    score=2,
    key=("deputado_id", "cnpj_cpf"),
    details=(
        "deputado",
        "partido",
        "fornecedor",
        "valor_fornecedor",
        "valor_total",
        "percentual",
    ),
    measure="percentual",
    description="Fornecedor concentra {percentual:percent}% dos gastos do parlamentar",
    summary="{fornecedor} ({percentual:percent}%)",
)
OUTLIER = Rule(
    code="SPD-002",
    score=2,
    key=("cod_documento", "deputado_id"),
    details=("valor", "cnpj_cpf", "fornecedor", "media", "desvio_padrao", "limite"),
    measure="valor",
    description="Nota fiscal com valor R${valor:money} acima de 3 desvios padrão (limite: R${limite:money})",
    summary="R${valor:money} - {fornecedor}",
)
RECENT_SUPPLIER = Rule(
    code="SUP-001",
    score=2,
    key=("deputado_id", "cnpj", "fornecedor"),
    details=(
        "data_abertura",
        "primeira_despesa",
        "meses_diferenca",
        "total_recebido",
        "qtd_notas",
    ),
    measure="meses_diferenca",
    description="Fornecedor criado {meses_diferenca} meses antes da primeira despesa",
    summary="{fornecedor} ({meses_diferenca} meses)",
)
CAPITAL_MISMATCH = Rule(
    code="SUP-002",
    score=2,
    key=("deputado_id", "cnpj", "fornecedor"),
    details=("capital_social", "total_recebido", "qtd_notas", "percentual_do_capital"),
    measure="percentual_do_capital",
    description="Fornecedor recebeu {percentual_do_capital:percent}% do seu capital social",
    summary="{fornecedor} (R${total_recebido:money} / capital R${capital_social:money})",
)
DEBARRED_SUPPLIER = Rule(
    code="SUP-003",
    score=3,
    key=("deputado_id", "cnpj"),
    details=(
        "fornecedor",
        "total_recebido",
        "tipo_sancao",
        "data_inicio",
        "data_fim",
        "orgao_sancionador",
    ),
    measure="total_recebido",
    description="Fornecedor consta no CEIS (empresas inidôneas)",
    summary="{fornecedor} - CEIS ({tipo_sancao})",
)
PENALIZED_SUPPLIER = Rule(
    code="SUP-004",
    score=3,
    key=("deputado_id", "cnpj"),
    details=("fornecedor", "total_recebido", "tipo_sancao", "data_inicio", "data_fim"),
    measure="total_recebido",
    description="Fornecedor consta no CNEP (empresas punidas)",
    summary="{fornecedor} - CNEP ({tipo_sancao})",
)
SPENDING_RULES = (CONCENTRATION, OUTLIER)
COMPANY_RULES = (RECENT_SUPPLIER, CAPITAL_MISMATCH)
SANCTION_RULES = (DEBARRED_SUPPLIER, PENALIZED_SUPPLIER)
RULES = (*SPENDING_RULES, *COMPANY_RULES, *SANCTION_RULES)


@dataclass(frozen=True)
class RuleInputs:
    """The input DataFrames for rule evaluation.

    The sanction rules read the silver ``expenses``. The outlier rule reads ``invoices``, which are either
    the same rows or come from the fact table. ``spending`` aggregates them by deputy and supplier ID, and
    ``by_spelling`` also by name. ``supplier_names`` and the outlier ``limit`` always cover all deputies.
    """

    expenses: DataFrame
    invoices: DataFrame
    spending: DataFrame
    by_spelling: DataFrame
    deputies: DataFrame
    companies: DataFrame
    sanctions: DataFrame
    supplier_names: DataFrame
    limit: DataFrame

    @classmethod
    def gather(
        cls,
        expenses: DataFrame,
        deputies: DataFrame,
        companies: DataFrame,
        sanctions: DataFrame,
    ) -> RuleInputs:
        """Build inputs from silver tables. Every rule reads ``expenses``, so it should be stored or checkpointed."""
        deputy_totals = spending.by_supplier(
            expenses, "deputado_id"
        ), spending.by_spelling(expenses)
        global_inputs = spending.supplier_names(expenses), rules.compute_global_limit(
            expenses
        )
        return cls(
            expenses,
            expenses,
            *deputy_totals,
            deputies,
            companies,
            sanctions,
            *global_inputs,
        )


def severity_order() -> list[Column]:
    """Return the sort order for a deputy's alerts: by rule, then largest measure or newest company first."""
    severity = when(col("code") == RECENT_SUPPLIER.code, -col("measure")).otherwise(
        col("measure")
    )
    tiebreakers = map(asc_nulls_last, ("cnpj_cpf", "fornecedor", "cod_documento"))
    return [asc("code"), severity.desc_nulls_last(), *tiebreakers]


def sanction_rule_code() -> Column:
    """Map a sanction's ``lista`` to its rule code."""
    return when(col("lista") == DEBARRED_LIST, DEBARRED_SUPPLIER.code).otherwise(
        PENALIZED_SUPPLIER.code
    )


def findings(evidence: RuleInputs) -> DataFrame:
    """Evaluate all six rules and return one row per alert, with its ``code``, ``score`` and rule-specific columns.

    Findings are not deduplicated, so a supplier may appear under several codes.
    """
    all_findings = union_all(
        evaluate(evidence)
        for evaluate in (
            _evaluate_spending_rules,
            _evaluate_company_rules,
            _evaluate_sanction_rules,
        )
    )
    return all_findings.withColumn(
        "score", _case_by_rule(RULES, lambda rule: lit(rule.score))
    )


def all_alerts(evidence: RuleInputs) -> DataFrame:
    """Return the :func:`findings` in a common schema, with messages and rule-specific ``details`` as JSON.

    The two spending rules use the supplier name shared by all reports; the others use the name on the deputy's invoices.
    """
    null_document_code = lit(None).cast("bigint")
    findings_by_family = {
        SPENDING_RULES: spending.with_supplier_name(
            _evaluate_spending_rules(evidence), evidence.supplier_names
        ),
        COMPANY_RULES: _evaluate_company_rules(evidence).withColumn(
            "cod_documento", null_document_code
        ),
        SANCTION_RULES: _evaluate_sanction_rules(evidence).withColumn(
            "cod_documento", null_document_code
        ),
    }
    return union_all(
        df.select(
            "deputado_id",
            "code",
            "cnpj_cpf",
            "fornecedor",
            "cod_documento",
            *_build_alert_columns(family),
        )
        for family, df in findings_by_family.items()
    )


def _evaluate_spending_rules(evidence: RuleInputs) -> DataFrame:
    findings_by_rule = {
        CONCENTRATION: rules.find_supplier_concentration(
            evidence.spending, evidence.deputies
        ),
        OUTLIER: rules.find_outlier_invoices(
            evidence.invoices, evidence.limit, evidence.deputies
        ),
    }
    return union_all(
        df.withColumn("code", lit(rule.code)) for rule, df in findings_by_rule.items()
    )


def _evaluate_company_rules(evidence: RuleInputs) -> DataFrame:
    """Evaluate both company rules on the same payments, so one input row can produce two findings."""
    is_recent = rules.is_recent()
    exceeds_capital = rules.exceeds_capital()
    codes = array(
        when(is_recent, RECENT_SUPPLIER.code),
        when(exceeds_capital, CAPITAL_MISMATCH.code),
    )
    payments = rules.enrich_company_payments(evidence.by_spelling, evidence.companies)
    return payments.filter(is_recent | exceeds_capital).withColumn(
        "code", explode(array_compact(codes))
    )


def _evaluate_sanction_rules(evidence: RuleInputs) -> DataFrame:
    sanctioned_expenses = spending.paid_to(evidence.expenses, evidence.sanctions)
    return rules.find_sanctioned_suppliers(
        sanctioned_expenses, evidence.sanctions
    ).withColumn("code", sanction_rule_code())


@cache
def _build_alert_columns(family: tuple[Rule, ...]) -> tuple[Column, ...]:
    def serialize_details(rule: Rule) -> Column:
        return to_json(struct(*rule.key, *rule.details), {"ignoreNullFields": "false"})

    return (
        _case_by_rule(family, lambda rule: lit(rule.score)).alias("score"),
        _case_by_rule(family, lambda rule: col(rule.measure).cast("double")).alias(
            "measure"
        ),
        _case_by_rule(family, lambda rule: _render_template(rule.description)).alias(
            "descricao"
        ),
        _case_by_rule(family, lambda rule: _render_template(rule.summary)).alias(
            "detalhe"
        ),
        _case_by_rule(family, serialize_details).alias("details"),
    )


def _case_by_rule(
    family: Sequence[Rule], build_expr: Callable[[Rule], Column]
) -> Column:
    """Return ``build_expr(rule)`` for the rule in ``family`` that matches each row's ``code``."""
    code = col("code")
    return coalesce(*(when(code == rule.code, build_expr(rule)) for rule in family))


def _render_template(template: str) -> Column:
    parts = []
    for literal_text, column, format_spec, _ in Formatter().parse(template):
        parts.append(lit(literal_text))
        if column:
            parts.append(_FORMATS[format_spec](col(column)))
    return concat(*parts)
