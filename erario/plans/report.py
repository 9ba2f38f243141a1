"""Audit report sections, each built as a single DataFrame covering all given ``deputies``.

``spending`` is the output of :func:`erario.plans.spending.by_supplier`, with one row per deputy and
supplier id.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    desc_nulls_last,
    lit,
    struct,
)

from erario.functions.ids import is_company_id
from erario.functions.money import AMOUNT_TYPE, TOTAL_TYPE, rounded_quotient, total
from erario.functions.text import null_to_blank
from erario.operators.frames import union_all
from erario.operators.joins import join_containing, join_on
from erario.operators.ordered import add_group_row_number, sort_with_group_row_number
from erario.operators.ranking import top_k_per_group
from erario.plans.alerts import severity_order
from erario.plans.spending import with_supplier_name
from erario.workspace import checkpoint, spool

TOP_SUPPLIERS = 10
MAX_LISTED_PARTNERS = 20

# Sections in report order, each mapped to its heading and the source columns for a line's key, text and value.
_SECTION_LAYOUT = {
    "summary": ("resumo", None, "nome_parlamentar", "total_gasto"),
    "top_suppliers": ("fornecedores", "cnpj_cpf", "fornecedor", "total"),
    "partners": ("socios", "cnpj", "nome_socio", None),
    "amendments": ("emendas", "codigo_emenda", "localidade_gasto", "valor_pago"),
    "risk": ("risco", None, "classificacao", "score_total"),
    "alerts": ("alertas", "cnpj_cpf", "fornecedor", "measure"),
}


def summary(spending: DataFrame, deputies: DataFrame) -> DataFrame:
    """Return each deputy's details with their expense count, total, mean and supplier count."""
    metrics = spending.groupBy("deputado_id").agg(
        F.sum("qtd_notas").alias("total_despesas"),
        total("total_recebido").alias("total_gasto"),
        rounded_quotient(total("total_recebido"), F.sum("qtd_valores").cast(TOTAL_TYPE))
        .cast(AMOUNT_TYPE)
        .alias("media_gasto"),
        count("*").alias("total_fornecedores"),
    )
    deputy_details = deputies.select(
        "deputado_id", "nome_parlamentar", "sigla_partido", "sigla_uf"
    )
    return deputy_details.join(metrics, "deputado_id", "left").fillna(
        0, ["total_despesas", "total_fornecedores"]
    )


def top_suppliers(
    spending: DataFrame, deputies: DataFrame, names: DataFrame, k: int = TOP_SUPPLIERS
) -> DataFrame:
    """Return each deputy's top ``k`` suppliers by total amount, with display names from ``names``."""
    totals = spending.selectExpr(
        "deputado_id", "cnpj_cpf", "qtd_notas AS qtd", "total_recebido AS total"
    )
    order = [desc_nulls_last("total"), asc_nulls_last("cnpj_cpf")]
    return (
        top_k_per_group(totals, ["deputado_id"], order, k, "posicao")
        .join(deputies, "deputado_id", "left_semi")
        .transform(with_supplier_name, names)
        .select("deputado_id", "posicao", "cnpj_cpf", "fornecedor", "qtd", "total")
    )


def supplier_partners(
    spending: DataFrame,
    deputies: DataFrame,
    companies: DataFrame,
    partners: DataFrame,
    k: int = MAX_LISTED_PARTNERS,
) -> DataFrame:
    """Return the first ``k`` partners of each deputy's company suppliers, ordered by company and partner name.

    The result can only include each company's first ``k`` partners, and only the first ``k`` companies as
    ranked by their first partner. Pruning both sides before the join leaves at most ``k * k`` rows per deputy.
    """
    sort_columns = (
        "razao_social",
        "nome_socio",
        "cnpj",
        "qualificacao_socio",
        "data_entrada_sociedade",
    )
    order = [asc_nulls_last(name) for name in sort_columns]
    partner_order = order[1:]
    company_order = order[:3]
    top_partners = top_k_per_group(
        partners.filter(is_company_id("cnpj")), ["cnpj"], partner_order, k, "place"
    )
    top_partners = spool(
        top_partners.join(companies.select("cnpj", "razao_social"), "cnpj")
    )
    paid_companies = join_on(
        spending.selectExpr("deputado_id", "cnpj_cpf AS cnpj"),
        top_partners.filter(col("place") == 1),
        "cnpj",
    )
    top_companies = (
        top_k_per_group(paid_companies, ["deputado_id"], company_order, k, "posicao")
        .join(deputies, "deputado_id", "left_semi")
        .select("deputado_id", "cnpj")
    )
    return top_k_per_group(
        join_on(top_companies, top_partners, "cnpj"),
        ["deputado_id"],
        order,
        k,
        "posicao",
    ).select(
        "deputado_id",
        "posicao",
        "cnpj",
        "razao_social",
        "nome_socio",
        null_to_blank("qualificacao_socio").alias("qualificacao_socio"),
    )


def paid_amendments(amendments: DataFrame, deputies: DataFrame) -> DataFrame:
    """Return paid amendments whose author name contains a deputy's name, highest first, with the total per deputy."""
    output_columns = "codigo_emenda", "localidade_gasto", "funcao", "valor_pago", "seq"
    paid = checkpoint(
        amendments.filter(col("valor_pago") > 0).select("nome_autor", *output_columns)
    )
    names = checkpoint(deputies.select("deputado_id", "nome_parlamentar"))
    matched = join_containing(paid, "nome_autor", names, "nome_parlamentar").select(
        "deputado_id", *output_columns
    )
    ranked = add_group_row_number(
        matched, ["deputado_id"], [desc("valor_pago"), "seq"], "posicao"
    )
    totals = ranked.groupBy("deputado_id").agg(total("valor_pago").alias("total_pago"))
    return join_on(ranked, totals, "deputado_id").select(
        "deputado_id",
        "codigo_emenda",
        "posicao",
        "localidade_gasto",
        "funcao",
        "valor_pago",
        "total_pago",
    )


def build_report_lines(sections: Mapping[str, DataFrame]) -> DataFrame:
    """Union ``sections`` into sorted, numbered report lines for each deputy in the summary section.

    Each line has the common columns ``chave``, ``texto`` and ``valor``, plus a struct that is named
    after its section's heading and holds all of that section's columns.
    """

    def build_section_lines(index: int, name: str) -> DataFrame:
        section_df, (heading, *source_columns) = sections[name], _SECTION_LAYOUT[name]
        column_specs = zip(
            source_columns,
            ("string", "string", "double"),
            ("cnpj_cpf", "fornecedor", "measure"),
        )
        return section_df.select(
            *(
                column
                for column in ("deputado_id", "posicao", "code", "cod_documento")
                if column in section_df.columns
            ),
            lit(index).alias("section_order"),
            lit(heading).alias("secao"),
            *(
                (col(source) if source else lit(None)).cast(dtype).alias(alias)
                for source, dtype, alias in column_specs
            ),
            struct(*section_df.drop("deputado_id").columns).alias(heading),
        )

    lines = union_all(
        build_section_lines(index, name)
        for index, name in enumerate(_SECTION_LAYOUT)
        if name in sections
    )
    filtered_lines = join_on(
        lines, sections["summary"].select("deputado_id"), "deputado_id", "left_semi"
    )
    sort_order = ["section_order", "posicao", *severity_order()]
    return sort_with_group_row_number(
        filtered_lines, ["deputado_id"], sort_order, "linha"
    ).selectExpr(
        "deputado_id",
        "linha",
        "secao",
        "code",
        "cnpj_cpf AS chave",
        "cod_documento",
        "fornecedor AS texto",
        "measure AS valor",
        *(
            heading
            for name, (heading, *_) in _SECTION_LAYOUT.items()
            if name in sections
        ),
    )
