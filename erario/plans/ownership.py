"""Company ownership analysis: shared partners, corporate groups and ultimate owners.

``companies`` here is the result of :func:`partner_lists`, because the silver partner table drops
the partners' ids. Companies that share a partner are never expanded into all pairwise combinations.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    inline,
    lit,
    sort_array,
    struct,
    substr,
    to_json,
    transform,
    when,
)

from erario.functions.money import exceeds_share, ratio, total
from erario.functions.text import blank_to_null
from erario.operators import graph
from erario.operators.joins import join_on
from erario.operators.ranking import keep_first
from erario.plans.rules import MAX_SUPPLIER_SHARE
from erario.workspace import checkpoint, spool

PARTNER_KEY = ["nome_socio", "cnpj_cpf_do_socio"]

_MASKED_CPF_PREFIX = "***"
# Edge weight between two companies, chosen so that a partner node can split it into two integer halves.
_LINK_WEIGHT = 2


def partner_lists(records: DataFrame) -> DataFrame:
    """Return ``cnpj`` and the deduplicated partner list (``qsa``) from each company's first raw registry record."""
    partners = transform(
        "qsa",
        lambda entry: struct(
            *(blank_to_null(entry[name]).alias(name) for name in PARTNER_KEY)
        ),
    )
    companies = records.filter(col("cnpj") != "").select(
        "cnpj", "seq", array_distinct(partners).alias("qsa")
    )
    return keep_first(companies, ["cnpj"]).drop("seq")


def _entries(companies: DataFrame) -> DataFrame:
    return companies.select("cnpj", inline("qsa"))


def get_memberships(companies: DataFrame) -> DataFrame:
    """Return one row per company and partner, dropping partners with a missing name or id."""
    return _entries(companies).dropna()


def _build_ownership_edges(companies: DataFrame) -> DataFrame:
    """Build edges from each company (``src``) to the registered companies among its partners (``dst``)."""
    edges = _entries(companies).select(
        col("cnpj").alias("src"), col("cnpj_cpf_do_socio").alias("dst")
    )
    return join_on(
        edges, companies.select(col("cnpj").alias("dst")), "dst", "left_semi"
    )


def _get_shared_memberships(companies: DataFrame) -> DataFrame:
    """Return the memberships of partners in multiple companies, with each partner's company count and minimum CNPJ."""
    memberships = get_memberships(companies)
    partner_stats = memberships.groupBy(*PARTNER_KEY).agg(
        count("*").alias("companies"), F.min("cnpj").alias("first_cnpj")
    )
    return join_on(memberships, partner_stats.filter(col("companies") > 1), PARTNER_KEY)


def find_company_groups(companies: DataFrame) -> DataFrame:
    """Assign each company to its group (connected component), identified by the group's minimum CNPJ."""
    companies = checkpoint(companies)
    partner_edges = _get_shared_memberships(companies).select(
        col("cnpj").alias("src"), col("first_cnpj").alias("dst")
    )
    components = graph.connected_components(
        partner_edges.unionByName(_build_ownership_edges(companies))
    )
    groups = components.groupBy("leader").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    group_members = join_on(components, groups, "leader").withColumnRenamed(
        "node", "cnpj"
    )
    return companies.join(group_members, "cnpj", "left").select(
        "cnpj",
        coalesce("group_id", "cnpj").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def group_concentration(
    spending: DataFrame, groups: DataFrame, share: float = MAX_SUPPLIER_SHARE
) -> DataFrame:
    """Find groups in which two or more suppliers together receive more than ``share`` of a deputy's total spending.

    ``spending`` has one row per deputy and supplier id, and is read twice.
    """
    totals = spending.groupBy("deputado_id").agg(
        total("total_recebido").alias("valor_total")
    )
    group_total = col("valor_grupo")
    deputy_total = col("valor_total")
    return (
        join_on(
            spending.withColumnRenamed("cnpj_cpf", "cnpj"),
            groups.filter(col("group_size") > 1),
            "cnpj",
        )
        .groupBy("deputado_id", "group_id")
        .agg(count("*").alias("empresas"), total("total_recebido").alias("valor_grupo"))
        .filter(col("empresas") > 1)
        .transform(join_on, totals, "deputado_id")
        .filter(exceeds_share(group_total, deputy_total, share))
        .withColumn("percentual", ratio(group_total * 100, deputy_total))
    )


def shared_partner_suppliers(spending: DataFrame, companies: DataFrame) -> DataFrame:
    """Find partners shared by two or more of a deputy's suppliers; ``spending`` has one row per deputy and supplier id.

    Most groups have one company. They are filtered out by count first, so ``collect_list`` runs only on reported groups.
    """
    group_cols = ["deputado_id", *PARTNER_KEY]
    payments = spending.selectExpr("deputado_id", "cnpj_cpf AS cnpj", "total_recebido")
    payments = spool(
        join_on(
            payments,
            _get_shared_memberships(companies).select("cnpj", *PARTNER_KEY),
            "cnpj",
        )
    )
    group_stats = payments.groupBy(*group_cols).agg(
        count("*").alias("empresas"), total("total_recebido").alias("total")
    )
    return (
        join_on(payments, group_stats.filter(col("empresas") > 1), group_cols)
        .groupBy(*group_cols, "empresas", "total")
        .agg(sort_array(collect_list("cnpj")).alias("cnpjs"))
        .select(*group_cols, "empresas", "cnpjs", "total")
    )


def find_ultimate_owners(companies: DataFrame) -> DataFrame:
    """Find the individuals who own each company, directly (``depth`` 1) or through any chain of parent companies."""
    companies = checkpoint(companies)
    masked_partners = get_memberships(companies).filter(
        col("cnpj_cpf_do_socio").startswith(_MASKED_CPF_PREFIX)
    )
    # An id that matches a registered company refers to that company, even if it looks like a masked CPF.
    company_ids = companies.filter(
        col("cnpj").startswith(_MASKED_CPF_PREFIX)
    ).selectExpr("cnpj AS cnpj_cpf_do_socio")
    individuals = join_on(
        masked_partners, spool(company_ids), "cnpj_cpf_do_socio", "left_anti"
    )
    direct_owners = individuals.withColumnRenamed("cnpj", "dst")
    indirect_owners = join_on(
        graph.shortest_paths(_build_ownership_edges(companies), goals=direct_owners),
        direct_owners,
        "dst",
    )
    return (
        indirect_owners.select(col("src").alias("cnpj"), *PARTNER_KEY, "hops")
        .unionByName(individuals.withColumn("hops", lit(0)))
        .groupBy("cnpj", *PARTNER_KEY)
        .agg((F.min("hops") + 1).alias("depth"))
    )


def compute_sanction_distance(companies: DataFrame, sanctions: DataFrame) -> DataFrame:
    """Return each company connected to a sanctioned company, with the nearest one and its distance in ``hops``.

    A partner shared by two companies becomes a single edge. A partner shared by more becomes a hub node
    with a half-weight edge to each. Node ids are prefixed by type: ``c`` for company, ``p`` for partner.
    """
    companies = checkpoint(companies)

    def to_company_node(cnpj_col: str) -> Column:
        return concat(lit("c"), cnpj_col)

    is_hub = col("companies") > 2
    partner_node = concat(lit("p"), to_json(array(*PARTNER_KEY)))
    partner_edges = _get_shared_memberships(companies).select(
        to_company_node("cnpj").alias("src"),
        when(is_hub, partner_node)
        .otherwise(to_company_node("first_cnpj"))
        .alias("dst"),
        when(is_hub, _LINK_WEIGHT // 2).otherwise(_LINK_WEIGHT).alias("length"),
    )
    ownership_edges = _build_ownership_edges(companies).select(
        to_company_node("src").alias("src"),
        to_company_node("dst").alias("dst"),
        lit(_LINK_WEIGHT).alias("length"),
    )
    sanctioned_ids = sanctions.select(col("cnpj_cpf").alias("cnpj")).distinct()
    origins = companies.join(sanctioned_ids, "cnpj", "left_semi").select(
        to_company_node("cnpj").alias("node")
    )
    return (
        graph.nearest_origin(partner_edges.unionByName(ownership_edges), origins)
        .filter(col("node").startswith("c"))
        .select(
            substr("node", lit(2)).alias("cnpj"),
            (col("distance") / _LINK_WEIGHT).cast("int").alias("hops"),
            substr("origin", lit(2)).alias("nearest_cnpj"),
        )
    )
