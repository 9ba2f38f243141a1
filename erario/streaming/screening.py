"""Streaming jobs that update alerts as expenses arrive.

A late record can replace the stored version of a document. Each job therefore maintains its own
documents table and consumes its change feed, so alerts can be retracted as well as raised.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from erario.functions.ids import is_company_id
from erario.functions.money import TOTAL_TYPE, null_to_zero
from erario.functions.statistics import STDDEV_THRESHOLD, outlier_limit
from erario.functions.text import blank_to_null
from erario.operators.joins import join_on
from erario.plans import alerts, rules
from erario.sources.keyed import CODE_STRIDE, KeyedTable
from erario.sources.lake import Lake
from erario.streaming.job import StreamJob


class _DocumentJob(StreamJob):
    """Base class for jobs that deduplicate expenses, keeping the first record of each document."""

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.intake = KeyedTable(
            self.table("documents"), ["cod_documento"], stride=CODE_STRIDE
        )

    def prepare(self, records: DataFrame) -> DataFrame:
        return records.select(
            col("coddocumento").alias("cod_documento"),
            "seq",
            "deputado_id",
            "fetched_at",
            blank_to_null("cnpjcpffornecedor").alias("cnpj_cpf"),
            col("valorliquido").alias("valor"),
        )

    def changed_documents(self, batch: DataFrame, label: str) -> DataFrame:
        return self.intake.keep_first(batch, ["seq"], label)


class ConcentrationAlertsJob(_DocumentJob):
    """Maintains running totals per deputy and supplier, and re-evaluates the deputies affected by each batch."""

    name = "concentration_alerts"

    def __init__(self, lake: Lake, share: float = rules.MAX_SUPPLIER_SHARE):
        super().__init__(lake)
        self.share = share
        self.totals = KeyedTable(self.table("totals"), ["deputado_id", "cnpj_cpf"])
        self.output = KeyedTable(self.table("alerts"), ["deputado_id", "cnpj_cpf"])

    def process(self, batch: DataFrame, label: str) -> None:
        deltas = self.changed_documents(batch, label).select(
            "deputado_id",
            "cnpj_cpf",
            (col("sign") * col("valor")).cast(TOTAL_TYPE).alias("total_recebido"),
        )
        changes = self.totals.add(deltas, label)
        updated_alerts = rules.dominant_suppliers(
            self.totals.groups_of(changes, ["deputado_id"]), self.share
        )
        self.output.replace(updated_alerts, changes.select("deputado_id"), label)


class OutlierAlertsJob(_DocumentJob):
    """Flags new documents above an outlier threshold computed from ``history``, the existing silver expenses.

    The threshold and historical document codes are persisted on the first run and stay fixed across restarts.
    """

    name = "outlier_alerts"

    def __init__(
        self, lake: Lake, history: DataFrame, num_stddevs: float = STDDEV_THRESHOLD
    ):
        super().__init__(lake)
        self.output = KeyedTable(self.table("alerts"), ["cod_documento"])
        self.history = KeyedTable(
            self.table("history"), ["cod_documento"], stride=CODE_STRIDE
        )
        threshold_table = self.table("limit")
        if not threshold_table.exists():
            sorted_history = history.select("cod_documento", "valor_liquido").orderBy(
                "cod_documento"
            )
            amounts = self.history.table.replace(sorted_history)
            threshold_table.replace(
                amounts.agg(
                    outlier_limit("valor_liquido", num_stddevs).alias("limit")
                ).select("limit.*")
            )
        self.limit = lit(threshold_table.read().first().limite).cast("double")

    def process(self, batch: DataFrame, label: str) -> None:
        outlier_changes = self.changed_documents(batch, label).filter(
            col("valor") > self.limit
        )
        affected_keys = outlier_changes.select("cod_documento")
        historical_keys = self.history.current(affected_keys).select("cod_documento")
        new_alerts = join_on(
            outlier_changes.filter(col("sign") > 0),
            historical_keys,
            "cod_documento",
            "left_anti",
        )
        self.output.replace(
            new_alerts.drop("seq", "sign").withColumn("limite", self.limit),
            affected_keys,
            label,
        )


class SanctionHitsJob(_DocumentJob):
    """Maintains totals per deputy, sanctioned supplier and sanction list.

    The minimum fetch time cannot be retracted by subtraction, so subtotals are stored per fetch time.
    """

    name = "sanction_hits"

    def __init__(self, lake: Lake, sanctions: DataFrame):
        super().__init__(lake)
        companies = sanctions.filter(is_company_id("cnpj_cpf"))
        self.listed = companies.select(
            "cnpj_cpf", alerts.sanction_rule_code().alias("code")
        ).distinct()
        self.output = KeyedTable(self.table("alerts"), ["deputado_id", "cnpj", "code"])
        self.fetches = KeyedTable(
            self.table("fetches"), [*self.output.keys, "fetched_at"]
        )

    def process(self, batch: DataFrame, label: str) -> None:
        hits = join_on(self.changed_documents(batch, label), self.listed, "cnpj_cpf")
        deltas = hits.withColumnRenamed("cnpj_cpf", "cnpj").select(
            *self.fetches.keys,
            col("sign").cast("bigint").alias("qtd_notas"),
            (col("sign") * col("valor")).cast(TOTAL_TYPE).alias("total"),
        )
        changes = self.fetches.add(deltas, label)
        totals = (
            self.fetches.groups_of(changes, self.output.keys)
            .filter(col("qtd_notas") > 0)
            .groupBy(*self.output.keys)
            .agg(
                F.sum("qtd_notas").alias("qtd_notas"),
                null_to_zero(F.sum("total")).alias("total_recebido"),
                F.min("fetched_at").alias("first_fetched_at"),
            )
        )
        self.output.replace(totals, changes.select(*self.output.keys), label)
