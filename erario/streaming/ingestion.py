"""Streaming ingestion jobs: request tracking, silver expenses, new suppliers and daily volumes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from erario.functions.dates import month_index, month_index_from_date
from erario.functions.ids import is_company_id
from erario.functions.money import TOTAL_TYPE, total
from erario.operators.joins import join_on
from erario.plans import silver
from erario.sources import paging
from erario.sources.keyed import CODE_STRIDE, KeyedTable
from erario.sources.lake import Lake
from erario.streaming.job import StreamJob
from erario.workspace import spool

LATE_AFTER_MONTHS = 3


class RequestTracker(StreamJob):
    """Marks a paginated request complete once every page has a valid response from any attempt."""

    name = "requests"

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.intake = self.pages = KeyedTable(
            self.table("pages"), ["request_id", "connector", "pagina"]
        )
        self.output = KeyedTable(self.table("requests"), ["request_id", "connector"])

    def prepare(self, records: DataFrame) -> DataFrame:
        parsed_pages = paging.parse_pages(records)
        return parsed_pages.select(
            *paging.PAGE_KEY,
            "response_id",
            "fetched_at",
            "sound",
            "entries",
            "announced",
        )

    def process(self, batch: DataFrame, label: str) -> None:
        request_key = self.output.keys
        changes = self.pages.keep_first(batch, paging.attempt_order(), label)
        progress = paging.compute_request_progress(
            self.pages.groups_of(changes, request_key)
        )
        self.output.replace(progress, changes.select(*request_key), label)


class SilverExpensesJob(StreamJob):
    """Upserts silver expenses, keeping each document's first record by ``seq`` even if it arrives late."""

    name = "silver_expenses"

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.intake = self.output = silver.EXPENSES.stored(lake)
        if silver.EXPENSES.has_corrections(lake):
            raise ValueError(
                f"{self.output.table.path} keeps the last version of each document, not the first"
            )

    def prepare(self, records: DataFrame) -> DataFrame:
        return silver.EXPENSES.typed(records)

    def process(self, batch: DataFrame, label: str) -> None:
        self.output.keep_first(batch, ["seq"], label)


class NewSuppliersJob(StreamJob):
    """Appends each company ID missing from ``registry`` to a lookup ``queue`` exactly once, when first seen."""

    name = "new_suppliers"

    def __init__(self, lake: Lake, registry: DataFrame):
        super().__init__(lake)
        self.registry = registry.select(
            "cnpj", lit(True).alias("registered")
        ).distinct()
        self.intake = self.output = KeyedTable(self.table("seen"), ["cnpj"])
        self.queue = self.table("lookup_queue")

    def prepare(self, records: DataFrame) -> DataFrame:
        supplier_ids = records.select(
            col("cnpjcpffornecedor").alias("cnpj"),
            col("fetched_at").alias("first_fetched_at"),
        )
        return supplier_ids.filter(is_company_id("cnpj"))

    def process(self, batch: DataFrame, label: str) -> None:
        suppliers = spool(
            batch.groupBy("cnpj").agg(
                F.min("first_fetched_at").alias("first_fetched_at")
            )
        )
        registered = join_on(
            self.registry, suppliers.select("cnpj"), "cnpj", "left_semi"
        )
        enriched = suppliers.join(registered, "cnpj", "left").fillna(
            False, "registered"
        )
        changes = self.output.keep_first(enriched, ["first_fetched_at"], label)

        # Updating a known ID to an earlier fetch time emits a retraction and an insert, whose signs cancel out.
        if not self.queue.has(label):
            net_changes = (
                changes.filter(~col("registered"))
                .groupBy("cnpj")
                .agg(F.sum("sign").alias("sign"))
            )
            self.queue.append(net_changes.filter(col("sign") > 0).select("cnpj"), label)


class DailyIngestionStatsJob(StreamJob):
    """Aggregates expenses per fetch date: record count, distinct deputies, total amount and late records."""

    name = "daily_landings"

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.intake = self.records = KeyedTable(
            self.table("records"), ["seq"], stride=CODE_STRIDE
        )
        self.deputy_days = KeyedTable(
            self.table("deputy_days"), ["fetch_day", "deputado_id"]
        )
        self.output = KeyedTable(self.table("days"), ["fetch_day"])

    def prepare(self, records: DataFrame) -> DataFrame:
        lag_months = month_index_from_date(col("fetched_at")) - month_index(
            col("ano"), col("mes")
        )
        return records.select(
            "seq",
            col("fetched_at").cast("date").alias("fetch_day"),
            "deputado_id",
            col("valorliquido").cast(TOTAL_TYPE).alias("total"),
            when(lag_months > LATE_AFTER_MONTHS, 1)
            .otherwise(0)
            .cast("bigint")
            .alias("old_records"),
        )

    def process(self, batch: DataFrame, label: str) -> None:
        # Rows with the same seq are exact duplicates, so the changes are insert-only.
        new_records = self.records.keep_first(batch, ["fetch_day"], label)
        deltas = new_records.withColumn("records", col("sign").cast("bigint")).drop(
            "seq", "sign"
        )
        changes = self.deputy_days.add(deltas, label)
        daily_stats = (
            self.deputy_days.groups_of(changes, ["fetch_day"])
            .groupBy("fetch_day")
            .agg(
                F.sum("records").alias("records"),
                count("deputado_id").alias("deputados"),
                total("total").alias("total"),
                F.sum("old_records").alias("old_records"),
            )
        )
        self.output.replace(daily_stats, changes.select("fetch_day"), label)
