"""Ingest HTTP responses into the bronze layer: validate, merge pages and write the valid payloads.

Every job returns one row per request or id with its outcome. A failed request writes nothing and
does not block the others.
"""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    format_string,
    isnotnull,
    lit,
    min_by,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from erario.functions import json
from erario.functions.ids import is_company_id
from erario.functions.text import blank_to_null
from erario.operators.ranking import keep_first
from erario.sources import bronze, connectors, paging
from erario.sources.connectors import (
    AMENDMENTS,
    COMPANIES,
    DEPUTIES,
    EXPENSES,
    VARIANT_RECORD_TYPE,
    Connector,
    record_count,
)
from erario.workspace import checkpoint, spool

log = logging.getLogger(__name__)

MAX_DEPUTY_PAGE_ATTEMPTS = 3
PAGES_PER_DOCUMENT = 200


def filter_responses_by_subject(
    responses: DataFrame, subjects: Sequence[str]
) -> DataFrame:
    """Filter responses by deputy id for expenses, and by search term (legislature, author or company) otherwise."""
    deputy_id = when(
        col("connector") == EXPENSES.name, col("deputado_id").cast("string")
    )
    return responses.filter(deputy_id.otherwise(col("termo")).isin(*subjects))


def ingest_expenses(responses: DataFrame, bronze_root: str) -> DataFrame:
    """Write complete expense requests to bronze, adding the deputy id that the source omits from each record."""

    def add_deputy_id(record: Column) -> Column:
        return json.append_numeric_field(
            record, "deputado_id", coalesce("deputado_id", "opening.deputado_id")
        )

    requests = _ingest_pages(
        responses, bronze_root, EXPENSES, attempts=1, amend=add_deputy_id
    )
    return requests.select(
        "request_id", "opening.deputado_id", "landed", "pages", "records"
    )


def ingest_deputies(
    responses: DataFrame, bronze_root: str, attempts: int = MAX_DEPUTY_PAGE_ATTEMPTS
) -> DataFrame:
    """Write complete deputy listings to bronze, allowing up to ``attempts`` tries for each page after the first."""
    requests = _ingest_pages(
        responses, bronze_root, DEPUTIES, attempts, amend=lambda record: record
    )
    retries = when(col("landed"), col("retries")).otherwise(0).alias("retries")
    return requests.select(
        "request_id",
        col("opening.termo").alias("legislatura"),
        "landed",
        "pages",
        "records",
        retries,
    )


def ingest_amendments(responses: DataFrame, bronze_root: str) -> DataFrame:
    """Write the first response to each amendment request to bronze, unchanged, if it is a JSON array."""
    first_responses = keep_first(
        AMENDMENTS.own(responses), ["request_id"], ["response_id"]
    )
    outcome = (
        when(col("records").isNotNull(), "landed")
        .when(col("http_status") == paging.HTTP_OK, "invalid")
        .otherwise("failed")
    )
    requests = checkpoint(
        AMENDMENTS.shape.read(first_responses, paging.body_if_ok()).select(
            "request_id",
            col("termo").alias("nome_autor"),
            outcome.alias("outcome"),
            record_count().alias("records"),
            _response_to_document().alias("landing"),
        )
    )
    bronze.land_documents(
        requests.filter(col("outcome") == "landed").select("landing.*"),
        bronze_root,
        AMENDMENTS,
    )
    return requests.drop("landing")


def ingest_suppliers(
    expenses: DataFrame, responses: DataFrame, bronze_root: str
) -> DataFrame:
    """Write the first valid registry response for each company id in the silver ``expenses`` to bronze."""
    company_ids = (
        expenses.select(col("cnpj_cpf_fornecedor").alias("cnpj"))
        .filter(is_company_id("cnpj"))
        .distinct()
    )
    payload = struct("document.razao_social", _response_to_document().alias("landing"))
    lookups = (
        COMPANIES.shape.read(
            COMPANIES.own(responses),
            paging.body_if_ok(),
            COMPANIES.only("razao_social").record,
        )
        .groupBy(col("termo").alias("cnpj"))
        .agg(
            count("*").alias("lookups"),
            min_by(payload, when(col("records").isNotNull(), col("response_id"))).alias(
                "valid"
            ),
        )
    )
    results = checkpoint(company_ids.join(lookups, "cnpj", "left").fillna(0, "lookups"))
    is_enriched = col("valid").isNotNull()
    bronze.land_documents(
        results.filter(is_enriched).select("valid.landing.*"), bronze_root, COMPANIES
    )
    log.info(
        "enriched %d of %d company ids",
        *results.agg(count_if(is_enriched), count("*")).first()
    )

    outcome = (
        when(is_enriched, "enriched")
        .when(col("lookups") > 0, "failed")
        .otherwise("pending")
    )
    return results.select(
        "cnpj", outcome.alias("outcome"), "lookups", "valid.razao_social"
    )


def source_health(responses: DataFrame) -> DataFrame:
    """Count responses by outcome, and the records in valid responses, per source and UTC day."""
    status = col("http_status")
    is_valid = isnotnull("records")
    return (
        connectors.parse_by_connector(responses, paging.body_if_ok())
        .groupBy("connector", col("fetched_at").cast("date").alias("fetch_day"))
        .agg(
            count("*").alias("responses"),
            count_if(status.isNull()).alias("timeouts"),
            count_if(status != paging.HTTP_OK).alias("http_errors"),
            count_if((status == paging.HTTP_OK) & ~is_valid).alias("malformed"),
            count_if(is_valid).alias("sound"),
            F.sum(record_count()).alias("records"),
        )
    )


def _response_to_document() -> Column:
    """Build a bronze document struct from a response, leaving its body unchanged."""
    name = format_string("%019d", "response_id").alias("name")
    content = col("body").alias("content")
    return struct(
        "fetched_at", name, lit(1).alias("part"), lit(1).alias("parts"), content
    )


def _ingest_pages(
    responses: DataFrame,
    bronze_root: str,
    connector: Connector,
    attempts: int,
    amend: Callable[[Column], Column],
) -> DataFrame:
    """Write a paginated source's complete requests to bronze; ``opening`` describes each request's first response.

    Bodies are parsed without a shuffle, and all validation runs on the narrow metadata columns.
    """
    records_json = transform(
        "records", lambda record: coalesce(to_json(record), lit("null"))
    )
    parsed = spool(
        paging.parse_pages(connector.own(responses), VARIANT_RECORD_TYPE).withColumn(
            "records", records_json
        )
    )
    pages = paging.answers(parsed, attempts)
    first_responses = parsed.groupBy("request_id").agg(
        min_by(struct("deputado_id", "termo", "fetched_at"), "response_id").alias(
            "opening"
        )
    )
    retries = F.sum(when(paging.is_valid_expected_page(), col("attempt") - 1)).alias(
        "retries"
    )
    requests = spool(
        paging.compute_request_progress(pages, retries).join(
            first_responses, "request_id"
        )
    )
    complete_pages = paging.filter_complete_request_pages(pages, requests, "opening")
    bronze.land_documents(
        _build_envelopes(parsed, complete_pages, amend), bronze_root, connector
    )
    return requests.withColumnRenamed("complete", "landed").fillna(0, "records")


def _build_envelopes(
    parsed: DataFrame, pages: DataFrame, amend: Callable[[Column], Column]
) -> DataFrame:
    """Concatenate the records of each request's ``pages``, in order, into a JSON envelope without links.

    A request with more than ``PAGES_PER_DOCUMENT`` pages is split into parts, so no task holds more
    than that many pages at once. The join and the aggregation share one shuffle of the records.
    """

    def get_part_number(page_col: str) -> Column:
        return ceil(col(page_col) / PAGES_PER_DOCUMENT)

    part = get_part_number("pagina").alias("part")
    parts = get_part_number("pages").alias("parts")
    selected_ids = pages.groupBy("request_id", part, parts, "opening").agg(
        collect_list("response_id").alias("chosen")
    )
    page_text = blank_to_null(array_join(transform("records", amend), ",")).alias(
        "text"
    )
    return (
        parsed.select(
            "request_id", part, "response_id", "pagina", "deputado_id", "records"
        )
        .join(selected_ids, ["request_id", "part"])
        .filter(array_contains("chosen", col("response_id")))
        .groupBy(
            "request_id", "part", "parts", col("opening.fetched_at").alias("fetched_at")
        )
        .agg(sort_array(collect_list(struct("pagina", page_text))).alias("texts"))
        .withColumns(
            {
                "name": format_string("%019d", "request_id"),
                "content": concat(
                    lit('{"dados":['),
                    array_join("texts.text", ","),
                    lit('],"links":[]}'),
                ),
            }
        )
    )
