"""Paginated HTTP responses: select one response per page and check request completeness.

Each page stays a separate row, so even a very large request is distributed across tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    isnotnull,
    least,
    lit,
    max_by,
    min_by,
    regexp_extract,
    sequence,
    try_add,
    when,
)

from erario.operators.joins import join_on
from erario.operators.ordered import OrderedGroups
from erario.operators.ranking import keep_first, top_k_per_group
from erario.sources.connectors import (
    DEPUTIES,
    ENVELOPE_SHAPE,
    EXPENSES,
    EMPTY_RECORD_TYPE,
    Connector,
    record_count,
)
from erario.workspace import checkpoint, spool

REQUEST_KEY = ["connector", "request_id"]
PAGE_KEY = [*REQUEST_KEY, "pagina"]
HTTP_OK = 200

_PAGES_PER_RANGE = 10_000


def body_if_ok() -> Column:
    """Return the response body if the status is HTTP 200, otherwise null."""
    return when(col("http_status") == HTTP_OK, col("body"))


def _parse_page_count(links: Column) -> Column:
    """Parse the page count from the envelope's first ``last`` link, defaulting to 1 if missing or 0.

    Returns null if the count overflows an int, since such a request can never be complete.
    """
    last_link = get(F.filter(links, lambda link: link["rel"] == "last"), 0)
    digits = regexp_extract(last_link["href"], r"pagina=(\d+)", 1)
    return when(digits.rlike("[1-9]"), digits.try_cast("int")).otherwise(1)


def parse_pages(
    responses: DataFrame, record_type: str = EMPTY_RECORD_TYPE
) -> DataFrame:
    """Filter responses to the paginated sources and parse their bodies.

    Adds ``sound`` (validity flag), ``records`` (parsed as ``record_type``), ``entries`` (record count)
    and ``announced`` (expected page count, set only on a valid first page).
    """
    paginated = responses.filter(col("connector").isin(EXPENSES.name, DEPUTIES.name))
    is_valid = col("records").isNotNull()
    page_count = when(
        is_valid & (col("pagina") == 1), _parse_page_count(col("document.links"))
    )
    return (
        ENVELOPE_SHAPE.read(paginated, body_if_ok(), record_type)
        .withColumns(
            {"sound": is_valid, "entries": record_count(), "announced": page_count}
        )
        .drop("body", "document")
    )


def attempt_order() -> list[Column]:
    """Return the sort order for a page's attempts, with the earliest valid attempt first."""
    return [~col("sound"), col("response_id")]


def answers(parsed_pages: DataFrame, max_attempts: int = 1) -> DataFrame:
    """Select one parsed response per page, adding its ``attempt`` number and dropping its records.

    Only the first attempt is considered for page 1, and up to ``max_attempts`` for later pages.
    """
    attempts = top_k_per_group(
        parsed_pages.drop("records"), PAGE_KEY, ["response_id"], max_attempts, "attempt"
    )
    eligible = attempts.filter((col("pagina") != 1) | (col("attempt") == 1))
    return (
        eligible
        if max_attempts == 1
        else keep_first(eligible, PAGE_KEY, attempt_order())
    )


def is_valid_expected_page() -> Column:
    """Return whether a page is valid and within its request's expected page count, ``pages``."""
    return col("sound") & col("pagina").between(1, col("pages"))


def compute_request_progress(pages: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute each request's expected page count (``pages``), ``complete`` flag and any ``extra_aggs``.

    The input must have one response per page and is scanned twice. Complete requests also get a
    record count (``records``) and a completion time (``completed_at``).
    """
    page_counts = pages.select(*REQUEST_KEY, col("announced").alias("pages")).filter(
        isnotnull("pages")
    )
    is_valid_page = is_valid_expected_page()
    is_complete = count_if(is_valid_page).eqNullSafe(col("pages"))
    return (
        join_on(pages, page_counts, REQUEST_KEY, "left")
        .groupBy(*REQUEST_KEY, "pages")
        .agg(
            is_complete.alias("complete"),
            when(is_complete, F.sum(when(is_valid_page, col("entries")))).alias(
                "records"
            ),
            when(is_complete, F.max(when(is_valid_page, col("fetched_at")))).alias(
                "completed_at"
            ),
            *extra_aggs,
        )
    )


def filter_complete_request_pages(
    pages: DataFrame, progress: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return the valid, expected pages of complete requests, with ``extra_cols`` from ``progress``."""
    return join_on(
        pages,
        progress.filter("complete").select(*REQUEST_KEY, "pages", *extra_cols),
        REQUEST_KEY,
    ).filter(is_valid_expected_page())


def merge_page_records(responses: DataFrame, connector: Connector) -> DataFrame:
    """Return the typed records of each complete request, numbering ``posicao`` continuously across pages.

    Offsets are computed from page sizes alone and joined back, which avoids sorting the records.
    """
    parsed_pages = spool(parse_pages(connector.own(responses), connector.record))
    pages = answers(parsed_pages)
    page_key = ["request_id", "pagina"]
    page_sizes = filter_complete_request_pages(
        pages, compute_request_progress(pages)
    ).select(*page_key, "response_id", "entries")
    running_totals = OrderedGroups.of(
        page_sizes, ["request_id"], ["pagina"]
    ).with_running_total("so_far", col("entries"))
    offsets = running_totals.rows.select(
        "response_id", (col("so_far") - col("entries")).alias("before")
    )
    records = connector.unnest(
        parsed_pages.join(offsets, "response_id"), *page_key, "deputado_id", "before"
    )
    return records.withColumn("posicao", col("before") + col("posicao")).drop("before")


def missing_pages(responses: DataFrame) -> DataFrame:
    """Return the expected pages that have no valid response in any attempt and must be refetched.

    If a request's page count overflows an int, ``pages`` is null and missing pages are listed up to
    one past its last valid page.
    """
    page_stats = (
        parse_pages(responses)
        .groupBy(*PAGE_KEY)
        .agg(
            bool_or("sound").alias("sound"),
            min_by("announced", when(col("sound"), col("response_id"))).alias(
                "announced"
            ),
            count("*").alias("attempts"),
            max_by("http_status", "response_id").alias("last_status"),
        )
        .transform(checkpoint)
    )
    # Page counts can be arbitrarily large, so generate page numbers in ranges distributed across tasks.
    has_valid_first_page = bool_or(col("sound") & (col("pagina") == 1))
    page_count = when(has_valid_first_page, F.max("announced")).otherwise(1)
    last_valid_page = F.max(when(col("sound"), col("pagina")))
    last_page = col("last")
    range_start = col("first")
    expected_pages = (
        page_stats.groupBy(*REQUEST_KEY)
        .agg(
            page_count.alias("pages"),
            coalesce(
                page_count, try_add(last_valid_page, lit(1)), last_valid_page
            ).alias("last"),
        )
        .withColumn(
            "first", explode(sequence(lit(1), last_page, lit(_PAGES_PER_RANGE)))
        )
        .repartition(*REQUEST_KEY, "first")
        .withColumn(
            "pagina",
            explode(
                sequence(
                    range_start,
                    range_start
                    + least(last_page - range_start, lit(_PAGES_PER_RANGE - 1)),
                )
            ),
        )
    )
    return (
        expected_pages.join(page_stats, PAGE_KEY, "left")
        .fillna({"sound": False, "attempts": 0})
        .filter(~col("sound"))
        .select(*PAGE_KEY, "pages", "attempts", "last_status")
    )
