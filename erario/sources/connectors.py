"""Connectors for the four JSON sources, defining their expected document shapes and record schemas."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    lit,
    posexplode_outer,
    when,
)

from erario.functions import json
from erario.functions.money import AMOUNT_TYPE, parse_json_amount
from erario.sources import schemas

# Record types: an empty struct when records are only counted, a variant when all their keys are preserved.
EMPTY_RECORD_TYPE = "struct<>"
VARIANT_RECORD_TYPE = "variant"

_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


@dataclass(frozen=True)
class DocumentShape:
    """A document ``schema`` template with a ``{record}`` placeholder, and a function that extracts its records.

    ``outline`` is the outer schema that a document must match even if its records do not match theirs.
    """

    schema: str
    outline: str
    records_of: Callable[[Column, Column], Column]

    def read(
        self, df: DataFrame, text: Column, record_type: str = EMPTY_RECORD_TYPE
    ) -> DataFrame:
        """Add the parsed ``document`` and its ``records``, which are null unless ``text`` matches this shape."""
        # JSON allows duplicate keys (the last value wins), but variants support them only through a session config.
        if df.sparkSession.conf.get(_ALLOW_DUPLICATE_KEYS_CONF, None) is None:
            df.sparkSession.conf.set(_ALLOW_DUPLICATE_KEYS_CONF, "true")
        parsed_df = df.withColumn(
            "document",
            json.parse(text, self.schema.format(record=record_type), self.outline),
        )
        return parsed_df.withColumn("records", self.records_of(col("document"), text))


def _extract_company_record(document: Column, text: Column) -> Column:
    return when(document.isNotNull() & json.has_key(text, "cnpj"), array(document))


ENVELOPE_SHAPE = DocumentShape(
    "struct<dados array<{record}>, links array<struct<rel string, href string>>>",
    "struct<dados array<variant>, links variant>",
    lambda document, _: document["dados"],
)
LIST_SHAPE = DocumentShape(
    "array<{record}>", "array<variant>", lambda document, _: document
)
COMPANY_SHAPE = DocumentShape("{record}", "variant", _extract_company_record)


@dataclass(frozen=True, eq=False)
class Connector:
    """A source of JSON documents. ``fields`` maps each record key to its data type."""

    name: str
    shape: DocumentShape
    fields: Mapping[str, str]

    @property
    def record(self) -> str:
        """The DDL type used to parse a record. Amounts are variants because they may be numbers or strings."""
        return f"struct<{schemas.to_ddl(self.fields).replace(AMOUNT_TYPE, VARIANT_RECORD_TYPE)}>"

    def only(self, *keys: str) -> Connector:
        """Return a copy with only the given fields, to avoid parsing the others."""
        return replace(self, fields={key: self.fields[key] for key in keys})

    def own(self, df: DataFrame) -> DataFrame:
        """Filter responses or files to those from this connector."""
        return df.filter(col("connector") == self.name)

    def unnest(self, df: DataFrame, *keep_columns: str) -> DataFrame:
        """Explode ``records`` into rows with ``keep_columns``, a 1-based ``posicao`` and lowercase field names."""
        field_exprs = [
            f"col.{key} AS {key.lower()}"
            for key in self.fields
            if key not in keep_columns
        ]
        amount_columns = [
            key.lower() for key, dtype in self.fields.items() if dtype == AMOUNT_TYPE
        ]
        # A non-outer explode would add a filter on `records`, which parses every document again.
        return (
            df.select(*keep_columns, posexplode_outer("records"))
            .filter(col("pos").isNotNull())
            .selectExpr(*keep_columns, "pos + 1 AS posicao", *field_exprs)
            .withColumns(
                {name: parse_json_amount(col(name)) for name in amount_columns}
            )
        )


EXPENSES = Connector("despesas", ENVELOPE_SHAPE, schemas.EXPENSE_FIELDS)
DEPUTIES = Connector("deputados", ENVELOPE_SHAPE, schemas.DEPUTY_FIELDS)
COMPANIES = Connector("empresas", COMPANY_SHAPE, schemas.COMPANY_FIELDS)
AMENDMENTS = Connector("emendas", LIST_SHAPE, schemas.AMENDMENT_FIELDS)
CONNECTORS = (EXPENSES, DEPUTIES, COMPANIES, AMENDMENTS)


def record_count() -> Column:
    """Return the size of a row's ``records`` array, or 0 for an invalid document."""
    return coalesce(array_size("records"), lit(0)).cast("bigint")


def parse_by_connector(df: DataFrame, text: Column) -> DataFrame:
    """Add a ``records`` column for counting, null unless ``text`` matches the shape of the row's ``connector``."""
    connector_names = [connector.name for connector in CONNECTORS]
    for connector in CONNECTORS:
        connector_text = when(col("connector") == connector.name, text)
        df = connector.shape.read(df, connector_text).withColumnRenamed(
            "records", connector.name
        )
    return df.withColumn("records", coalesce(*connector_names)).drop(
        "document", *connector_names
    )
