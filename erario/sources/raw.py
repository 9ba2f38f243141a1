"""Readers for the raw Parquet tables written by the fetchers."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from erario.operators.frames import empty
from erario.sources import files, schemas

log = logging.getLogger(__name__)


def fetched_before(cutoff_date: date) -> Column:
    """Return whether a raw record was fetched before the start of ``cutoff_date`` (UTC)."""
    return col("fetched_at") < lit(cutoff_date.isoformat()).cast("timestamp_ntz")


@dataclass(frozen=True)
class RawTables:
    """Readers for the ``NAME.parquet`` tables in ``folder``, each a single file or a directory.

    Companies and amendments are only used for enrichment, so they are read as empty if missing.
    If ``as_of`` is set, batch reads of tables with ``fetched_at`` return only rows fetched before that date.
    """

    spark: SparkSession
    folder: str
    as_of: date | None = None

    def expenses(self, optional: bool = False) -> DataFrame:
        return self._read("raw_despesas", schemas.RAW_EXPENSES, optional)

    def deputies(self, optional: bool = False) -> DataFrame:
        return self._read("raw_deputados", schemas.RAW_DEPUTIES, optional)

    def companies(self) -> DataFrame:
        return self._read("raw_empresas", schemas.RAW_COMPANIES, optional=True)

    def amendments(self) -> DataFrame:
        return self._read("raw_emendas", schemas.RAW_AMENDMENTS, optional=True)

    def barred_list(self) -> DataFrame:
        """Read CEIS, the list of suppliers debarred from public contracts."""
        return self._read("raw_ceis", schemas.RAW_SANCTIONS)

    def punished_list(self) -> DataFrame:
        """Read CNEP, the list of companies sanctioned for corruption."""
        return self._read("raw_cnep", schemas.RAW_SANCTIONS)

    def contracts(self) -> DataFrame:
        return self._read("raw_contratos", schemas.RAW_CONTRACTS)

    def servants(self) -> DataFrame:
        return self._read("raw_servidores", schemas.RAW_SERVANTS)

    def responses(self) -> DataFrame:
        """Read the raw HTTP responses, as received before validation and landing."""
        return self._read("api_responses", schemas.RESPONSES)

    def bronze_files(self) -> DataFrame:
        """Read the archive of landed JSON files, one row per file."""
        return self._read("bronze_files", schemas.BRONZE_FILES)

    def watchlist(self, entity_type: str) -> DataFrame:
        """Read the watchlist's ``watch_id`` and ``termo`` for one type: deputado, servidor, orgao or empresa."""
        return (
            self._read("watchlist", schemas.WATCHLIST)
            .filter(col("tipo") == entity_type)
            .drop("tipo")
        )

    def expense_stream(self, files_per_batch: int | None = None) -> DataFrame:
        return self._stream("raw_despesas", schemas.RAW_EXPENSES, files_per_batch)

    def response_stream(self, files_per_batch: int | None = None) -> DataFrame:
        return self._stream("api_responses", schemas.RESPONSES, files_per_batch)

    def _read(self, name: str, schema: str, optional: bool = False) -> DataFrame:
        path = f"{self.folder}/{name}.parquet"
        if optional and not files.exists(self.spark, path):
            log.warning("%s is missing and reads as an empty table", path)
            return empty(self.spark, schema)
        df = self.spark.read.schema(schema).parquet(path)
        return (
            df.filter(fetched_before(self.as_of))
            if self.as_of and "fetched_at" in df.columns
            else df
        )

    def _stream(self, name: str, schema: str, files_per_batch: int | None) -> DataFrame:
        reader = self.spark.readStream.schema(schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The streaming file source rejects a single-file path but accepts a glob that matches it.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")
