"""The silver layer: renamed, typed and deduplicated source records.

Deduplication keeps the first record per key, so re-ingesting a record does not change a table.
Empty strings become null, but whitespace and case are preserved. Keyed tables retain ``seq``,
the arrival order, which downstream steps use as a tiebreaker.
"""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    count,
    desc_nulls_last,
    expr,
    inline,
    lit,
    when,
)

from erario.functions.dates import document_time
from erario.functions.money import brazilian_amount
from erario.operators.frames import blanks_to_null, empty, union_all
from erario.operators.ordered import ROW_ID_COLUMN, sort_partitions_with_row_id
from erario.operators.ranking import (
    filter_first_occurrences,
    keep_first,
    keep_first_range_partitioned,
)
from erario.sources import bronze, connectors, schemas
from erario.sources.connectors import Connector
from erario.sources.keyed import CODE_STRIDE, KeyedTable
from erario.sources.lake import Lake
from erario.workspace import checkpoint, run_concurrently

log = logging.getLogger(__name__)

CORRECTIONS_LABEL = "last-wins-"


@dataclass(frozen=True)
class SilverTable:
    """Definition of a table built from a connector's records. Without ``keys``, rows are deduplicated on all columns.

    ``ranged``, if given, performs the same deduplication and also range-partitions the rows as ``arranged`` requires.
    """

    name: str
    connector: Connector
    typed: Callable[[DataFrame], DataFrame]
    keys: tuple[str, ...] = ()
    arranged: Callable[[DataFrame], DataFrame] = lambda df: df
    key_stride: int = 1
    ranged: Callable[[DataFrame, Sequence[str]], DataFrame] | None = None

    @property
    def location(self) -> str:
        return f"silver/{self.name}"

    def clean(self, records: DataFrame) -> DataFrame:
        """Parse and deduplicate the raw ``records``."""
        return self._once_each(self.typed(records))

    def clean_some(
        self,
        records: DataFrame,
        row_filter: Callable[[DataFrame], DataFrame],
        *columns: str,
    ) -> DataFrame:
        """Return the keys and ``columns`` of the cleaned rows that pass ``row_filter``.

        Much cheaper than :meth:`clean` when the filter is selective.
        """
        parsed = self.typed(records)
        return filter_first_occurrences(
            row_filter(parsed).select(*dict.fromkeys([*self.keys, "seq", *columns])),
            parsed,
            self.keys,
        )

    def write(
        self, lake: Lake, records: DataFrame, skip_empty: bool = False
    ) -> DataFrame:
        """Overwrite the stored table and return the written rows. Empty input also overwrites unless ``skip_empty``.

        Each sort order ends in a unique column, so skewed values cannot produce an oversized file.
        """
        parsed = self.typed(records)
        if skip_empty and parsed.isEmpty():
            log.warning("no records for %s: skipped", self.location)
            return parsed.limit(0)
        return lake.publish(self.location, lambda: self._as_stored(parsed)).drop(
            ROW_ID_COLUMN
        )

    def stored(self, lake: Lake) -> KeyedTable:
        """Return the stored table as a merge target."""
        return KeyedTable(
            lake.table(self.location),
            self.keys,
            withdrawn_columns=["seq"],
            stride=self.key_stride,
        )

    def version(self, lake: Lake) -> str:
        """Return a version identifier that changes whenever the stored table does."""
        return max(
            (write.folder for write in lake.table(self.location).writes()), default=""
        )

    def has_corrections(self, lake: Lake) -> bool:
        """Check whether newer record versions were upserted, overriding keep-first deduplication."""
        return any(
            write.label.startswith(CORRECTIONS_LABEL)
            for write in lake.table(self.location).writes()
        )

    def exists(self, lake: Lake) -> bool:
        return lake.table(self.location).exists()

    def read(self, lake: Lake) -> DataFrame:
        """Read the stored table with all merged changes, or return an empty DataFrame if it does not exist."""
        if self.exists(lake):
            return self.stored(lake).current()
        return self.typed(
            empty(lake.spark, schemas.build_raw_schema(self.connector.fields))
        )

    def read_with_places(self, lake: Lake) -> DataFrame:
        """Like :meth:`read`, but include row ids if they were stored and nothing has been merged since."""
        table = lake.table(self.location)
        if len(table.writes()) == 1 and ROW_ID_COLUMN in (df := table.read()).columns:
            return df
        return self.read(lake)

    def _once_each(self, df: DataFrame) -> DataFrame:
        return keep_first(df, self.keys) if self.keys else df.distinct()

    def _as_stored(self, df: DataFrame) -> DataFrame:
        return self.arranged(
            self.ranged(df, self.keys) if self.ranged else self._once_each(df)
        )


def _parse_expenses(records: DataFrame) -> DataFrame:
    renamed = records.selectExpr(
        "coddocumento AS cod_documento",
        "deputado_id",
        "ano AS ano_referencia",
        "mes AS mes_referencia",
        "tipodespesa AS tipo_despesa",
        "tipodocumento AS tipo_documento",
        "codtipodocumento AS cod_tipo_documento",
        "datadocumento AS data_documento",
        "numdocumento AS num_documento",
        "valordocumento AS valor_documento",
        "urldocumento AS url_documento",
        "nomefornecedor AS nome_fornecedor",
        "cnpjcpffornecedor AS cnpj_cpf_fornecedor",
        "valorliquido AS valor_liquido",
        "valorglosa AS valor_glosa",
        "numressarcimento AS num_ressarcimento",
        "codlote AS cod_lote",
        "parcela",
        "seq",
    )
    return blanks_to_null(
        renamed.withColumn("data_documento", document_time("data_documento"))
    )


def _parse_deputies(records: DataFrame) -> DataFrame:
    renamed = records.selectExpr(
        "id AS deputado_id",
        "nome AS nome_parlamentar",
        "siglapartido AS sigla_partido",
        "siglauf AS sigla_uf",
        "idlegislatura AS id_legislatura",
        "urlfoto AS url_foto",
        "email",
        "seq",
    )
    return blanks_to_null(renamed)


def _parse_companies(records: DataFrame) -> DataFrame:
    renamed = records.selectExpr(
        "cnpj",
        "razao_social",
        "nome_fantasia",
        "data_inicio_atividade AS data_abertura",
        "capital_social",
        "descricao_situacao_cadastral AS situacao_cadastral",
        "cnae_fiscal_descricao AS cnae_principal_descricao",
        "uf",
        "municipio",
        "seq",
    )
    return blanks_to_null(renamed)


def _parse_partners(records: DataFrame) -> DataFrame:
    return blanks_to_null(
        records.select("cnpj", inline("qsa")).drop("cnpj_cpf_do_socio")
    )


def _parse_amendments(records: DataFrame) -> DataFrame:
    renamed = records.selectExpr(
        "codigoemenda AS codigo_emenda",
        "ano",
        "tipoemenda AS tipo_emenda",
        "autor",
        "nomeautor AS nome_autor",
        "numeroemenda AS numero_emenda",
        "localidadedogasto AS localidade_gasto",
        "funcao",
        "subfuncao",
        "valorempenhado AS valor_empenhado",
        "valorliquidado AS valor_liquidado",
        "valorpago AS valor_pago",
        "valorrestoinscrito AS valor_resto_inscrito",
        "valorrestocancelado AS valor_resto_cancelado",
        "valorrestopago AS valor_resto_pago",
        "seq",
    )
    amounts = {
        name: brazilian_amount(name)
        for name in renamed.columns
        if name.startswith("valor_")
    }
    return blanks_to_null(renamed.withColumns(amounts))


def expense_order() -> list[Column]:
    """Return the sort order for expenses: reference period, then arrival order."""
    return [
        asc_nulls_last("ano_referencia"),
        asc_nulls_last("mes_referencia"),
        asc("seq"),
    ]


def expense_sort_key() -> Column:
    """Return :func:`expense_order` as a single struct, so an aggregation can select a group's first expense."""
    return expr(
        "struct(ano_referencia IS NULL, ano_referencia, mes_referencia IS NULL, mes_referencia, seq)"
    )


def deputy_order() -> list[Column]:
    """Return the sort order for deputies: name, then id."""
    return [asc_nulls_last("nome_parlamentar"), asc("deputado_id")]


def company_order() -> list[Column]:
    """Return the sort order for companies: trade name, then arrival order."""
    return [asc_nulls_last("nome_fantasia"), asc("seq")]


def amendment_order() -> list[Column]:
    """Return the sort order for amendments: year, amount paid (descending), then arrival order."""
    return [asc_nulls_last("ano"), desc_nulls_last("valor_pago"), asc("seq")]


def _deduplicate_and_partition_expenses(
    expenses: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Deduplicate expenses on ``keys`` and range-partition them by reference period.

    Pre-sorting co-locates a supplier's invoices and a document's versions, which improves shuffle compression.
    """
    presorted = expenses.sortWithinPartitions("nome_fornecedor", "deputado_id", *keys)
    return keep_first_range_partitioned(
        presorted, keys, ["ano_referencia", "mes_referencia"]
    )


def _cluster_expenses(expenses: DataFrame) -> DataFrame:
    """Cluster each month's expenses by deputy for data skipping; row ids preserve :func:`expense_order`."""
    *period_order, arrival_order = expense_order()
    return sort_partitions_with_row_id(expenses, expense_order()).sortWithinPartitions(
        *period_order, "deputado_id", arrival_order
    )


def _make_sorter(
    order_fn: Callable[[], list[Column]],
) -> Callable[[DataFrame], DataFrame]:
    return lambda df: df.orderBy(*order_fn())


EXPENSES = SilverTable(
    "ceap_despesas",
    connectors.EXPENSES,
    _parse_expenses,
    ("cod_documento",),
    _cluster_expenses,
    CODE_STRIDE,
    ranged=_deduplicate_and_partition_expenses,
)
DEPUTIES = SilverTable(
    "deputados",
    connectors.DEPUTIES,
    _parse_deputies,
    ("deputado_id",),
    _make_sorter(deputy_order),
)
COMPANIES = SilverTable(
    "cnpj_empresas",
    connectors.COMPANIES,
    _parse_companies,
    ("cnpj",),
    _make_sorter(company_order),
)
PARTNERS = SilverTable("cnpj_socios", connectors.COMPANIES, _parse_partners)
AMENDMENTS = SilverTable(
    "emendas",
    connectors.AMENDMENTS,
    _parse_amendments,
    ("codigo_emenda",),
    _make_sorter(amendment_order),
)
TABLES = (EXPENSES, DEPUTIES, COMPANIES, PARTNERS, AMENDMENTS)


def write_layer(
    lake: Lake,
    records: Mapping[Connector, DataFrame],
    tables: Iterable[SilverTable] = TABLES,
    skip_empty: bool = False,
) -> dict[SilverTable, DataFrame]:
    """Write the ``tables`` whose connector has raw ``records``, and return the written rows per table."""
    tables_to_write = [table for table in tables if table.connector in records]
    jobs = {
        table: partial(table.write, lake, records[table.connector], skip_empty)
        for table in tables_to_write
    }
    return run_concurrently(lake.spark, jobs)


def build_from_bronze(
    lake: Lake,
    documents: DataFrame,
    sources: Iterable[Connector] = connectors.CONNECTORS,
    skip_empty: bool = True,
) -> DataFrame:
    """Build silver tables from the bronze documents of ``sources``, parsing each once, and return the run log."""

    def parse(connector: Connector) -> DataFrame:
        return checkpoint(bronze.read_records(documents, connector))

    records = run_concurrently(
        lake.spark, {source: partial(parse, source) for source in sources}
    )
    written = write_layer(lake, records, skip_empty=skip_empty)

    def build_log_entry(table: SilverTable) -> DataFrame:
        return table.typed(records[table.connector]).agg(
            lit(table.name).alias("table_name"),
            when(count("*") > 0, "written").otherwise("skipped").alias("outcome"),
            count("*").alias("records_read"),
            written[table].agg(count("*")).scalar().alias("rows_written"),
        )

    return union_all(map(build_log_entry, written))
