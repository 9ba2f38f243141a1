"""Flatten the government registers used by the audit: sanctions and contracts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from erario.functions.dates import parse_iso_date
from erario.functions.ids import normalize_taxpayer_id
from erario.functions.text import null_to_blank
from erario.operators.ranking import keep_first

DEBARRED_LIST = "ceis"
PENALIZED_LIST = "cnep"


def sanctions(debarred: DataFrame, penalized: DataFrame) -> DataFrame:
    """Union both raw sanction lists, with the source list in ``lista`` and the normalized id in ``cnpj_cpf``."""
    entries = debarred.withColumn("lista", lit(DEBARRED_LIST)).unionByName(
        penalized.withColumn("lista", lit(PENALIZED_LIST))
    )
    return entries.select(
        "lista",
        "seq",
        normalize_taxpayer_id("sancionado.codigoformatado").alias("cnpj_cpf"),
        col("sancionado.codigoformatado").alias("codigo"),
        "sancionado.nome",
        null_to_blank("tiposancao.descricaoresumida").alias("tipo_sancao"),
        null_to_blank("datainiciosancao").alias("data_inicio"),
        null_to_blank("datafimsancao").alias("data_fim"),
        null_to_blank("orgaosancionador.nome").alias("orgao_sancionador"),
    )


def parse_contract_records(raw_contracts: DataFrame) -> DataFrame:
    """Parse every fetched contract version into typed columns. A null contract number becomes an empty string."""
    return raw_contracts.select(
        "seq",
        col("codigoorgao").alias("codigo_orgao"),
        null_to_blank("numero").alias("numero"),
        parse_iso_date(col("dataassinatura")).alias("data_assinatura"),
        normalize_taxpayer_id("cnpjcontratado").alias("cnpj_cpf"),
        col("fornecedor.nome").alias("fornecedor"),
        "objeto",
        col("valorinicialcompra").alias("valor"),
    )


def deduplicate_contracts(records: DataFrame) -> DataFrame:
    """Keep the first record per agency and contract number from the output of :func:`parse_contract_records`."""
    return keep_first(records, ["codigo_orgao", "numero"])
