"""Explicit schemas for the source records. Schema inference is never used."""

from collections.abc import Mapping

from erario.functions.money import AMOUNT_TYPE

# Field names and order for each record type match the public API payloads.
# The raw tables use the same field names in lowercase.
EXPENSE_FIELDS = {
    "deputado_id": "bigint",
    "ano": "int",
    "mes": "int",
    "tipoDespesa": "string",
    "codDocumento": "bigint",
    "tipoDocumento": "string",
    "codTipoDocumento": "int",
    "dataDocumento": "string",
    "numDocumento": "string",
    "valorDocumento": AMOUNT_TYPE,
    "urlDocumento": "string",
    "nomeFornecedor": "string",
    "cnpjCpfFornecedor": "string",
    "valorLiquido": AMOUNT_TYPE,
    "valorGlosa": AMOUNT_TYPE,
    "numRessarcimento": "string",
    "codLote": "bigint",
    "parcela": "int",
}
DEPUTY_FIELDS = {
    "id": "bigint",
    "uri": "string",
    "nome": "string",
    "siglaPartido": "string",
    "uriPartido": "string",
    "siglaUf": "string",
    "idLegislatura": "int",
    "urlFoto": "string",
    "email": "string",
}
COMPANY_FIELDS = {
    "cnpj": "string",
    "razao_social": "string",
    "nome_fantasia": "string",
    "data_inicio_atividade": "string",
    "capital_social": AMOUNT_TYPE,
    "descricao_situacao_cadastral": "string",
    "cnae_fiscal_descricao": "string",
    "uf": "string",
    "municipio": "string",
    "cep": "string",
    "qsa": (
        "array<struct<nome_socio string, cnpj_cpf_do_socio string,"
        " qualificacao_socio string, data_entrada_sociedade string>>"
    ),
}
AMENDMENT_FIELDS = {
    "codigoEmenda": "string",
    "ano": "int",
    "tipoEmenda": "string",
    "autor": "string",
    "nomeAutor": "string",
    "numeroEmenda": "string",
    "localidadeDoGasto": "string",
    "funcao": "string",
    "subfuncao": "string",
    "valorEmpenhado": "string",
    "valorLiquidado": "string",
    "valorPago": "string",
    "valorRestoInscrito": "string",
    "valorRestoCancelado": "string",
    "valorRestoPago": "string",
}


def to_ddl(fields: Mapping[str, str]) -> str:
    """Convert a mapping of field names to data types into a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in fields.items())


def build_raw_schema(fields: Mapping[str, str]) -> str:
    """Build a lowercase DDL schema, prepending ``seq`` (arrival order) and ``fetched_at`` (UTC fetch time)."""
    return f"seq bigint, fetched_at timestamp_ntz, {to_ddl(fields).lower()}"


RAW_EXPENSES = build_raw_schema(EXPENSE_FIELDS)
RAW_DEPUTIES = build_raw_schema(DEPUTY_FIELDS)
RAW_COMPANIES = build_raw_schema(COMPANY_FIELDS)
RAW_AMENDMENTS = build_raw_schema(AMENDMENT_FIELDS)
RAW_SANCTIONS = """
    seq bigint, sancionado struct<codigoformatado string, nome string>,
    tiposancao struct<descricaoresumida string>, datainiciosancao string, datafimsancao string,
    orgaosancionador struct<nome string>
"""
RAW_CONTRACTS = f"""
    seq bigint, codigoorgao string, numero string, dataassinatura string, cnpjcontratado string,
    fornecedor struct<nome string>, objeto string, valorinicialcompra {AMOUNT_TYPE}
"""
RAW_SERVANTS = """
    cpf string, nome string, orgaoservidorlotacao string, orgaoservidorexercicio string,
    cargo string, funcao string
"""
RESPONSES = """
    response_id bigint, request_id bigint, connector string, deputado_id bigint, termo string,
    pagina int, fetched_at timestamp_ntz, http_status int, body string
"""
BRONZE_FILES = "file_path string, connector string, content string"
WATCHLIST = "watch_id bigint, tipo string, termo string"
