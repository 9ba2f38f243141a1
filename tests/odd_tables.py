"""Generate raw tables dominated by edge cases. All names, IDs and malformed strings are synthetic.

Values are sampled from small pools to produce duplicate keys and tied amounts. The data is skewed:
one deputy, one supplier and one document code each account for about a third of the expenses.
"""

import json
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

from tests.support import append_parquet_file, cnpj

COMPANY_IDS = [cnpj(number) for number in range(1, 61)]
PERSON_IDS = ["12345678901", "98745678955", "00011122233"]
EDGE_CASE_IDS = [
    None,
    "",
    "00.000.000/0000-01",
    cnpj(1) + " ",
    "1",
    "123.456.789-01",
    "./-",
    *PERSON_IDS,
]
NAMES = [
    None,
    "",
    " ",
    "Ana",
    "ANA",
    "ana ",
    "Mariana Simões",
    "JOÃO",
    "João",
    "João",
    "a%b",
    "a_b",
    "D'Ávila",
    "😀",
]
CATEGORIES = [None, "", "VOOS", "VOOS.", "voos", "HOTEL"]
PARTIES = [None, "", "PA", "PA", "PB", "pb"]
ISO_DATES = [
    None,
    "",
    "2023-01-31",
    "2023-02-28",
    "2024-01-01",
    "2024-02-29",
    "2024-12-31",
    "2025-06-01",
    "2010-05-05",
]
MALFORMED_DATES = ["2023-02-30", "2024-1-5", "2024", "0000-01-01", "sem data", " "]
SLASH_DATES = [
    "01/02/2024",
    "31/12/2024",
    "12/31/2024",
    "29/02/2024",
    "31/02/2024",
    "01/01/2023",
    "1/2/2024",
]
TIMESTAMPS = ["2024-02-29T23:59:59", " 2024-06-01T12:00:00 ", "2018-11-04T00:30:00"]
TIMESTAMPS += ["2024-06-01T25:00:00", "2024-06-01 12:00"]
AMOUNTS = [None, "0", "0.01", "-100", "100", "100", "150", "33.33", "1234.5", "-0.05"]
CURRENCY_STRINGS = [
    None,
    "",
    "0,00",
    "1.250.000,50",
    "1234.5",
    "-7,00",
    "R$ 7,00",
    " 7,005 ",
]
CURRENCY_STRINGS += ["1,2,3", "9" * 20, "1e3", "7,00"]
MALFORMED_JSON = ["", " ", "<html></html>", '{"dados": [{"ano": 2024}', "[1, 2"]
MALFORMED_JSON += ['{"dados": []} x', "[] []", "[]]", "{'cnpj': 1}"]
UNEXPECTED_JSON = ["null", "7", '"text"', "{}"]
UNEXPECTED_JSON += [
    '{"dados": {}}',
    '{"dados": null}',
    '{"dados": "[]"}',
    '[{"dados": []}]',
    "[]",
]


class EdgeCaseTableGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)
        self.pick = self.random.choice

    def write(self, folder: Path) -> str:
        """Write each table as three Parquet files, with rows in random order."""
        tables = {
            "raw_despesas": self.with_copies(self.numbered(self.expense, 900)),
            "raw_deputados": self.numbered(self.listing, 90),
            "raw_empresas": self.numbered(self.company, 110),
            "raw_emendas": self.with_copies(self.numbered(self.amendment, 120)),
            "raw_ceis": self.numbered(self.sanction, 40),
            "raw_cnep": self.numbered(self.sanction, 25),
            "raw_contratos": self.numbered(self.contract, 150),
            "raw_servidores": self.with_copies([self.servant() for _ in range(80)]),
            "api_responses": self.responses(),
            "bronze_files": [self.bronze_file(index) for index in range(160)],
            "watchlist": self.watchlist(),
        }
        for name, rows in tables.items():
            self.random.shuffle(rows)
            for start in range(3):
                append_parquet_file(folder, name, rows[start::3])
        return str(folder)

    def numbered(self, row_factory, count: int) -> list[dict]:
        return [
            {"seq": 7 * index - 20, "fetched_at": self.moment(), **row_factory()}
            for index in range(count)
        ]

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + self.random.choices(rows, k=len(rows) // 5)

    def often(self, hot_value: object, other_values: list) -> object:
        return hot_value if self.random.random() < 1 / 3 else self.pick(other_values)

    def moment(self) -> datetime:
        return datetime(2025, 1, 1) + timedelta(
            days=self.pick([-700, -307, -1, 0, 0, 90]), seconds=self.pick([-1, 0])
        )

    def amount(self) -> Decimal | None:
        text = (
            self.pick(AMOUNTS)
            if self.random.random() < 0.95
            else str(10 ** self.random.randint(3, 5))
        )
        return text and Decimal(text)

    def expense(self) -> dict:
        return {
            "deputado_id": self.often(1, range(2, 30)),
            "ano": self.pick([None, 2023, 2023, 2024, 2024, 2025]),
            "mes": self.pick([None, 0, 1, 1, 2, 9, 12, 12, 13]),
            "tipodespesa": self.pick(CATEGORIES),
            "coddocumento": (
                self.often(None, range(2000)) if self.random.random() < 0.98 else 0
            ),
            "codtipodocumento": self.pick([None, 0, 4]),
            "datadocumento": self.pick(
                ISO_DATES + MALFORMED_DATES + SLASH_DATES + TIMESTAMPS
            ),
            "numdocumento": self.pick([None, "", "s/n", "1", "01"]),
            "valordocumento": self.amount(),
            "nomefornecedor": self.pick(NAMES),
            "cnpjcpffornecedor": self.often(
                COMPANY_IDS[0], COMPANY_IDS[:20] + EDGE_CASE_IDS + [cnpj(99)]
            ),
            "valorliquido": self.amount(),
            "valorglosa": self.amount(),
        }

    def listing(self) -> dict:
        return {
            "id": self.often(1, range(2, 36)),
            "nome": self.pick(NAMES),
            "siglapartido": self.pick(PARTIES),
            "siglauf": self.pick([None, "", "SP", "SP", "sp"]),
            "idlegislatura": self.pick([None, 56, 57, 57]),
            "email": self.pick([None, "", "gabinete@casa.example"]),
        }

    def partner(self) -> dict | None:
        entry = {
            "nome_socio": self.pick(NAMES),
            "cnpj_cpf_do_socio": self.often(
                "***456789**", [None, "", "***111222**", cnpj(99), *COMPANY_IDS[::3]]
            ),
            "qualificacao_socio": self.pick([None, "", "Sócio"]),
            "data_entrada_sociedade": self.pick(ISO_DATES[:4]),
        }
        return entry if self.random.random() < 0.95 else None

    def company(self) -> dict:
        partner_count = (
            self.pick([None, 0, 1, 1, 2, 2, 3]) if self.random.random() < 0.95 else 30
        )
        return {
            "cnpj": self.often(
                COMPANY_IDS[0],
                [None, "", PERSON_IDS[0], *COMPANY_IDS, *COMPANY_IDS[:20]],
            ),
            "razao_social": self.pick(NAMES),
            "nome_fantasia": self.pick(NAMES),
            "data_inicio_atividade": self.pick(ISO_DATES * 2 + MALFORMED_DATES),
            "capital_social": self.amount(),
            "descricao_situacao_cadastral": self.pick([None, "", "ATIVA", "BAIXADA"]),
            "qsa": (
                None
                if partner_count is None
                else [self.partner() for _ in range(partner_count)]
            ),
        }

    def amendment(self) -> dict:
        amount_suffixes = (
            "empenhado",
            "liquidado",
            "pago",
            "restoinscrito",
            "restocancelado",
            "restopago",
        )
        return {
            "codigoemenda": self.pick([None, "", "S/I", *map(str, range(80))]),
            "ano": self.pick([None, 2023, 2024, 2024]),
            "nomeautor": self.pick(
                [*NAMES, "BANANA E JOÃO", "DEP. MARIANA SIMÕES (PA)", "axb"]
            ),
            "funcao": self.pick([None, "", "Saúde"]),
            **{
                f"valor{suffix}": self.pick(CURRENCY_STRINGS)
                for suffix in amount_suffixes
            },
        }

    def sanction(self) -> dict:
        taxpayer_id = self.often("00.000.000/0000-01", EDGE_CASE_IDS + COMPANY_IDS[:8])
        return {
            "sancionado": self.pick(
                [
                    None,
                    *[{"codigoformatado": taxpayer_id, "nome": self.pick(NAMES)}] * 9,
                ]
            ),
            "tiposancao": self.pick(
                [None, {"descricaoresumida": None}, {"descricaoresumida": "Multa"}]
            ),
            "datainiciosancao": self.pick([None, "", *SLASH_DATES]),
            "datafimsancao": self.pick(
                [None, "", "Sem prazo", "31/12/9999", *SLASH_DATES]
            ),
            "orgaosancionador": self.pick([None, {"nome": "Tribunal"}]),
        }

    def contract(self) -> dict:
        return {
            "codigoorgao": self.pick(["", "1", "01", "2"]),
            "numero": self.pick([None, "", *map(str, range(30))]),
            "dataassinatura": self.pick(ISO_DATES * 2 + MALFORMED_DATES),
            "cnpjcontratado": self.pick(EDGE_CASE_IDS + COMPANY_IDS[:8]),
            "fornecedor": self.pick([None, {"nome": self.pick(NAMES)}]),
            "objeto": self.pick([None, "", " a\nb ", "😀ç" * 40]),
            "valorinicialcompra": self.pick(
                [self.amount(), Decimal("9999999999999.99")]
            ),
        }

    def servant(self) -> dict:
        return {
            "cpf": self.pick(EDGE_CASE_IDS),
            "nome": self.pick([*NAMES, "MARIANA SIMÕES "]),
            "orgaoservidorexercicio": self.pick(
                [None, "Secretaria de Albaval", "Secretaria de Albaval "]
            ),
            "cargo": self.pick([None, "", "Analista"]),
        }

    def watchlist(self) -> list[dict]:
        terms = [
            *NAMES,
            *EDGE_CASE_IDS,
            "001",
            "2",
            "999",
            "9" * 25,
            "%",
            "_",
            "'",
            "an",
            "ÕES",
            "ariana s",
            "1 ",
            "1",
        ]
        entries = [
            (entity_type, term)
            for entity_type in ("deputado", "servidor", "orgao", "empresa")
            for term in terms
        ]
        return [
            {"watch_id": watch_id, "tipo": entity_type, "termo": term}
            for watch_id, (entity_type, term) in enumerate(entries)
        ]

    def json_record(self, connector: str) -> dict:
        amounts = [
            None,
            0,
            12.5,
            -3,
            12345678.9,
            "12.50",
            "12,50",
            "1.5E3",
            "",
            "abc",
            True,
            [1],
            {"v": 1},
        ]
        value_pools = {
            "despesas": {
                "deputado_id": [None, 1, 2],
                "ano": [None, 2024, "2024", "x"],
                "codDocumento": [None, *range(40)],
                "tipoDespesa": CATEGORIES,
                "dataDocumento": SLASH_DATES + TIMESTAMPS,
                "nomeFornecedor": [*NAMES, 'a "quoted" \\ name'],
                "cnpjCpfFornecedor": [*EDGE_CASE_IDS, *COMPANY_IDS[:6] * 3],
                "valorLiquido": amounts,
                "valorGlosa": amounts,
            },
            "deputados": {
                "id": [None, *range(9)],
                "nome": NAMES,
                "siglaPartido": PARTIES,
            },
            "emendas": {
                "codigoEmenda": [None, "", "1", "2"],
                "ano": [None, 2024],
                "valorPago": CURRENCY_STRINGS,
            },
            "empresas": {
                "cnpj": [None, "", *COMPANY_IDS[:6]],
                "razao_social": NAMES,
                "data_inicio_atividade": ISO_DATES,
                "capital_social": amounts,
                "qsa": [None, [], [self.partner(), self.partner()], [{}]],
            },
        }
        fields = {
            **value_pools.get(connector, {}),
            "unknown": [{"cnpj": 1, "dados": []}],
        }
        return {
            key: self.pick(values)
            for key, values in fields.items()
            if self.random.random() < 0.9
        }

    def document(self, connector: str, last_page: object = None) -> str:
        if self.random.random() < 0.15:
            return self.pick(MALFORMED_JSON + UNEXPECTED_JSON)
        records = [self.json_record(connector) for _ in range(self.random.randrange(4))]
        records += self.pick([[]] * 8 + [[None], [7, "text"]])
        links = [
            {"rel": "self", "href": "?pagina=9"},
            {"rel": "last", "href": f"?itens=5&pagina={last_page}"},
        ]
        links = self.pick([links] * 8 + [None, "none", [None, {"rel": "last"}, *links]])
        payload_by_connector = {
            "emendas": records,
            "empresas": self.json_record(connector),
        }
        payload = payload_by_connector.get(
            connector, {"dados": records, "links": links}
        )
        text = json.dumps(
            payload, indent=self.pick([None, 2]), ensure_ascii=self.pick([True, False])
        )
        return text + self.pick(["", "\n"])

    def responses(self) -> list[dict]:
        rows = []
        for request_index in range(160):
            connector = self.pick(["despesas", "deputados", "emendas", "empresas"])
            page_count = self.pick([1, 1, 2, 3])
            for page in range(
                self.pick([0, 1, 1, 1]), page_count + self.pick([1, 1, 2])
            ):
                for _ in range(self.pick([0, 1, 1, 1, 1, 1, 2, 2, 4])):
                    status = self.pick([None, 500, *[200] * 12])
                    reported_last_page = self.pick([0, "", 4, *[page_count] * 9])
                    rows.append(
                        {
                            "request_id": request_index % 140,
                            "connector": connector,
                            "deputado_id": self.pick([None, 1, 1, 2, 3]),
                            "termo": self.pick([None, "", *COMPANY_IDS[:25]]),
                            "pagina": page,
                            "fetched_at": self.moment(),
                            "http_status": status,
                            "body": status
                            and self.document(connector, reported_last_page),
                        }
                    )
        self.random.shuffle(rows)
        return [
            {"response_id": response_id, **row} for response_id, row in enumerate(rows)
        ]

    def bronze_file(self, index: int) -> dict:
        connector = self.pick(
            ["despesas", "deputados", "emendas", "empresas"] * 4 + ["other"]
        )
        path = f"bronze/{connector}/2025-01-{index % 3 + 1:02d}/{index:06d}.json"
        return {
            "file_path": path,
            "connector": connector,
            "content": self.document(connector),
        }
