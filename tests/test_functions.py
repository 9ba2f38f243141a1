"""Test column expressions on hand-picked values. The malformed strings are synthetic."""

from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

from pyspark.sql.functions import array, col, lit

from erario.functions import dates, ids, json, money, text
from erario.functions.statistics import outlier_limit
from erario.plans.risk import risk_class


def assert_expression_results(spark, schema: str, expression, cases: dict) -> None:
    """Assert that ``expression`` maps each key of ``cases`` (a scalar or tuple matching ``schema``) to its value."""
    df = spark.createDataFrame(
        [key if isinstance(key, tuple) else (key,) for key in cases], schema
    )
    results = [
        row.asDict(recursive=True)["result"]
        for row in df.select(expression.alias("result")).collect()
    ]
    assert dict(zip(cases, results)) == cases


def test_document_time_prefers_iso_then_month_first_then_day_first(spark):
    cases = {
        "2024-03-01T10:20:30": datetime(2024, 3, 1, 10, 20, 30),
        " 2024-03-01 ": datetime(2024, 3, 1),
        "01/02/2024": datetime(2024, 1, 2),
        "31/12/2024": datetime(2024, 12, 31),
        "12/13/2024": datetime(2024, 12, 13),
        "13/12/2024": datetime(2024, 12, 13),
        **dict.fromkeys(["02/30/2024", "00/05/2024", "13/13/2024"]),
        "2018-11-04T00:30:00": datetime(2018, 11, 4, 0, 30),
        **dict.fromkeys(
            [
                None,
                "",
                "junk",
                "2023-02-29",
                "31/02/2024",
                "2024-3-1",
                "2024",
                "2024-03-01T10:20:30Z",
            ]
        ),
    }
    assert_expression_results(
        spark, "value string", dates.document_time("value"), cases
    )


def test_counts_calendar_and_completed_months(spark):
    start, end = col("start"), col("end")
    month_counts = array(
        dates.calendar_months(start, end), dates.completed_months(start, end)
    )
    cases = {
        (date(2024, 1, 31), date(2024, 2, 1)): [1, 0],
        (date(2023, 1, 31), date(2023, 2, 28)): [1, 1],
        (date(2023, 1, 29), date(2023, 2, 28)): [1, 0],
        (date(2023, 6, 15), date(2024, 6, 15)): [12, 12],
        (date(2024, 6, 15), date(2024, 6, 14)): [0, -1],
    }
    assert_expression_results(spark, "start date, end date", month_counts, cases)


def test_parses_brazilian_amounts(spark):
    cases = {
        "2.160.655,00": Decimal("2160655"),
        "1234.5": Decimal("12345"),
        " -7,00 ": Decimal("-7"),
        "0,005": Decimal("0.01"),
        "-0,005": Decimal("-0.01"),
        **dict.fromkeys([None, "", "R$ 7,00", "1,2,3", "1e3", "NaN", "9" * 17]),
    }
    assert_expression_results(
        spark, "value string", money.brazilian_amount("value"), cases
    )


def test_quotients_round_half_away_from_zero(spark):
    amounts = [
        Decimal(amount)
        for amount in ("2.01", "-2.01", "0.01", "2", "-8", "3", "9999999999999999.99")
    ]
    cases = {
        (a, b): (a / b).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for a, b in product(amounts, repeat=2)
    }
    cases[Decimal(1), Decimal(0)] = None
    assert_expression_results(
        spark,
        f"a {money.TOTAL_TYPE}, b {money.TOTAL_TYPE}",
        money.rounded_quotient(col("a"), col("b")),
        cases,
    )


def test_exceeds_share_compares_without_precision_loss(spark):
    large_amount = Decimal(10**17)
    cases = {
        (40, 100): False,
        (large_amount * 4 + Decimal("0.01"), large_amount * 10): True,
        (-41, -100): True,
        (5, 0): None,
    }
    decimal_cases = {
        (Decimal(part), Decimal(whole)): expected
        for (part, whole), expected in cases.items()
    }
    exceeds_threshold = money.exceeds_share(col("part"), col("whole"), 0.4)
    assert_expression_results(
        spark,
        f"part {money.TOTAL_TYPE}, whole {money.TOTAL_TYPE}",
        exceeds_threshold,
        decimal_cases,
    )


def test_formats_percentages_with_one_or_two_decimal_places(spark):
    cases = {126.0: "126.0", 41.25: "41.25", 40.1: "40.1", 123456789.0: "123456789.0"}
    assert_expression_results(
        spark, "value double", money.percent_text(col("value")), cases
    )


def test_id_normalization_strips_only_punctuation(spark):
    cases = {
        "00.000.000/0001-91": "00000000000191",
        " 1-2 ": " 12 ",
        "./-": None,
        None: None,
    }
    assert_expression_results(
        spark, "value string", ids.normalize_taxpayer_id("value"), cases
    )
    assert_expression_results(
        spark,
        "value string",
        ids.is_digits("value"),
        {"007": True, "": False, "7\n": False, "٧": False},
    )


def test_supplier_name_variants_normalize_to_same_key(spark):
    variants = [
        "Táxi Aéreo Sol Ltda",
        "TAXI AEREO SOL S/A ",
        "Táxi Aéreo Sol",
        'TÁXI AÉREO SOL - FILIAL "2"',
    ]
    cases = {**dict.fromkeys(variants, "TAXI AEREO SOL"), " - ": None}
    assert_expression_results(
        spark, "value string", text.normalize_supplier_name("value"), cases
    )


def test_parse_rejects_malformed_json_but_tolerates_type_mismatches(spark):
    malformed = [
        "",
        " ",
        '[{"a": 1}',
        "[] x",
        "[] []",
        "[], []",
        "[]]",
        "[]]}",
        "[{'a': 1}]",
        '[{"a": NaN}]',
        "[{},]",
    ]
    malformed += [
        '[]],"x":[1',
        '[],"x":1',
        '[],"end of document"',
        '[],"closed":true}',
        '[],"value":[]',
        "[1]}",
    ]
    cases = {
        '[{"a": 3.9}, {"a": true}, {"a": 4000000000}, {"a": 3}]': [
            {"a": a, "b": None} for a in (None, None, None, 3)
        ],
        ' [ {"a": 1, "other": {"a": 2}},\n{} ] ': [
            {"a": 1, "b": None},
            {"a": None, "b": None},
        ],
        '[{"a": [1], "b": "kept"}, 7, {"a": 2}]': [
            {"a": None, "b": "kept"},
            None,
            {"a": 2, "b": None},
        ],
        '[{"a": 1, "a": 2}]': [{"a": 2, "b": None}],
        "[]": [],
        **dict.fromkeys([None, "null", '{"a": 1}', *malformed]),
    }
    value = col("value")
    assert_expression_results(
        spark,
        "value string",
        json.parse(value, "array<struct<a int, b string>>", "array<variant>"),
        cases,
    )
    validity_cases = {case: case not in [None, *malformed] for case in cases}
    assert_expression_results(
        spark, "value string", json.is_well_formed(value), validity_cases
    )


def test_appends_numeric_field_only_to_json_objects(spark):
    cases = {
        '{"a":"}"}': '{"a":"}","id":7}',
        "{}": '{"id":7}',
        '"{"': '"{"',
        "null": "null",
    }
    assert_expression_results(
        spark,
        "value string",
        json.append_numeric_field(col("value"), "id", lit(7)),
        cases,
    )


def test_outlier_limit_requires_nonzero_variance(spark):
    groups = {
        "one": ["5"],
        "equal": ["0.10"] * 7,
        "none": [None],
        "varying": ["1", "2", "3", None],
    }
    rows = [
        (name, amount and Decimal(amount))
        for name, amounts in groups.items()
        for amount in amounts
    ]
    amounts_df = spark.createDataFrame(rows, f"name string, amount {money.AMOUNT_TYPE}")
    limits_df = amounts_df.groupBy("name").agg(outlier_limit("amount")["limite"])
    assert dict(limits_df.collect()) == {
        "one": None,
        "equal": None,
        "none": None,
        "varying": 5.0,
    }


def test_risk_class_boundaries(spark):
    cases = {
        None: None,
        2: "BAIXO",
        3: "BAIXO",
        4: "MÉDIO",
        7: "MÉDIO",
        8: "ALTO",
        12: "ALTO",
        13: "CRÍTICO",
    }
    assert_expression_results(spark, "score int", risk_class(col("score")), cases)
