"""Column expressions for taxpayer ids: CNPJ for companies and CPF for individuals."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    greatest,
    lit,
    lpad,
    regexp_replace,
    rlike,
    substring,
    translate,
    when,
)

from erario.functions.text import blank_to_null

CNPJ_LENGTH = 14
CPF_LENGTH = 11


def is_company_id(taxpayer_id: Column | str) -> Column:
    """Check whether an id is long enough to be a CNPJ, without normalizing it first."""
    return F.length(taxpayer_id) >= CNPJ_LENGTH


def is_digits(text: Column | str, length: int | None = None) -> Column:
    """Check whether ``text`` contains only ASCII digits: exactly ``length`` if given, otherwise one or more."""
    quantifier = "+" if length is None else f"{{{length}}}"
    return rlike(text, lit(rf"^[0-9]{quantifier}\z"))


def normalize_taxpayer_id(taxpayer_id: Column | str) -> Column:
    """Strip dots, slashes and dashes from a CNPJ or CPF; return null if the result is empty."""
    return blank_to_null(translate(taxpayer_id, "./-", ""))


def repaired_id(taxpayer_id: Column | str) -> Column:
    """Extract an id's digits and restore missing leading zeros; return null for placeholders with no nonzero digit.

    Eleven digits or fewer are treated as a CPF, though they could be a CNPJ missing three or more leading zeros.
    """
    digits = regexp_replace(taxpayer_id, "[^0-9]", "")
    length = F.length(digits)
    padded_length = when(length <= CPF_LENGTH, CPF_LENGTH).otherwise(
        greatest(length, lit(CNPJ_LENGTH))
    )
    return when(digits.rlike("[1-9]"), lpad(digits, padded_length, "0"))


def pad_cnpj(digits: Column | str) -> Column:
    """Left-pad ``digits`` with zeros to the CNPJ length, without truncating longer values."""
    return lpad(digits, greatest(F.length(digits), lit(CNPJ_LENGTH)), "0")


def normalize_cpf(cpf: Column | str) -> Column:
    """Strip dots and dashes from a CPF; return null if the result is empty."""
    return blank_to_null(translate(cpf, ".-", ""))


def mask_cpf(cpf: Column | str) -> Column:
    """Mask a normalized CPF as the company registry does, leaving only digits 4 to 9 visible."""
    return concat(lit("***"), substring(cpf, 4, 6), lit("**"))
