"""Column expressions for names and other free text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    contains,
    length,
    lit,
    lower,
    nullif,
    regexp_replace,
    sha2,
    translate,
    trim,
    upper,
    when,
)

# Accented Portuguese letters and their unaccented equivalents.
_ACCENTED = "ÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑ"
_UNACCENTED = "AAAAAEEEEIIIIOOOOOUUUUCN"

# Legal-form suffixes of company names, as they appear after punctuation is removed.
_LEGAL_FORMS = ("LTDA", "ME", "EPP", "EIRELI", "SA", "S A", "CIA")

_DIGEST_LENGTH = 64


def blank_to_null(text: Column | str) -> Column:
    """Replace the empty string with null; whitespace-only strings are unchanged."""
    return nullif(text, lit(""))


def null_to_blank(text: Column | str) -> Column:
    """Replace null with the empty string, which is how reports display missing text."""
    return coalesce(text, lit(""))


def compact_join_key(text: Column | str) -> Column:
    """Return a bounded-length join key: the SHA-256 digest of ``text``, or ``text`` itself if it is shorter."""
    return coalesce(when(length(text) >= _DIGEST_LENGTH, sha2(text, 256)), text)


def contains_ignoring_case(text: Column | str, substring: str) -> Column:
    """Check whether ``text`` contains the literal ``substring``, ignoring case but not accents or whitespace."""
    return contains(lower(text), lower(lit(substring)))


def normalize_text(text: Column | str) -> Column:
    """Uppercase ``text``, strip accents and collapse punctuation into spaces; return null if the result is empty."""
    unaccented = translate(
        regexp_replace(upper(text), r"\p{M}", ""), _ACCENTED, _UNACCENTED
    )
    cleaned = regexp_replace(unaccented, r"[^\p{L}\p{N}]+", " ")
    return blank_to_null(trim(cleaned))


def normalize_supplier_name(name: Column | str) -> Column:
    """Normalize a supplier name and strip legal-form and branch suffixes, so that spelling variants match."""
    return regexp_replace(
        normalize_text(name),
        rf" (({'|'.join(_LEGAL_FORMS)})( |\z)){{0,3}}(FILIAL\b.*)?\z",
        "",
    )
