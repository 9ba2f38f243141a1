"""Supplier entity resolution: map the ID and name variants on invoices to a canonical supplier.

The rules compare IDs verbatim, so a supplier whose ID is punctuated on some invoices and
missing on others is treated as several suppliers. Resolution is conservative: a name matches only
if it belongs to exactly one supplier, and two valid IDs are never merged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    explode,
    isnotnull,
    isnull,
    levenshtein,
    lit,
    max_by,
    nullif,
    posexplode,
    regexp_replace,
    size,
    split,
    stack,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from erario.functions.ids import pad_cnpj, is_company_id, repaired_id
from erario.functions.text import normalize_supplier_name, compact_join_key
from erario.operators.joins import join_on
from erario.plans import spending
from erario.workspace import checkpoint, spool

VARIANT_KEY = ["cnpj_cpf", "fornecedor"]

_NAME_ONLY_PREFIX = "nome:"
# Shorter names are too often within one edit or one word of another supplier's name.
_LONG_NAME_MIN_WORDS = 3


def resolve_suppliers(expenses: DataFrame, companies: DataFrame) -> DataFrame:
    """Return one row per variant (a distinct ID and name pair in the expenses) with its resolved supplier.

    ``matched_by`` records how ``supplier_id`` was resolved:

    * ``id``: the ID is unchanged; ``repaired_id``: punctuation was removed or leading zeros were restored;
    * ``similar_id``: an unregistered ID is within one edit of that of the registered company with the same name;
    * ``name``: the ID is missing, but the name matches exactly one supplier;
    * ``short_name`` and ``similar_name``: it matches one supplier's long name, minus the last word or within one edit;
    * ``name_only``: no ID was found, so the name is used as a fallback; ``none``: both ID and name are missing.
    """
    registry = checkpoint(
        companies.dropna(subset="cnpj").select(
            col("cnpj").alias("supplier_id"),
            "razao_social",
            array_distinct(
                array(
                    normalize_supplier_name("razao_social"),
                    normalize_supplier_name("nome_fantasia"),
                )
            ).alias("names"),
        )
    )
    registered_names = registry.select(
        "supplier_id", explode("names").alias("name")
    ).dropna()
    spellings = spending.by_supplier(expenses, "fornecedor").select(
        *VARIANT_KEY, "qtd_notas", "total_recebido"
    )

    id_matches = checkpoint(
        _correct_id_typos(_normalize_ids(spellings), registry, registered_names)
    )
    known_names = (
        id_matches.select("supplier_id", "name").dropna().unionByName(registered_names)
    )
    resolved = checkpoint(_match_by_name(id_matches, known_names))

    most_frequent_names = (
        resolved.dropna(subset="name")
        .groupBy("supplier_id")
        .agg(
            max_by("fornecedor", struct("qtd_notas", "fornecedor")).alias("usual_name")
        )
    )
    return join_on(
        join_on(resolved, most_frequent_names, "supplier_id", "left"),
        registry,
        "supplier_id",
        "left",
    ).select(
        *VARIANT_KEY,
        "supplier_id",
        coalesce("razao_social", trim("usual_name")).alias("supplier_name"),
        "matched_by",
        isnotnull("names").alias("registered"),
        "qtd_notas",
        "total_recebido",
    )


def with_resolved_ids(expenses: DataFrame, resolved: DataFrame) -> DataFrame:
    """Replace supplier IDs in silver expenses with those from :func:`resolve_suppliers`, for use by any rule.

    Most variants keep their ID, so only the changed ones are joined.
    """
    changed_ids = spool(
        resolved.filter(~col("supplier_id").eqNullSafe(col("cnpj_cpf"))).select(
            *VARIANT_KEY, "supplier_id"
        )
    )
    column_mapping = {
        "cnpj_cpf": "cnpj_cpf_fornecedor",
        "fornecedor": "nome_fornecedor",
    }
    id_updates = changed_ids.withColumnsRenamed(column_mapping).withColumn(
        "moved", lit(True)
    )
    supplier_id = when(col("moved"), col("supplier_id")).otherwise(
        col("cnpj_cpf_fornecedor")
    )
    joined = join_on(expenses, id_updates, list(column_mapping.values()), "left")
    return joined.withColumn("cnpj_cpf_fornecedor", supplier_id).select(
        *expenses.columns
    )


def _normalize_ids(spellings: DataFrame) -> DataFrame:
    """Strip non-digits and restore leading zeros. Treat a CPF as a CNPJ if its padded form has the same name."""
    spellings = spool(
        spellings.withColumns(
            {
                "supplier_id": repaired_id("cnpj_cpf"),
                "name": normalize_supplier_name("fornecedor"),
            }
        )
    )
    supplier_id = col("supplier_id")
    join_keys = ["cnpj", "name"]
    zero_prefixed = spellings.filter(
        is_company_id(supplier_id) & supplier_id.startswith("000")
    ).dropna(subset="name")
    full_id_lookup = zero_prefixed.select(
        supplier_id.alias("cnpj"), "name", supplier_id.alias("full_id")
    ).distinct()
    matched_by = when(supplier_id == col("cnpj_cpf"), "id").when(
        supplier_id.isNotNull(), "repaired_id"
    )
    return (
        join_on(
            spellings.withColumn("cnpj", pad_cnpj(supplier_id)),
            full_id_lookup,
            join_keys,
            "left",
        )
        .withColumn("matched_by", matched_by)
        .transform(_apply_match, nullif("full_id", supplier_id), "repaired_id")
        .drop("cnpj", "full_id")
    )


def _correct_id_typos(
    spellings: DataFrame, registry: DataFrame, registered_names: DataFrame
) -> DataFrame:
    """Replace an unregistered ID with that of the registered company of the same name, if within one edit."""
    is_typo = isnull("registered") & _is_within_one_edit(
        pad_cnpj("supplier_id"), col("owner")
    )
    return (
        join_on(
            spellings,
            registry.select("supplier_id", lit(True).alias("registered")),
            "supplier_id",
            "left",
        )
        .transform(
            join_on,
            _get_unique_supplier_per_key(registered_names, "name"),
            "name",
            "left",
        )
        .transform(_apply_match, when(is_typo, col("owner")), "similar_id")
        .drop("registered", "owner")
    )


def _match_by_name(spellings: DataFrame, known_names: DataFrame) -> DataFrame:
    name_lookup = checkpoint(_build_name_lookup(known_names))
    without_id = spellings.filter(isnull("supplier_id"))
    unmatched_names = (
        without_id.select("name")
        .dropna()
        .distinct()
        .join(name_lookup, "name", "left_anti")
    )
    name_matches = (
        without_id.withColumn("matched_by", lit("none"))
        .transform(_apply_match, concat(lit(_NAME_ONLY_PREFIX), "name"), "name_only")
        .withColumn("name_id", compact_join_key("name"))
        .transform(
            join_on,
            _fuzzy_match_names(unmatched_names, name_lookup.filter("whole")),
            "name_id",
            "left",
        )
        .transform(_apply_match, col("owner"), "similar_name")
        .drop("owner", "name_id")
        .transform(join_on, name_lookup, "name", "left")
        .transform(
            _apply_match,
            col("owner"),
            when(col("whole"), "name").otherwise("short_name"),
        )
        .drop("owner", "whole")
    )
    return spellings.dropna(subset="supplier_id").unionByName(name_matches)


def _build_name_lookup(known_names: DataFrame) -> DataFrame:
    """Map each name to its supplier (``owner``, null if ambiguous), preferring ``whole`` names to truncated long ones."""
    word_count = size(split("name", " "))
    truncated_name = when(
        word_count >= _LONG_NAME_MIN_WORDS, regexp_replace("name", r" [^ ]+\z", "")
    )
    name_variants = known_names.select(
        "supplier_id",
        stack(lit(2), "name", lit(True), truncated_name, lit(False)).alias(
            "name", "whole"
        ),
    )
    has_full_name = bool_or("whole")
    supplier_id = col("supplier_id")
    unique_supplier_id = when(
        has_full_name, _unique_value_or_null(when(col("whole"), supplier_id))
    ).otherwise(_unique_value_or_null(supplier_id))
    return (
        name_variants.dropna()
        .groupBy("name")
        .agg(unique_supplier_id.alias("owner"), has_full_name.alias("whole"))
    )


def _fuzzy_match_names(unmatched_names: DataFrame, name_lookup: DataFrame) -> DataFrame:
    """For each unmatched name, find the unique supplier (``owner``) among known names within one edit.

    Such names are equal once the misspelled word is omitted, so candidates come from an equi-join on
    that blocking key. Keys shared by multiple known names are ambiguous and produce no candidate pairs.
    """
    unmatched_keys = spool(_build_blocking_keys(unmatched_names))
    candidates = (
        join_on(
            _build_blocking_keys(name_lookup),
            unmatched_keys.select("outline"),
            "outline",
            "left_semi",
        )
        .groupBy("outline")
        .agg(
            count("*").alias("names"),
            F.min("word").alias("known_word"),
            F.min("owner").alias("supplier_id"),
        )
        .filter(col("names") == 1)
    )
    matches = join_on(unmatched_keys, candidates, "outline").filter(
        _is_within_one_edit(col("word"), col("known_word"))
    )
    return _get_unique_supplier_per_key(matches, "name_id")


def _build_blocking_keys(names: DataFrame) -> DataFrame:
    """Explode long names by ``word``, with a blocking key (``outline``) hashed from the other words and their positions."""
    word_hashes = transform("words", lambda word, position: xxhash64(word, position))
    name_hash = aggregate(
        word_hashes, lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(x)
    )
    blocking_key = xxhash64("place", col("hash").bitwiseXOR(xxhash64("word", "place")))
    return (
        names.withColumn("words", split("name", " "))
        .filter(size("words") >= _LONG_NAME_MIN_WORDS)
        .withColumns({"name_id": compact_join_key("name"), "hash": name_hash})
        .select("*", posexplode("words").alias("place", "word"))
        .withColumn("outline", blocking_key)
        .drop("name", "words", "hash", "place")
    )


def _get_unique_supplier_per_key(df: DataFrame, key: str) -> DataFrame:
    """Return the ``supplier_id`` for each ``key`` as ``owner``, or null unless all its rows have the same ID."""
    has_no_null_ids = count("supplier_id") == count("*")
    return df.groupBy(key).agg(
        when(has_no_null_ids, _unique_value_or_null(col("supplier_id"))).alias("owner")
    )


def _unique_value_or_null(value: Column) -> Column:
    """Aggregate a group to its only distinct non-null ``value``, or null if there are several."""
    return when(F.min(value) == F.max(value), F.min(value))


def _is_within_one_edit(left: Column, right: Column) -> Column:
    return levenshtein(left, right, 1) >= 0


def _apply_match(
    spellings: DataFrame, supplier_id: Column, matched_by: Column | str
) -> DataFrame:
    """Overwrite the ID where ``supplier_id`` is not null, and record the match method in ``matched_by``."""
    return spellings.withColumns(
        {
            "matched_by": when(supplier_id.isNotNull(), matched_by).otherwise(
                col("matched_by")
            ),
            "supplier_id": coalesce(supplier_id, col("supplier_id")),
        }
    )
