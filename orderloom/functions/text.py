"""Unicode-aware cleaning of comments and place names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    java_method,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    trim,
    when,
)

# Spark has no Unicode normalization function, but calling its bundled ICU avoids a Python UDF.
_NORMALIZER = "com.ibm.icu.text.Normalizer"


def _normalize_unicode(text: Column, method: str) -> Column:
    compatibility = lit(False)
    normalized = java_method(lit(_NORMALIZER), lit(method), text, compatibility)
    return when(text.isNotNull(), normalized)


def words(text: Column) -> Column:
    """Tokenize text into lowercase, NFC-normalized sequences of letters."""
    return regexp_extract_all(
        lower(_normalize_unicode(text, "compose")), lit(r"\p{L}+"), 0
    )


def normalize_place_name(name: Column) -> Column:
    """Strip accents, lowercase and collapse whitespace; return null if the result is empty."""
    unaccented = regexp_replace(_normalize_unicode(name, "decompose"), r"\p{M}+", "")
    normalized = trim(regexp_replace(lower(unaccented), r"\s+", " "))
    return nullif(normalized, lit(""))
