"""Unicode-aware text expressions."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    nullif,
    pandas_udf,
    regexp_extract_all,
    regexp_replace,
    sha2,
    trim,
    when,
)
from pyspark.sql.types import StringType

from knotwork.functions.shipping import register_module_by_value

register_module_by_value(__name__)

WORD_PATTERN = r"[\p{L}\p{Nd}]+"

# Text made only of code points below the first combining mark is always in NFC.
_MAYBE_NON_NFC_PATTERN = r"[^\x{0}-\x{2FF}]"


@pandas_udf(StringType())
def _normalize_nfc_batch(texts: pd.Series) -> pd.Series:
    return texts.str.normalize("NFC")


def normalize_nfc(text: Column) -> Column:
    """Normalize to Unicode NFC. Spark has no built-in for this, so values that may change go through a pandas UDF."""
    return coalesce(
        _normalize_nfc_batch(when(text.rlike(_MAYBE_NON_NFC_PATTERN), text)), text
    )


def words(text: Column) -> Column:
    """Tokenize into maximal runs of letters and digits, after NFC normalization and lowercasing."""
    return regexp_extract_all(lower(normalize_nfc(text)), lit(WORD_PATTERN), 0)


def clean_text(text: Column) -> Column:
    """Normalize to NFC, collapse whitespace and trim. Return null if the result is empty."""
    return nullif(
        trim(regexp_replace(normalize_nfc(text), r"\p{IsWhite_Space}+", " ")), lit("")
    )


def normalize_name(name: Column) -> Column:
    """Normalize a name for matching: apply NFC, lowercase, collapse spaces and underscores to one space, and trim."""
    return trim(regexp_replace(lower(normalize_nfc(name)), "[ _]+", " "))


def entity_id(name: str | Column) -> Column:
    """Return the entity id: the lowercase hex SHA-256 of the UTF-8 encoded name."""
    return sha2(name, 256)
