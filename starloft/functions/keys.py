"""Hash-based surrogate keys, derived only from natural keys so loads never block on a shared sequence."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, isnull, length, lit, sha2, xxhash64

from starloft.functions import ColumnOrName, as_column

# 128 bits gives a collision probability of about 1e-15 for a trillion dimension members. Longer keys would be
# costly because every fact row stores several.
KEY_DIGITS = 32
UNKNOWN_KEY = "0" * KEY_DIGITS


def row_checksum(*values: ColumnOrName) -> Column:
    """Compute a row hash that can be summed over any number of rows to detect differences between two datasets."""
    return xxhash64(*values, *map(isnull, values)).cast("decimal(28,0)")


def surrogate_key(
    entity: str, *key_columns: ColumnOrName, digits: int = KEY_DIGITS
) -> Column:
    """Build a deterministic key from the truncated SHA-256 hex digest of the entity name and natural key.

    Values are length-prefixed so that nulls, empty strings and value boundaries are unambiguous.
    """
    strings = [as_column(column).cast("string") for column in key_columns]
    parts = [concat_ws(":", length(text), text) for text in strings]
    return sha2(concat_ws("|", lit(entity), *parts), 256).substr(1, digits)
