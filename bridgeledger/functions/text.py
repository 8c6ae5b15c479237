"""Text normalisation of raw feed values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space at either end of a value: ASCII white space and every Unicode space
# separator, so a no-break space (U+00A0) is trimmed too.
_EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"
_INNER_SPACE = r"[\s\p{Z}]+"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def trim_all(col) -> Column:
    """Trim leading and trailing white space, no-break spaces included; null stays null."""
    return F.regexp_replace(_c(col), _EDGE_SPACE, "")


def norm_key(col) -> Column:
    """Trimmed and lower-cased value, for matching labels typed in any case."""
    return F.lower(trim_all(col))


def squash_spaces(col) -> Column:
    """Trim, then make each inner run of white space a single space."""
    return F.regexp_replace(trim_all(col), _INNER_SPACE, " ")


def money_text(col) -> Column:
    """Rand amount with thousands commas and two decimals, e.g. R1,250.00."""
    return F.concat(F.lit("R"), F.format_number(_c(col).cast("double"), 2))
