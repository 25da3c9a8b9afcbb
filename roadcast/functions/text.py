"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space at either end: ASCII blanks and tabs plus every Unicode space
# separator and the byte-order mark.  ``trim`` alone leaves tabs behind.
_EDGE_SPACE = r"^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$"

# A plain decimal number: optional sign, digits with an optional fraction.
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def strip_ws(col: Column | str) -> Column:
    """Remove all white space, tabs and Unicode spaces included, from both ends."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _EDGE_SPACE, "")


def strip_or_empty(col: Column | str) -> Column:
    """Trimmed text, with null read as the empty string."""
    return F.coalesce(strip_ws(col), F.lit(""))


def lenient_decimal(col: Column | str) -> Column:
    """Trimmed text read as a decimal number (sign and fraction allowed), else null."""
    t = strip_ws(col)
    return F.when(t.rlike(_DECIMAL), t.try_cast("double"))


def safe_name(col: Column | str) -> Column:
    """Anything but Unicode letters, digits, '-' and '_' becomes '_'."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"[^\p{L}\p{N}_-]", "_")
