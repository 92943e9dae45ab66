"""Text expressions that treat whitespace the Unicode way.

Spark's ``trim`` removes only spaces and Java's ``\\s`` misses the no-break space,
so these helpers use the Unicode whitespace class ``(?U)\\s`` and ``\\z`` (``$``
also matches before a final newline).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace, for use inside Java regular expressions.
WS_RUN = r"(?U)\s+"
TRIM_PATTERN = r"(?U)^\s+|\s+\z"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove every whitespace character."""
    return F.regexp_replace(col(c), WS_RUN, "")


def utrim(c: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.regexp_replace(col(c), TRIM_PATTERN, "")


def collapse_ws(c: Column | str) -> Column:
    """Collapse whitespace runs to one space and trim."""
    return utrim(F.regexp_replace(col(c), WS_RUN, " "))


def is_blank(c: Column | str) -> Column:
    """Null, or empty after trimming Unicode whitespace."""
    c = col(c)
    return c.isNull() | (utrim(c) == "")


def title_case(c: Column | str) -> Column:
    """Title case: a letter at the start or after a non-letter is upper-cased,
    every other letter lower-cased (``stal de 4winden`` -> ``Stal De 4Winden``).

    The string is split before every letter that follows a non-letter; each
    piece then starts with its only such letter.
    """
    pieces = F.split(col(c), r"(?<=\P{L})(?=\p{L})")
    return F.array_join(
        F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30)))),
        "",
    )


def starts_with_any(c: Column | str, prefixes: list[str]) -> Column:
    """Case-sensitive prefix test; null input gives false, never null."""
    c = F.coalesce(col(c), F.lit(""))
    out = F.lit(False)
    for p in prefixes:
        out = out | c.startswith(p)
    return out
