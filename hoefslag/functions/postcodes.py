"""Postcode, identifier and lookup-status expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hoefslag.functions.text import col, starts_with_any, strip_ws, utrim

# Full-string shapes by country, ASCII digits only: Dutch PC6, Belgian, German.
PC6_SHAPE = r"^[0-9]{4}[A-Z]{2}$"
BE_SHAPE = r"^[0-9]{4}$"
DE_SHAPE = r"^[0-9]{5}$"

KVK_SHAPE = r"^[0-9]{6,10}$"

# Texts the second directory's legacy files put in the name field instead of a
# business name, one per failed lookup outcome.
STATUS_NOT_FOUND = "Geen FNRS-bedrijf"
STATUS_NO_LINK = "Geen klikbaar resultaat"
STATUS_MISMATCH = "Geen FNRS-bedrijf (postcode mismatch)"
STATUS_ERROR = "Fout"
FAILURE_PREFIXES = [STATUS_NOT_FOUND, STATUS_NO_LINK, STATUS_MISMATCH, STATUS_ERROR]

# Placeholder for missing values in harvested register files ("not applicable").
PLACEHOLDER = "n.v.t."


def normalize_postcode(c: Column | str) -> Column:
    """Remove all whitespace and upper-case; null stays null."""
    return F.upper(strip_ws(col(c)))


def postcode_kind(clean: Column | str) -> Column:
    """'NL6', 'BE', 'DE' or null, by the shape of a normalised postcode."""
    clean = col(clean)
    return (F.when(clean.rlike(PC6_SHAPE), F.lit("NL6"))
            .when(clean.rlike(BE_SHAPE), F.lit("BE"))
            .when(clean.rlike(DE_SHAPE), F.lit("DE")))


def valid_pc6(clean: Column | str) -> Column:
    """The normalised postcode when it is a Dutch PC6, else null."""
    clean = col(clean)
    return F.when(clean.rlike(PC6_SHAPE), clean)


def clean_identifier(c: Column | str) -> Column:
    """Drop one trailing '.0' (left by a float round trip), then trim.

    Identifiers stay text, so lost leading zeros are not restored and a
    null stays null.
    """
    return utrim(F.regexp_replace(col(c), r"\.0\z", ""))


def kvk_number(c: Column | str) -> Column:
    """A cleaned identifier that has the shape of a KvK number (6-10 digits)."""
    k = clean_identifier(c)
    return F.when(k.rlike(KVK_SHAPE), k)


def is_failure_name(c: Column | str) -> Column:
    """Lookup rows whose name field holds a failure status text."""
    return starts_with_any(c, FAILURE_PREFIXES)


def is_success_name(c: Column | str) -> Column:
    """A lookup row that found a business: non-null name, no status text."""
    c = col(c)
    return c.isNotNull() & ~is_failure_name(c)
