"""DuckDB SQL fragments for the queries that state what each job returns.

The queries state, in plain SQL over the same tables, what a job
returns; tests compare each job with its query. DuckDB's regular expressions
are RE2, whose ``\\s`` is ASCII, so whitespace is spelled out.
"""

from __future__ import annotations

WS = r"[\s\x0b\x85\p{Z}]"


def norm(x: str) -> str:
    """Postcode with all whitespace removed, upper-cased."""
    return f"upper(regexp_replace({x}, '{WS}+', '', 'g'))"


def pc6(x: str) -> str:
    """Normalised postcode if it is a Dutch PC6, else null."""
    n = norm(x)
    return f"(CASE WHEN regexp_full_match({n}, '[0-9]{{4}}[A-Z]{{2}}') THEN {n} END)"


def utrim(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def collapse(x: str) -> str:
    return utrim(f"regexp_replace({x}, '{WS}+', ' ', 'g')")


def clean_id(x: str) -> str:
    """One trailing '.0' removed, then trimmed."""
    return utrim(f"regexp_replace({x}, '\\.0$', '')")


def blank(x: str) -> str:
    return f"({x} IS NULL OR {utrim(x)} = '')"


def failure(x: str) -> str:
    """Name field holding a lookup failure status text (null is no failure)."""
    return (f"(starts_with(coalesce({x}, ''), 'Geen FNRS-bedrijf') OR starts_with(coalesce({x}, ''), "
            f"'Geen klikbaar resultaat') OR starts_with(coalesce({x}, ''), 'Fout'))")


def province(x: str) -> str:
    """Canonical province of a free-text value."""
    from hoefslag.functions.regions import PROVINCE_ALIASES

    t = f"lower({collapse(x)})"
    whens = []
    for key, aliases in PROVINCE_ALIASES:
        cond = " OR ".join(f"contains({t}, '{a}')" for a in aliases)
        whens.append(f"WHEN {cond} THEN '{key}'")
    return "(CASE " + " ".join(whens) + " END)"
