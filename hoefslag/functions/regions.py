"""Dutch provinces and their spelling variants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hoefslag.functions.text import col, collapse_ws

# The twelve provinces in priority order, each with the spellings that map to
# it (its own name first). The order decides between several matches.
PROVINCE_ALIASES: list[tuple[str, list[str]]] = [
    ("groningen", ["groningen"]),
    ("friesland", ["friesland", "fryslân", "fryslan"]),
    ("drenthe", ["drenthe"]),
    ("overijssel", ["overijssel", "overijsel"]),
    ("flevoland", ["flevoland"]),
    ("gelderland", ["gelderland"]),
    ("utrecht", ["utrecht"]),
    ("noord-holland", ["noord-holland", "noord holland"]),
    ("zuid-holland", ["zuid-holland", "zuid holland"]),
    ("zeeland", ["zeeland"]),
    ("noord-brabant", ["noord-brabant", "noord brabant"]),
    ("limburg", ["limburg"]),
]


def canonical_province(c: Column | str) -> Column:
    """First province, in priority order, with an alias contained in the
    lower-cased, whitespace-collapsed text; null if none (or empty text)."""
    t = F.lower(collapse_ws(col(c)))
    out = None
    for key, aliases in PROVINCE_ALIASES:
        cond = None
        for a in aliases:
            cond = t.contains(a) if cond is None else (cond | t.contains(a))
        out = F.when(cond, F.lit(key)) if out is None else out.when(cond, F.lit(key))
    return out


PROVINCE_OF = {spelling: name for name, spellings in PROVINCE_ALIASES for spelling in spellings}


def parse_province_list(text: str | None) -> list[tuple[str, list[str]]]:
    """Wanted provinces from text such as 'Zuid-Holland, Utrecht', each once, with
    all spellings to look for. A name that is no province stands for itself."""
    names = [part.strip().lower() for part in text.split(",")] if text else []
    wanted = dict.fromkeys(PROVINCE_OF.get(name, name) for name in names)
    return [(name, dict(PROVINCE_ALIASES).get(name, [name])) for name in wanted]
