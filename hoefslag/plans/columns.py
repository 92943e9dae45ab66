"""Finding input columns by name, the way exported files are matched."""

from __future__ import annotations

from collections.abc import Sequence


def find_column(columns: Sequence[str], fragment: str) -> str:
    """The first column whose lower-cased name contains ``fragment``."""
    fragment = fragment.lower()
    for c in columns:
        if fragment in c.lower():
            return c
    raise ValueError(f"no column whose name contains {fragment!r} among {list(columns)}")


def column_at(columns: Sequence[str], index: int) -> str:
    """The column at a position (0-based), failing clearly when absent."""
    if index >= len(columns):
        raise ValueError(f"expected at least {index + 1} columns, got {list(columns)}")
    return columns[index]
