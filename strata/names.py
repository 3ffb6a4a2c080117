"""Validation and quoting of column, table and stage names."""

from __future__ import annotations

from collections.abc import Collection, Sequence


def require_known(kind: str, name: str, choices: Collection[str]) -> str:
    """Return ``name`` if it is in ``choices``; otherwise raise a ``ValueError`` listing the valid choices."""
    if name not in choices:
        raise ValueError(
            f"Unknown {kind} {name!r}; expected one of: {', '.join(choices)}"
        )
    return name


def as_list(names: str | Sequence[str]) -> list[str]:
    """Convert a column name or a sequence of names to a list."""
    return [names] if isinstance(names, str) else list(names)


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier so that spaces and dots are treated literally."""
    return "`" + name.replace("`", "``") + "`"
