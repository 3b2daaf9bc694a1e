"""DuckDB statements that state what each query returns, used to check the Spark results.

Each ``<query>.sql`` file here is written over shared views: ``cat`` (the cleaned catalog,
``catalog_view.sql``), ``sel`` (its default selection), ``fsel`` (each saved selection's rows,
with ``filter_id``) and ``report`` (the default selection's comparison values). ``statement``
puts the views a file uses in front of it, giving one statement over the stored tables
``catalog_raw`` and ``saved_filters``. Two placeholders stand for repeated text: ``WS_CHARS``
(the white space that stripping removes) and ``ROUND1(col)`` / ``ROUND1N(col)`` (rounding a
named column to one decimal by its exact binary value, or after multiplying by ten).
"""

from __future__ import annotations

import re
from pathlib import Path

from marquee.functions.text import WHITESPACE

_HERE = Path(__file__).parent
# Shared views in dependency order: (view name, file).
_VIEWS = (
    ("cat", "catalog_view"),
    ("sel", "default_selection_view"),
    ("fsel", "saved_selection_view"),
    ("report", "comparison_view"),
)
_VIEW_FILES = {f for _, f in _VIEWS}
_WS_SQL = "(" + " || ".join(f"chr({ord(c)})" for c in WHITESPACE) + ")"


def _round1(name: str) -> str:
    s = f"({name} * 10.0)"
    half = f"({s} - floor({s}) = 0.5)"
    err = f"({name} * 2.0 - ({s} - {name} * 8.0))"
    return (
        f"(CASE WHEN {half} AND {err} > 0 THEN ceil({s}) WHEN {half} AND {err} < 0 THEN floor({s}) "
        f"ELSE round_even({s}, 0) END / 10.0 + 0.0)"
    )


def _expand(sql: str) -> str:
    sql = sql.replace("WS_CHARS", _WS_SQL)
    sql = re.sub(r"ROUND1N\((\w+)\)", lambda m: f"(round_even({m[1]} * 10.0, 0) / 10.0 + 0.0)", sql)
    return re.sub(r"ROUND1\((\w+)\)", lambda m: _round1(m[1]), sql)


def _read(name: str) -> str:
    text = (_HERE / f"{name}.sql").read_text(encoding="utf-8")
    lines = [line for line in text.splitlines() if not line.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def _uses(sql: str, view: str) -> bool:
    return re.search(rf"\b{view}\b", sql) is not None


def names() -> list[str]:
    """Queries that have a statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem not in _VIEW_FILES)


def statement(name: str) -> str:
    """The full DuckDB statement for query ``name``."""
    body = _read(name)
    own_ctes = ""
    if body[:5].upper() == "WITH ":
        own_ctes, body = body[5:], ""
    needed, text = [], own_ctes + body
    for view, file in reversed(_VIEWS):
        if _uses(text, view):
            needed.append((view, file))
            text += _read(file)
    defs = [f"{view} AS ({_read(file)})" for view, file in _VIEWS if (view, file) in needed]
    head = ",\n".join(defs)
    if own_ctes:
        sql = f"WITH {head},\n{own_ctes}" if head else f"WITH {own_ctes}"
    else:
        sql = f"WITH {head}\n{body}" if head else body
    return _expand(sql)


def statements() -> dict[str, str]:
    """Every available statement by query name."""
    return {name: statement(name) for name in names()}
