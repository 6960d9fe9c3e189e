"""DuckDB SQL stating what the report queries return, used to test them.

Each ``<query>.sql`` file is one query over views named after the stored
tables.  Two shared fragments are prepended as common table expressions:
``annual`` (raw rows with yearly pay, seniority and category) and
``curated`` (the curated rows, plus their raw ``site``).
"""

from __future__ import annotations

from importlib import resources

_FRAGMENTS = ("annual", "curated")


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8").strip().rstrip(";")


def oracle_queries() -> dict[str, str]:
    """Query name to a complete DuckDB statement."""
    prelude = "WITH " + ",\n".join(f"{f} AS (\n{_read(f)}\n)" for f in _FRAGMENTS)
    out = {}
    for entry in sorted(resources.files(__package__).iterdir(), key=lambda p: p.name):
        name = entry.name
        if not name.endswith(".sql"):
            continue
        stem = name[: -len(".sql")]
        if stem in _FRAGMENTS:
            continue
        out[stem] = f"{prelude}\nSELECT * FROM (\n{_read(stem)}\n)"
    return out
