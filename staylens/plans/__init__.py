"""Queries over a folder of rental tables.

Each subpackage holds query functions of ``(spark, base_dir)`` that read the
tables they need from ``base_dir`` and return a lazy DataFrame.  Beside a
query's code, a ``<query>.sql`` file may state the same result in plain SQL
over views named after the tables; the tests run that SQL in DuckDB and compare.
"""

from __future__ import annotations

from importlib import resources

FAMILIES = ["market", "hosts", "calendar", "guests", "neighbourhoods", "profile",
            "exports", "streams"]


def equivalent_sql() -> dict[str, str]:
    """Map query name -> equivalent SQL text, for every query that has one."""
    texts: dict[str, str] = {}
    for family in FAMILIES:
        folder = resources.files(f"{__name__}.{family}")
        for entry in folder.iterdir():
            if entry.name.endswith(".sql"):
                texts[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return texts


def query_family(name: str) -> str | None:
    """The subpackage whose folder holds ``<name>.sql``, if any."""
    for family in FAMILIES:
        if resources.files(f"{__name__}.{family}").joinpath(f"{name}.sql").is_file():
            return family
    return None
