"""Expected-result SQL (DuckDB dialect) stating what each job returns, for tests of the Spark jobs.

Each ``<job name>.sql`` file lives in a ``sql`` folder beside the module that
implements the job and reads the input tables as views under their own names.
Rounding to cents is written as a decimal cast of the shortest text form of a
double, which is how Spark rounds doubles (halves away from zero, as written).
"""

from __future__ import annotations

from importlib import resources

PACKAGES = ("pricebook.operators", "pricebook.sources", "pricebook.plans", "pricebook.streaming")


def all_sql() -> dict[str, str]:
    """``{job name: SQL text}`` for every expected-result query shipped with the package."""
    out: dict[str, str] = {}
    for package in PACKAGES:
        folder = resources.files(package).joinpath("sql")
        if not folder.is_dir():
            continue
        for entry in sorted(folder.iterdir(), key=lambda e: e.name):
            if entry.name.endswith(".sql"):
                out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return out


def sql_for(name: str) -> str:
    return all_sql()[name]
