"""Reference SQL for queries whose result SQL can state exactly.

Each ``sql/<query>.sql`` file is DuckDB SQL over the feeds registered as
views under their table names; tests compare the Spark job with it.
"""

from __future__ import annotations

from importlib import resources


def _load() -> dict[str, str]:
    out = {}
    folder = resources.files("gradecast.plans").joinpath("sql")
    for item in folder.iterdir():
        if item.name.endswith(".sql"):
            out[item.name[: -len(".sql")]] = item.read_text()
    return out


ORACLE_SQL: dict[str, str] = _load()
