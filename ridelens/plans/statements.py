"""DuckDB SQL stating what each job returns, kept beside the jobs as ``.sql`` files.

Each file is named after the job it describes and reads the tables as views named
after the tables (``rides``, ``weather_responses``, ...). The tests run every
statement and compare its rows with the job's.
"""

from __future__ import annotations

from importlib import resources


def sql_statements() -> dict[str, str]:
    """``{job name: SQL}`` for every ``.sql`` file in this package."""
    folder = resources.files("ridelens.plans")
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda e: e.name):
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return out
