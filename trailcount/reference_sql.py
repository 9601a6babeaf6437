"""SQL statements of what some jobs compute, kept as .sql files beside their code.

Each statement reads the input tables as views under their own names
(activities, load_history) and returns the job's rows.  They state the result
in plain SQL, so any SQL engine can be used to check a job's output.
"""

from __future__ import annotations

from importlib.resources import files


def sql_text(path: str) -> str:
    """Text of a .sql file, by its path inside the package."""
    return (files("trailcount") / path).read_text(encoding="utf-8")
