"""Reference DuckDB SQL that defines each job's expected output from the input tables.

The statements in ``sql/`` favor clarity over scalability: they use cross joins and global sorts.
Tests compare job output against them. A statement can reference another by its file name.
"""

import re
from importlib.resources import files

_JOB_SQL_DIR = files("shelfmark.plans") / "sql"
_SHARED_SQL_DIR = _JOB_SQL_DIR / "shared"


def _load_sql_statements(sql_dir) -> dict[str, str]:
    sql_files = (entry for entry in sql_dir.iterdir() if entry.name.endswith(".sql"))
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in sql_files
    }


def list_sql_jobs() -> list[str]:
    return sorted(_load_sql_statements(_JOB_SQL_DIR))


def build_job_sql(job: str) -> str:
    """Build a self-contained query for a job, including its dependencies as CTEs."""
    statements = _load_sql_statements(_JOB_SQL_DIR) | _load_sql_statements(
        _SHARED_SQL_DIR
    )
    ctes: dict[str, str] = {}

    def add_cte(name: str) -> None:
        for dependency in re.findall(r"\b(?:FROM|JOIN) (\w+)", statements[name]):
            if dependency in statements and dependency not in ctes:
                add_cte(dependency)
        ctes[name] = statements[name]

    add_cte(job)
    ctes_sql = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})" for name, sql in ctes.items()
    )
    return f"WITH {ctes_sql}\nSELECT * FROM {job}"
