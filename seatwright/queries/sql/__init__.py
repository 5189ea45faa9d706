"""Reference implementations of the queries in DuckDB SQL. The tests compare each query with its reference.

The statements favour readability over performance and share no code with the Spark jobs. A file may reference
other files by name, and declares those dependencies in a ``-- uses:`` comment.
"""

from __future__ import annotations

import re
from importlib.resources import files


def _read_sql(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def list_statement_names() -> list[str]:
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )


def _resolve_dependencies(sql: str) -> dict[str, str]:
    dependencies = {}
    for line in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE):
        for name in line.split(", "):
            dependencies.update(
                {**_resolve_dependencies(_read_sql(name)), name: _read_sql(name)}
            )
    return dependencies


def inline_dependencies(sql: str, **overrides: int) -> str:
    """Return ``sql`` as a standalone query, with its dependencies inlined as CTEs and setting overrides applied."""
    ctes = _resolve_dependencies(sql)
    if overrides:
        when_clauses = " ".join(
            f"WHEN '{key}' THEN {value}" for key, value in overrides.items()
        )
        ctes["parameters"] = (
            f"SELECT chave, CASE chave {when_clauses} ELSE valor END AS valor FROM (\n{ctes['parameters']})"
        )
    if not ctes:
        return sql
    return (
        "WITH "
        + ", ".join(f"{name} AS (\n{body})" for name, body in ctes.items())
        + f"\nSELECT * FROM (\n{sql})"
    )


def load_statement(name: str, **overrides: int) -> str:
    """Load ``<name>.sql`` and inline its dependencies."""
    return inline_dependencies(_read_sql(name), **overrides)


PUBLISHED_VIEWS = f"""
    SELECT 1 AS run, * FROM ({load_statement("roster_view_counts", otimiza_dentro_do_ano=1)})
    UNION ALL SELECT 2, * FROM ({load_statement("roster_view_counts")})"""

# Assumes both modes are feasible. The third run fails, so the second run's release remains current.
ROSTER_RERUN_AGREEMENT = f"""
    SELECT unnest([1, 4]) AS run, * FROM ({load_statement("roster_agreement")})
    UNION ALL SELECT unnest([2, 3]), * FROM ({load_statement("roster_agreement", otimiza_dentro_do_ano=1)})"""

# Assumes the second and third plans are feasible. A validity interval ends at the first later run
# in which the student no longer has the same school, grade and status.
SEAT_HISTORY = f"""
    WITH runs AS (
        SELECT 1::BIGINT AS run, * FROM ({load_statement("lasting_roster_views", possibilita_abertura_novas_turmas=0)})
        UNION ALL SELECT 2, * FROM ({load_statement("lasting_roster_views")})
        UNION ALL SELECT 3, * FROM ({load_statement("lasting_roster_views", otimiza_dentro_do_ano=1)})
    ), held AS (
        SELECT cod, escola_id, serie_id, IF(seated, 'seated', 'waiting') AS status, list(run) AS held_in
        FROM runs GROUP BY ALL
    )
    SELECT cod, escola_id, serie_id, status, run AS since_release,
           list_min([later FOR later IN range(run + 1, 4) IF NOT list_contains(held_in, later)]) AS until_release
    FROM (SELECT *, unnest(held_in) AS run FROM held) WHERE NOT list_contains(held_in, run - 1)"""

CLASS_SIZE_SWEEP = " UNION ALL ".join(
    f"SELECT * FROM ({load_statement('unconstrained_totals', qtd_max_alunos=size)})"
    for size in (12, 16, 20, 24)
)
