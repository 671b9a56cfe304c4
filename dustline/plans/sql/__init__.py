"""Independent reference implementations of the plans in DuckDB SQL.

Each ``<plan>.sql`` is a plain, unoptimised query over the standard tables. It may use the
common table expressions in ``_common.sql``. The tests compare every plan with its reference query.
"""

from importlib import resources


def duckdb_statement(plan_name: str) -> str:
    """Return the full SQL statement for a plan, including the shared CTEs."""
    sql_dir = resources.files(__package__)
    ctes, query = (
        (sql_dir / f"{name}.sql").read_text("utf-8") for name in ("_common", plan_name)
    )
    return f"{ctes}SELECT * FROM (\n{query})"


def duckdb_statements() -> dict[str, str]:
    """Return all available reference statements, keyed by plan name."""
    file_names = sorted(file.name for file in resources.files(__package__).iterdir())
    plan_names = [
        name.removesuffix(".sql") for name in file_names if not name.startswith("_")
    ]
    return {plan_name: duckdb_statement(plan_name) for plan_name in plan_names}
