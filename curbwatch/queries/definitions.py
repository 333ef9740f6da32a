"""Reference SQL for validating query results against DuckDB on small datasets."""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def load_sql(name: str) -> str:
    """Load ``sql/<name>.sql``, expanding each ``{other}`` placeholder into a subquery with that file's SQL.

    ``{other on subset}`` evaluates it with the result of ``subset`` in place of all vehicle events, and
    ``{other under catalogue}`` with the result of ``catalogue`` in place of the policy list.
    """
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8").strip()
    return re.sub(r"\{(\w+)(?: (on|under) (\w+))?\}", _render_subquery, sql)


def _render_subquery(use: re.Match) -> str:
    name, keyword, override_name = use.groups()
    if override_name is None:
        return f"(\n{load_sql(name)}\n)"
    table = "vehicle_events" if keyword == "on" else "policies"
    return f"(\nWITH {table} AS (\n{load_sql(override_name)}\n)\nFROM (\n{load_sql(name)}\n)\n)"
