"""Reference SQL definitions of the job outputs, in the DuckDB dialect, querying the input tables by name.

They are written for clarity rather than scale, and the tests compare the Spark jobs against them.
Within a definition, ``@name`` expands to the definition of that name as a subquery.
"""

import re
from importlib import resources


def has_sql_definition(name: str) -> bool:
    return _sql_file_path(name).is_file()


def load_sql_definition(name: str) -> str:
    sql = _sql_file_path(name).read_text(encoding="utf-8")
    return re.sub(r"@(\w+)", lambda match: f"(\n{load_sql_definition(match[1])})", sql)


def _sql_file_path(name: str):
    return resources.files(__package__) / "sql" / f"{name}.sql"
