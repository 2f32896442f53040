"""What the queries must return, stated a second time as plain, brute-force DuckDB SQL. The tests compare the two.

The source tables go by their own names. `{{name}}` stands for the statement in `name.sql` as a subquery, and a
common table expression around it can stand in for a table that it reads.
"""

from __future__ import annotations

import re
from importlib import resources

_SQL_FILES = resources.files(__name__)


def expand_includes(statement: str) -> str:
    """The statement with every `{{name}}` written out."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda used: f"(\n{load_definition(used[1])})", statement
    )


def load_definition(name: str) -> str:
    return expand_includes((_SQL_FILES / f"{name}.sql").read_text(encoding="utf-8"))


def has_definition(name: str) -> bool:
    return (_SQL_FILES / f"{name}.sql").is_file()
