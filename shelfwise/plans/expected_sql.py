"""DuckDB statements that state what some jobs return, used to test them.

Each statement lives in ``sql/<job>.sql`` beside this module and runs over
views named after the input tables. ``{{job}}`` in a statement stands for
another job's statement.
"""

from __future__ import annotations

import os
import re

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def expected_sql() -> dict[str, str]:
    out = {}
    for name in sorted(os.listdir(SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(SQL_DIR, name), encoding="utf-8") as f:
                out[name[:-4]] = f.read()
    include = lambda m: f"({out[m[1]]})"
    return {name: re.sub(r"\{\{(\w+)\}\}", include, sql) for name, sql in out.items()}
