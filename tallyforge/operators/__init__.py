"""DataFrame -> DataFrame building blocks of the vote jobs.

Some queries also carry an independent statement of their result as DuckDB
SQL over the input tables (``<query>.sql`` beside this file); the tests run
both and compare. A statement can use another one as a table by its name in braces;
those whose names start with an underscore are only for that.
"""

from __future__ import annotations

import re
from importlib import resources


def result_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql") and not p.name.startswith("_"))


def result_sql(name: str) -> str:
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text()
    return re.sub(r"\{([a-z_]+)\}", lambda used: f"(\n{result_sql(used[1])})", text)
