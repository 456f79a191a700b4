"""Reference SQL, one file per query, stating in plain SQL what the Spark operators return.

The statements are written for DuckDB over the tables registered as views under their
own names (track_points, flight_list, landed_objects, stage_outputs). The tests run them
next to the Spark operators and compare the results row for row. ``{other_query}`` in a
statement stands for the statement of that query.
"""

from __future__ import annotations

import re
from importlib import resources


def reference_sql(name: str) -> str:
    """Text of the reference statement for the query ``name``."""
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text()
    return re.sub(r"\{([a-z]\w+)\}", lambda other: f"({reference_sql(other[1])})", text)


def available() -> list[str]:
    """Names of all queries that have a reference statement."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))
