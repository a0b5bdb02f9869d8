"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``NAME.sql`` file is a complete query over the warehouse tables
registered as views under their own names.  ``{other}`` in a file stands for
the text of ``other.sql``: ``report_inputs.sql`` holds the common table
expressions the report queries share, and the full report includes its
four branch queries.
The test suite runs these in DuckDB and compares them with the Spark plans.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent


# Files holding shared common table expressions rather than a query of their own.
INCLUDES = ("report_inputs", "current_lines")


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem not in INCLUDES)


def reference_sql(name: str) -> str:
    """The complete DuckDB query for ``name``, with included files expanded."""
    text = (_HERE / f"{name}.sql").read_text()
    for other in re.findall(r"\{(\w+)\}", text):
        text = text.replace("{%s}" % other, reference_sql(other))
    return text
