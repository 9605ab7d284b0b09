"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``<query>.sql`` file here is a plain statement over the source tables
registered as views under their table names. The tests run it on DuckDB and
compare its rows with the Spark job's rows. ``{name}`` in a file stands for the
text of another query or of a part in ``shared``.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql_names() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The reference SQL of query ``name``, with the texts that it names in braces put in."""
    path = _HERE / f"{name}.sql"
    text = (path if path.exists() else _HERE / "shared" / f"{name}.sql").read_text()
    return re.sub(r"\{([a-z_]+)\}", lambda found: reference_sql(found[1]).rstrip(), text)
