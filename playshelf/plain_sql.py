"""Independent reference implementations of the jobs in DuckDB SQL over the input tables.

Each statement is a file in the `sql` folder next to its job, and tests compare their results.
`${name}` in a statement expands to the statement of that name as a subquery.
"""

import functools
import re
from pathlib import Path


def has_statement(name: str) -> bool:
    return name in _files()


def read_statement(name: str) -> str:
    """Return a statement's SQL with all `${name}` references expanded."""
    sql = _files()[name].read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{read_statement(match[1])})", sql)


@functools.cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}
