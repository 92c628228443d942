"""Reference SQL (DuckDB dialect) that defines each job's expected output, used to validate the job.

Each statement is a ``.sql`` file of the same name, stored next to the code it describes. It reads the input tables
as views and can declare dependencies on other statements with a ``-- uses: first, second`` line.
"""

import re
from functools import cache
from pathlib import Path


@cache
def statement_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def load_statement(name: str) -> str:
    """Load a statement as a self-contained query, with its dependencies inlined as CTEs."""
    return load_statement_from_path(statement_files()[name])


def load_statement_from_path(path: Path) -> str:
    """Like ``load_statement``, but load from a file path, which may be outside the package."""
    ctes = ",\n".join(
        f"{name} AS (\n{sql})" for name, sql in _load_with_dependencies(path).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {path.stem}"


def _load_with_dependencies(path: Path) -> dict[str, str]:
    sql = path.read_text(encoding="utf-8")
    statements = {}
    for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in dependencies.split(", "):
            statements |= _load_with_dependencies(statement_files()[dependency])
    return statements | {path.stem: sql}
