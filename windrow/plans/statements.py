"""DuckDB reference SQL that defines each query's expected result independently of Spark."""

import re
from pathlib import Path

_ROOT_DIR = Path(__file__).parent
_SHARED_SQL_DIR = _ROOT_DIR / "shared"

# `{{name}}` expands to the common table expressions in shared/name.sql.
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def expand_includes(sql: str) -> str:
    """Replace each include placeholder in a statement with the shared SQL it references."""
    return _INCLUDE_PATTERN.sub(
        lambda match: _read(_SHARED_SQL_DIR / f"{match[1]}.sql"), sql
    )


def _read(file: Path) -> str:
    return expand_includes(file.read_text(encoding="utf-8").strip())


def load_statements() -> dict[str, str]:
    """Load the reference SQL statements, keyed by query name."""
    files = sorted(
        file for file in _ROOT_DIR.glob("*/*.sql") if file.parent != _SHARED_SQL_DIR
    )
    return {file.stem: _read(file) for file in files}
