"""Reference implementations of each query in plain DuckDB SQL, which tests compare with the Spark results.

The SQL favors clarity over performance: it uses non-equi joins and recursive CTEs where the Spark
code does not. There is one directory per query module. ``${name}`` expands to the contents of
``name.sql``; the files in ``shared`` read relations defined by the including file.
"""

from __future__ import annotations

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def load_statements(*extra_dirs: Path) -> dict[str, str]:
    """Load every ``.sql`` file under this directory and ``extra_dirs``, keyed by name and with includes expanded."""
    sql_dirs = (Path(__file__).parent, *extra_dirs)
    templates = {
        path.stem: path.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        for path in sql_dir.rglob("*.sql")
    }

    def expand_includes(name: str) -> str:
        return _INCLUDE_PATTERN.sub(
            lambda match: "\n" + expand_includes(match[1]), templates[name]
        )

    return {name: expand_includes(name) for name in templates}
