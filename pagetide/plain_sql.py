"""Reference implementations of the queries in DuckDB SQL, used by the tests to verify results.

Each statement is stored next to the query's code as ``<query name>.sql`` and references data folder
tables by name. The SQL favors readability over scalability and assumes the UTC time zone.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
# SQL decoders for the feed and topics. Statements reference them as tables.
_DECODERS_DIR = _PACKAGE_DIR / "decoding"


def load_sql_statements() -> dict[str, str]:
    """Return self-contained SQL keyed by query name, for queries with exact, deterministic results."""
    paths = [
        path
        for path in sorted(_PACKAGE_DIR.rglob("*.sql"))
        if path.parent != _DECODERS_DIR
    ]
    return {path.stem: _prepend_decoder_ctes(path.read_text("utf-8")) for path in paths}


def _prepend_decoder_ctes(statement: str) -> str:
    decoder_paths = [
        path
        for path in sorted(_DECODERS_DIR.glob("*.sql"))
        if re.search(rf"\b{path.stem}\b", statement)
    ]
    ctes = ",\n".join(
        f"{path.stem} AS (\n{path.read_text('utf-8')})" for path in decoder_paths
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if decoder_paths else statement
