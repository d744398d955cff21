"""Reference SQL for DuckDB, one file per query, named after the query it checks.

Each file computes, over the landed tables registered as views under their own names,
what the Spark job of the same name returns. ``_silver.sql`` holds the shared common
table expressions (silver transactions, sales, promotions, campaigns and the attributed
sales) and ``_landing.sql`` the typed loads of the landing lines; a query file continues
that ``WITH`` list (starting with a comma) or starts with its final ``SELECT``. A file
whose first line is ``-- needs: landing`` also gets the landing expressions.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def _prelude() -> str:
    return (_HERE / "_silver.sql").read_text()


def reference_sql() -> dict[str, str]:
    """All reference SQL texts, keyed by query name, ready to run."""
    prelude = _prelude()
    landing = (_HERE / "_landing.sql").read_text()
    out = {}
    for p in sorted(_HERE.glob("*.sql")):
        if p.stem.startswith("_"):
            continue
        body = p.read_text().strip()
        if body.startswith("-- needs: landing"):
            body = landing + body.split("\n", 1)[1]
        out[p.stem] = body if body.upper().startswith("WITH") else prelude + "\n" + body
    return out
