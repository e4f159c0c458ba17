"""DuckDB reference queries for cross-checking job output on small datasets.

Each job's query is stored next to its code, in a ``.sql`` file named after the job. It reads the
raw inputs as views of the same name and may use the relations in ``warehouse/shared_relations.sql``.
"""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_SHARED_RELATIONS_PATH = _PACKAGE_DIR / "warehouse" / "shared_relations.sql"


def load_job_queries() -> dict[str, str]:
    """Return a self-contained query for each job that has one, keyed by job name."""
    files = [
        file
        for file in sorted(_PACKAGE_DIR.rglob("*.sql"))
        if file != _SHARED_RELATIONS_PATH
    ]
    return {
        file.stem: with_shared_relations(file.read_text(encoding="utf-8"))
        for file in files
    }


def with_shared_relations(query: str) -> str:
    """Prepend the shared relation definitions to a query."""
    return (
        f"{_SHARED_RELATIONS_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{query})"
    )
