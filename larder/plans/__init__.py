"""Jobs: each takes ``(spark, data_dir)``, reads its tables and returns a DataFrame."""

from pathlib import Path

_HERE = Path(__file__).parent


def sql_text(name: str) -> str:
    """Expected-result SQL (DuckDB dialect) stating what the job ``name`` returns."""
    return (_HERE / f"{name}.sql").read_text()


def sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
