"""Load the DuckDB reference SQL that defines each job's expected output.

Each statement is in the `sql` folder next to its job and references a data folder's tables by name.
Jobs do not run this SQL; it is a concise reference implementation that they are tested against.
"""

from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def load_statement(name: str) -> str:
    """Load `<name>.sql`, inlining the dependencies listed in its `-- uses:` line as CTEs."""
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    sql = path.read_text(encoding="utf-8")
    if not sql.startswith(_USES_DIRECTIVE):
        return sql
    first_line, query = sql.split("\n", 1)
    ctes = (
        f"{dep} AS (\n{load_statement(dep)})"
        for dep in first_line.removeprefix(_USES_DIRECTIVE).split()
    )
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{query})\n"
