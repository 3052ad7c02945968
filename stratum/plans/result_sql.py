"""SQL statements (DuckDB dialect) of what the registered queries return, used to test them.

Each ``sql/<query>.sql`` file reads the landed tables as views named ``raw_quotes``,
``prior_prices`` and ``market_payloads``.  A line ``-- uses: cleaned_quotes``, ``-- uses: star_tables``
``-- uses: payload_tables`` or ``-- uses: ingested_raw`` prepends the shared table definitions as
common table expressions (``ingested_raw`` defines ``raw_quotes`` from the payloads, so the
cleaned and star definitions that follow it read the loaded rows).
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
FRAGMENTS = {
    "cleaned_quotes": ["cleaned_quotes"],
    "star_tables": ["cleaned_quotes", "star_tables"],
    "payload_tables": ["payload_tables"],
    "ingested_raw": ["payload_tables", "ingested_raw"],
    "remaining_quotes": ["remaining_quotes"],
}


def _body(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def with_definitions(fragments: list[str], body: str) -> str:
    """``body`` after the table definitions that ``fragments`` name."""
    ctes = ",\n".join(_body(n) for n in dict.fromkeys(part for f in fragments for part in FRAGMENTS[f]))
    if not ctes:
        return body
    return f"WITH {ctes},\n{body[5:]}" if body.upper().startswith("WITH ") else f"WITH {ctes}\n{body}"


def statement(query: str) -> str:
    """The full SQL statement for one query."""
    text = (SQL_DIR / f"{query}.sql").read_text()
    uses = [line.split(":", 1)[1] for line in text.splitlines() if line.startswith("-- uses:")]
    return with_definitions([name.strip() for line in uses for name in line.split(",")], _body(query))


def statements() -> dict[str, str]:
    """Every query that has a SQL statement, by query name."""
    skip = set(FRAGMENTS)
    return {p.stem: statement(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if p.stem not in skip}
