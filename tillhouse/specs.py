"""Reference SQL specifications for the jobs, in DuckDB's dialect.

Each package keeps its specs in its ``sql`` folder, and the tests compare the Spark jobs with them.
They favour clarity over performance. A file declares its dependencies in a ``-- uses:`` line,
where ``new_<name>`` evaluates ``<name>`` over bronze with all deliveries loaded, and
``ruled_<name>`` evaluates it over the product rulings, with their ids packed into an
``ingestion_date`` struct.
"""

import re
from pathlib import Path

from tillhouse.sources.feeds import FEEDS

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def spec_names() -> set[str]:
    return set(_SQL_FILES)


def spec_sql(name: str) -> str:
    """Return the named specification as one self-contained query over the input tables."""
    statements: dict[str, str] = {}
    _gather(name, statements)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _gather(name: str, statements: dict[str, str]) -> None:
    if name not in statements:
        sql = _load_statement(name)
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                _gather(dependency, statements)
        statements[name] = _USES_PATTERN.sub("", sql)


def _load_statement(name: str) -> str:
    if name.startswith("ruled_"):
        date_expr = "struct_pack(day := ingestion_date, ruling_id) AS ingestion_date"
        rulings = f"SELECT stock_code, description, unit_price, {date_expr} FROM product_rulings"
        statement = spec_sql(name.removeprefix("ruled_"))
        return f"WITH bronze_products AS ({rulings}) FROM ({statement})\n"
    if not name.startswith("new_"):
        return _SQL_FILES[name].read_text(encoding="utf-8")
    ingest_specs = ", ".join(f"ingest_{feed.name}" for feed in FEEDS)
    ctes = ", ".join(
        f"bronze_{feed.name} AS (FROM ingest_{feed.name})" for feed in FEEDS
    )
    return f"-- uses: {ingest_specs}\nWITH {ctes} FROM ({spec_sql(name.removeprefix('new_'))})\n"
