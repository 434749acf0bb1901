"""DuckDB reference queries that define each job's output for its default parameters, independently of Spark.

Each ``<name>.sql`` is stored next to its job, and the tests compare their results. A file can declare
dependencies on other files with a ``-- uses: a, b`` line. Supported macros are ``{ns}`` for the namespace,
``{type}`` for the class predicate, ``form_encode(column)`` for the URL encoding used in IRIs and
``ascii_lower(column)`` for lowercasing A-Z.
"""

import re
import string
from functools import cache
from pathlib import Path

from tripleweave.functions.iri import DEFAULT_NS, RDF_TYPE

_SHORTHANDS = {
    r"\{ns\}": DEFAULT_NS.base,
    r"\{type\}": RDF_TYPE,
    r"form_encode\(([\w.]+)\)": r"replace(replace(replace(url_encode(\1), '%20', '+'), '%2A', '*'), '~', '%7E')",
    r"ascii_lower\(([\w.]+)\)": rf"translate(\1, '{string.ascii_uppercase}', '{string.ascii_lowercase}')",
}


@cache
def sql_files() -> dict[str, Path]:
    """Return the paths of the package's SQL files, keyed by file stem."""
    return {path.stem: path for path in Path(__file__).parent.parent.rglob("*.sql")}


def equivalent_sql(name: str) -> str:
    """Build a self-contained query over views named after the sources, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        cte_sql = sql_files()[cte_name].read_text(encoding="utf-8")
        for dependency in re.findall(
            r"\w+", " ".join(re.findall(r"^-- uses: (.*)", cte_sql, re.MULTILINE))
        ):
            add_cte(dependency)
        ctes.setdefault(cte_name, cte_sql)

    add_cte(name)
    sql = "WITH " + ",\n".join(
        f"{cte_name} AS (\n{cte_sql})" for cte_name, cte_sql in ctes.items()
    )
    for pattern, replacement in _SHORTHANDS.items():
        sql = re.sub(pattern, replacement, sql)
    return f"{sql}\nSELECT * FROM {name}"
