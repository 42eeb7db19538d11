"""Registry of predefined queries and their reference SQL definitions.

A query is a function that takes a Spark session and the input table directory. If its result can be
expressed in SQL, a file of the same name in its package's `sql` directory defines it in the DuckDB dialect,
independently of the Spark code. `${name}` in a SQL file expands to the named file as a subquery.
"""

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    "extracts.queries",
    "extracts.steps",
    "ledger.queries",
    "ledger.steps",
    "billing.queries",
    "billing.steps",
    "masterdata.queries",
    "masterdata.steps",
    "personnel.queries",
    "personnel.steps",
    "sales.queries",
    "models.queries",
    "streaming.queries",
    "plans.full_refresh",
)


def queries() -> dict[str, Query]:
    """Return the public functions in `MODULES` whose parameters are exactly `spark` and `data_dir`, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(import_module(f"ledgerloom.{module}")).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def load_sql_definitions() -> dict[str, str]:
    """Return the fully expanded SQL for each query that has a SQL definition."""
    sql_dirs = (
        resources.files("ledgerloom") / module.partition(".")[0] / "sql"
        for module in MODULES
    )
    templates = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        if sql_dir.is_dir()
        for file in sql_dir.iterdir()
    }

    def expand_template(name: str) -> str:
        return re.sub(
            r"\$\{(\w+)\}",
            lambda match: f"(\n{expand_template(match[1])})",
            templates[name],
        )

    return {name: expand_template(name) for name in queries() if name in templates}
