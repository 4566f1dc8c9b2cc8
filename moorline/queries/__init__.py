"""Jobs exposed as ``(spark, folder)`` functions over a directory of input tables.

These queries are intended for demos and tests. They run at the fixed time in ``EXAMPLE_RUN``, and
each job that writes gets its own temporary workspace. In production, use ``moorline.plans`` or
the CLI with a persistent workspace.
"""

import inspect
from collections.abc import Callable
from datetime import datetime
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession

from moorline.settings import Settings

EXAMPLE_RUN = Settings(
    now=datetime(2025, 3, 3), extra_attributes={"Notes": "Nightly copy."}
)
# The only variable that arrives as an all-null column when missing from an example fleet file.
OPTIONAL_VARIABLES = ("pressure",)

Query = Callable[[SparkSession, str], DataFrame]


def catalog() -> dict[str, Query]:
    """Return all query functions in this package, keyed by name."""
    modules = [
        import_module(f"{__name__}.{module_info.name}")
        for module_info in iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and function.__annotations__
        == {"spark": SparkSession, "folder": str, "return": DataFrame}
    }
