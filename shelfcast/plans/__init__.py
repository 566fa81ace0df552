"""Named queries. Each takes a SparkSession and the input directory, and returns a DataFrame.

Where a query can be expressed in SQL, a `<NAME>_SQL` constant next to it holds the DuckDB
equivalent, and the tests compare the two. Queries that write intermediate files use scratch space;
to keep the files, run the underlying job with an output directory.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Discover all functions in this package whose first parameters are `spark` and `data_dir`."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__, f"{__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]:
                queries[name] = function
    return dict(sorted(queries.items()))
