"""Discover the queries in `feedmill.plans` by function signature."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator

from feedmill import plans


def all_queries() -> Iterator[tuple[Callable, str | None]]:
    """Yield each function that takes ``(spark, sf_dir)`` with its reference SQL, if any."""
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if list(inspect.signature(function).parameters) == ["spark", "sf_dir"]:
                yield function, getattr(module, f"{name.upper()}_SQL", None)
