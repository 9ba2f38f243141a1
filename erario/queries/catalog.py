"""Discovery of the available queries."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

_QUERIES_DIR = Path(__file__).parent


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query subpackages, keyed by name."""
    package_names = [
        module_info.name
        for module_info in pkgutil.iter_modules([str(_QUERIES_DIR)])
        if module_info.ispkg
    ]
    packages = [import_module(f"{__package__}.{name}") for name in package_names]
    return {
        name: function
        for package in packages
        for name, function in vars(package).items()
        if inspect.isfunction(function)
        and function.__module__ == package.__name__
        and not name.startswith("_")
    }
