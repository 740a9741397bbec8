"""Registry of the named queries in :mod:`airledger.plans` and their SQL equivalents."""

from __future__ import annotations

import inspect
import pkgutil
from importlib import import_module

from airledger import plans

QUERIES = {
    name: function
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    for name, function in inspect.getmembers(
        import_module(module.name), inspect.isfunction
    )
    if not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    and inspect.signature(function).return_annotation == "DataFrame"
}

SQL = {
    name: sql
    for name, function in QUERIES.items()
    if (sql := getattr(import_module(f"{function.__module__}_sql"), name.upper(), None))
}
