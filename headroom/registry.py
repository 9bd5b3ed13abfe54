"""Every entry point by name: the functions that take a session and the folder of source tables."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

from headroom import plans


@cache
def entry_points() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of every ``queries`` module, so that a new one needs no registration."""
    packages = [
        found.name for found in pkgutil.iter_modules(plans.__path__, "headroom.plans.")
    ]
    modules = [
        importlib.import_module(f"{package}.queries")
        for package in (*packages, "headroom.streaming")
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
