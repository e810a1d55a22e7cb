"""Job discovery: finds public functions in `plans` and `streaming` whose first parameters are `spark, input_dir`."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from crawlshelf import plans, streaming

Job = Callable[..., DataFrame]


def get_all_jobs() -> dict[str, Job]:
    modules = [
        importlib.import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    ]
    return discover_jobs(*modules)


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "input_dir"]
    }
