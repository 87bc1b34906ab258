"""Plan discovery and lookup by name."""

import importlib
import inspect
import pkgutil

from tallyhouse import plans
from tallyhouse.plans import Plan


def all_plans() -> dict[str, Plan]:
    """Return this package's public functions that take ``(spark, data_dir)``, keyed by name."""
    plans_by_name = {}
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            parameters = list(inspect.signature(function).parameters)
            if not name.startswith("_") and parameters == ["spark", "data_dir"]:
                plans_by_name[name] = function
    return plans_by_name
