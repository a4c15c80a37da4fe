"""Registry of all predefined queries, keyed by name."""

import importlib
import inspect
import pkgutil

from heliosweep import plans

_MODULES = [
    importlib.import_module(f"{plans.__name__}.{module.name}")
    for module in pkgutil.iter_modules(plans.__path__)
    if module.name not in ("catalog", "inputs", "sql")
]

QUERIES = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
