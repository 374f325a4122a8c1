"""Find a named query function among the plan modules."""

import importlib

PLAN_MODULES = (
    "commerce_lake.plans.dashboard",
    "commerce_lake.plans.quality",
    "commerce_lake.plans.monitoring",
    "commerce_lake.plans.ingest",
    "commerce_lake.plans.changes",
    "commerce_lake.plans.analysis",
    "commerce_lake.plans.refresh",
)


def query(name):
    for module_name in PLAN_MODULES:
        try:
            module = importlib.import_module(module_name)
        except ModuleNotFoundError:
            continue
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", None) == module.__name__:
            return fn
    raise KeyError(name)
