"""Every library module imports cleanly."""

import importlib
import pkgutil

import commerce_lake


def test_every_module_imports():
    names = [m.name for m in pkgutil.walk_packages(commerce_lake.__path__, "commerce_lake.")]
    assert len(names) > 20
    for name in names:
        importlib.import_module(name)
