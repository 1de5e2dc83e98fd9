"""Registry of built-in jobs by name: every public function whose first parameters are `spark` and `data_dir`."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from milepost import models, plans, streaming


def jobs() -> dict[str, Callable[..., DataFrame]]:
    registry = {}
    for package in (plans, streaming, models):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                has_job_signature = list(inspect.signature(function).parameters)[
                    :2
                ] == ["spark", "data_dir"]
                if has_job_signature and not name.startswith("_"):
                    registry[name] = function
    return dict(sorted(registry.items()))
