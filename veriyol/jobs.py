"""Catalogue of the named jobs: every public function of the plan and streaming modules that
takes ``(spark, data_dir)``."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from veriyol.plans import host, models, population, register, search
from veriyol.streaming import jobs as streaming

MODULES = (population, host, register, models, search, streaming)


def catalogue() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Job name -> function of (spark, data_dir)."""
    out = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            names = [p.name for p in params]
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if names[:2] == ["spark", "data_dir"] and rest_optional:
                out[name] = fn
    return out
