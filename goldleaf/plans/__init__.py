"""Runnable jobs, each a function of (spark, landing folder) returning a DataFrame."""

from __future__ import annotations

import importlib
from collections.abc import Callable

JOB_MODULES = ("jobs", "events", "dictionaries", "matching", "attributes", "reports", "graded", "suggestions", "catalogue")


def find_job(name: str) -> Callable:
    """The job function called ``name`` in one of the job modules."""
    for m in JOB_MODULES:
        mod = importlib.import_module(f"goldleaf.plans.{m}")
        fn = getattr(mod, name, None)
        if callable(fn) and getattr(fn, "__module__", None) == mod.__name__:
            return fn
    raise KeyError(name)
