"""Lookup of job functions by name across the plan modules."""

import importlib
import inspect

PLAN_MODULES = ["revenue", "reports", "audit", "nightly"]


def job_functions():
    out = {}
    for modname in PLAN_MODULES:
        mod = importlib.import_module(f"paylens.plans.{modname}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if not name.startswith("_") and fn.__module__ == mod.__name__:
                out[name] = fn
    return out
