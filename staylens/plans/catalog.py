"""Lookup of query functions by name across the query families."""

from __future__ import annotations

import importlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from staylens.plans import FAMILIES

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Every public query function of ``(spark, base_dir)``, by name."""
    found: dict[str, Query] = {}
    for family in FAMILIES:
        module = importlib.import_module(f"staylens.plans.{family}")
        for name, value in vars(module).items():
            if (callable(value) and getattr(value, "__module__", "") == module.__name__
                    and not name.startswith(("_", "run_"))):
                found[name] = value
    return found


OPERATOR_MODULES = ["market", "calendar", "hosts", "guests", "neighbourhoods", "profile",
                    "exports"]


def describe(query: Query) -> str:
    """First docstring line of the query, or of the operator of the same name."""
    doc = query.__doc__
    if not doc:
        for module_name in OPERATOR_MODULES:
            module = importlib.import_module(f"staylens.operators.{module_name}")
            operator = getattr(module, query.__name__, None)
            if operator is not None and operator.__doc__:
                doc = operator.__doc__
                break
    lines = (doc or "").strip().splitlines()
    return lines[0] if lines else ""
