"""Caller-supplied per-value cleaning, run in Arrow batches.

Spark's built-in expressions cover the package's own parsers.  When a team
has its own per-value rule in Python, ``value_cleaner`` wraps it in an Arrow
UDF so values cross to Python in Arrow batches rather than one row at a time.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Ship this module's functions to Python workers by value, so workers do not
# need the package installed to run a cleaner defined here.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def value_cleaner(fn: Callable[[object], object], return_type: str = "double") -> Callable[[Column], Column]:
    """Turn ``fn(value) -> cleaned`` into a Column function; ``fn`` sees None for NULL.

    Values stay Python objects on both sides: pandas would turn whole numbers beside a
    NULL into floats and lose digits beyond 2**53.
    """

    @F.arrow_udf(return_type)
    def clean(values: pa.Array) -> pa.Array:
        return pa.array([fn(v) for v in values.to_pylist()])

    return clean


def float_price_cleaner(text: object) -> float | None:
    """Drop '$' and ',' and read the rest as a float; None when that fails.

    Python's float() is more lenient than ``money.parse_currency``: it also
    reads 'nan', 'inf' and digit groups written with underscores.
    """
    if text is None:
        return None
    try:
        return float(str(text).replace(",", "").replace("$", ""))
    except ValueError:
        return None
