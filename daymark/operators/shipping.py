"""Serialize the NumPy helper functions for use on executors."""

import sys
from collections.abc import Callable

from pyspark import cloudpickle


def runs_on_executors[Function: Callable](function: Function) -> Function:
    """Register the function's module to be pickled by value, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function
