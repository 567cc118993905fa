"""Shipping of the few Python functions that run inside tasks."""

from __future__ import annotations

import sys


def ship_by_value(module_name: str) -> None:
    """Serialise a module's task functions by value so executors need not install this package."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
