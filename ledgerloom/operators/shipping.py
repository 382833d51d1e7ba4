"""Make functions that run inside Spark tasks available to every executor.

Functions passed to ``mapInPandas`` or ``applyInPandas`` are pickled on the
driver. By default functions of an importable module are pickled by
reference, which fails on executors where this package is not installed.
Modules registered here are pickled by value instead, so the job works
whether or not the package is deployed to the cluster's Python environment.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
