"""Make this package's executor-side Python usable without installing it.

Grouped-map and stateful operators ship Python functions to executors.  By
default those are pickled by reference, which requires ``sensorflow`` to be
importable on every worker.  Modules that define such functions call
``ship_by_value(__name__)`` so their functions travel with the task instead;
installing the package on the cluster works as well and needs nothing else.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Pickle functions of ``module_name`` by value when sent to executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
