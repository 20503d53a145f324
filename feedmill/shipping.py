"""Serialization of the library's Python helpers for use on executors."""

import sys

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so they are shipped with the tasks that call them.

    By default they are pickled by reference and imported on the executor, which requires the
    library to be installed there.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
