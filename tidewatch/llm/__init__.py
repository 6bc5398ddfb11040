"""Preparation of text corpora for language-model training, as Spark DataFrame operators."""

import os
from pathlib import Path

from pyspark import cloudpickle

import tidewatch

# Where executors can't be expected to import the library, its functions travel by value.
_home = str(Path(tidewatch.__file__).resolve().parents[1])
if _home not in os.environ.get("PYTHONPATH", "").split(os.pathsep) and "site-packages" not in _home:
    cloudpickle.register_pickle_by_value(tidewatch)
