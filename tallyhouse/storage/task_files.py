"""File access from Python tasks, where the Hadoop FileSystem API is unavailable."""

import re
import sys
from urllib.parse import quote

import pyarrow.fs
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def resolve_arrow_path(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to a PyArrow file system and a path within it."""
    # PyArrow expects a percent-encoded URI and the s3 scheme rather than Hadoop's s3a or s3n.
    return pyarrow.fs.FileSystem.from_uri(
        quote(re.sub(r"^s3[an]:", "s3:", path), safe=":/@")
    )
