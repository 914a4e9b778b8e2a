"""Runtime tuning that keeps Python processes from wasting CPU and memory that Spark needs."""

from __future__ import annotations

import ctypes
import gc
import os
import sys

import numpy as np
import pyarrow as pa

THREAD_SETTINGS = ("OPENBLAS_NUM_THREADS", "OMP_NUM_THREADS")
# Symbol names of the OpenBLAS thread count setter in NumPy wheels and system builds.
THREAD_SETTERS = (
    "scipy_openblas_set_num_threads64_",
    "openblas_set_num_threads64_",
    "openblas_set_num_threads",
)


def use_one_blas_thread() -> None:
    """Limit OpenBLAS to one thread, as Spark does in its workers, unless an environment variable sets the count.

    Only small matrices are factorized on the driver. Alongside a busy JVM, OpenBLAS threads mostly
    wait on each other, which makes these factorizations at least ten times slower.
    """
    if any(name in os.environ for name in THREAD_SETTINGS):
        return
    library = ctypes.CDLL(np.linalg._umath_linalg.__file__)
    for name in THREAD_SETTERS:
        if hasattr(library, name):
            getattr(library, name)(1)
            return


def freeze_worker_gc() -> None:
    """Exclude imported modules from garbage collection, once per worker.

    Spark runs garbage collection after every task, and traversing NumPy, pandas and PyArrow each time
    takes longer than a short task itself.
    """
    if not gc.get_freeze_count():
        gc.freeze()


def release_memory() -> None:
    """Release freed memory to the OS. An idle worker would otherwise stay at its peak memory usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)
