"""Memory of the Python workers.

A worker outlives its task and shares its executor's limit with the others.  The
room of arrays that it has freed mostly stays with the C library for later ones, so
without more ado every worker holds the most that any earlier task has needed.
"""

from __future__ import annotations

import ctypes
from functools import lru_cache, wraps


@lru_cache(maxsize=1)
def _trim():
    return getattr(ctypes.CDLL(None), "malloc_trim", None)  # other C libraries than GNU's have none


def give_back() -> None:
    """Return the memory that this process has freed to the system."""
    if trim := _trim():
        trim(0)


def gives_back(batches):
    """Make a generator function of batches return freed memory after each one and at its end."""
    @wraps(batches)
    def run(*args, **named):
        try:
            for batch in batches(*args, **named):
                yield batch
                give_back()
        finally:
            give_back()
    return run
