"""Registry of queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from homefeed.queries import (
    cleaning,
    files,
    jobs,
    lifecycle,
    models,
    outliers,
    profiling,
    rates,
    segments,
    trends,
    updates,
)

_MODULES = (
    jobs,
    files,
    profiling,
    cleaning,
    rates,
    segments,
    outliers,
    trends,
    lifecycle,
    updates,
    models,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and inspect.getmodule(member) is module
        and name[0] != "_"
    }
