"""Look up this package's queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tremorline.queries import (
    dashboard,
    escalation,
    files,
    learned,
    log,
    news,
    places,
    records,
    runs,
    streams,
    tone,
)

TOPIC_MODULES = (
    runs,
    files,
    records,
    places,
    log,
    dashboard,
    tone,
    escalation,
    news,
    streams,
    learned,
)


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the topic modules, keyed by name."""
    return {
        name: member
        for module in TOPIC_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_sql_definition(query: Callable[..., DataFrame]) -> str | None:
    """Return a query's reference SQL, or None if it has no SQL equivalent."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
