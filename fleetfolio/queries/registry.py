"""Registry for looking up predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from fleetfolio.queries.feeds import costs, landing
from fleetfolio.queries.fleet import audits, metrics, questions, streams, views
from fleetfolio.queries.reports import archive, landed, specifications
from fleetfolio.queries.search import assistant, chunks, index, retrieval

QUERY_MODULES = (
    landing,
    costs,
    landed,
    archive,
    specifications,
    views,
    metrics,
    questions,
    audits,
    streams,
    chunks,
    index,
    retrieval,
    assistant,
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
