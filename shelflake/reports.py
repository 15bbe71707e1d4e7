"""Discovery of the built-in queries that can run on any lake."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from types import ModuleType

from shelflake import analytics, audits, models
from shelflake.sources.feeds import Query


def discover_queries(*packages: ModuleType) -> dict[str, Query]:
    """Return the packages' public functions that require only `spark` and `feed_dir`, keyed by name."""
    queries = {}
    for package in packages:
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            queries.update(
                inspect.getmembers(importlib.import_module(module_info.name), _is_query)
            )
    return dict(sorted(queries.items()))


def discover_reports() -> dict[str, Query]:
    """Return all audits, business reports and models, except those tied to a specific year's runs."""
    queries = discover_queries(audits, analytics, models)
    return {
        name: query
        for name, query in queries.items()
        if not hasattr(query, "needs_feeds")
    }


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    parameters = inspect.signature(member).parameters.values()
    return [p.name for p in parameters if p.default is p.empty] == ["spark", "feed_dir"]
