"""Catalog of the available plans, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from postflow.plans import audits, browsing, learning, live, loads, reports


def discover_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the plan modules, keyed by name."""
    return {
        name: member
        for module in (loads, live, reports, browsing, audits, learning)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
