"""Registry of built-in queries by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from loanmart.analytics import queries as analytics
from loanmart.models import queries as models
from loanmart.operators import queries as operators
from loanmart.plans import queries as plans
from loanmart.quality import queries as quality
from loanmart.streaming import queries as streaming
from loanmart.uploads import queries as uploads

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (operators, plans, uploads, quality, analytics, models, streaming)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
