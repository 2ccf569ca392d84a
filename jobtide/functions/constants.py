"""Small dictionaries as constants inside column expressions."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def constant(values: list | dict, schema: str) -> Column:
    """A list or dictionary of any size as one constant of the plan; Spark parses it once, when it plans the query."""
    return F.from_json(F.lit(json.dumps(values, ensure_ascii=False)), schema)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))
