"""Helpers for inspecting shuffles in a query's physical plan."""

import io
import re
from contextlib import redirect_stdout

from pyspark.sql import DataFrame


def formatted_plan(rows: DataFrame) -> str:
    """Return the formatted physical plan of `rows`, including per-operator details."""
    with redirect_stdout(io.StringIO()) as plan:
        rows.explain("formatted")
    return plan.getvalue()


def get_shuffled_columns(rows: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle exchange."""
    inputs = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", formatted_plan(rows))
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]
