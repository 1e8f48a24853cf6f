"""Column expressions for a basket's ``item_names`` and its parallel arrays."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def string_array_literal(values: Sequence[str]) -> Column:
    """Build a constant string array, sent to the JVM as one JSON string regardless of length."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")


def candidate_position(candidates: Sequence[str]) -> Column:
    """Return the 1-based list position of the row's ``candidate``, used to break ranking ties."""
    return F.array_position(string_array_literal(candidates), F.col("candidate"))


def candidates_in_basket(candidates: Sequence[str]) -> Column:
    """Return the candidates present in the basket, in list order."""
    return F.array_intersect(string_array_literal(candidates), "item_names")


def candidates_not_in_basket(candidates: Sequence[str]) -> Column:
    """Return the candidates absent from the basket, in list order."""
    return F.array_except(string_array_literal(candidates), "item_names")


def get_item_amount(item_col: str, array_col: str) -> Column:
    """Look up the ``item_counts`` or ``item_values`` entry for ``item_col``, defaulting to 0."""
    return F.expr(
        f"coalesce(get({array_col}, int(array_position(item_names, {item_col})) - 1), 0)"
    )
