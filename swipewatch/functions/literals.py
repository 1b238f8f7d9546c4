"""Helpers for building column expressions from literals."""

import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(values: Sequence[Any], element_type: str) -> Column:
    """Build a constant array. Unlike ``lit(list)``, this is a single expression regardless of length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def first_match(cases: Sequence[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN expression from (condition, value) pairs, evaluated in order."""
    result = F.when(*cases[0])
    for condition, value in cases[1:]:
        result = result.when(condition, value)
    return result.otherwise(default)


def map_values(key: Column, mapping: Mapping[Any, Any], default: Any = None) -> Column:
    """Return ``mapping[key]``, or `default` if the key is null or not found."""
    return first_match(
        [(key == map_key, value) for map_key, value in mapping.items()], default
    )


def index_of(column: str, values: Sequence[str]) -> Column:
    """Return the zero-based index of a string column's value in `values`, or -1 if it is null or not found."""
    # Use hex literals so that values from the data need no escaping.
    cases = " ".join(
        f"when string(x'{value.encode().hex()}') then {index}"
        for index, value in enumerate(values)
    )
    return F.expr(f"case `{column}` {cases} else -1 end") if values else F.lit(-1)


def map_to_group(
    value: Column, groups: Mapping[Any, Sequence[Any]], default: Any = None
) -> Column:
    """Return the name of the group containing `value`, or `default` if it is null or not found."""
    return first_match(
        [(value.isin(*members), name) for name, members in groups.items()], default
    )


def explode_labelled_rows(
    label_column: str, rows: Mapping[Any, Mapping[str, Column]]
) -> Column:
    """Generate one row per entry in `rows`, with its key in `label_column` followed by its named columns.

    When used with aggregates, this produces a report with a fixed set of rows in a single pass.
    """
    structs = [
        F.struct(
            F.lit(key).alias(label_column),
            *(value.alias(name) for name, value in columns.items()),
        )
        for key, columns in rows.items()
    ]
    return F.inline(F.array(*structs))
