"""DataFrame transforms and aggregations."""

from nightjar.operators.aggregates import (
    count_rows,
    exact_sum,
    range_source,
    square,
    sum_of_squares,
)
from nightjar.operators.row_id import add_row_id
from nightjar.operators.sizing import broadcast_if_small

__all__ = [
    "add_row_id", "broadcast_if_small", "count_rows", "exact_sum",
    "range_source", "square", "sum_of_squares",
]
