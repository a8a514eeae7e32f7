"""Generic DataFrame operators; they take column names and know nothing of the catalogue."""

from nestmart.operators.flatten import flatten_array, flatten_object, flatten_path
from nestmart.operators.latest import latest_by_key, upsert_latest
from nestmart.operators.gaps import distinct_value_gaps, adjacent_row_gaps
from nestmart.operators.joins import outer_join_all, join_keep_unused, lookup
from nestmart.operators.sequence import previous_row, previous_within, number_rows, walk_chains
from nestmart.operators.pivot import pivot_by_dimension
from nestmart.operators.checks import key_violations
from nestmart.operators.topk import top_k
from nestmart.operators.approx import approx_distinct_per_group

__all__ = [
    "flatten_array",
    "flatten_object",
    "flatten_path",
    "latest_by_key",
    "upsert_latest",
    "distinct_value_gaps",
    "adjacent_row_gaps",
    "outer_join_all",
    "join_keep_unused",
    "lookup",
    "previous_row",
    "previous_within",
    "number_rows",
    "walk_chains",
    "pivot_by_dimension",
    "key_violations",
    "top_k",
    "approx_distinct_per_group",
]
