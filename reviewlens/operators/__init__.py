"""DataFrame-to-DataFrame operators the query plans are built from."""

from reviewlens.operators.aggregates import average_by_key, distinct_values, one_row_per_key, result_size
from reviewlens.operators.joins import attach_details, broadcast_if_small, key_set, measured, semi_join
from reviewlens.operators.projections import (
    explode_categories,
    filter_address_contains,
    filter_contains,
    numeric_ratings,
    reviewer_ratings,
    valid_ratings,
)
from reviewlens.operators.ranking import (
    numbered,
    order_by_key,
    rating_order,
    top_k,
    top_k_by,
    top_k_per_group,
    top_k_ranked,
)

__all__ = [
    "attach_details",
    "average_by_key",
    "broadcast_if_small",
    "distinct_values",
    "explode_categories",
    "filter_address_contains",
    "filter_contains",
    "measured",
    "key_set",
    "numbered",
    "numeric_ratings",
    "one_row_per_key",
    "order_by_key",
    "rating_order",
    "result_size",
    "reviewer_ratings",
    "semi_join",
    "top_k",
    "top_k_by",
    "top_k_per_group",
    "top_k_ranked",
    "valid_ratings",
]
