"""Column-level building blocks: text fields, star ratings and category lists."""
from reviewlens.functions.stars import is_valid_stars, stars_value
from reviewlens.functions.text import contains_literal, split_fields, strip_controls

__all__ = [
    "contains_literal",
    "is_valid_stars",
    "split_fields",
    "stars_value",
    "strip_controls",
]
