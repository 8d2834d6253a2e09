"""Sources and sinks: raw `::` text files in, unquoted delimited text out."""

from reviewlens.sources.lines import (
    BUSINESS_FIELDS,
    RATING_FIELDS,
    REVIEW_FIELDS,
    parse_business_lines,
    parse_rating_lines,
    parse_review_lines,
    read_business,
    read_lines,
    read_ratings,
    read_reviews,
)
from reviewlens.sources.sinks import OutputHoldsInputError, write_delimited, write_quarantine

__all__ = [
    "BUSINESS_FIELDS",
    "OutputHoldsInputError",
    "RATING_FIELDS",
    "REVIEW_FIELDS",
    "parse_business_lines",
    "parse_rating_lines",
    "parse_review_lines",
    "read_business",
    "read_lines",
    "read_ratings",
    "read_reviews",
    "write_delimited",
    "write_quarantine",
]
