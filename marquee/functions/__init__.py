"""Column expressions shared by the jobs; all run inside the JVM and codegen."""

from marquee.functions.columns import (
    centered_rating,
    decimal_number,
    delimited_field,
    external_key,
    hash_bucket,
    relevance_flag,
    release_year,
    strip_space,
    utf8_text,
    whole_number,
)

__all__ = [
    "centered_rating",
    "decimal_number",
    "delimited_field",
    "external_key",
    "hash_bucket",
    "relevance_flag",
    "release_year",
    "strip_space",
    "utf8_text",
    "whole_number",
]
