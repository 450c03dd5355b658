"""Column expressions shared by the operators."""

from trisketch.functions.hashing import (
    DEFAULT_PRIME,
    HashRow,
    color_of,
    edge_bucket,
    load_hash_rows,
    mod_hash,
    sketch_bucket,
    sketch_sign,
)
from trisketch.functions.parsing import (
    EDGE_PAD,
    STREAM_PAD,
    edge_line_pattern,
    extract_int64,
    parse_int64,
    single_integer_pattern,
    strict_int64_text,
)

__all__ = [
    "DEFAULT_PRIME",
    "HashRow",
    "color_of",
    "edge_bucket",
    "load_hash_rows",
    "mod_hash",
    "sketch_bucket",
    "sketch_sign",
    "EDGE_PAD",
    "STREAM_PAD",
    "edge_line_pattern",
    "extract_int64",
    "parse_int64",
    "single_integer_pattern",
    "strict_int64_text",
]
