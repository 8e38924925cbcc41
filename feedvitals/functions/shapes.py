"""Extract the shape of a JSON string (its keys and nesting, with values masked) and its field paths.

A feed's payloads have few distinct shapes. Masking values in the JVM and grouping by the result
means only the distinct shapes need to be traversed in Python.
"""

from __future__ import annotations

import json
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, regexp_replace

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_JSON_STRING_PATTERN = (
    r'"[^"\\\x00-\x1f]*(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})[^"\\\x00-\x1f]*)*+"'
)
_JSON_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"
# A quote between a word character and a colon can only be the end of a key.
_JSON_FIELD_VALUE_PATTERN = (
    rf'":(?<=\w":) *(?:{_JSON_STRING_PATTERN}|{_JSON_NUMBER_PATTERN})'
)


def mask_json_values(text: Column | str) -> Column:
    """Replace the string and numeric field values in a JSON string with ``true``.

    The result has the same fields as the input, and is valid JSON if and only if the input is.
    """
    return regexp_replace(text, _JSON_FIELD_VALUE_PATTERN, '":true')


def extract_field_paths(shape: Column | str) -> Column:
    """Return the dotted paths of a JSON object's scalars, omitting array indices; null for any other input."""

    def parse_batch(shapes: pa.Array) -> pa.Array:
        return pa.array(
            [_parse_field_paths(text) for text in shapes.to_pylist()],
            pa.list_(pa.string()),
        )

    return arrow_udf(parse_batch, "array<string>")(shape)


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _parse_field_paths(text: str | None) -> list[str] | None:
    try:
        document = json.loads(text or "", parse_constant=_reject_json_constant)
    except (ValueError, RecursionError):
        return None
    if not isinstance(document, dict):
        return None
    paths, stack = set(), list(document.items())
    while stack:
        path, value = stack.pop()
        if isinstance(value, dict):
            stack += [(f"{path}.{key}", child) for key, child in value.items()]
        elif isinstance(value, list):
            stack += [(path, child) for child in value]
        elif value is not None:
            paths.add(path.encode(errors="replace").decode())
    return list(paths)
