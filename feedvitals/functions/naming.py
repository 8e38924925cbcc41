"""Column expressions for audit file object keys, partition values, normalized feed names and URL hosts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    split,
    substring,
    trim,
    try_url_decode,
    url_encode,
    when,
)

DEFAULT_PREFIX = "jsonl"
AUDIT_SUFFIX = ".jsonl"

_EMPTY_PARTITION_VALUE = "%"
# File systems limit directory names to 255 bytes; leave room for the partition column name.
_MAX_PARTITION_VALUE_LENGTH = 240
# Fast path: most values need no escaping, and one regex match is cheaper than all the replacements.
_SAFE_PARTITION_VALUE_PATTERN = (
    rf"\A[A-Za-z0-9-][A-Za-z0-9._-]{{0,{_MAX_PARTITION_VALUE_LENGTH - 1}}}\z"
)


def stamp_date(stamp: Column | str) -> Column:
    """Extract the date part of a fetch timestamp as a string."""
    return substring(stamp, 1, 10)


def object_key(
    feed: Column | str, stamp: Column | str, prefix: str = DEFAULT_PREFIX
) -> Column:
    """Build the object key for a poll's audit file: ``{prefix}/{feed}/dt={date}/{feed}_{stamp}.jsonl``."""
    partition_dir = concat(
        lit(f"{prefix}/"), feed, lit("/dt="), stamp_date(stamp), lit("/")
    )
    return concat(partition_dir, feed, lit("_"), stamp, lit(AUDIT_SUFFIX))


def extract_feed_from_key(key: Column | str) -> Column:
    """Extract the feed segment of an object key; null if missing."""
    return get(split(key, "/"), 1)


def extract_date_from_key(key: Column | str) -> Column:
    """Extract the date segment of an object key as a string without the ``dt=`` prefix; null if missing."""
    return regexp_replace(get(split(key, "/"), 2), r"\Adt=", "")


def path_date(path: Column | str) -> Column:
    """Extract the ``dt=`` partition value at any depth of a path; an empty string if missing."""
    return regexp_extract(path, "/dt=([^/]*)/", 1)


def encode_partition_value(value: Column) -> Column:
    """Percent-encode a value for use as a partition directory name. An empty string becomes ``%``.

    A leading dot or underscore is also encoded, since readers skip such directories. A value too long for
    a directory name becomes ``~`` plus its hash, the only case :func:`decode_partition_value` cannot reverse.
    """
    encoded = url_encode(value)
    for pattern, escape in {
        r"\+": "%20",
        r"\*": "%2A",
        r"\A\.": "%2E",
        r"\A_": "%5F",
        r"\A\z": _EMPTY_PARTITION_VALUE,
    }.items():
        encoded = regexp_replace(encoded, pattern, escape)
    within_limit = (
        length(replace(encoded, lit("%"), lit("%25"))) <= _MAX_PARTITION_VALUE_LENGTH
    )
    return (
        when(value.rlike(_SAFE_PARTITION_VALUE_PATTERN), value)
        .when(within_limit, encoded)
        .otherwise(concat(lit("~"), sha2(value, 256)))
    )


def decode_partition_value(encoded: Column) -> Column:
    """Decode a value produced by :func:`encode_partition_value`."""
    return when(encoded == _EMPTY_PARTITION_VALUE, "").otherwise(
        try_url_decode(encoded)
    )


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name and trim leading and trailing spaces. Tabs are preserved."""
    return lower(trim(name))


def extract_url_host(url: Column | str) -> Column:
    """Extract the lowercased text between a URL's ``://`` and the next slash; null if missing."""
    return nullif(lower(regexp_extract(url, "://([^/]*)", 1)), lit(""))
