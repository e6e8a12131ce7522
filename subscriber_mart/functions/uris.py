"""Parse and build URIs of delivered files, ``store://<host>/<key>``, preserving encoding and case."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from subscriber_mart.functions.columns import ColumnOrName, as_column

SCHEME = "store://"

_URI_PATTERN = rf"(?s)\A{SCHEME}([^/]+)/(.*)"


def _extract_uri_part(uri: ColumnOrName, group: int) -> Column:
    return F.when(
        as_column(uri).rlike(_URI_PATTERN), F.regexp_extract(uri, _URI_PATTERN, group)
    )


def uri_host(uri: ColumnOrName) -> Column:
    """Return the host, or null if the URI is not in the expected format."""
    return _extract_uri_part(uri, 1)


def uri_key(uri: ColumnOrName) -> Column:
    """Return the object key after ``<host>/``, or null if the URI is not in the expected format."""
    return _extract_uri_part(uri, 2)


def uri_directory(uri: ColumnOrName) -> Column:
    """Return the URI up to and including its last slash, or an empty string if it has none."""
    return F.regexp_extract(uri, r"(?s)\A.*/", 0)


def uri_file_name(uri: ColumnOrName) -> Column:
    return F.substring_index(uri, "/", -1)


def split_uri(uri: ColumnOrName) -> dict[str, Column]:
    return {
        "host": uri_host(uri),
        "object_key": uri_key(uri),
        "file_name": uri_file_name(uri),
    }


def make_uri(host: ColumnOrName, key: ColumnOrName) -> Column:
    return F.concat(F.lit(SCHEME), host, F.lit("/"), key)
