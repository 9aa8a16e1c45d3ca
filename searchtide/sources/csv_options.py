"""CSV options and quoting that round-trip arbitrary text losslessly."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CSV_WRITE_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

CSV_READ_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": True,
    "mode": "FAILFAST",
}


def csv_field(text: Column | str) -> Column:
    """Quote and escape text as a CSV field. Null becomes an empty, unquoted field."""
    quote = F.lit('"')
    return F.coalesce(
        F.concat(quote, F.replace(text, quote, F.lit('""')), quote), F.lit("")
    )
