"""Strict parsing of the app's time text.

The export writes ``YYYY-MM-DDTHH:MM:SS`` with an optional fraction of one to
six digits and a trailing ``Z``. Anything else (empty text, ``N/A``, epoch
numbers, other layouts, padding, impossible dates such as February 30) is not
a time: it parses to null and is flagged, but never fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted layout, anchored at both ends of the text.
STRICT_LAYOUT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z\z"
# The same layout as a datetime pattern; 'X' reads the trailing Z as UTC, so
# the result does not depend on the session time zone.
STRICT_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]X"


def parse_strict(text: Column) -> Column:
    """The instant the text names, or null when it does not follow the layout."""
    return F.when(
        text.rlike(STRICT_LAYOUT), F.try_to_timestamp(text, F.lit(STRICT_PATTERN))
    )


def is_bad_time(text: Column, parsed: Column) -> Column:
    """True when non-null text failed to parse; null text is not bad."""
    return text.isNotNull() & parsed.isNull()
