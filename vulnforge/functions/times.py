"""Feed timestamps.

Feeds carry times as text, normally ``2020-03-01T10:15Z``; some producers
write ``2020-03-01 10:15:00``.  Both are read as UTC whatever the session
time zone is; anything else is not a time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_MINUTES = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}Z$"
_SPACED_SECONDS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def parse_feed_time(text: Column) -> Column:
    """The instant a feed time names, or NULL when the text is not one of the two forms."""
    return F.when(
        text.rlike(_ISO_MINUTES),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mmX")),
    ).when(
        text.rlike(_SPACED_SECONDS),
        F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")),
    )
