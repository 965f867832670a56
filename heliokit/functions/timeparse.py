"""Reading-time text parsing.

Loggers deliver times as text in one of two shapes: year-first
``y-M-d H:m:s`` or day-first ``d-M-y H:m`` (a four-digit year, other fields
one or two digits, nothing else, not even surrounding spaces). Day-first text
is always read day then month. A text is valid only when it names a real
calendar time; anything else parses to NULL and is quarantined by the
cleaning jobs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shapes of reading-time text.
YEAR_FIRST = r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})$"
DAY_FIRST = r"^(\d{1,2})-(\d{1,2})-(\d{4}) (\d{1,2}):(\d{1,2})$"


def reading_shape(text: Column) -> Column:
    """'year_first', 'day_first' or NULL, from the text's shape alone."""
    return (F.when(text.rlike(YEAR_FIRST), F.lit("year_first"))
             .when(text.rlike(DAY_FIRST), F.lit("day_first")))


def parse_reading_time(text: Column) -> Column:
    """timestamp_ntz of a reading-time text, or NULL when the text is invalid.

    The shape regex guards the text; Spark's strict datetime parser then
    rejects impossible calendar values (31 June, hour 24, second 60). The
    parse runs in the job's UTC session, so the wall-clock time is kept.
    """
    year_first = F.try_to_timestamp(text, F.lit("y-M-d H:m:s")).cast("timestamp_ntz")
    day_first = F.try_to_timestamp(text, F.lit("d-M-y H:m")).cast("timestamp_ntz")
    return (F.when(text.rlike(YEAR_FIRST), year_first)
             .when(text.rlike(DAY_FIRST), day_first))
