"""Transaction-time parsing and UTC calendar arithmetic.

Every function here is independent of the session time zone: times are read
and bucketed in UTC through epoch arithmetic.
"""

from pyspark.sql import Column, functions as F

# Epoch seconds: 1 to 10 ASCII digits and nothing else.
EPOCH_SECONDS = r"^[0-9]{1,10}\z"
# yyyy-MM-dd, optionally followed by a space or T, HH:mm:ss and an optional Z.
DATE_TIME = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})Z?)?\z"


def event_time(text: Column) -> Column:
    """The instant a transaction-time text names, or null when unreadable.

    Readable forms are epoch seconds and date-time text as in ``DATE_TIME``
    naming a real calendar date and time, all in UTC."""
    date_part = F.regexp_extract(text, DATE_TIME, 1)
    time_part = F.regexp_extract(text, DATE_TIME, 2)
    normalized = F.concat(
        date_part, F.lit(" "),
        F.when(time_part == "", F.lit("00:00:00")).otherwise(time_part),
        F.lit("Z"))
    return (
        F.when(text.rlike(EPOCH_SECONDS), F.timestamp_seconds(text.cast("bigint")))
        .when(text.rlike(DATE_TIME),
              F.try_to_timestamp(normalized, F.lit("yyyy-MM-dd HH:mm:ssX")))
    )


def utc_hour(ts: Column) -> Column:
    """Hour of day, 0 to 23, of an instant in UTC."""
    return (F.pmod(F.unix_seconds(ts), F.lit(86400)) / 3600).cast("int")


def utc_day(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """First instant of the UTC hour holding ``ts``."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def whole_hours_between(start: Column, end: Column) -> Column:
    """floor((end - start) / 1 hour) as BIGINT; negative when end is earlier."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    hour = F.lit(3_600_000_000)
    return ((micros - F.pmod(micros, hour)) / hour).cast("bigint")
