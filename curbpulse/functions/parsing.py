"""Parse timestamps and counts from strings, and months from file names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbpulse.functions.values import ColumnLike, as_column, finite_or_null

# Validate before casting: Spark's cast also accepts dates, time zone offsets, tabs and keywords such as "now".
TIME_PATTERN = r"\A *(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d *\z"
ISO_PATTERN = r"\A *(?!0000)\d{4}-\d\d-\d\d([ T]\d\d:\d\d(:\d\d(\.\d+)?)?)? *\z"
COUNT_PATTERN = r"\A *-?\d{1,15}(\.0)? *\z"
DECIMAL_PATTERN = r"\A *-?\d+(\.\d+)? *\z"
MONTH_PATTERN = r"(?!0000)\d{4}-(?:0[1-9]|1[0-2])"

# Sentinel ``time_format`` that accepts any format supported by :func:`try_parse_iso`.
ANY_ISO = "iso"


def is_blank(text: ColumnLike) -> Column:
    """Check whether a string is null, empty or only spaces."""
    return F.coalesce(F.trim(text) == "", F.lit(True))


def try_parse_timestamp(text: ColumnLike, time_format: str | None = None) -> Column:
    """Parse a string as a timestamp, returning null if it is invalid.

    ``time_format`` is a Spark datetime pattern, or ``"iso"`` for any ISO format. The default is
    ``yyyy-MM-dd HH:mm:ss``, with a space or ``T`` as the separator. Leading and trailing spaces are ignored.
    """
    text = as_column(text)
    if time_format == ANY_ISO:
        return try_parse_iso(text)
    if time_format is not None:
        json_text = F.to_json(F.struct(F.trim(text).alias("time")))
        return F.from_json(
            json_text, "time timestamp_ntz", {"timestampNTZFormat": time_format}
        )["time"]
    return F.when(text.rlike(TIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_timestamp(
    text: ColumnLike, time_format: str | None = None, place: Column | None = None
) -> Column:
    """Parse a timestamp in ``time_format``, or in any ISO format by default.

    Blank input returns null. Other invalid input raises an error that reports ``place`` as its source location.
    """
    parse_error = F.raise_error(
        F.concat_ws(" in ", F.concat(F.lit("Unreadable time: "), text), F.lit(place))
    )
    return F.when(
        ~is_blank(text),
        F.coalesce(try_parse_timestamp(text, time_format or ANY_ISO), parse_error),
    )


def try_parse_iso(text: ColumnLike) -> Column:
    """Parse an ISO date or timestamp without a time zone, returning null if it is invalid.

    Accepts any precision from date-only to fractional seconds.
    """
    text = as_column(text)
    return F.when(text.rlike(ISO_PATTERN), text.try_cast("timestamp_ntz"))


def try_parse_count(text: ColumnLike) -> Column:
    """Parse an integer of up to 15 digits with an optional ``.0`` suffix, returning null if it is invalid."""
    text = as_column(text)
    return F.when(
        text.rlike(COUNT_PATTERN), F.substring_index(text, ".", 1).try_cast("bigint")
    )


def try_parse_decimal(text: ColumnLike) -> Column:
    """Parse a plain integer or decimal string as a finite double, returning null if it is invalid."""
    text = as_column(text)
    return F.when(text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def month_in_name(file_name: ColumnLike) -> Column:
    """Return the first valid ``YYYY-MM`` in a file name as a start-of-month timestamp, or null if there is none."""
    return F.regexp_substr(file_name, F.lit(MONTH_PATTERN)).try_cast("timestamp_ntz")
