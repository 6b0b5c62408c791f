"""Time and size arithmetic that does not depend on the session time zone.

Every day boundary is computed in epoch microseconds, so results are the same
whatever ``spark.sql.session.timeZone`` the caller's session uses.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND
BYTES_PER_GIB = 1024**3


def floor_div(value: Column, divisor: int) -> Column:
    """Exact integer floor division of a bigint column by a positive constant."""
    exact_multiple = value - F.pmod(value, F.lit(divisor))
    return (exact_multiple / F.lit(divisor)).cast("long")


def epoch_micros(ts: Column) -> Column:
    """Microseconds since the epoch of a timestamp."""
    return F.unix_micros(ts)


def point_time(seconds: Column, nanos: Column) -> Column:
    """Instant of ``seconds`` plus ``nanos`` nanoseconds, cut to microseconds.

    Null when either part is null. Truncation floors, so 999 ns adds nothing.
    """
    micros = seconds * F.lit(MICROS_PER_SECOND) + floor_div(nanos.cast("long"), 1000)
    return F.when(seconds.isNotNull() & nanos.isNotNull(), F.timestamp_micros(micros))


def whole_seconds_micros(ts: Column) -> Column:
    """Epoch microseconds of ``ts`` cut down to a whole second."""
    return floor_div(F.unix_micros(ts), MICROS_PER_SECOND) * F.lit(MICROS_PER_SECOND)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp; null stays null."""
    return F.date_from_unix_date(floor_div(F.unix_micros(ts), MICROS_PER_DAY).cast("int"))


def utc_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSSSSS`` rendering of a timestamp in UTC."""
    micros = F.unix_micros(ts)
    of_day = F.pmod(micros, F.lit(MICROS_PER_DAY))
    return F.when(
        ts.isNotNull(),
        F.format_string(
            "%s %02d:%02d:%02d.%06d",
            F.date_format(utc_date(ts), "yyyy-MM-dd"),
            floor_div(of_day, 3_600 * MICROS_PER_SECOND),
            F.pmod(floor_div(of_day, 60 * MICROS_PER_SECOND), F.lit(60)),
            F.pmod(floor_div(of_day, MICROS_PER_SECOND), F.lit(60)),
            F.pmod(of_day, F.lit(MICROS_PER_SECOND)),
        ),
    )


def bytes_to_gib(total_bytes: Column) -> Column:
    """Bytes divided by 1024^3, unrounded."""
    return total_bytes / F.pow(F.lit(1024), F.lit(3))
