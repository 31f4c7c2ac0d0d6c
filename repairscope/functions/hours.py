"""Opening-hour parsing: raw hour strings to seconds since midnight."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repairscope.functions.text import strip_ws

_HH_MM = r"^([0-9]{1,2}):([0-9]{1,2})$"


def _hhmm(stripped: Column) -> Column:
    s = F.translate(stripped, ".", ":")
    padded = F.lpad(s, 4, "0")
    return F.when(
        ~s.contains(":") & F.char_length(s).isin(3, 4),
        F.concat(F.substring(padded, 1, 2), F.lit(":"), F.substring(padded, 3, 2)),
    ).otherwise(s)


def _seconds_of_hhmm(hhmm: Column) -> Column:
    hour = F.regexp_extract(hhmm, _HH_MM, 1).try_cast("int")
    minute = F.regexp_extract(hhmm, _HH_MM, 2).try_cast("int")
    valid = hhmm.rlike(_HH_MM) & (hour <= 23) & (minute <= 59)
    return F.when(valid, hour * 3600 + minute * 60).cast("int")


def hour_to_seconds(raw: Column) -> Column:
    """Seconds since midnight of an hour string, or null.

    Strip white space; '.' becomes ':'; a colon-free value of 3 or 4 characters
    is left-padded with '0' to 4 and split as HH:MM.  The result must be one or
    two digits, ':', one or two digits, with hour 0-23 and minute 0-59.  So
    '900', '9.00' and ' 9:00 ' give 32400, while '9', '24:00' and '09:00:00'
    give null.
    """
    return _seconds_of_hhmm(_hhmm(strip_ws(raw)))


def with_hour_seconds(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``hour_to_seconds`` for several columns (``{raw: target}``), computed in
    stages so each intermediate value is evaluated once per row."""
    tmp = {raw: f"_h{i}" for i, raw in enumerate(columns)}
    df = df.withColumns({t: strip_ws(F.col(raw)) for raw, t in tmp.items()})
    df = df.withColumns({t: _hhmm(F.col(t)) for t in tmp.values()})
    df = df.withColumns({target: _seconds_of_hhmm(F.col(tmp[raw])) for raw, target in columns.items()})
    return df.drop(*tmp.values())


def is_open_at(open_time: Column, close_time: Column, at: Column) -> Column:
    """open_time <= at <= close_time, inclusive; null bounds and ranges that
    run past midnight never match (the comparison is false or null)."""
    return F.coalesce((open_time <= at) & (at <= close_time), F.lit(False))


def seconds_of_day(ts: Column) -> Column:
    """Time of day of a timestamp in whole seconds, as stored."""
    return (F.hour(ts) * 3600 + F.minute(ts) * 60 + F.floor(F.second(ts))).cast("int")


def hhmm_text(seconds: Column) -> Column:
    """Seconds since midnight as HH:mm."""
    h = F.floor(seconds / 3600)
    m = F.floor((seconds % 3600) / 60)
    return F.concat(F.lpad(h.cast("string"), 2, "0"), F.lit(":"),
                    F.lpad(m.cast("string"), 2, "0"))


def wall_clock_instant(ntz: Column) -> Column:
    """A zone-less timestamp as the instant of that wall-clock time in UTC,
    computed without the session time zone (for event-time watermarks)."""
    days = F.datediff(F.to_date(ntz), F.lit("1970-01-01").cast("date")).cast("long")
    micros = (days * 86_400_000_000 + F.hour(ntz).cast("long") * 3_600_000_000
              + F.minute(ntz).cast("long") * 60_000_000
              + (F.date_part(F.lit("SECOND"), ntz) * 1_000_000).cast("long"))
    return F.timestamp_micros(micros)
