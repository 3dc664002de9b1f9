"""Epoch-aligned ticks over timestamps without a time zone.

Ticks are fixed-length intervals counted from 1970-01-01 00:00:00.  Working in
integer microseconds keeps tick numbers exact and independent of the session
time zone.  Both ``timestamp_ntz`` columns (the tables' type) and zoned
``timestamp`` columns are supported.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from nightjar.functions.exact import floor_div

_EPOCH = {
    "timestamp_ntz": "TIMESTAMP_NTZ'1970-01-01 00:00:00'",
    "timestamp": "TIMESTAMP'1970-01-01 00:00:00Z'",
}


def _epoch(kind: str) -> Column:
    if kind not in _EPOCH:
        raise ValueError(f"kind must be one of {sorted(_EPOCH)}, not {kind!r}")
    return F.expr(_EPOCH[kind])


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(ts, kind: str = "timestamp_ntz") -> Column:
    """Microseconds from the epoch to ``ts`` as bigint.

    For ``timestamp_ntz`` the value is built from the wall-clock fields (days
    since 1970-01-01, hour, minute, seconds with fraction), which involve no
    time zone; ``timestamp_diff`` would convert through the session zone and
    shift readings around daylight-saving changes.
    """
    t = _col(ts)
    if kind == "timestamp":
        return F.unix_micros(t)
    if kind != "timestamp_ntz":
        raise ValueError(f"kind must be one of {sorted(_EPOCH)}, not {kind!r}")
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("long")
    seconds = F.date_part(F.lit("SECOND"), t)
    return (
        days * F.lit(86_400_000_000)
        + F.hour(t).cast("long") * F.lit(3_600_000_000)
        + F.minute(t).cast("long") * F.lit(60_000_000)
        + (seconds * F.lit(1_000_000)).cast("long")
    )


def from_epoch_micros(micros, kind: str = "timestamp_ntz") -> Column:
    """Inverse of :func:`epoch_micros`."""
    return F.timestamp_add("MICROSECOND", _col(micros), _epoch(kind))


def tick_of(ts, interval_s: int, kind: str = "timestamp_ntz") -> Column:
    """Number of the ``interval_s``-second tick holding ``ts``."""
    return floor_div(epoch_micros(ts, kind), F.lit(int(interval_s) * 1_000_000))


def tick_start(tick, interval_s: int, kind: str = "timestamp_ntz") -> Column:
    """Start timestamp of tick number ``tick``."""
    return from_epoch_micros(_col(tick) * F.lit(int(interval_s) * 1_000_000), kind)
