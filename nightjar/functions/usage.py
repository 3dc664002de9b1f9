"""Host usage arithmetic, severity bands and status-line text.

The monitor prints one line per host and poll, ``CPU %3d% MEM %3d%``, and
colours each percentage by fixed thresholds.  The two percentages round
differently: memory is truncated from used / total, CPU is 100 minus the idle
share, rounded half to even as ``printf("%3.0f")`` does.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from nightjar.functions.exact import floor_div

# Band thresholds (high, medium, low): a value strictly above a threshold is in
# that band; at or below the lowest it is idle.
CPU_THRESHOLDS = (90, 50, 10)
MEM_THRESHOLDS = (75, 50, 20)

# A host without a reading is shown as 17 spaces, the width of a status line.
SILENT_CELL = " " * 17

STATUS_FORMAT = "CPU %3d%% MEM %3d%%"
CPU_PATTERN = r"^CPU\s+(-?[0-9]+)%?(?:\s|$)"
MEM_PATTERN = r"^CPU\s+\S+\s+MEM\s+(-?[0-9]+)%?(?:\s|$)"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def cpu_percent(idle) -> Column:
    """100 - idle percent in double arithmetic, rounded half to even, as int."""
    return F.rint(F.lit(100.0) - _col(idle)).try_cast("int")


def mem_percent(used, total) -> Column:
    """floor(100 * used / total) in exact integer arithmetic; NULL for total 0."""
    scaled = F.try_multiply(_col(used).cast("long"), F.lit(100).cast("long"))
    return floor_div(scaled, _col(total).cast("long")).try_cast("int")


def band(pct, thresholds=CPU_THRESHOLDS) -> Column:
    """Grade a whole-number percentage: high, medium, low or idle; NULL stays NULL."""
    high, medium, low = thresholds
    p = _col(pct)
    return (
        F.when(p.isNull(), F.lit(None).cast("string"))
        .when(p > high, F.lit("high"))
        .when(p > medium, F.lit("medium"))
        .when(p > low, F.lit("low"))
        .otherwise(F.lit("idle"))
    )


def format_status_line(cpu_pct, mem_pct) -> Column:
    """``CPU   5% MEM 100%``; NULL when either percentage is NULL."""
    c, m = _col(cpu_pct), _col(mem_pct)
    return F.when(
        c.isNotNull() & m.isNotNull(), F.format_string(STATUS_FORMAT, c, m)
    )


def _extract_int(line: Column, pattern: str) -> Column:
    text = F.regexp_extract(line, pattern, 1)
    return F.nullif(text, F.lit("")).try_cast("int")


def parse_cpu(line) -> Column:
    """The number in the second word of a line that starts with the word ``CPU``."""
    return _extract_int(_col(line), CPU_PATTERN)


def parse_mem(line) -> Column:
    """The number after ``MEM`` where that follows the CPU part."""
    return _extract_int(_col(line), MEM_PATTERN)


def strip_line_breaks(line) -> Column:
    """Remove carriage returns and line feeds from a printed line."""
    return F.regexp_replace(_col(line), "[\\r\\n]", "")
