"""Column expressions. All of them are built-in Spark expressions, so they stay
inside whole-stage code generation."""

from nightjar.functions.exact import exact_square, exact_sum_of, floor_div
from nightjar.functions.numbers import is_finite, lenient_number
from nightjar.functions.time import (
    epoch_micros,
    from_epoch_micros,
    tick_of,
    tick_start,
)
from nightjar.functions.usage import (
    CPU_THRESHOLDS,
    MEM_THRESHOLDS,
    SILENT_CELL,
    band,
    cpu_percent,
    format_status_line,
    mem_percent,
    parse_cpu,
    parse_mem,
    strip_line_breaks,
)

__all__ = [
    "CPU_THRESHOLDS", "MEM_THRESHOLDS", "SILENT_CELL", "band", "cpu_percent",
    "epoch_micros", "exact_square", "exact_sum_of", "floor_div",
    "format_status_line", "from_epoch_micros", "is_finite", "lenient_number",
    "mem_percent", "parse_cpu", "parse_mem", "strip_line_breaks", "tick_of",
    "tick_start",
]
