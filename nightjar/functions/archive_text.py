"""Times, dates and sky coordinates written as text in observation records.

White space around a value is ignored.  Text in any other form, and impossible
values such as month 13, give NULL.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHITE_SPACE = " \t\n\u000b\f\r"
_TIME = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(?:(?<=\.\d{6})\d+)?$"
_DATE = r"^\d{4}-\d{2}-\d{2}$"
_SEXAGESIMAL = r"^([+-]?)(\d{2}):([0-5]\d):([0-5]\d(?:\.\d+)?)$"
_DECIMAL = r"^[+-]?(?:\d+(?:\.\d*)?|\.\d+)$"


def _trimmed(name: str) -> Column:
    return F.trim(F.col(name), F.lit(_WHITE_SPACE))


def iso_timestamp(name: str) -> Column:
    """``YYYY-MM-DDThh:mm:ss``, with or without a fraction, to the microsecond."""
    return F.regexp_extract(_trimmed(name), _TIME, 1).try_cast("timestamp_ntz")


def iso_date(name: str) -> Column:
    """``YYYY-MM-DD`` as a date."""
    text = _trimmed(name)
    return F.when(text.rlike(_DATE), text.try_cast("date"))


def _degrees(name: str, per_unit: int) -> Column:
    text = _trimmed(name)
    whole, minutes, seconds = (F.regexp_extract(text, _SEXAGESIMAL, n).try_cast("double") for n in (2, 3, 4))
    size = (whole + minutes / 60 + seconds / 3600) * per_unit
    # The sign covers the whole value, also where the first part is zero.
    signed = F.when(text.startswith("-"), -size).otherwise(size)
    return F.when(text.rlike(_SEXAGESIMAL), signed).when(text.rlike(_DECIMAL), text.try_cast("double"))


def right_ascension_degrees(name: str) -> Column:
    """``hh:mm:ss`` (an hour is 15 degrees) or decimal degrees, 0 to below 360."""
    value = _degrees(name, 15)
    return F.when((value >= 0) & (value < 360), value)


def declination_degrees(name: str) -> Column:
    """``dd:mm:ss`` or decimal degrees, -90 to 90."""
    value = _degrees(name, 1)
    return F.when(F.abs(value) <= 90, value)
