"""Date formulas. None of them depends on the session's time zone."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The spellings that are accepted unless a job is given others.
DATE_FORMATS = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "M/d/yyyy")

_YEAR_PATTERN = r"(?!0000)\d\d\d\d"
# The fields that a form can have, each with the text that it stands for.
_FIELD_PATTERNS = {
    "yyyy": _YEAR_PATTERN,
    "MMM": "[A-Za-z]{3}",
    **dict.fromkeys(["MM", "dd", "HH", "mm", "ss"], r"\d\d"),
    **dict.fromkeys(["M", "d", "H"], r"\d\d?"),
}
_DEFAULT_FORMATS_PATTERN = rf"\A(?:{_YEAR_PATTERN}-\d\d-\d\d(?: \d\d:\d\d:\d\d)?|\d\d?/\d\d?/{_YEAR_PATTERN})\z"

_SECONDS_PER_DAY = 86_400


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01'")


def parse_with_format(text: Column, form: str) -> Column:
    """The timestamp, without a zone, that the whole text spells in this form; else null.

    A form is made of ``yyyy``, ``MM``, ``dd``, ``HH``, ``mm`` and ``ss``; of ``M``, ``d`` and ``H``
    for one or two digits; and of ``MMM`` for a month's short name. Anything else stands for itself.
    """
    parts = re.findall(
        f"(?:(?!{'|'.join(_FIELD_PATTERNS)}).)+|{'|'.join(_FIELD_PATTERNS)}", form
    )
    if not {"y", "M", "d"} <= {part[0] for part in parts if part in _FIELD_PATTERNS}:
        raise ValueError(
            f"the date form {form!r} needs a year (yyyy), a month and a day"
        )
    shape = "".join(_FIELD_PATTERNS.get(part, re.escape(part)) for part in parts)
    pattern = "".join(
        p if p in _FIELD_PATTERNS else "'" + p.replace("'", "''") + "'" for p in parts
    )
    well_shaped = F.when(text.rlike(rf"\A{shape}\z"), F.concat(text, F.lit(" Z")))
    in_utc = F.try_to_timestamp(well_shaped, F.lit(f"{pattern} X"))
    return F.timestamp_add("MICROSECOND", F.unix_micros(in_utc), _epoch())


def parse_timestamp(text: Column, forms: Sequence[str] = DATE_FORMATS) -> Column:
    """Date text as the first of the forms reads it; null unless it names a real date and time.

    The usual forms take a faster way. There too the spelling is checked first, because a cast alone
    would read ``45291`` as a year, and would accept the year 0000.
    """
    if tuple(forms) != DATE_FORMATS:
        return F.coalesce(*(parse_with_format(text, form) for form in forms))
    month_and_day = F.replace(F.substring_index(text, "/", 2), F.lit("/"), F.lit("-"))
    year_first = F.concat_ws("-", F.substring_index(text, "/", -1), month_and_day)
    iso = F.when(text.contains("/"), year_first).otherwise(text)
    return F.when(text.rlike(_DEFAULT_FORMATS_PATTERN), iso).try_cast("timestamp_ntz")


def is_unparseable_date(text: Column, forms: Sequence[str] = DATE_FORMATS) -> Column:
    """Whether there is text that does not read as a date."""
    return F.isnotnull(text) & F.isnull(parse_timestamp(text, forms))


def month_start(moment: Column | str) -> Column:
    """The first day of the calendar month."""
    return F.trunc(F.to_date(moment), "month")


def month_label(moment: Column | str) -> Column:
    """The calendar month as ``yyyy-MM``."""
    return F.substring(F.to_date(moment).cast("string"), 1, 7)


def month_index(moment: Column | str) -> Column:
    """A number that grows by one from each calendar month to the next."""
    return F.year(moment) * 12 + F.month(moment)


def epoch_seconds(moment: Column) -> Column:
    """The whole seconds from the start of 1970 to a timestamp, as its wall clock shows them."""
    return (moment.cast("timestamp_ntz") - _epoch()).cast("bigint")


def elapsed_days(start: Column, end: Column) -> Column:
    """Whole 24-hour days between two timestamps, floored, so six hours backwards is -1."""
    seconds = (end - start).cast("decimal(20, 6)")
    return F.floor(seconds / _SECONDS_PER_DAY).cast("bigint")
