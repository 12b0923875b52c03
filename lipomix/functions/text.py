"""Parse manually entered names, numbers and timestamps. Whitespace matching is Unicode-aware."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    nanvl,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    replace,
    translate,
    unix_seconds,
    when,
)

ColumnOrName = Column | str

# Typographic characters found in names, and their ASCII replacements.
_TYPOGRAPHIC_CHARS = "\N{NON-BREAKING HYPHEN}\N{EN DASH}\N{EM DASH}\N{NO-BREAK SPACE}"
_ASCII_REPLACEMENTS = "--- "

# A measurement written as "mean ± sd".
MEASUREMENT_PATTERN = r"([0-9.]+)\s*[±+/-]\s*([0-9.]+)"

# The lookbehinds avoid retrying the match at every character of a long digit or whitespace run.
_BOUNDED_MEASUREMENT_PATTERN = r"(?U)(?<![0-9.])" + MEASUREMENT_PATTERN
_TRIM_PATTERN = r"(?U)\A\s+|(?<!\s)\s++\z"
_NUMBER_PATTERN = (
    r"(?U)\A\s*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)\s*+\z"
)
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def strip(text: ColumnOrName) -> Column:
    return regexp_replace(text, _TRIM_PATTERN, "")


def clean_name(name: ColumnOrName) -> Column:
    """Normalize typographic dashes and spaces, trim, and replace double spaces; preserve case."""
    return replace(
        strip(translate(name, _TYPOGRAPHIC_CHARS, _ASCII_REPLACEMENTS)),
        lit("  "),
        lit(" "),
    )


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null, relying on infinity times 0 being NaN."""
    return nanvl(value + value * 0, lit(None))


def parse_number(text: ColumnOrName) -> Column:
    """Parse a finite number in ASCII decimal or scientific notation; return null if invalid.

    A plain cast would also accept '5d', 'nan' and hexadecimal floats, which are typos here.
    """
    return finite_or_null(regexp_extract(text, _NUMBER_PATTERN, 1).try_cast("double"))


def parse_decimal_comma(text: ColumnOrName) -> Column:
    """Like :func:`parse_number`, with every comma read as a decimal point."""
    return parse_number(translate(text, ",", "."))


def parse_measurement(text: ColumnOrName) -> tuple[Column, Column]:
    """Parse '61.8 ± 2.4' into mean and standard deviation; a plain number gives only a mean."""
    mean_text, sd_text = (
        regexp_extract(text, _BOUNDED_MEASUREMENT_PATTERN, group) for group in (1, 2)
    )
    mean = finite_or_null(mean_text.try_cast("double"))
    sd = finite_or_null(sd_text.try_cast("double"))
    no_match = mean_text == ""
    return (
        when(no_match, parse_number(text)).when(sd.isNotNull(), mean),
        when(no_match, None).when(mean.isNotNull(), sd),
    )


def parse_utc_time(text: ColumnOrName) -> Column:
    """Parse a strict 'YYYY-MM-DD hh:mm:ss' timestamp as UTC; return null if invalid."""
    return concat(regexp_substr(text, lit(_TIMESTAMP_PATTERN)), lit("Z")).try_cast(
        "timestamp"
    )


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))
