"""Parse the quote site's display strings into numeric values."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerloom.functions.numbers import ColumnOrName, as_column

# Base-10 exponent for each magnitude suffix, as in 1.25B.
_EXPONENTS = {"K": 3, "M": 6, "B": 9, "T": 12}

# Patterns end in \z because $ would also match before a trailing newline.
_NUMBER = r"(?:[0-9]{1,3}(?:,[0-9]{3})++|[0-9]+)(?:\.[0-9]+)?"
_ANY_AMOUNT = rf"(?i)^{_NUMBER}[KMBT]?(?: [A-Z]{{3}})?\z"
_DOLLAR_AMOUNT = rf"^{_NUMBER}[KMBT]? USD\z"
_PERCENTAGE = rf"^{_NUMBER}%\z"
_SIGNED_DECIMAL = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\z"


def parse_ratio(text: ColumnOrName) -> Column:
    """Parse a decimal such as ``1,234.56``. Other input, including ``NaN`` and ``1e3``, is null."""
    cleaned = F.trim(_replace(text, ",", ""))
    return F.when(cleaned.rlike(_SIGNED_DECIMAL), cleaned.try_cast("double"))


def parse_amount(text: ColumnOrName) -> Column:
    """Parse an amount such as ``1.25b eur``, ignoring case, padding and currency.

    Returns null for invalid input and for zero, which snapshots use to mark a missing value.
    """
    return _parse_scaled_amount(_normalize_spaces(text), _ANY_AMOUNT)


def parse_currency(text: ColumnOrName) -> Column:
    """Extract the uppercase currency code, if any, from an amount :func:`parse_amount` accepts."""
    normalized = _normalize_spaces(text)
    has_currency = normalized.contains(" ") & parse_amount(text).isNotNull()
    return F.when(has_currency, ascii_upper(F.substring_index(normalized, " ", -1)))


def parse_dollars(text: ColumnOrName) -> Column:
    """Parse a positive amount in the strict ``1.25B USD`` format, so results are safe to sum."""
    return _parse_scaled_amount(as_column(text), _DOLLAR_AMOUNT)


def parse_yield(text: ColumnOrName) -> Column:
    """Parse a percentage such as ``0.75%`` into a fraction. A bare ``0`` means no dividend."""
    normalized = _normalize_spaces(text)
    percent = _replace(F.substring_index(normalized, "%", 1), ",", "").try_cast(
        "double"
    )
    return F.when(normalized == "0", 0.0).when(
        normalized.rlike(_PERCENTAGE), percent / 100
    )


def ascii_upper(text: ColumnOrName) -> Column:
    """Uppercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)


def _replace(text: ColumnOrName, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))


def _normalize_spaces(text: ColumnOrName) -> Column:
    return F.trim(_replace(text, "\N{NO-BREAK SPACE}", " "))


def _parse_scaled_amount(text: Column, pattern: str) -> Column:
    """Parse ``1.1B`` as ``1.1E9``, avoiding the second rounding that multiplying would add."""
    number = ascii_upper(_replace(F.substring_index(text, " ", 1), ",", ""))
    for suffix, exponent in _EXPONENTS.items():
        number = _replace(number, suffix, f"E{exponent}")
    return F.nullif(F.when(text.rlike(pattern), number.try_cast("double")), F.lit(0.0))
