"""Normalisation, match keys and PII masking for phone numbers, email addresses and names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from storemart.functions.columns import ColumnOrName, as_column
from storemart.functions.text import digits_only, trim_space

# Kenyan numbering plan: country code, subscriber number length and leading digits of mobile numbers.
COUNTRY_CODE = "254"
SUBSCRIBER_DIGITS = 9
MOBILE_FIRST_DIGITS = "17"

MASK = "***"


def _last_chars(text: Column, length: int) -> Column:
    """Return the last `length` characters. Spark's `right` would evaluate its argument twice."""
    return F.substring(text, -length, length)


def normalize_phone(phone: ColumnOrName, country: str = COUNTRY_CODE) -> Column:
    """Normalise a manually entered phone number to international format, or return null if it is invalid.

    The subscriber number must follow the country code or the trunk prefix 0; mobile numbers may omit the prefix.
    A country code followed by the trunk prefix is a data entry error that cannot be corrected safely.
    """
    digits = digits_only(phone)
    matches_format = digits.rlike(
        rf"\A(?:{country}|0|(?=[{MOBILE_FIRST_DIGITS}]))\d{{{SUBSCRIBER_DIGITS}}}\z"
    )
    has_both_prefixes = trim_space(phone).startswith(f"+{country}0")
    subscriber_number = _last_chars(digits, SUBSCRIBER_DIGITS)
    return F.when(
        matches_format & ~has_both_prefixes,
        F.concat(F.lit(f"+{country}"), subscriber_number),
    )


def normalize_phone_key(phone: ColumnOrName) -> Column:
    """Return the subscriber number as a format-independent match key, or null if the number is too short."""
    digits = digits_only(phone)
    return F.when(
        F.length(digits) >= SUBSCRIBER_DIGITS, _last_chars(digits, SUBSCRIBER_DIGITS)
    )


def normalize_email_key(email: ColumnOrName) -> Column:
    """Return the trimmed, lowercased address as a match key, or null if it contains no `@`."""
    return F.when(as_column(email).contains("@"), F.lower(trim_space(email)))


def _mask(value: ColumnOrName, partial_mask: Column) -> Column:
    """Return the partial mask, or the full mask if the value is so short that it would be fully exposed."""
    exposes_value = F.contains(F.lower(partial_mask), F.lower(value))
    return F.when(exposes_value, MASK).otherwise(partial_mask)


def mask_name(name: ColumnOrName) -> Column:
    """Mask a name, keeping only the initial: `W***`."""
    return _mask(name, F.concat(F.left(name, F.lit(1)), F.lit(MASK)))


def mask_email(email: ColumnOrName) -> Column:
    """Mask all but the first character: `w***@***`. The domain is masked too, as it can identify a person."""
    return _mask(email, F.concat(F.left(email, F.lit(1)), F.lit(f"{MASK}@{MASK}")))


def mask_phone(phone: ColumnOrName) -> Column:
    """Mask a phone number, keeping only the last two digits: `***78`."""
    return _mask(phone, F.concat(F.lit(MASK), _last_chars(digits_only(phone), 2)))
