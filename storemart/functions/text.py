"""String cleaning for manually entered data: whitespace, case, aliases, boolean flags and keys."""

import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from storemart.functions.columns import ColumnOrName, as_column

# Unicode whitespace, as a regex character class and as literal characters.
SPACE = r"\p{IsWhite_Space}"
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_WORD_START = rf"(?<=[{SPACE}\p{{Punct}}&&[^']])"

# Spreadsheet values that are parsed as true.
TRUTHY = ("Y", "YES", "TRUE", "1")


def trim_space(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's `trim` leaves tabs and non-breaking spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def blank_to_null(text: ColumnOrName) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def title_case(text: ColumnOrName) -> Column:
    """Capitalise after whitespace and punctuation, but not after an apostrophe: `South-B`, `King's`."""
    words = F.split(F.lower(text), _WORD_START)
    capitalised = F.transform(
        words,
        lambda word: F.concat(F.upper(word.substr(1, 1)), F.substr(word, F.lit(2))),
    )
    return F.array_join(capitalised, "")


def digits_only(text: ColumnOrName) -> Column:
    """Keep only the ASCII digits."""
    return F.regexp_replace(text, "[^0-9]+", "")


def alphanumeric_key(text: ColumnOrName) -> Column:
    """Keep only ASCII letters and digits, uppercased, so `kda-123 a` and `KDA 123A` produce the same key."""
    return F.upper(F.regexp_replace(text, "[^A-Za-z0-9]+", ""))


_STYLES: dict[str, Callable[[Column], Column]] = {
    "trim": as_column,
    "lower": F.lower,
    "upper": F.upper,
    "title": title_case,
    "key": alphanumeric_key,
    "optional": blank_to_null,
}


def normalize_text(text: ColumnOrName, style: str = "trim") -> Column:
    """Trim a spreadsheet value, treating null as an empty string, and apply a normalisation style.

    Supported styles are `trim`, `lower`, `upper`, `title`, `key` (letters and digits only) and `optional`
    (empty strings become null).
    """
    return _STYLES[style](trim_space(F.coalesce(text, F.lit(""))))


def map_lookup(key: Column, mapping: Mapping) -> Column:
    """Look up `key` in a small literal map, returning null if it is missing."""
    return F.try_element_at(
        F.create_map(*[F.lit(item) for entry in mapping.items() for item in entry]), key
    )


def canonicalize(
    text: ColumnOrName,
    aliases: Mapping[str, str],
    fallback: Callable[[Column], Column] = F.lower,
) -> Column:
    """Map known aliases to their canonical value, ignoring case, and apply `fallback` to all other values."""
    canonical = map_lookup(
        F.lower(text), {alias.lower(): value for alias, value in aliases.items()}
    )
    return F.coalesce(canonical, fallback(as_column(text)))


def parse_flag(text: ColumnOrName, truthy: Sequence[str] = TRUTHY) -> Column:
    """Parse a yes/no string as a boolean: true if it is in `truthy`, null if blank, false otherwise."""
    return F.upper(normalize_text(text, "optional")).isin(
        [value.upper() for value in truthy]
    )


def classify_keywords(
    text: ColumnOrName, labels: Mapping[str, str], default: str
) -> Column:
    """Return the label of the first keyword in `labels` that the text contains, ignoring case, or `default`."""
    lower_text = F.lower(text)
    matches = [
        F.when(lower_text.contains(keyword.lower()), label)
        for keyword, label in labels.items()
    ]
    return F.coalesce(*matches, F.lit(default))


def reconcile_id(
    identifier: ColumnOrName, prefix: str = "ZN", replacement: str = "Z"
) -> Column:
    """Replace an id prefix to align join keys across systems: the feeds use `ZN001`, the spreadsheet `Z001`."""
    return F.regexp_replace(
        identifier, rf"\A{re.escape(prefix)}", re.escape(replacement)
    )


def surrogate_key(natural_key: ColumnOrName) -> Column:
    """Return a deterministic surrogate key: the MD5 hex digest of the cleaned natural key."""
    return F.md5(natural_key)


def format_composite_key(columns: Sequence[str]) -> Column:
    """Format a composite key as a single `|`-delimited string."""
    return F.concat_ws("|", *[F.col(name).cast("string") for name in columns])
