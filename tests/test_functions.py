"""Test column functions against hand-computed results. All input values and phone numbers are synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from storemart.functions import aggregates, contacts, dates, numbers, text
from storemart.models import staging
from storemart.session import create_local_df
from tests.support import rows_of

MARCH_5 = date(2026, 3, 5)


@pytest.fixture(scope="module")
def apply(spark):
    def evaluate(column_fn, values, dtype="string") -> dict:
        df = create_local_df(spark, [(value,) for value in values], f"value {dtype}")
        return dict(df.select("value", column_fn(F.col("value"))).collect())

    return evaluate


def test_parse_mixed_date_handles_all_supported_formats(apply):
    valid = [
        "2026-03-05",
        "2026-03-05 08:00",
        " 05/03/2026\t",
        "Mar 5",
        "mARCH 05",
        "05-03-26",
    ]
    invalid = [
        "31/02/2026",
        "5/3/2026",
        "05/03/2026 x",
        "Sept 5",
        "Mar  5",
        "Feb 29",
        "٢٠٢٦-٠٣-٠٥",
        "",
        None,
    ]
    expected = dict.fromkeys(valid, MARCH_5) | dict.fromkeys(invalid)
    assert apply(dates.parse_mixed_date, expected) == expected


def test_two_digit_years_pivot_at_69(apply):
    expected = {
        "01-02-69": date(1969, 2, 1),
        "01-02-68": date(2068, 2, 1),
        "29-02-00": date(2000, 2, 29),
    }
    assert apply(dates.parse_mixed_date, expected) == expected


def test_date_formats_and_default_year_are_configurable(apply):
    raw_dates = ["05-03-26", "Mar 5"]
    parsed_2020 = apply(
        lambda col: dates.parse_mixed_date(col, staging.ROSTER_DATE_FORMATS, 2020),
        raw_dates,
    )
    assert parsed_2020 == {"05-03-26": None, "Mar 5": date(2020, 3, 5)}
    assert (
        apply(lambda col: dates.parse_mixed_date(col, default_year=None), raw_dates)[
            "Mar 5"
        ]
        is None
    )


def test_normalize_phone_returns_e164_format(apply):
    valid = ["0712 345 678", "+254712345678", "712345678", " 254 (712) 345-678"]
    invalid = [
        "+2540712345678",
        "\t+254012345678",
        "812345678",
        "07123456789",
        "",
        None,
    ]
    expected = (
        dict.fromkeys(valid, "+254712345678")
        | dict.fromkeys(invalid)
        | {"112345678": "+254112345678"}
    )
    assert apply(contacts.normalize_phone, expected) == expected


def test_parse_amount_extracts_digits_and_applies_thousands_suffix(apply):
    valid = {
        "KES 15,000": "15000",
        "15K": "15000",
        "1.5k ": "1500",
        "-200": "200",
        "Ksh. 15,000": "0.15",
    }
    rounded = {
        "0.005": "0.01",
        "0.004" + "9" * 60: "0",
        "1.234565K": "1234.57",
        "0" * 50 + "7.": "7",
    }
    expected = {raw: Decimal(value) for raw, value in (valid | rounded).items()}
    expected |= dict.fromkeys(
        ["", "n/a", "1.2.3", ".", "K", "9" * 17, "9" * 14 + "K", None]
    )
    assert apply(numbers.parse_amount, expected) == expected


@pytest.mark.parametrize(
    ("style", "expected"),
    [
        ("trim", {"\t a  b \n": "a  b", None: ""}),
        ("lower", {" BÖRÉ ": "böré"}),
        ("upper", {" sũfélé": "SŨFÉLÉ"}),
        (
            "title",
            {
                "south-b": "South-B",
                "KING'S park": "King's Park",
                "a/b (é)": "A/B (É)",
                "": "",
            },
        ),
        ("key", {"kda-123 a": "KDA123A", "é--": ""}),
        ("optional", {" \t": None, " x ": "x"}),
    ],
)
def test_normalize_text_styles(apply, style, expected):
    assert apply(lambda col: text.normalize_text(col, style), expected) == expected


def test_trim_space_removes_exactly_unicode_whitespace(apply):
    characters = [chr(code_point) for code_point in [*range(1, 0x3001), 0xFEFF]]
    is_trimmed = apply(lambda col: text.trim_space(col) == "", characters)
    assert is_trimmed == apply(lambda col: col.rlike(text.SPACE), characters)
    assert is_trimmed["\xa0"] and not is_trimmed["\u200b"]


def test_canonicalize_ignores_alias_case_and_uses_fallback(apply):
    counties = {"NBO": "Nairobi", "kia": "Kiambu", "machakos": "Machakos", None: None}
    assert (
        apply(
            lambda col: text.canonicalize(col, staging.COUNTY_ALIASES, text.title_case),
            counties,
        )
        == counties
    )
    statuses = {"On Leave": "on_leave", "": "unknown", "OFF": "off"}
    assert (
        apply(lambda col: text.canonicalize(col, staging.STATUS_ALIASES), statuses)
        == statuses
    )


def test_parse_flag_returns_nullable_boolean(apply):
    expected = {
        "y": True,
        " Yes": True,
        "TRUE": True,
        "1": True,
        "N": False,
        "maybe": False,
        " ": None,
        None: None,
    }
    assert apply(text.parse_flag, expected) == expected


def test_classify_keywords_prioritizes_first_listed_keyword(apply):
    expected = {
        "old canter, replaces HIACE": "Toyota Hiace",
        "bike": "Unknown",
        None: "Unknown",
    }
    assert (
        apply(
            lambda col: text.classify_keywords(col, staging.VEHICLE_TYPES, "Unknown"),
            expected,
        )
        == expected
    )


def test_reconcile_id_replaces_only_leading_prefix(apply):
    expected = {
        "ZN001": "Z001",
        "Z001": "Z001",
        "AZN1": "AZN1",
        "zn001": "zn001",
        "ZNZN": "ZZN",
        None: None,
    }
    assert apply(text.reconcile_id, expected) == expected


def test_durations_truncate_minutes_and_floor_seconds_in_dst_gap(apply):
    start = datetime(2026, 3, 8, 2, 30)
    cases = {20: (0, 20), -90: (-1, -90), -0.5: (0, -1), 3600: (60, 3600)}
    expected = {
        start + timedelta(seconds=seconds): result for seconds, result in cases.items()
    }

    def compute_durations(end_ts):
        start_ts = dates.timestamp_ntz_literal(start)
        return F.struct(
            dates.minutes_between(start_ts, end_ts),
            dates.seconds_between(start_ts, end_ts),
        )

    assert apply(compute_durations, expected, "timestamp_ntz") == expected


def test_on_days_is_never_null(apply):
    days = [MARCH_5, date(2026, 3, 6), None]
    for target_days in ([], [MARCH_5], [None], days):
        assert apply(partial(dates.on_days, days=target_days), days, "date") == {
            day: day in target_days for day in days
        }


def test_latest_non_null_skips_nulls_and_ranks_undated_values_last(spark):
    rows = [
        *[("skips null", 1, "A"), ("skips null", 2, None)],
        *[("undated counts", None, "B"), ("undated counts", 2, None)],
        *[("undated loses", None, "Z"), ("undated loses", 1, "C")],
        *[("tie", 1, "D"), ("tie", 1, "E"), ("none", 1, None)],
    ]
    grouped = create_local_df(
        spark, rows, "name string, day int, value string"
    ).groupBy("name")
    actual = dict(rows_of(grouped.agg(aggregates.latest_non_null("value", "day"))))
    assert actual == {
        "skips null": "A",
        "undated counts": "B",
        "undated loses": "C",
        "tie": "E",
        "none": None,
    }


cell_text_lists = st.lists(
    st.text("aZéÖk0127.+-/'*@ \t\n ", max_size=14), min_size=40, max_size=80
)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(cell_text_lists)
def test_cleaning_functions_are_idempotent(apply, cells):
    cleaners = [
        text.trim_space,
        text.title_case,
        text.alphanumeric_key,
        contacts.normalize_phone,
    ]
    is_idempotent = apply(
        lambda col: F.least(
            *[clean(col).eqNullSafe(clean(clean(col))) for clean in cleaners]
        ),
        cells,
    )
    assert all(is_idempotent.values())


@pytest.mark.parametrize(
    "mask", [contacts.mask_name, contacts.mask_email, contacts.mask_phone]
)
@settings(max_examples=3, deadline=None, database=None, derandomize=True)
@given(cells=cell_text_lists)
def test_masking_does_not_leak_original_value(apply, mask, cells):
    masked_by_value = apply(
        mask, [*cells, "J", "J***", "j***@***", "***12", "12", "", None]
    )
    assert masked_by_value.pop(None) is None
    for value, masked in masked_by_value.items():
        assert masked is not None
        if len(value) >= 8 or any(character.isalnum() for character in value):
            assert value.lower() not in masked.lower()
