"""Tests for game card formatting, title matching, and time-zone-independent date handling."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from playshelf.functions.dates import load_timestamp, utc_date
from playshelf.functions.text import (
    NO_COVER_URL,
    cover_url,
    normalize_title,
    rating_text,
    release_text,
    title_matches,
    format_update_time,
)
from tests.building import create_df

VALUE_COLUMN = "value"


@pytest.fixture(scope="module")
def apply(spark):
    """Return a helper that evaluates a VALUE_COLUMN expression per input in a non-UTC session."""
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/New_York")

    def evaluate(expression, values, data_type):
        df = create_df(
            session, [(value,) for value in values], f"{VALUE_COLUMN} {data_type}"
        )
        return dict(df.select(VALUE_COLUMN, expression).collect())

    return evaluate


def test_rating_rounding_matches_python(apply):
    expected = {step / 20: f"{step / 20:.1f}" for step in range(2001)} | {None: None}
    assert apply(rating_text(F.col(VALUE_COLUMN)), expected, "double") == expected


def test_utc_date_floors_pre_epoch_timestamps(apply):
    expected = {
        -1: date(1969, 12, 31),
        0: date(1970, 1, 1),
        86_399: date(1970, 1, 1),
        None: None,
    }
    assert apply(utc_date(VALUE_COLUMN), expected, "bigint") == expected


def test_load_timestamp_is_null_for_invalid_load_ids(apply):
    load_start = datetime(2025, 4, 14, 4)
    expected = {"1744603200.99": load_start, "1744603200": load_start}
    expected |= dict.fromkeys(["manual-fix", "", ".5", "9" * 18, "9" * 30])
    assert apply(load_timestamp(VALUE_COLUMN), expected, "string") == expected


def test_update_time_in_local_dst_gap_is_not_shifted(apply):
    formatted = apply(
        format_update_time(load_timestamp(VALUE_COLUMN)), ["1741487459.1"], "string"
    )
    assert formatted == {"1741487459.1": "2025-03-09 02:30 UTC"}


def test_release_dates_are_formatted_in_english(apply):
    expected = {date(2025, 9, 3): "Sep 03, 2025", None: None}
    assert apply(release_text(F.col(VALUE_COLUMN)), expected, "date") == expected


def test_cover_url_uses_placeholder_for_null_image_id(apply):
    expected = {
        "a1": "https://images.example.test/cover_big/a1.jpg",
        None: NO_COVER_URL,
    }
    assert apply(cover_url(F.col(VALUE_COLUMN)), expected, "string") == expected


def test_normalize_title_preserves_accents(apply):
    expected = {" ÉLAN \t\r\n Two ": "élan two", " \n": "", "a b": "a b"}
    assert apply(normalize_title(F.col(VALUE_COLUMN)), expected, "string") == expected


@pytest.mark.parametrize(
    ("search", "literal", "matches"),
    [
        ("", False, {"", "RED", "r.d", "r\nd", "Bred"}),
        ("R.D", False, {"RED", "r.d", "Bred"}),
        ("^red", False, {"RED"}),
        ("R.D", True, {"r.d"}),
        ("(", True, set()),
    ],
)
def test_title_search_is_case_insensitive(apply, search, literal, matches):
    titles = [None, "", "RED", "r.d", "r\nd", "Bred"]
    is_match = apply(
        title_matches(F.col(VALUE_COLUMN), search, literal), titles, "string"
    )
    assert {title for title in titles if is_match[title]} == matches
