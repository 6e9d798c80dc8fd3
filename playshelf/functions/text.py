"""Title matching and text formatting for cards and reports."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cover image URL components, and the placeholder for games without a cover.
COVER_PREFIX = "https://images.example.test/cover_big/"
COVER_SUFFIX = ".jpg"
NO_COVER_URL = "https://www.example.test/no_cover.png"


def cover_url(image_id: Column) -> Column:
    """Return the cover image URL, or the placeholder URL if `image_id` is null."""
    cover_url = F.concat(F.lit(COVER_PREFIX), image_id, F.lit(COVER_SUFFIX))
    return F.coalesce(cover_url, F.lit(NO_COVER_URL))


def title_matches(title: Column, pattern: str, literal: bool = False) -> Column:
    """Return whether `pattern` occurs in `title` after lowercasing both. Null titles never match.

    The pattern is a regular expression unless `literal` is set. Only LF is a line terminator.
    """
    if not pattern:
        return title.isNotNull()
    if literal:
        return F.lower(title).contains(pattern.lower())
    return F.lower(title).rlike("(?d)" + pattern.lower())


def normalize_title(title: Column) -> Column:
    """Lowercase and trim a title, collapsing consecutive whitespace into a single space."""
    return F.trim(F.regexp_replace(F.lower(title), "[ \t\n\r]+", " "))


def rating_text(rating: Column) -> Column:
    """Format a rating to one decimal place, using half-even rounding on the exact binary value."""
    return F.call_function("format_number", rating, F.lit("0.0"))


def release_text(release_date: Column) -> Column:
    """Format a date like 'Sep 03, 2025'."""
    return F.date_format(release_date, "MMM dd, yyyy")


def format_update_time(utc_time: Column) -> Column:
    """Format a timestamp_ntz like '2025-01-31 16:05 UTC'."""
    # date_format would convert via the session time zone and shift times that fall in a DST gap.
    return F.concat(F.substring(utc_time.cast("string"), 1, 16), F.lit(" UTC"))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the sorted, comma-separated names of the true conditions; empty if there are none."""
    return F.concat_ws(
        ",", *[F.when(conditions[name], name) for name in sorted(conditions)]
    )
