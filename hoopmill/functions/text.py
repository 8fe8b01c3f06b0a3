"""String helpers for matchups, win-loss records, names and URLs."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, concat, get, lit, split, trim, when


def is_away(matchup: Column) -> Column:
    """Return whether a matchup is from the away team's perspective, as in ``AAA @ BBB``."""
    return matchup.contains("@")


def opponent_abbreviation(matchup: Column) -> Column:
    """Extract ``BBB`` from ``AAA vs. BBB`` or ``AAA @ BBB``; null if there is no separator."""
    parts = when(matchup.contains(" vs. "), split(matchup, r" vs\. ")).otherwise(
        split(matchup, " @ ")
    )
    return trim(get(parts, 1))


def format_record(wins: Column | str, losses: Column | str) -> Column:
    """Format a record as ``wins-losses``; null if either input is null."""
    return concat(wins, lit("-"), losses)


def parse_record(record: Column | str) -> tuple[Column, Column]:
    """Parse a ``wins-losses`` string into two integer columns."""
    parts = split(record, "-")
    return get(parts, 0).try_cast("int"), get(parts, 1).try_cast("int")


def format_url(template: str, identifier: Column | str) -> Column:
    """Fill the ``{id}`` placeholder of a URL template."""
    prefix, placeholder, suffix = template.partition("{id}")
    if not placeholder:
        raise ValueError(f"the template {template!r} has no {{id}} placeholder")
    return concat(lit(prefix), identifier, lit(suffix))


def strip_accents(name: Column | str) -> Column:
    """Normalise a name to Unicode NFKD and remove combining marks, preserving case and spacing.

    Spark has no normalisation function, and its accent-insensitive collations also equate letters
    that NFKD treats as distinct, such as o and ø.
    """

    @arrow_udf("string")
    def remove_combining_marks(names: pa.Array) -> pa.Array:
        return pc.replace_substring_regex(
            pc.utf8_normalize(names, "NFKD"), r"\p{M}+", ""
        )

    return remove_combining_marks(name)
