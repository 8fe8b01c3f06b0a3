"""Cache row and check counts per league and season, so that jobs recount only changed seasons.

Each count in the regular table ``season_counts`` is stored with the fingerprint of its source
files. Any write to a season changes its files and invalidates the cached count, so a stale count is
never used, regardless of which job or stream made the change.
"""

from collections.abc import Collection, Mapping
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, create_map, lit, try_element_at

from hoopmill.operators.checks import compute_table_counts
from hoopmill.sources import tables
from hoopmill.sources.tables import Table
from hoopmill.sources.warehouse import Warehouse


def get_current_counts(
    warehouse: Warehouse, tables_to_count: Collection[Table]
) -> DataFrame:
    """Return counts for all seasons of the given tables, scanning only uncached seasons."""
    cached_counts = warehouse.read(tables.SEASON_COUNTS)
    cached_fingerprints = set()
    if warehouse.holds(tables.SEASON_COUNTS):
        cached_fingerprints = {
            fingerprint
            for (fingerprint,) in cached_counts.select("stamp").distinct().collect()
        }

    new_counts, current_fingerprints = [], set()
    for table in dict.fromkeys(tables_to_count):
        fingerprints, seasons = warehouse.season_stamps(table), None
        if fingerprints is not None:
            current_fingerprints.update(fingerprints.values())
            seasons = [
                season
                for season, fingerprint in fingerprints.items()
                if fingerprint not in cached_fingerprints
            ]
        if seasons != []:
            labels = {
                "table_name": lit(table.name),
                "stamp": _season_fingerprint_column(fingerprints),
            }
            new_counts.append(
                compute_table_counts(table, warehouse.read(table, seasons)).withColumns(
                    labels
                )
            )

    is_requested = col("table_name").isin([table.name for table in tables_to_count])
    retained_counts = cached_counts.filter(
        ~is_requested
        | col("stamp").isin(sorted(current_fingerprints & cached_fingerprints))
    )
    counts = reduce(DataFrame.unionByName, new_counts, retained_counts)
    return (_persist_counts(warehouse, counts) if new_counts else counts).filter(
        is_requested
    )


def get_table_sizes(counts: DataFrame, name: str) -> DataFrame:
    """Select row counts by table, league and season from :func:`get_current_counts` as ``name``."""
    row_counts = counts.filter("measure = table_name")
    return row_counts.select(
        "table_name", "league_id", "season", col("value").alias(name)
    )


def _persist_counts(warehouse: Warehouse, counts: DataFrame) -> DataFrame:
    """Write and read back the counts, or return them unsaved if another build committed first."""
    try:
        return warehouse.replace(tables.SEASON_COUNTS, counts)
    except FileExistsError:
        return counts


def _season_fingerprint_column(fingerprints: Mapping[str, str] | None) -> Column:
    if fingerprints is None:
        return lit(None).cast("string")
    return try_element_at(
        create_map(*map(lit, chain(*fingerprints.items()))), col("season")
    )
