"""Incrementally update the finished games and daily form tables.

Changes to the raw games are picked up regardless of which jobs made them: see :mod:`.game_changes`.
"""

import logging
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, expr, lit, unix_date

from hoopmill.concurrency import run_concurrently
from hoopmill.operators import form
from hoopmill.operators.games import explode_team_ids, get_finished_games
from hoopmill.operators.keys import LEAGUE_SEASON, TEAM_SEASON
from hoopmill.plans import game_changes, game_loads
from hoopmill.plans.game_history import derive_from_raw_games
from hoopmill.sources import tables
from hoopmill.sources.increments import KeyLookup, list_seasons
from hoopmill.sources.scratch import materialize
from hoopmill.sources.tables import Table
from hoopmill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_TEAM_DAY_KEY = list(tables.TEAM_STATS.key)


@dataclass(frozen=True)
class FormUpdate:
    """``team_stats`` before and after an update, and the affected team-seasons (``touched``)."""

    before: DataFrame
    after: DataFrame
    touched: DataFrame

    def changes(self) -> DataFrame:
        """Diff both versions, labeling each row with its ``action``. Deleted rows keep old values."""
        value_columns = ", ".join(tables.TEAM_STATS.values)
        lookup = KeyLookup(self.touched)
        touched_keys = self.touched.selectExpr("*", "true AS listed")

        # Flag rows before the full join; doing it afterwards would shuffle the whole table again.
        def flag_touched(df: DataFrame, alias: str) -> DataFrame:
            flagged = lookup.candidates(df).join(touched_keys, TEAM_SEASON, "left")
            return flagged.unionByName(
                lookup.others(df), allowMissingColumns=True
            ).selectExpr(
                *_TEAM_DAY_KEY,
                f"struct({value_columns}) AS {alias}",
                f"listed IS NOT NULL AS {alias}_touched",
            )

        old = flag_touched(self.before, "old")
        new = flag_touched(self.after, "new")
        diff = old.join(new, _TEAM_DAY_KEY, "full").selectExpr(
            *_TEAM_DAY_KEY,
            "coalesce(new, old) AS shown",
            """CASE WHEN old IS NULL THEN 'inserted'
                    WHEN new IS NULL THEN 'deleted'
                    WHEN old <> new THEN 'updated'
                    ELSE 'unchanged' END AS action""",
            "coalesce(new_touched, old_touched, false) AS touched",
        )
        flattened = diff.select(*_TEAM_DAY_KEY, "shown.*", "action", "touched")
        return flattened.select(*tables.TEAM_STATS.columns, "action", "touched")


def update_team_stats(
    warehouse: Warehouse, payloads: DataFrame | None = None
) -> FormUpdate:
    """Load any landed games and incrementally update ``team_stats`` to match a full rebuild.

    ``games`` and ``team_form`` are also updated if they exist. An inserted or deleted game, or one
    whose result changed, affects both of its teams for that season, regardless of which job changed
    it. Rerunning after an interrupted run completes the remaining work.
    """
    game_loads.materialize_raw_games(warehouse)
    if not warehouse.has(tables.TEAM_STATS):
        catch_up(warehouse, tables.TEAM_STATS)
    before = warehouse.read(tables.TEAM_STATS)
    if payloads is not None:
        game_loads.load_games(warehouse, payloads)

    downstream_tables = list(filter(warehouse.has, game_changes.DOWNSTREAM_TABLES))
    tasks = [partial(catch_up, warehouse, table) for table in downstream_tables]
    applied_changes = dict(
        zip(downstream_tables, run_concurrently(warehouse.spark, *tasks), strict=True)
    )
    game_changes.prune_consumed_changes(warehouse)
    touched = (
        explode_team_ids(applied_changes[tables.TEAM_STATS])
        .select(*TEAM_SEASON)
        .distinct()
    )
    return FormUpdate(before, warehouse.read(tables.TEAM_STATS), touched)


def catch_up(warehouse: Warehouse, follower: Table) -> DataFrame:
    """Update a downstream table to match a full rebuild, and return the game changes applied.

    An up-to-date table is skipped. If its backlog is unknown, the table is rebuilt from all games.
    """
    backlog = game_changes.get_backlog(warehouse, follower)
    if backlog.changes is None:
        log.info(
            "%s is built from all raw games, since no notes tell what it lacks",
            follower.name,
        )
        raw_games = warehouse.read(tables.RAW_GAMES)
        warehouse.replace(
            follower, derive_from_raw_games(follower, raw_games), mark=backlog.mark
        )
        return raw_games

    changes = game_changes.filter_relevant_changes(follower, backlog.changes)
    if not backlog.is_current:
        recompute = (
            _get_game_updates
            if follower is tables.GAMES
            else partial(_recompute_affected_form, follower)
        )
        updates, affected_keys = recompute(warehouse, changes)
        warehouse.replace_groups(
            {follower: updates}, affected_keys, {follower: backlog.mark}
        )
    return changes


def _get_game_updates(
    warehouse: Warehouse, changes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the changed games that are finished, and the old and new keys of all changed games."""
    keys = materialize(changes.select("game_id", *LEAGUE_SEASON).distinct())
    return (
        get_finished_games(
            warehouse.read_matching(tables.RAW_GAMES, keys, keys.columns)
        ),
        keys,
    )


def _recompute_affected_form(
    table: Table, warehouse: Warehouse, changes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the recomputed form for the affected team-days, and the keys of those team-days."""
    calendars = _find_affected_days(warehouse, changes)
    games = explode_team_ids(warehouse.read(tables.RAW_GAMES, list_seasons(calendars)))
    team_seasons = KeyLookup(calendars.select(*TEAM_SEASON))
    team_games = team_seasons.matches(games).withColumnRenamed("team_id", "own")
    if table is tables.TEAM_FORM:
        daily_form = form.compute_form_with_box_stats(
            materialize(team_games), only="own"
        )
    else:
        daily_form = form.compute_daily_form(
            materialize(get_finished_games(team_games, "own")), only="own"
        )
    # Already partitioned by team. Adding the date to the join key would cause another shuffle.
    affected_dates = _merge_calendars(calendars, "team_id").withColumnRenamed(
        "team_id", "wanted_id"
    )
    is_affected = expr("team_id = wanted_id AND array_contains(dates, stat_date)")
    return daily_form.join(affected_dates, is_affected, "left_semi"), _explode_dates(
        calendars
    )


def _find_affected_days(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    """Return each affected team-season's game dates from its earliest change onward.

    A mislabeled game can put a date in two seasons, in which case the more complete season gets the
    row, so each date is listed under every season that contains it. Other seasons are scanned with
    a pushdown filter that skips most of their Parquet files. Each team-season's dates are collected
    into one ``dates`` array, whose size is bounded by the number of calendar days.
    """
    changed_days = _get_team_game_days(changes)
    dates_agg = expr("collect_set(stat_date) AS dates")
    lookup = KeyLookup(changed_days.select(*TEAM_SEASON).distinct())
    game_days = lookup.candidates(
        _get_team_game_days(warehouse.read(tables.RAW_GAMES, list_seasons(changes)))
    )
    affected = materialize(
        changed_days.selectExpr("*", "stat_date AS changed_on")
        .unionByName(game_days, allowMissingColumns=True)
        .groupBy(*TEAM_SEASON)
        .agg(dates_agg, expr("min(changed_on) AS first_change"))
        .filter("first_change IS NOT NULL")
        .selectExpr(*TEAM_SEASON, "filter(dates, day -> day >= first_change) AS dates")
    )
    days_in_range = _get_team_game_days(
        warehouse.read(tables.RAW_GAMES).filter(
            _within_date_ranges(_explode_dates(affected))
        )
    )
    overlapping = (
        KeyLookup(affected.select("team_id"))
        .candidates(days_in_range)
        .groupBy(*TEAM_SEASON)
        .agg(dates_agg)
        .join(
            _merge_calendars(affected, "team_id").withColumnRenamed(
                "dates", "at_stake"
            ),
            "team_id",
        )
        .filter("arrays_overlap(dates, at_stake)")
        .selectExpr(*TEAM_SEASON, "array_intersect(dates, at_stake) AS dates")
    )
    return materialize(
        _merge_calendars(affected.unionByName(overlapping), *TEAM_SEASON)
    )


def _merge_calendars(calendars: DataFrame, *group_columns: str) -> DataFrame:
    dates_agg = expr("array_distinct(flatten(collect_list(dates))) AS dates")
    return calendars.groupBy(*group_columns).agg(dates_agg)


def _explode_dates(calendars: DataFrame) -> DataFrame:
    return calendars.selectExpr("team_id", "explode(dates) AS stat_date", "season")


def _get_team_game_days(games: DataFrame) -> DataFrame:
    return explode_team_ids(games).selectExpr(
        "team_id", "game_date AS stat_date", "season"
    )


def _within_date_ranges(days: DataFrame) -> Column:
    """Build a predicate matching games within the date range of any season in ``days``."""
    epoch_day = unix_date("stat_date")
    date_ranges = (
        days.groupBy("season").agg(F.min(epoch_day), F.max(epoch_day)).collect()
    )
    predicates = [
        col("game_date").between(*[date_from_unix_date(lit(bound)) for bound in bounds])
        for _, *bounds in date_ranges
    ]
    return reduce(or_, predicates, lit(False))
