"""The commands that change a warehouse."""

import logging
from argparse import Namespace
from collections.abc import Callable
from contextlib import nullcontext
from datetime import date, datetime
from functools import wraps

from pyspark.sql import DataFrame

from hoopmill.cli.command import (
    OUTPUT_OPTIONS,
    WAREHOUSE_OPTION,
    Command,
    JobFailed,
    OptionAdder,
    write_or_show,
    option,
    create_session,
)
from hoopmill.operators import monitoring
from hoopmill.operators.completeness import MAX_MISSING_RATIO
from hoopmill.operators.refetch import MAX_GAP_DAYS
from hoopmill.plans import (
    analytics,
    award_forecast,
    award_repair,
    dimensions,
    form_update,
    game_history,
    loads,
    maintenance,
    publishing,
    purge_archive,
    reconciliation,
    refresh,
    screening,
    typed_fields,
    upkeep,
)
from hoopmill.plans.common import count_rows_by_table
from hoopmill.plans.gate import enforce_gate
from hoopmill.plans.ingestion import GAME_MODES, run_ingestion
from hoopmill.plans.run_log import recorded_run
from hoopmill.sources import tables
from hoopmill.sources.inputs import BYTES_PER_BATCH, FORMATS, read_files, stream_files
from hoopmill.sources.warehouse import Warehouse
from hoopmill.streaming.analytics import stream_playoff_upsets, stream_zone_baseline
from hoopmill.streaming.games import stream_games, stream_team_form, stream_team_stats
from hoopmill.streaming.monitoring import stream_check_failures

log = logging.getLogger(__name__)

Job = Callable[[Warehouse, Namespace], None]

COMMANDS: list[Command] = []

_LOAD_JOBS = {
    "standings": loads.load_standings,
    "playoff-games": loads.load_playoff_games,
    "player-seasons": loads.load_player_seasons,
    "shot-zones": loads.load_shot_zones,
    "winner-lines": loads.load_winner_lines,
    "league-averages": loads.load_league_averages,
}
_STREAM_JOBS = {
    "games": (stream_games, tables.API_PAYLOADS),
    "team-stats": (stream_team_stats, tables.API_PAYLOADS),
    "zone-baseline": (stream_zone_baseline, tables.API_PAYLOADS),
    "team-form": (stream_team_form, tables.RAW_GAMES),
    "playoff-upsets": (stream_playoff_upsets, tables.RAW_PLAYOFF_GAMES),
    "check-failures": (stream_check_failures, tables.CHECK_HISTORY),
}
_ANALYTICS_TABLES_BY_NAME = {table.name: table for table in analytics.ANALYTICS_TABLES}

_SOURCE_OPTION = option(
    "--source", metavar="FOLDER", help="where to read tables the warehouse lacks"
)
_FORMAT_OPTION = option(
    "--format", choices=FORMATS, default="parquet", help="of the input files"
)
_LANDING_OPTION = option(
    "--landing", required=True, metavar="PATH", help="the landed responses"
)
_SEASONS_OPTION = option("--seasons", nargs="+", metavar="SEASON", help="default: all")
_ID_RANGE_OPTIONS = (option("first_id", type=int), option("last_id", type=int))
_WINNERS_OPTION = option(
    "--winners", required=True, metavar="PATH", help="the list of award winners"
)


def _register_job(*options: OptionAdder, logged: bool = True) -> Callable[[Job], Job]:
    """Register a job as a command. Unless it keeps its own record, its runs go to the run log."""

    def register(job: Job) -> Job:
        @wraps(job)
        def run(args: Namespace) -> None:
            warehouse = Warehouse(create_session(args), args.warehouse, args.source)
            with recorded_run(warehouse, job.__name__) if logged else nullcontext():
                job(warehouse, args)

        COMMANDS.append(Command(run, (*options, WAREHOUSE_OPTION, _SOURCE_OPTION)))
        return job

    return register


def _read_payloads(warehouse: Warehouse, args: Namespace) -> DataFrame:
    return read_files(warehouse.spark, args.landing, tables.API_PAYLOADS, args.format)


@_register_job(
    option("--teams", required=True, metavar="PATH", help="the list of teams"),
    _WINNERS_OPTION,
    option(
        "--calendar",
        metavar="PATH",
        help="the first and last day of each regular season",
    ),
    _FORMAT_OPTION,
)
def install(warehouse: Warehouse, args: Namespace) -> None:
    """Install the teams, the award winners and the season calendar from supplied lists."""
    spark = warehouse.spark
    teams = read_files(spark, args.teams, tables.TEAMS, args.format)
    winners = read_files(spark, args.winners, tables.MVP_WINNERS, args.format)
    dimensions.replace_dimensions(warehouse, teams, winners)
    if args.calendar is not None:
        calendar = read_files(spark, args.calendar, tables.SEASON_CALENDAR, args.format)
        warehouse.replace(tables.SEASON_CALENDAR, calendar)


@_register_job(*OUTPUT_OPTIONS)
def import_tables(warehouse: Warehouse, args: Namespace) -> None:
    """Copy in the tables of --source that the warehouse lacks, so that it stands on its own."""
    if not (imported := maintenance.import_tables(warehouse)):
        log.info("nothing to import")
        return
    write_or_show(count_rows_by_table(imported), args)


@_register_job(
    _LANDING_OPTION,
    _FORMAT_OPTION,
    _SEASONS_OPTION,
    option("--due", type=datetime.fromisoformat, help="when the run was scheduled for"),
    *OUTPUT_OPTIONS,
    logged=False,
)
def weekly_refresh(warehouse: Warehouse, args: Namespace) -> None:
    """Load standings, playoffs, players and shots, rebuild the analytics and gate on the checks."""
    report = refresh.refresh(
        warehouse, _read_payloads(warehouse, args), args.seasons, args.due
    )
    write_or_show(report, args)
    refresh.enforce_quality_gate(warehouse, report)


@_register_job(
    _LANDING_OPTION,
    _FORMAT_OPTION,
    option("--mode", choices=GAME_MODES, default="recent", help="default: %(default)s"),
    option(
        "--days",
        type=int,
        help="days before each fetch (recent) or the season's end (others)",
    ),
    _SEASONS_OPTION,
    option(
        "--start-date", type=date.fromisoformat, help="with --end-date; not for recent"
    ),
    option("--end-date", type=date.fromisoformat),
    *OUTPUT_OPTIONS,
)
def ingest(warehouse: Warehouse, args: Namespace) -> None:
    """Load games (recent days, each season's closing days or whole seasons) and team snapshots."""
    if args.mode == "recent" and (args.seasons or args.start_date or args.end_date):
        raise JobFailed("seasons and dates need --mode historical or multi-season")
    options = {
        "days_back" if args.mode == "recent" else "days": args.days,
        "seasons": args.seasons,
        "start_date": args.start_date,
        "end_date": args.end_date,
    }
    given = {name: value for name, value in options.items() if value is not None}
    ingestion = run_ingestion(
        warehouse, _read_payloads(warehouse, args), args.mode, **given
    )
    if not ingestion.errors:
        write_or_show(ingestion.report(), args)
    if not ingestion.success:
        raise JobFailed("; ".join(ingestion.failures))


@_register_job(
    option("table", choices=_LOAD_JOBS),
    _LANDING_OPTION,
    _FORMAT_OPTION,
    _SEASONS_OPTION,
)
def load(warehouse: Warehouse, args: Namespace) -> None:
    """Upsert one raw table from the landed responses."""
    _LOAD_JOBS[args.table](warehouse, _read_payloads(warehouse, args), args.seasons)


@_register_job(_SEASONS_OPTION)
def process_games(warehouse: Warehouse, args: Namespace) -> None:
    """Bring the finished games up to date, never deleting one, and recompute daily team form."""
    game_history.update_games(warehouse, args.seasons)
    game_history.rebuild_team_stats(warehouse)


@_register_job(_LANDING_OPTION, _FORMAT_OPTION)
def refresh_games(warehouse: Warehouse, args: Namespace) -> None:
    """Load every landed game, then rebuild the finished games and team form from scratch."""
    game_history.refresh_game_history(warehouse, _read_payloads(warehouse, args))


@_register_job(
    option("--landing", metavar="PATH", help="landed responses to load first"),
    _FORMAT_OPTION,
)
def update_form(warehouse: Warehouse, args: Namespace) -> None:
    """Recompute finished games and daily form only where any job has changed the raw games."""
    payloads = None if args.landing is None else _read_payloads(warehouse, args)
    form_update.update_team_stats(warehouse, payloads)


@_register_job()
def build_complete_games(warehouse: Warehouse, _args: Namespace) -> None:
    """Rebuild the one table of regular-season and playoff games, and list what cannot be paired."""
    game_history.rebuild_complete_games(warehouse)


@_register_job()
def build_form(warehouse: Warehouse, _args: Namespace) -> None:
    """Rebuild the daily form together with its rolling box-score figures."""
    game_history.rebuild_team_form(warehouse)


@_register_job()
def build_playoff_form(warehouse: Warehouse, _args: Namespace) -> None:
    """Rebuild each team's daily form in the playoffs, beside its regular season."""
    game_history.rebuild_playoff_form(warehouse)


@_register_job(
    option(
        "--only",
        nargs="+",
        choices=_ANALYTICS_TABLES_BY_NAME,
        default=list(_ANALYTICS_TABLES_BY_NAME),
    ),
    _SEASONS_OPTION,
    option(
        "--changed",
        action="store_true",
        help="only the seasons whose inputs have changed",
    ),
    *OUTPUT_OPTIONS,
)
def build(warehouse: Warehouse, args: Namespace) -> None:
    """Rebuild the shooting zones, playoff upsets and MVP profiles, and log their checks."""
    chosen = [_ANALYTICS_TABLES_BY_NAME[name] for name in args.only]
    built = analytics.build_analytics(
        warehouse, chosen, args.seasons, changed_only=args.changed
    )
    write_or_show(built.report() if args.changed else built.sizes(), args)


@_register_job(
    option(
        "--recheck", action="store_true", help="also the seasons found right before"
    ),
    *OUTPUT_OPTIONS,
)
def reconcile(warehouse: Warehouse, args: Namespace) -> None:
    """Compare the derived tables with the raw ones, mend what differs and list where it did."""
    write_or_show(
        reconciliation.reconcile(warehouse, args.recheck).filter("stale"), args
    )


@_register_job(
    option(
        "--since",
        required=True,
        type=datetime.fromisoformat,
        help="an ISO time, in UTC",
    )
)
def gate(warehouse: Warehouse, args: Namespace) -> None:
    """Fail if any check in the check log has failed since a time."""
    enforce_gate(
        warehouse,
        monitoring.evaluate_quality_gate(warehouse.read(tables.CHECK_LOG), args.since),
    )


@_register_job(
    option("--snapshot", required=True, metavar="FOLDER", help="the snapshot's root"),
    *OUTPUT_OPTIONS,
)
def publish(warehouse: Warehouse, args: Namespace) -> None:
    """Export a self-contained snapshot for the dashboard and precompute its views there."""
    snapshot = Warehouse(warehouse.spark, args.snapshot)
    exported = publishing.export_snapshot(warehouse, snapshot)
    write_or_show(exported.union(publishing.publish_views(snapshot)), args)


@_register_job(
    _LANDING_OPTION,
    _FORMAT_OPTION,
    option(
        "--id-range",
        nargs=2,
        type=int,
        metavar=("FIRST", "LAST"),
        help="the valid team ids; default: those of the active teams",
    ),
    option("--load", action="store_true", help="then load the admitted games"),
)
def validate(warehouse: Warehouse, args: Namespace) -> None:
    """Record the landed rows that break a constraint, and quarantine games of invalid teams."""
    payloads = _read_payloads(warehouse, args)
    screening.record_violations(warehouse, payloads)
    screened = screening.validate_landed_games(warehouse, payloads, args.id_range)
    if args.load:
        screening.load_admitted_games(warehouse, screened)


@_register_job(
    *_ID_RANGE_OPTIONS,
    option(
        "--dry-run", action="store_true", help="only show the records that would change"
    ),
    option(
        "--rebuild",
        action="store_true",
        help="recompute the form of unaffected teams too",
    ),
    *OUTPUT_OPTIONS,
)
def purge_teams(warehouse: Warehouse, args: Namespace) -> None:
    """Delete a range of team ids with their games, and recompute team form without them."""
    if args.dry_run:
        impact = maintenance.preview_purge(warehouse, args.first_id, args.last_id)
        write_or_show(
            impact.orderBy("is_purged", "is_active", "games_deleted", ascending=False),
            args,
        )
    else:
        write_or_show(
            maintenance.purge_teams(
                warehouse, args.first_id, args.last_id, args.rebuild
            ),
            args,
        )


@_register_job(*_ID_RANGE_OPTIONS, *OUTPUT_OPTIONS)
def restore_teams(warehouse: Warehouse, args: Namespace) -> None:
    """Bring back purged teams with their games, and recompute team form with them."""
    write_or_show(
        purge_archive.restore_teams(warehouse, args.first_id, args.last_id), args
    )


@_register_job(
    option("--require-current", action="store_true", help="fail if any is behind"),
    *OUTPUT_OPTIONS,
)
def status(warehouse: Warehouse, args: Namespace) -> None:
    """Tell which derived tables are behind their inputs, and in which seasons."""
    found = upkeep.get_pending_changes(warehouse)
    write_or_show(upkeep.report(warehouse.spark, found), args)
    if args.require_current and (due := upkeep.get_stale_tables(found)):
        raise JobFailed(f"not current: {', '.join(table.name for table in due)}")


@_register_job(*OUTPUT_OPTIONS)
def catch_up(warehouse: Warehouse, args: Namespace) -> None:
    """Update every derived table that is behind its inputs, and leave the others alone."""
    write_or_show(
        upkeep.report(warehouse.spark, upkeep.refresh_stale_tables(warehouse)), args
    )


@_register_job(*OUTPUT_OPTIONS)
def correct_winners(warehouse: Warehouse, args: Namespace) -> None:
    """Correct the award winners' ids by matching their names to each season's players."""
    write_or_show(
        dimensions.correct_winners(warehouse).filter("status <> 'confirmed'"), args
    )


@_register_job(_LANDING_OPTION, _FORMAT_OPTION, *OUTPUT_OPTIONS)
def repair_profiles(warehouse: Warehouse, args: Namespace) -> None:
    """Load the landed players, correct the award winners by name and rebuild their profiles."""
    report = award_repair.repair_profiles(warehouse, _read_payloads(warehouse, args))
    write_or_show(report.filter("action <> 'unchanged'"), args)


@_register_job(
    option(
        "--max-missing", type=float, default=MAX_MISSING_RATIO, help="a share of nulls"
    ),
    *OUTPUT_OPTIONS,
)
def report_gaps(warehouse: Warehouse, args: Namespace) -> None:
    """Report each league season's raw tables without rows and columns with too many nulls."""
    report = maintenance.report_missing_data(warehouse, args.max_missing)
    write_or_show(report.filter("status <> 'ok'"), args)


@_register_job(
    option(
        "--as-of",
        required=True,
        type=date.fromisoformat,
        help="earlier games should be over",
    ),
    option(
        "--max-gap-days", type=int, default=MAX_GAP_DAYS, help="default: %(default)s"
    ),
    *OUTPUT_OPTIONS,
)
def plan_backfill(warehouse: Warehouse, args: Namespace) -> None:
    """List the game requests to send again, for overdue results and seasons that lack games."""
    write_or_show(
        maintenance.plan_backfill(warehouse, args.as_of, args.max_gap_days), args
    )


@_register_job(_WINNERS_OPTION, _FORMAT_OPTION, *OUTPUT_OPTIONS)
def add_winners(warehouse: Warehouse, args: Namespace) -> None:
    """Add award winners for the league seasons that have none yet."""
    winners = read_files(warehouse.spark, args.winners, tables.MVP_WINNERS, args.format)
    write_or_show(
        dimensions.add_missing_winners(warehouse, winners).filter("inserted"), args
    )


@_register_job()
def migrate(warehouse: Warehouse, _args: Namespace) -> None:
    """Give the stored tables the nullable columns that were declared after they were written."""
    log.info("added columns: %s", maintenance.migrate_tables(warehouse))


@_register_job(
    option("--seasons-per-commit", type=int, default=typed_fields.SEASONS_PER_COMMIT)
)
def backfill_fields(warehouse: Warehouse, args: Namespace) -> None:
    """Store older rows' team ids and attempts as typed columns, so that builds parse no JSON."""
    log.info(
        "filled seasons: %s", typed_fields.backfill(warehouse, args.seasons_per_commit)
    )


@_register_job(
    option("first_scored_season", help="the seasons before it are learned from"),
    *OUTPUT_OPTIONS,
)
def forecast_awards(warehouse: Warehouse, args: Namespace) -> None:
    """Learn which profile wins the award, save the model and rank the later seasons' players."""
    forecast = award_forecast.forecast_awards(warehouse, args.first_scored_season)
    forecast.inputs.show()
    write_or_show(forecast.ranking, args)


@_register_job(
    option("job", choices=_STREAM_JOBS),
    option(
        "--input",
        required=True,
        metavar="FOLDER",
        help="where the job's input files arrive",
    ),
    _FORMAT_OPTION,
    option(
        "--interval", help="keep running, with a batch this often, such as '5 minutes'"
    ),
    option(
        "--bytes-per-batch",
        type=int,
        default=BYTES_PER_BATCH,
        help="default: %(default)s",
    ),
    option(
        "--files-per-batch", type=int, metavar="N", help="instead of the limit in bytes"
    ),
)
def stream(warehouse: Warehouse, args: Namespace) -> None:
    """Keep a table current from arriving files, resuming where the last run stopped."""
    start, table = _STREAM_JOBS[args.job]
    arrivals = stream_files(
        warehouse.spark,
        args.input,
        table,
        args.format,
        args.files_per_batch,
        args.bytes_per_batch,
    )
    checkpoint = f"{warehouse.root}/_streams/{args.job}"
    start(warehouse, arrivals, checkpoint, args.interval).awaitTermination()
