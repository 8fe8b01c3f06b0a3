"""Parse landed responses from any endpoint of the stats API.

:func:`parse_responses` is the entry point. It shuffles once, while the payloads are still unparsed
and compact, and leaves each response in a single partition. Exploding a response, pairing its rows
or finding duplicates within it therefore needs no further shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    col,
    expr,
    get,
    map_from_arrays,
    struct,
    to_json,
    when,
)

from hoopmill.functions.cells import as_double, is_non_finite, scrub
from hoopmill.functions.json_text import (
    is_valid_json,
    parse_json,
    with_pushdown_barrier,
    quote_numbers,
)

# Stats API endpoints.
GAME_SIDES = "leaguegamefinder"
PLAYOFF_LOGS = "leaguegamelog"
STANDINGS = "leaguestandingsv3"
TEAM_SEASONS = "leaguedashteamstats"
PLAYER_SEASONS = "leaguedashplayerstats"
SHOT_LOCATIONS = "leaguedashplayershotlocations"

# Endpoints read by header name. Shot locations have duplicate headers and are read by position.
FLAT_ENDPOINTS = (GAME_SIDES, PLAYOFF_LOGS, STANDINGS, TEAM_SEASONS, PLAYER_SEASONS)

REQUEST_COLUMNS = ("league_id", "endpoint", "season", "fetched_at")
ENVELOPE_COLUMNS = ("payload_id", *REQUEST_COLUMNS)
LANDING_ORDER = ("fetched_at", "payload_id", "row_position")

_ROW_SET_FIELD = "rowSet: array<array<string>>"
_FLAT_BODY_SCHEMA = (
    f"struct<resultSets: array<struct<headers: array<string>, {_ROW_SET_FIELD}>>>"
)
_GROUPED_BODY_SCHEMA = f"struct<resultSets: struct<{_ROW_SET_FIELD}>>"


def parse_responses(payloads: DataFrame, numbers_as_written: bool = False) -> DataFrame:
    """Deduplicate and parse payloads into one row per response. Malformed bodies never raise.

    Returns the envelope columns plus ``deliveries``, ``status`` (``missing``, ``invalid_json``,
    ``wrong_shape``, ``empty`` or ``ok``), ``headers`` and ``rows``, an array of string arrays that
    is empty unless the status is ``ok``. Filters on envelope columns are pushed down to the scan.

    The JSON parser normalizes decimals (``1.50`` becomes ``1.5``). ``numbers_as_written`` preserves
    the original text at the cost of about 50% more parsing time.
    """
    deduplicated = payloads.groupBy(*ENVELOPE_COLUMNS).agg(
        expr("count(*) AS deliveries"), expr("first(payload) AS payload")
    )
    payload = col("payload")
    endpoint = col("endpoint")
    body = quote_numbers(payload) if numbers_as_written else payload
    flat = get(parse_json(body, _FLAT_BODY_SCHEMA)["resultSets"], 0)
    grouped = struct(
        expr("CAST(array() AS array<string>) AS headers"),
        parse_json(body, _GROUPED_BODY_SCHEMA)["resultSets"]["rowSet"].alias("rowSet"),
    )
    result = when(endpoint.isin(*FLAT_ENDPOINTS), flat).when(
        endpoint == SHOT_LOCATIONS, grouped
    )
    is_parsed = "result.headers IS NOT NULL AND result.rowSet IS NOT NULL"
    status = (
        when(expr(is_parsed), expr("if(size(result.rowSet) = 0, 'empty', 'ok')"))
        .when(payload.isNull(), "missing")
        .when(is_valid_json(payload), "wrong_shape")
        .otherwise("invalid_json")
    )
    return deduplicated.select(
        "*", with_pushdown_barrier(result).alias("result")
    ).select(
        *ENVELOPE_COLUMNS,
        "deliveries",
        status.alias("status"),
        "result.headers",
        expr(f"if({is_parsed}, result.rowSet, array()) AS rows"),
    )


def explode_response_rows(responses: DataFrame) -> DataFrame:
    """Explode each response into its rows, with ``row_position``, ``cells`` and ``raw_data``.

    ``raw_data`` is the row as JSON with non-finite numbers nulled: an object keyed by header, or
    ``{"row": [...]}`` for shot locations. ``fields`` holds the cells it was built from.
    """
    with_header_names = responses.selectExpr(
        "*",
        "array_distinct(array_compact(headers)) AS names",
        "transform(names, name -> int(array_position(headers, name)) - 1) AS name_places",
    )
    is_positional = col("endpoint") == SHOT_LOCATIONS
    cells_match_headers = expr(
        "size(cells) = size(headers) AND size(headers) = size(names)"
    )
    fields = when(is_positional | cells_match_headers, col("cells")).otherwise(
        expr("transform(name_places, place -> get(cells, place))")
    )
    scrubbed = scrub(col("fields"))
    raw_data = when(is_positional, to_json(struct(scrubbed.alias("row")))).otherwise(
        to_json(map_from_arrays("names", scrubbed))
    )
    return (
        with_header_names.selectExpr("*", "posexplode(rows) AS (row_position, cells)")
        .withColumn("fields", fields)
        .withColumn("raw_data", raw_data)
        .drop("rows", "names", "name_places")
    )


def header_index(header: str) -> Column:
    """Return the zero-based index of a header's first occurrence, or -1 if it is absent."""
    return array_position("headers", header).cast("int") - 1


def decode_cells(responses: DataFrame) -> DataFrame:
    """Unpivot flat responses to one row per source row and header, with text and numeric values."""
    cells = explode_response_rows(
        responses.filter(col("endpoint").isin(*FLAT_ENDPOINTS))
    ).selectExpr("*", "posexplode(headers) AS (column_position, header)")
    return cells.selectExpr(
        "payload_id",
        "row_position",
        "column_position",
        "endpoint",
        "header",
        "get(cells, column_position) AS cell_text",
    ).withColumn("cell_number", as_double(col("cell_text")))


def build_archive_rows(responses: DataFrame) -> DataFrame:
    """Return each landed row as JSON, with counts of its fields and of nulled non-finite values."""
    return explode_response_rows(responses).select(
        "payload_id",
        "row_position",
        "endpoint",
        "raw_data",
        array_size("fields").alias("field_count"),
        array_size(F.filter("fields", is_non_finite)).alias("scrubbed"),
    )


def audit_responses(responses: DataFrame) -> DataFrame:
    """Return the delivery count, status and row count of each response."""
    return responses.selectExpr(
        *ENVELOPE_COLUMNS, "deliveries", "status", "bigint(size(rows)) AS rows_landed"
    )


def summarize_requests(responses: DataFrame) -> DataFrame:
    """Summarize responses per league, season and endpoint. A ``skipped`` request needs a retry."""
    return (
        audit_responses(responses)
        .groupBy("league_id", "season", "endpoint")
        .agg(
            expr("count(*) AS payloads"),
            expr("count_if(status NOT IN ('ok', 'empty')) AS failed_payloads"),
            expr("sum(rows_landed) AS rows_landed"),
            expr("max(if(status = 'ok', fetched_at, NULL)) AS last_success"),
        )
        .withColumn("status", expr("if(rows_landed > 0, 'loaded', 'skipped')"))
    )
