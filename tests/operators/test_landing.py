"""Decoding responses. The broken bodies are made up for the tests."""

import json

import pyarrow.parquet as pq
import pytest

from hoopmill.operators import landing
from hoopmill.queries import ingestion
from hoopmill.sources import tables
from tests.builders import flat_body, payload, values

BODY = flat_body(["A"], [[1], [2]])
FIRST_RESULT_SET = '{"headers": ["A"], "rowSet": [[1]]}'
TWO_RESULT_SETS_TEMPLATE = '{"resultSets": [' + FIRST_RESULT_SET + ", %s]}"
MUTATION_CHARS = ["", *'{}[]",:0\\']

STATUS_CASES = [
    (landing.STANDINGS, BODY, "ok", 2),
    (landing.STANDINGS, None, "missing", 0),
    (landing.STANDINGS, "", "invalid_json", 0),
    (landing.STANDINGS, BODY[:-2], "invalid_json", 0),
    (landing.STANDINGS, BODY + BODY, "invalid_json", 0),
    (landing.STANDINGS, BODY.replace("2", "NaN"), "invalid_json", 0),
    (
        landing.STANDINGS,
        TWO_RESULT_SETS_TEMPLATE % '{"rowSet": [[NaN]]}',
        "invalid_json",
        0,
    ),
    (landing.STANDINGS, TWO_RESULT_SETS_TEMPLATE % '{"rowSet": "none"}', "ok", 1),
    (
        landing.STANDINGS,
        f'{{"resultSets": [{FIRST_RESULT_SET}, {FIRST_RESULT_SET}], "corrupt": 1}}',
        "ok",
        1,
    ),
    (landing.STANDINGS, flat_body(["A"], []), "empty", 0),
    (landing.STANDINGS, "null", "wrong_shape", 0),
    (landing.STANDINGS, f"[{BODY}]", "wrong_shape", 0),
    (landing.STANDINGS, '{"resultSets": []}', "wrong_shape", 0),
    (landing.STANDINGS, '{"resultSets": [{"rowSet": [[1]]}]}', "wrong_shape", 0),
    (landing.STANDINGS, flat_body(["A"], [1, 2]), "wrong_shape", 0),
    (landing.STANDINGS, f'{{"resultSets": {FIRST_RESULT_SET}}}', "wrong_shape", 0),
    (landing.SHOT_LOCATIONS, f'{{"resultSets": {FIRST_RESULT_SET}}}', "ok", 1),
    (landing.SHOT_LOCATIONS, '{"resultSets": {"rowSet": []}}', "empty", 0),
    (landing.SHOT_LOCATIONS, BODY, "wrong_shape", 0),
    ("another", BODY, "wrong_shape", 0),
    ("another", "<html>", "invalid_json", 0),
]


@pytest.mark.parametrize("numbers_as_written", [False, True])
def test_assigns_status_to_every_response(frame, numbers_as_written):
    payloads = [
        payload(payload_id, *case[:2]) for payload_id, case in enumerate(STATUS_CASES)
    ]
    responses = landing.parse_responses(
        frame(tables.API_PAYLOADS, payloads), numbers_as_written
    )
    assert values(
        landing.audit_responses(responses), "payload_id", "status", "rows_landed"
    ) == [(payload_id, *case[2:]) for payload_id, case in enumerate(STATUS_CASES)]


@pytest.mark.parametrize("numbers_as_written", [False, True])
def test_invalid_json_detection_matches_python_parser(frame, numbers_as_written):
    result = {"headers": ["A", "B"], "rowSet": [[10, -1.5e-07], ['see [1], "b"', None]]}
    bodies = {
        landing.STANDINGS: json.dumps(
            {"id": 1, "resultSets": [result, result], "more": [{}]}
        ),
        landing.SHOT_LOCATIONS: json.dumps({"resultSets": result}),
    }
    mutations = [
        (endpoint, text)
        for endpoint, body in bodies.items()
        for i in range(len(body))
        for text in (
            body[:i],
            *(body[:i] + char + body[i + 1 :] for char in MUTATION_CHARS),
        )
    ]
    payloads = [payload(payload_id, *case) for payload_id, case in enumerate(mutations)]
    responses = landing.parse_responses(
        frame(tables.API_PAYLOADS, payloads), numbers_as_written
    )
    invalid = values(
        responses.filter("status = 'invalid_json' AND size(rows) = 0"), "payload_id"
    )
    assert invalid == [i for i, (_, text) in enumerate(mutations) if not _is_json(text)]


def test_deduplicates_redelivered_payloads(frame):
    payloads = frame(tables.API_PAYLOADS, [payload(1, landing.STANDINGS, BODY)] * 3)
    responses = landing.parse_responses(payloads)
    assert values(landing.audit_responses(responses), "deliveries", "rows_landed") == [
        (3, 2)
    ]
    assert values(landing.summarize_requests(responses), "payloads", "rows_landed") == [
        (1, 2)
    ]


def test_decode_cells_pads_or_truncates_rows_to_header_length(frame):
    body = '{"resultSets": [{"headers": ["A", "A"], "rowSet": [[1.50, "\\u00e9", 3], ["NaN"]]}]}'
    payloads = frame(tables.API_PAYLOADS, [payload(1, landing.STANDINGS, body)])
    cells = landing.decode_cells(
        landing.parse_responses(payloads, numbers_as_written=True)
    )
    assert values(
        cells, "row_position", "column_position", "cell_text", "cell_number"
    ) == [
        (0, 0, "1.50", 1.5),
        (0, 1, "é", None),
        (1, 0, "NaN", None),
        (1, 1, None, None),
    ]


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_archived_rows_round_trip_to_source_rows(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected = {}
    for payload_row in pq.read_table(f"{data_dir}/api_payloads.parquet").to_pylist():
        for position, fields in enumerate(_expected_source_rows(payload_row)):
            cleaned = {
                name: None if cell in ("NaN", "Infinity", "-Infinity") else cell
                for name, cell in fields.items()
            }
            scrubbed_count = sum(cleaned[name] != cell for name, cell in fields.items())
            if payload_row["endpoint"] == landing.SHOT_LOCATIONS:
                cleaned = {"row": list(cleaned.values())}
            expected[payload_row["payload_id"], position] = (
                cleaned,
                len(fields),
                scrubbed_count,
            )

    archived_rows = ingestion.pack_source_rows(spark, data_dir).collect()
    assert len(archived_rows) == len(expected) > 0
    for row in archived_rows:
        actual = (json.loads(row.raw_data), row.field_count, row.scrubbed)
        assert actual == expected[row.payload_id, row.row_position]


def _is_json(text: str) -> bool:
    try:
        json.loads(text)
    except ValueError:
        return False
    return True


def _expected_source_rows(payload_row: dict) -> list[dict]:
    try:
        results = json.loads(payload_row["payload"], parse_int=str, parse_float=str)[
            "resultSets"
        ]
    except (KeyError, TypeError, ValueError):
        return []
    if payload_row["endpoint"] == landing.SHOT_LOCATIONS:
        return [dict(enumerate(row)) for row in results["rowSet"]]
    if payload_row["endpoint"] not in landing.FLAT_ENDPOINTS:
        return []
    headers = results[0]["headers"]
    return [
        {header: dict(enumerate(row)).get(headers.index(header)) for header in headers}
        for row in results[0]["rowSet"]
    ]
