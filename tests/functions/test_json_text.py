"""Strict JSON handling. The broken texts are made up for the tests."""

import json
from functools import partial
from itertools import product

import pytest
from pyspark.sql.functions import get, lit

from hoopmill.functions import json_text
from hoopmill.operators import awards, form, landing, source_fields, validation
from hoopmill.sources import tables
from tests.builders import game, games_payload, shots_payload, values

# Suffixes that could extend or close the wrapper placed around a JSON string for parsing.
JSON_SUFFIXES = [
    ',"x":1',
    ',"complete":true} <html>',
    ",1",
    "]} <html>",
    '],"x":[1',
    '],"items":[{},{}',
]
VALID_JSON = ['{"a": 1}', " [1, {}] ", "7", '"text"', "null", '{"a": {"a": "\\"}"}}']
INVALID_JSON = [
    None,
    "",
    "<html>",
    '{"a": 1',
    '{"a": 1, "b": [2',
    '{"a": 1}}',
    '{"a": 1} {"a": 2}',
    '{"a": 1} trailing',
    "{'a': 1}",
    '{"a": 1, "b": NaN}',
    '{"a": 01}',
    '{"a": 1,}',
    '"a","b":1',
    *('{"a": 1}' + suffix for suffix in JSON_SUFFIXES),
]


def test_is_valid_json_accepts_only_well_formed_json(apply):
    is_valid = apply(json_text.is_valid_json, VALID_JSON + INVALID_JSON)
    assert is_valid == [True] * len(VALID_JSON) + [False] * len(INVALID_JSON)


def test_parse_json_returns_null_for_invalid_json(apply):
    parse = partial(
        json_text.parse_json, data_type="struct<a: string, b: array<string>>"
    )
    assert set(apply(parse, INVALID_JSON)) == {None}


def test_payload_with_trailing_content_yields_no_rows(frame):
    valid_payloads = [
        games_payload(0, game(1, (1, 9), (2, 8))),
        shots_payload(0, [5, 90, 200]),
    ]
    malformed = [
        {**payload, "payload_id": payload_id, "payload": payload["payload"] + suffix}
        for payload_id, (payload, suffix) in enumerate(
            product(valid_payloads, JSON_SUFFIXES)
        )
    ]
    responses_df = landing.parse_responses(frame(tables.API_PAYLOADS, malformed))
    assert values(responses_df, "status", "size(rows)") == [("invalid_json", 0)] * len(
        malformed
    )


@pytest.mark.parametrize(
    ("spoil", "readable"),
    [
        (str, True),
        ("{} junk".format, False),
        (lambda text: text.replace('"', "'"), False),
    ],
)
def test_raw_data_is_parsed_consistently_across_operators(frame, spoil, readable):
    def make_raw_df(table, row, raw_data):
        return frame(table, [{**row, "raw_data": spoil(json.dumps(raw_data))}])

    games_df = make_raw_df(
        tables.RAW_GAMES, game(1, (1, 90), (2, 80)), {"team_1": {"REB": 7, "PTS": 1}}
    )
    shot_zones_df = make_raw_df(tables.RAW_SHOT_ZONES, {}, {"row": [5, "A", 7]})
    player_seasons_df = make_raw_df(tables.RAW_PLAYER_SEASONS, {}, {"FGA": 7})
    assert [
        *values(
            form.compute_rolling_box_stats(games_df).filter("team_id = 1"),
            "rebounds_per_game",
        ),
        *values(source_fields.parse_team_id(shot_zones_df), "team_id"),
        *values(awards.add_shooting_stats(player_seasons_df), "fga"),
    ] == [7 if readable else None] * 3
    assert validation.implausible_games(games_df).count() == readable


def test_array_cell_fast_path_matches_parser_on_single_character_edits(apply):
    valid_texts = [
        '{"row": [5, "A \\"\\u00e9", 70, null, -0.5]}',
        '{"row":["5",null,"70"]}',
    ]
    texts = [
        text[:i] + char + text[i + num_replaced :]
        for text in valid_texts
        for i, char, num_replaced in product(
            range(len(text) + 1), ["", *'0.,"\\]} \nx-'], (0, 1)
        )
    ]

    def extract_with_parser(text):
        return get(json_text.parse_json(text, "struct<row: array<string>>")["row"], 2)

    actual = apply(partial(json_text.array_cell, member="row", place=2), texts)
    assert actual == apply(extract_with_parser, texts)
    assert {"70", "700", None} < set(actual)


def test_parse_json_nulls_only_the_field_with_a_type_mismatch(apply):
    parse = partial(
        json_text.parse_json, data_type="struct<a: string, b: array<string>>"
    )
    assert apply(parse, ['{"b": {"x": [1]}, "a": 1}']) == [("1", None)]


def test_quote_numbers_preserves_number_formatting_and_strings(apply):
    text = '{"k1": [1.50, -0.0 , 1E+3, "7, 8]", "say \\"9\\", 10,", null], "k2": 5}'
    (quoted,) = apply(json_text.quote_numbers, [text])
    assert json.loads(quoted) == json.loads(text, parse_int=str, parse_float=str)


def test_quote_numbers_does_not_repair_invalid_json(apply):
    is_valid = apply(
        lambda text: json_text.is_valid_json(json_text.quote_numbers(text)),
        INVALID_JSON,
    )
    assert not any(is_valid)


def test_quote_numbers_handles_multi_megabyte_input(apply):
    text = json.dumps([["x" * 1_000_000, *["\\"] * 100_000], list(range(100_000))])
    (quoted,) = apply(json_text.quote_numbers, [text])
    assert json.loads(quoted) == json.loads(text, parse_int=str)


def test_with_member_adds_or_replaces_field(apply):
    add_wins = partial(json_text.with_member, name="wins", value=lit(57))
    added, replaced, missing = apply(add_wins, ['{"a": null}', '{"wins": 1}', None])
    assert json.loads(added) == {"a": None, "wins": "57"}
    assert json.loads(replaced) == {"wins": "57"}
    assert missing is None
