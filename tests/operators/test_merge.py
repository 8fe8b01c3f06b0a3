"""Tests that the set-based merge is equivalent to applying records sequentially."""

from datetime import timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from hoopmill.operators.landing import LANDING_ORDER
from hoopmill.operators.merge import NOT_OLDER_CONDITION, get_latest_records, upsert
from hoopmill.sources.tables import Table
from tests.builders import INGESTED_AT, values

COLUMNS = {"id": "int", "venue": "int", "score": "int"}
STORED = Table(
    "stored", {**COLUMNS, "ingested_at": "timestamp_ntz"}, ("id",), fixed=("venue",)
)
LANDED = Table(
    "landed",
    {
        **COLUMNS,
        "fetched_at": "timestamp_ntz",
        "payload_id": "int",
        "row_position": "int",
    },
)

TIMES = st.integers(-1, 1).map(lambda days: INGESTED_AT + timedelta(days))
COLUMN_STRATEGIES = {
    "id": st.integers(0, 9),
    "venue": st.none() | st.integers(0, 99),
    "score": st.none() | st.integers(0, 99),
}


@settings(
    max_examples=12,
    deadline=None,
    database=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow],
)
@given(
    st.lists(
        st.fixed_dictionaries({**COLUMN_STRATEGIES, "ingested_at": TIMES}),
        unique_by=lambda r: r["id"],
    ),
    st.lists(
        st.fixed_dictionaries(
            {**COLUMN_STRATEGIES, "fetched_at": TIMES, "payload_id": st.integers(0, 2)}
        ),
        min_size=15,
    ),
)
def test_upsert_matches_sequential_updates_in_landing_order(frame, stored, landed):
    landed = [
        record | {"row_position": position} for position, record in enumerate(landed)
    ]
    rows_by_id = {row["id"]: dict(row) for row in stored}
    for record in sorted(
        landed, key=lambda record: [record[name] for name in LANDING_ORDER]
    ):
        updates = {"score": record["score"], "ingested_at": record["fetched_at"]}
        row = rows_by_id.setdefault(record["id"], record | updates)
        if row["ingested_at"] <= record["fetched_at"]:
            row.update(updates)

    incoming = get_latest_records(frame(LANDED, landed), STORED)
    merged = upsert(frame(STORED, stored), incoming, STORED, NOT_OLDER_CONDITION)
    expected = [
        tuple(rows_by_id[key][name] for name in STORED.columns)
        for key in sorted(rows_by_id)
    ]
    assert values(merged, *STORED.columns) == expected
