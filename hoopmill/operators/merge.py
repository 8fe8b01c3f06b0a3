"""Deduplicate, upsert and diff incoming rows against stored tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by, struct

from hoopmill.operators.landing import LANDING_ORDER
from hoopmill.sources.tables import Table

# Late-arriving data from an older fetch must not overwrite a newer row.
NOT_OLDER_CONDITION = "new.ingested_at >= old.ingested_at"


def collapse(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str] = LANDING_ORDER,
    from_first: Sequence[str] = (),
    first_order: Sequence[str] | None = None,
) -> DataFrame:
    """Deduplicate by ``key``, keeping the last row by ``order``.

    Columns in ``from_first`` instead come from the first row by ``first_order``, which defaults to
    ``order``. This is an aggregation, so duplicates are reduced map-side, before the shuffle.
    """
    from_last = [name for name in df.columns if name not in (*key, *from_first)]
    aggregates = {"last": max_by(struct(*from_last), struct(*order))}
    if from_first:
        aggregates["first"] = min_by(
            struct(*from_first), struct(*(first_order or order))
        )
    deduplicated = df.groupBy(*key).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return deduplicated.selectExpr(*key, *[f"{name}.*" for name in aggregates])


def get_latest_records(records: DataFrame, table: Table) -> DataFrame:
    """Return the latest record per key in landing order, with fixed columns from the earliest."""
    timestamped = records.selectExpr("*", "fetched_at AS ingested_at").selectExpr(
        *table.columns, *LANDING_ORDER
    )
    return collapse(timestamped, table.key, from_first=table.fixed).selectExpr(
        *table.columns
    )


def upsert(
    stored: DataFrame, incoming: DataFrame, table: Table, overwrite_if: str = "true"
) -> DataFrame:
    """Insert new keys and update existing ones, even with nulls. Keys must be unique per input.

    ``overwrite_if`` is a SQL condition on ``old.<column>`` and ``new.<column>``. The table's fixed
    columns are never overwritten. The added column ``action`` is ``inserted``, ``updated``,
    ``unchanged`` (the condition did not hold) or ``retained`` (no incoming row).
    """
    value_columns = ", ".join(table.values)
    old = stored.selectExpr(*table.key, f"struct({value_columns}) AS old")
    new = incoming.selectExpr(*table.key, f"struct({value_columns}) AS new")
    joined = old.join(new, list(table.key), "full").selectExpr(
        "*",
        f"""CASE WHEN old IS NULL THEN 'inserted'
                 WHEN new IS NULL THEN 'retained'
                 WHEN {overwrite_if} THEN 'updated'
                 ELSE 'unchanged' END AS action""",
    )

    def build_merge_expr(name: str) -> str:
        if name in table.key:
            return name
        write_actions = (
            "('inserted')" if name in table.fixed else "('inserted', 'updated')"
        )
        return f"if(action IN {write_actions}, new.{name}, old.{name}) AS {name}"

    return joined.selectExpr(*map(build_merge_expr, table.columns), "action")


def keep_newest(
    stored: DataFrame, records: DataFrame, table: Table, together: Sequence[str]
) -> DataFrame:
    """Keep the latest stored or incoming row per key, for a table without fixed columns.

    Equivalent to upserting :func:`get_latest_records` with :data:`NOT_OLDER_CONDITION`, but a join
    would partition by the full key. Partitioning by the key columns in ``together`` co-locates
    related rows, so their repeated values compress well in the shuffle and in storage.
    """
    incoming = records.withColumn("ingested_at", col("fetched_at"))
    versions = stored.selectExpr(*table.columns, "false AS is_new").unionByName(
        incoming.selectExpr(*table.columns, "true AS is_new", *LANDING_ORDER[1:]),
        allowMissingColumns=True,
    )
    order = ("ingested_at", "is_new", *LANDING_ORDER[1:])
    latest = collapse(versions.repartition(*together), table.key, order)
    return latest.selectExpr(*table.columns)


def diff_table_versions(
    stored: DataFrame, expected: DataFrame, table: Table, key: Sequence[str]
) -> DataFrame:
    """Return one row per ``key`` value for which the stored and expected tables differ.

    ``expected`` must be unique on ``key``. Where it has a row, ``is_wanted`` is true and that row
    supplies the table's other columns. ``missing``, ``outdated`` and ``orphaned`` count the rows to
    insert, update and delete; stored duplicates also count as orphaned. Comparison is null-safe.
    """
    value_columns = [name for name in table.columns if name not in key]
    cast_exprs = ", ".join(
        f"CAST({name} AS {table.columns[name]}) AS {name}" for name in value_columns
    )
    unioned = stored.selectExpr(*key, f"struct({cast_exprs}) AS old").unionByName(
        expected.selectExpr(*key, f"struct({cast_exprs}) AS new"),
        allowMissingColumns=True,
    )
    return (
        unioned.groupBy(*key)
        .agg(
            F.expr("count(old) AS held"),
            F.expr("max(old) AS old"),
            F.expr("max(new) AS new"),
        )
        .filter("held > 1 OR old IS DISTINCT FROM new")
        .selectExpr(
            *key,
            "new.*",
            "new IS NOT NULL AS is_wanted",
            "bigint(held = 0) AS missing",
            "bigint((old <> new) IS TRUE) AS outdated",
            "greatest(held - int(is_wanted), 0) AS orphaned",
        )
    )
