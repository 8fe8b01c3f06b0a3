"""Detect the stale seasons of a derived table, regardless of which job changed its inputs.

This applies to tables where each season depends only on the same season of the inputs. The table's
seal records the input state it was computed from. Every write to a season changes its files, so
comparing the recorded and current states finds the seasons to recompute without reading any rows.
A write to the derived table by any other job invalidates the seal and forces a full rebuild.
"""

from collections.abc import Collection
from dataclasses import asdict, dataclass

from hoopmill.sources.seals import Seal
from hoopmill.sources.tables import Table
from hoopmill.sources.warehouse import Warehouse


@dataclass(frozen=True)
class State:
    """A snapshot of a table's ``version`` and, if available, season fingerprints (``stamps``)."""

    version: int
    stamps: dict[str, str] | None

    @classmethod
    def of(cls, warehouse: Warehouse, table: Table) -> "State":
        """Capture the table's current state. Call this before reading its rows."""
        stamps = warehouse.season_stamps(table) if warehouse.has(table) else {}
        return cls(warehouse.version_number(table), stamps)

    def at(self, season: str) -> int | str | None:
        """Return a fingerprint that changes whenever the season's rows change."""
        return self.version if self.stamps is None else self.stamps.get(season)

    def changed_since(self, previous: "State") -> set[str] | None:
        """Return the seasons that were written, added or emptied, or None if that is unknown."""
        if self.stamps is None or previous.stamps is None:
            return set() if self == previous else None
        return {season for season, _ in self.stamps.items() ^ previous.stamps.items()}

    def advanced(self, newer: "State", seasons: Collection[str]) -> "State":
        """Return this state with ``seasons`` updated from ``newer``, if both have fingerprints."""
        if self.stamps is None or newer.stamps is None:
            return self
        unchanged = {
            season: stamp
            for season, stamp in self.stamps.items()
            if season not in seasons
        }
        updated = {
            season: stamp for season, stamp in newer.stamps.items() if season in seasons
        }
        return State(newer.version, unchanged | updated)


@dataclass(frozen=True)
class TableFreshness:
    """A table's ``seal`` and its recorded (``then``) and current (``now``) input states.

    The states are keyed by input table name, or None if unknown.
    """

    seal: Seal
    then: dict[str, State] | None = None
    now: dict[str, State] | None = None

    @property
    def is_known(self) -> bool:
        """Whether the seal records the input state the table was computed from."""
        return self.then is not None

    @property
    def seasons(self) -> list[str] | None:
        """The stale seasons in sorted order, or None if any season could be stale."""
        if not self.is_known:
            return None
        changes = [
            self.now[name].changed_since(state) for name, state in self.then.items()
        ]
        return None if None in changes else sorted(set().union(*changes))

    def mark_after(self, seasons: Collection[str] | None = None) -> str:
        """Return the watermark for a commit that recomputes ``seasons`` (all by default).

        Other seasons keep their recorded state, so stale ones remain stale.
        """
        states = self.now if seasons is None else self.then
        if states is None:
            return self.seal.renewed(None)
        if seasons is not None:
            states = {
                name: recorded.advanced(self.now[name], seasons)
                for name, recorded in states.items()
            }
        return self.seal.renewed(
            {name: asdict(state) for name, state in states.items()}
        )


def lag(
    warehouse: Warehouse,
    table: Table,
    inputs: Collection[Table],
    origin: Warehouse | None = None,
) -> TableFreshness:
    """Return a table's freshness relative to its inputs, which are looked up in ``origin`` if given.

    Call this before reading the inputs, so that a concurrent write only causes redundant work.
    Files in a source folder can change undetected, so the freshness of any table derived from them
    is unknown.
    """
    origin, seal = origin or warehouse, Seal.of(warehouse, table)
    if any(map(origin.borrows, inputs)):
        return TableFreshness(seal)
    current = {source.name: State.of(origin, source) for source in inputs}
    recorded = {name: State(**state) for name, state in (seal.claim or {}).items()}
    return TableFreshness(
        seal, recorded if recorded.keys() == current.keys() else None, current
    )
