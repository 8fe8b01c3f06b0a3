"""Versioned claims about a table's state, stored in its commit metadata.

A job that maintains a table invariant, such as "built from this version of the raw games", records
it as a claim in its commit marker, along with the table version it applies to. A commit from any
writer unaware of the invariant therefore invalidates the claim, and readers fall back to a full
recompute.
"""

import json
from dataclasses import dataclass
from typing import Any

from hoopmill.sources.tables import Table
from hoopmill.sources.warehouse import Warehouse

_CHECKSUM_SEPARATOR = " sealed with "


@dataclass(frozen=True)
class Seal:
    """A table's current ``version`` and its ``last_claim``, recorded at version ``made_at``."""

    version: int
    made_at: int = 0
    last_claim: Any = None

    @classmethod
    def of(cls, warehouse: Warehouse, table: Table) -> "Seal":
        """Load the current version and claim. Call before reading rows a new claim depends on."""
        version = warehouse.version_number(table)
        claim_version, _, claim_json = (warehouse.last_mark(table) or "").partition(
            _CHECKSUM_SEPARATOR
        )
        return (
            cls(version, int(claim_version), json.loads(claim_json))
            if claim_json
            else cls(version)
        )

    @property
    def claim(self) -> Any:
        """The claim for the current version, or None if it is missing or stale."""
        return self.last_claim if self.made_at == self.version else None

    def renewed(self, claim: Any) -> str:
        """Build the marker for the next commit. Any intervening commit invalidates it."""
        return f"{self.version + 1}{_CHECKSUM_SEPARATOR}{json.dumps(claim)}"
