"""Schema contract for loads arriving as DataFrames.

Tables and columns may evolve -- a new column is accepted and reads as NULL
in earlier rows -- but the type of a known column is frozen.  The schemas are
compared before any union, because ``unionByName`` would otherwise coerce a
changed type silently.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


class SchemaContractViolation(ValueError):
    """A known column arrived with a different type."""


@dataclass
class ContractCheck:
    new_columns: list[str] = field(default_factory=list)
    changed_types: dict[str, tuple[str, str]] = field(default_factory=dict)

    @property
    def verdict(self) -> str:
        if self.changed_types:
            return "refused"
        return "evolved" if self.new_columns else "accepted"


def check(frozen: StructType, incoming: StructType) -> ContractCheck:
    """Compare an incoming schema with the frozen one (column names compared exactly)."""
    known = {f.name: f.dataType for f in frozen.fields}
    result = ContractCheck()
    for f in incoming.fields:
        if f.name not in known:
            result.new_columns.append(f.name)
        elif f.dataType != known[f.name]:
            result.changed_types[f.name] = (known[f.name].simpleString(), f.dataType.simpleString())
    result.new_columns.sort()
    return result


def apply(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Union a load into existing rows under the contract, or raise when it is refused."""
    outcome = check(existing.schema, incoming.schema)
    if outcome.verdict == "refused":
        raise SchemaContractViolation(f"column types changed: {outcome.changed_types}")
    return existing.unionByName(incoming, allowMissingColumns=True)
