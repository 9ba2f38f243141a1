"""Temporary views over the stored tables, for ad hoc SQL queries."""

from erario.plans import silver
from erario.sources.lake import Lake


def register(lake: Lake) -> None:
    """Register a temporary view for the current version of each silver, gold and report table."""
    for table in silver.TABLES:
        table.read(lake).createOrReplaceTempView(table.name)
    for layer in ("gold", "report"):
        for name, lake_table in lake.tables(layer).items():
            if lake_table.exists():
                lake_table.read().createOrReplaceTempView(name)
