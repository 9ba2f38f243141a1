"""Lake maintenance: compact tables and list their current and superseded folders. Nothing is deleted here."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from erario.plans import silver
from erario.sources import files
from erario.sources.lake import Lake, Table

_LAYERS = ("silver", "gold", "report", "inquiry", "exports", "runs", "models")


def compact_silver(lake: Lake) -> None:
    """Compact the silver tables updated by corrections or streaming. Must not run concurrently with other writers."""
    for table in silver.TABLES:
        table.stored(lake).compact()


def list_current_folders(lake: Lake) -> DataFrame:
    """List the folders of each table's current version. Compact any merged changes before reading them directly."""
    return _list_folders(lake, Table.folders)


def list_superseded_folders(lake: Lake) -> DataFrame:
    """List the folders of old versions and aborted writes, for a retention job to delete once they have no readers."""
    return _list_folders(lake, Table.superseded)


def _list_folders(lake: Lake, get_folders: Callable[[Table], list[str]]) -> DataFrame:
    streams = [
        f"streams/{name}"
        for name in files.list_subfolders(lake.spark, f"{lake.root}/streams")
    ]
    folders = [
        (f"{layer}/{name}", folder)
        for layer in (*_LAYERS, *streams)
        for name, table in lake.tables(layer).items()
        for folder in get_folders(table)
    ]
    return lake.spark.createDataFrame(folders, "table_name string, folder string")
