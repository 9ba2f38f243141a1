"""Queries for record changes between fetches and for data quality issues."""

from pyspark.sql import DataFrame, SparkSession
from erario.queries.inputs import QueryInputs
from erario.sources.raw import RawTables
