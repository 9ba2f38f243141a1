"""Erario: an audit of public spending on Apache Spark."""
