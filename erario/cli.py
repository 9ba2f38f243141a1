"""Command-line interface: ``python -m erario --data RAW_FOLDER --lake LAKE_FOLDER COMMAND``.

Each command prints the first rows of its results. The full results are stored in the lake or, for
commands that persist nothing, in the ``--output`` directory.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from erario import session
from erario.operators.frames import union_all, filter_by_values
from erario.plans import (
    alerts,
    gold,
    ingest,
    investigation,
    lookups,
    publishing,
    registers,
    silver,
    upkeep,
    views,
)
from erario.queries import catalog
from erario.queries.inputs import QueryInputs, open_lake
from erario.sources import bronze
from erario.sources.connectors import DEPUTIES
from erario.sources.lake import Lake

Results = dict[str, DataFrame]

_INGESTORS = {
    "deputies": ingest.ingest_deputies,
    "expenses": ingest.ingest_expenses,
    "amendments": ingest.ingest_amendments,
}
_SHARED_PARAMETERS = ("spark", "data_dir", "lake_dir", "run_id")


def _ingest(options: argparse.Namespace, inputs: QueryInputs, lake: Lake) -> Results:
    """Validate the HTTP responses of one source and load the valid ones into the bronze layer."""
    responses = inputs.raw.responses()
    if options.subjects:
        responses = ingest.filter_responses_by_subject(responses, options.subjects)
    if options.source == "suppliers":
        return {
            "outcomes": ingest.ingest_suppliers(
                silver.EXPENSES.read(lake), responses, lake.bronze
            )
        }
    return {"outcomes": _INGESTORS[options.source](responses, lake.bronze)}


def _transform(options: argparse.Namespace, inputs: QueryInputs, lake: Lake) -> Results:
    """Build the silver tables from the lake's bronze files, or the star schema from its silver tables."""
    if options.layer == "silver":
        return {
            "run_log": silver.build_from_bronze(
                lake, bronze.read_folder(lake.spark, lake.bronze)
            )
        }
    gold.build_from_silver(lake)
    return {"reconciliation": gold.reconcile(lake)}


def _investigate(
    options: argparse.Namespace, inputs: QueryInputs, lake: Lake
) -> Results:
    """Run the six audit rules and write the report, for all deputies or those matching an id or partial name."""
    if options.start == "responses":
        investigation.build_silver_from_responses(lake, inputs.raw.responses())
    elif options.start == "records":
        investigation.build_silver_from_records(lake, inputs.raw)
    elif not investigation.has_layers(lake):
        raise SystemExit(
            f"{lake.root} holds no finished layers: start from responses or records"
        )
    if not options.deputies and options.year is None and options.legislature is None:
        verdicts = investigation.investigate_all(lake, inputs.sanctions())
        return {"verdicts": verdicts.orderBy("score_total", ascending=False)}

    if options.start != "lake":
        gold.build_from_silver(lake)
    search_terms = (
        lookups.create_terms_df(lake.spark, options.deputies)
        if options.deputies
        else None
    )
    members = _members(options, inputs, lake)
    results = investigation.write_inquiry(
        lake, inputs.sanctions(), search_terms, options.year, members
    )
    return {name: _sort_for_display(df) for name, df in results.items()}


def _members(
    options: argparse.Namespace, inputs: QueryInputs, lake: Lake
) -> DataFrame | None:
    """Return the deputy ids of the requested legislature, or None if no legislature was given.

    Silver keeps only each deputy's first listing, so the bronze and raw listings are searched too.
    """
    if options.legislature is None:
        return None
    bronze_df = bronze.read_records(
        bronze.read_folder(lake.spark, lake.bronze, [DEPUTIES]), DEPUTIES
    )
    listings = [
        *map(silver.DEPUTIES.typed, (bronze_df, inputs.raw.deputies(optional=True))),
        silver.DEPUTIES.read(lake),
    ]
    members = (
        filter_by_values(df, id_legislatura=options.legislature).select("deputado_id")
        for df in listings
    )
    return union_all(members).distinct()


def _sort_for_display(df: DataFrame) -> DataFrame:
    sort_columns = [
        name for name in ("watch_id", "deputado_id", "posicao") if name in df.columns
    ]
    return df.orderBy(
        *sort_columns, *(alerts.severity_order() if "measure" in df.columns else ())
    )


def _check_servant(
    options: argparse.Namespace, inputs: QueryInputs, lake: Lake
) -> Results:
    """Check whether each CPF belongs to a civil servant, and show the positions held."""
    return {
        "posts": lookups.check_servants(
            lookups.create_terms_df(lake.spark, options.cpfs), inputs.raw.servants()
        )
    }


def _check_contracts(
    options: argparse.Namespace, inputs: QueryInputs, lake: Lake
) -> Results:
    """List the contracts of the given agencies, deduplicated by contract number."""
    records = registers.parse_contract_records(inputs.raw.contracts())
    agencies = lookups.create_terms_df(lake.spark, options.agencies)
    contracts = lookups.filter_contracts(
        records, agencies, options.since, options.until, options.contractor
    )
    return {"contracts": lookups.format_contracts(contracts)}


def _sql(options: argparse.Namespace, inputs: QueryInputs, lake: Lake) -> Results:
    """Run a Spark SQL statement against the lake's silver, gold and report tables."""
    views.register(lake)
    return {"answer": lake.spark.sql(options.statement)}


def _compact(options: argparse.Namespace, inputs: QueryInputs, lake: Lake) -> Results:
    """Compact merged corrections into the silver tables, and list the folders that no current table references."""
    upkeep.compact_silver(lake)
    return {"superseded": upkeep.list_superseded_folders(lake)}


def _publish(options: argparse.Namespace, inputs: QueryInputs, lake: Lake) -> Results:
    """Publish the silver and gold tables to stable paths that other tools can read."""
    publisher = publishing.TablePublisher(lake.spark, options.root, options.format)
    publisher.refresh(lake)
    return {"catalogue": publisher.catalogue()}


def _tables(options: argparse.Namespace, inputs: QueryInputs, lake: Lake) -> Results:
    """List the current folders of the lake's tables or of the published tables."""
    if options.published:
        return {
            "folders": publishing.TablePublisher(
                lake.spark, options.published
            ).folders()
        }
    return {"folders": upkeep.list_current_folders(lake)}


def _query(options: argparse.Namespace, inputs: QueryInputs, lake: Lake) -> Results:
    """Run a predefined query. Pass 'none' to disable an optional filter."""
    query = catalog.discover_queries()[options.query]
    available_args = {**vars(options), "spark": lake.spark}
    return {
        options.query: query(
            **{
                name: available_args[name]
                for name in inspect.signature(query).parameters
            }
        )
    }


def _value_parser(annotation: type) -> Callable[[str], object]:
    allowed_types = get_args(annotation) or (annotation,)
    convert = date.fromisoformat if allowed_types[0] is date else allowed_types[0]

    def parse_value(text: str) -> object:
        return None if text == "none" and type(None) in allowed_types else convert(text)

    return parse_value


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="erario", description="An audit of public spending on Apache Spark."
    )
    parser.add_argument(
        "--data",
        dest="data_dir",
        default=".",
        help="folder of the raw tables (default: this one)",
    )
    parser.add_argument(
        "--lake",
        dest="lake_dir",
        help="folder of the layers; without it nothing is kept",
    )
    parser.add_argument(
        "--run-id", help="a name for this run; a restart under it skips finished tables"
    )
    parser.add_argument(
        "--output", help="a new folder to write the whole results to, as Parquet"
    )
    parser.add_argument(
        "--rows",
        type=int,
        default=20,
        help="rows to print of each result (default: 20)",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[..., Results]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    ingest_parser = add_command("ingest", _ingest)
    ingest_parser.add_argument("source", choices=[*_INGESTORS, "suppliers"])
    ingest_parser.add_argument(
        "subjects",
        nargs="*",
        help="only these legislatures, deputy ids, authors or company ids",
    )

    add_command("transform", _transform).add_argument(
        "layer", choices=["silver", "gold"]
    )

    investigate_parser = add_command("investigate", _investigate)
    investigate_parser.add_argument("deputies", nargs="*", metavar="ID_OR_NAME")
    investigate_parser.add_argument(
        "--from",
        dest="start",
        choices=["responses", "records", "lake"],
        default="records",
    )
    investigate_parser.add_argument(
        "--year", type=int, help="judge only the expenses charged to this year"
    )
    investigate_parser.add_argument(
        "--legislature",
        type=int,
        help="consider only the deputies listed in this legislature",
    )

    add_command("check-servant", _check_servant).add_argument(
        "cpfs", nargs="+", metavar="CPF"
    )

    contracts_parser = add_command("check-contracts", _check_contracts)
    contracts_parser.add_argument("agencies", nargs="+", metavar="AGENCY")
    contracts_parser.add_argument(
        "--since", type=date.fromisoformat, help="the first day of signing"
    )
    contracts_parser.add_argument(
        "--until", type=date.fromisoformat, help="the last day of signing"
    )
    contracts_parser.add_argument(
        "--contractor", help="a CNPJ or CPF, with or without punctuation"
    )

    add_command("sql", _sql).add_argument("statement")
    add_command("compact", _compact)

    publish_parser = add_command("publish", _publish)
    publish_parser.add_argument(
        "root", help="the folder below which each table gets its own"
    )
    publish_parser.add_argument(
        "--format",
        default="parquet",
        help="any format that Spark can write (default: parquet)",
    )
    add_command("tables", _tables).add_argument(
        "--published", metavar="ROOT", help="list what was published here instead"
    )
    _add_queries(add_command("query", _query))
    return parser


def _add_queries(parser: argparse.ArgumentParser) -> None:
    """Add one subcommand per query, with an option for each query-specific parameter."""
    subparsers = parser.add_subparsers(required=True, dest="query", metavar="NAME")
    for name, query in catalog.discover_queries().items():
        summary = query.__doc__.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=query.__doc__)
        for parameter in inspect.signature(query).parameters.values():
            if parameter.name not in _SHARED_PARAMETERS:
                option = f"--{parameter.name.replace('_', '-')}"
                converter = _value_parser(parameter.annotation)
                subparser.add_argument(
                    option,
                    type=converter,
                    default=parameter.default,
                    help="default: %(default)s",
                )


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    lake = open_lake(spark, options.lake_dir, options.run_id)
    for name, df in options.run(
        options, QueryInputs(spark, options.data_dir), lake
    ).items():
        if options.output:
            df.write.parquet(f"{options.output}/{name}")
            df = spark.read.parquet(f"{options.output}/{name}")
        print(name)
        df.show(options.rows, truncate=False if "folder" in df.columns else 60)


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    options = parser.parse_args(argv)
    if options.run in (_transform, _sql, _compact, _publish) and not options.lake_dir:
        parser.error("this command works on a stored lake: name it with --lake")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("erario").setLevel(logging.INFO)
    run(session.start(), options)
