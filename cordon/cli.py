"""Command-line interface. See ``python -m cordon --help``."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cordon.arguments import (
    audit_command,
    build_audit_parser,
    limits_from_args,
    build_limits_parser,
    settings_from_args,
    build_settings_parser,
)
from cordon.operators.control_totals import (
    summarize_real_and_imputed,
    summarize_fraud_reasons,
)
from cordon.plans import stages
from cordon.plans.audit import describe_results
from cordon.plans.quarantine import quarantine_files
from cordon.plans.stores import MonthlyReport
from cordon.plans.views import AUDIT_DATABASE, register_tables
from cordon.queries.catalog import QUERIES
from cordon.session import build_session
from cordon.sources.archive import Archive
from cordon.sources.landing import LandingFolder
from cordon.sources.outputs import OutputFolder
from cordon.streaming.trips import ingest_job


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {inspect.getdoc(query)}")
        return
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("cordon").setLevel(logging.INFO)
    try:
        result = args.run(build_session(args.master), args)
    except FileNotFoundError as exc:
        raise SystemExit(str(exc)) from exc
    if result is not None:
        result.show(args.rows, truncate=False)


def _run_validate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return quarantine_files(
        LandingFolder(spark, args.raw_dir), OutputFolder(spark, args.out_dir)
    )


def _run_consolidate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    trips = stages.load_all_files(
        LandingFolder(spark, args.raw_dir), OutputFolder(spark, args.out_dir)
    )
    return trips.groupBy("source_file").count().orderBy("source_file")


def _run_register(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    print(
        f"Tables in {args.database}: {', '.join(register_tables(spark, args.out_dir, args.database))}"
    )
    return spark.sql(args.sql) if args.sql else None


def _run_sources(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    landing = LandingFolder(spark, args.raw_dir)
    pages = landing.listing_pages()
    if pages is None:
        raise SystemExit(f"{args.raw_dir} holds no listing pages.")
    return stages.check_sources(
        pages, landing, OutputFolder(spark, args.out_dir), settings_from_args(args)
    )


def _run_load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    landing = LandingFolder(spark, args.raw_dir)
    outputs = OutputFolder(spark, args.out_dir)
    return summarize_real_and_imputed(
        stages.load_trips(landing, outputs, settings_from_args(args))
    )


def _run_fraud(spark: SparkSession, args: argparse.Namespace) -> None:
    print(
        f"{stages.check_fraud(OutputFolder(spark, args.out_dir), settings_from_args(args))} flagged trips"
    )


def _run_reports(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return describe_results(
        spark,
        stages.build_reports(
            OutputFolder(spark, args.out_dir), settings_from_args(args)
        ),
    )


def _run_rain(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    responses = LandingFolder(spark, args.raw_dir).weather_responses()
    outputs = OutputFolder(spark, args.out_dir)
    if responses is not None:
        stages.refresh_weather(responses, outputs, settings_from_args(args))
    return stages.score_rain(outputs, settings_from_args(args))


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = ingest_job(
        LandingFolder(spark, args.raw_dir), args.out_dir, limits_from_args(args)
    )
    if args.every:
        job.start(args.every).awaitTermination()
    return summarize_fraud_reasons(job.catch_up())


def _run_monthly(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    archive = Archive(spark, args.data_dir)
    report = MonthlyReport(spark, args.out_dir, archive.zones(), limits_from_args(args))
    report.update(archive.trips("source_file"))
    return report.read().orderBy("pickup_month", "taxi_type")


def _run_unpack(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return Archive(spark, args.data_dir).unpack(args.raw_dir).file_names()


def _run_show(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    result = stages.load_result(OutputFolder(spark, args.out_dir), args.name)
    if result is None:
        raise SystemExit(f"{args.name} is not available in {args.out_dir}.")
    return result


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    query = QUERIES[args.name]
    is_stateful = "out_dir" in inspect.signature(query).parameters
    result = (
        query(spark, args.data_dir, out_dir=args.out_dir)
        if is_stateful
        else query(spark, args.data_dir)
    )
    return (
        OutputFolder(spark, args.out_dir).write_parquet(f"answers/{args.name}", result)
        if args.out_dir
        else result
    )


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    common_parser.add_argument(
        "--rows", type=int, default=50, help="result rows to print"
    )
    limits = [build_limits_parser()]
    settings = [build_settings_parser()]

    parser = argparse.ArgumentParser(
        prog="cordon", description="Audit a road toll over taxi trip records."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name, handler, parents, summary, *positional
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=[common_parser, *parents], help=summary, description=summary
        )
        subparser.set_defaults(run=handler)
        for argument in positional:
            subparser.add_argument(argument)
        return subparser

    add_command("audit", audit_command, [build_audit_parser()], "run all stages")
    add_command(
        "validate",
        _run_validate,
        [],
        "set unusable landed files aside",
        "raw_dir",
        "out_dir",
    )
    add_command(
        "consolidate",
        _run_consolidate,
        [],
        "store all landed files as one table",
        "raw_dir",
        "out_dir",
    )
    register_parser = add_command(
        "register",
        _run_register,
        [],
        "name a finished audit's tables for SQL",
        "out_dir",
    )
    register_parser.add_argument(
        "--database",
        default=AUDIT_DATABASE,
        help="the catalog database that gets the names",
    )
    register_parser.add_argument("--sql", help="a statement to run on them")
    add_command(
        "sources",
        _run_sources,
        settings,
        "stage: check the expected files",
        "raw_dir",
        "out_dir",
    )
    add_command(
        "load",
        _run_load,
        settings,
        "stage: impute and load the trips",
        "raw_dir",
        "out_dir",
    )
    add_command(
        "fraud", _run_fraud, settings, "stage: classify the loaded trips", "out_dir"
    )
    add_command(
        "reports",
        _run_reports,
        settings,
        "stage: build the standing reports",
        "out_dir",
    )
    add_command(
        "rain",
        _run_rain,
        settings,
        "stage: score the link between rain and demand",
        "raw_dir",
        "out_dir",
    )
    add_command(
        "show",
        _run_show,
        [],
        "print a stored result, such as tip_stats.parquet",
        "out_dir",
        "name",
    )
    ingest_parser = add_command(
        "ingest",
        _run_ingest,
        limits,
        "classify newly landed files as a stream",
        "raw_dir",
        "out_dir",
    )
    ingest_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running and poll at this interval, as in '5 minutes'",
    )
    add_command(
        "monthly",
        _run_monthly,
        limits,
        "add an archive's new files to the monthly report",
        "data_dir",
        "out_dir",
    )
    add_command(
        "unpack",
        _run_unpack,
        [],
        "restore an archive's monthly files",
        "data_dir",
        "raw_dir",
    )
    query_parser = add_command(
        "query", _run_query, [], "run a named query over an archive"
    )
    query_parser.add_argument("name", choices=QUERIES, metavar="name")
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--out-dir",
        help="keep the query's tables here, and its whole answer under answers/",
    )
    subparsers.add_parser("list", help="list the named queries")
    return parser
