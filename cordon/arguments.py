"""Command-line argument parsers for the audit, and conversion of parsed arguments to settings."""

from argparse import ArgumentParser, ArgumentTypeError, Namespace

from pyspark.sql import DataFrame, SparkSession

from cordon.plans.audit import run_audit
from cordon.settings import AuditSettings, FraudLimits


def build_limits_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(
        "--max-speed", type=float, default=FraudLimits.max_speed_mph, metavar="MPH"
    )
    parser.add_argument(
        "--min-minutes",
        type=float,
        default=FraudLimits.min_duration_minutes,
        metavar="MINUTES",
    )
    parser.add_argument(
        "--max-fare", type=float, default=FraudLimits.max_fare, metavar="DOLLARS"
    )
    return parser


def build_settings_parser() -> ArgumentParser:
    parser = build_limits_parser()
    parser.add_argument(
        "--year", type=int, default=AuditSettings.year, help="the audited year"
    )
    parser.add_argument(
        "--extra-year",
        type=int,
        action="append",
        default=[],
        help="a further year to load",
    )
    parser.add_argument(
        "--no-impute", action="store_true", help="leave a missing December out"
    )
    parser.add_argument(
        "--seed", type=int, default=AuditSettings.seed, help="seed of the imputation"
    )
    parser.add_argument(
        "--zone-ids",
        type=_ids,
        default=AuditSettings.toll_zone_ids,
        help="toll zone, as in 4,24",
    )
    parser.add_argument(
        "--border-ids",
        type=_ids,
        default=AuditSettings.border_ids,
        help="watched border places",
    )
    parser.add_argument(
        "--top",
        type=_parse_count,
        default=AuditSettings.top_locations,
        help="leaking locations to report",
    )
    return parser


def build_audit_parser() -> ArgumentParser:
    parser = build_settings_parser()
    parser.add_argument("raw_dir")
    parser.add_argument("out_dir")
    parser.add_argument(
        "--resume",
        action="store_true",
        help="keep the trip tables that a stopped run finished",
    )
    parser.add_argument(
        "--database", help="name the stored tables in this catalog database, for SQL"
    )
    return parser


def limits_from_args(args: Namespace) -> FraudLimits:
    return FraudLimits(args.max_speed, args.min_minutes, args.max_fare)


def settings_from_args(args: Namespace) -> AuditSettings:
    return AuditSettings(
        year=args.year,
        extra_years=tuple(args.extra_year),
        limits=limits_from_args(args),
        toll_zone_ids=args.zone_ids,
        border_ids=args.border_ids,
        top_locations=args.top,
        donors=() if args.no_impute else AuditSettings.donors,
        seed=args.seed,
    )


def audit_command(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the audit with the arguments defined by ``build_audit_parser``."""
    options = {
        "settings": settings_from_args(args),
        "resume": args.resume,
        "database": args.database,
    }
    return run_audit(spark, args.raw_dir, args.out_dir, **options)


def _ids(listed: str) -> tuple[int, ...]:
    """Parse a list of location IDs into a sorted, deduplicated tuple. An empty list matches no location."""
    return tuple(sorted({int(number) for number in listed.replace(",", " ").split()}))


def _parse_count(number: str) -> int:
    if int(number) < 0:
        raise ArgumentTypeError(f"{number} is negative")
    return int(number)
