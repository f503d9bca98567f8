"""Quarantine invalid input with its failure reason, so it can be investigated and nothing is silently dropped."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from cordon import schemas
from cordon.operators import quality, weather
from cordon.operators.rows import create_literal_df
from cordon.session import map_concurrently
from cordon.settings import SERVICES
from cordon.sources.inspection import USABLE, inspect_file
from cordon.sources.landing import LandingFolder
from cordon.sources.outputs import OutputFolder


def quarantine_files(landing: LandingFolder, outputs: OutputFolder) -> DataFrame:
    """Validate all landed trip files, write the results to ``validated_files``, and quarantine invalid files.

    The next source check requests the quarantined files again. Valid files are left untouched. Files are moved only
    after all validation results are written, so an interrupted run is safe to retry.
    """
    spark = landing.spark
    service_by_file = {
        name: service for service in SERVICES for name in landing.months(service)
    }
    results = map_concurrently(
        spark,
        lambda name: inspect_file(landing.folder, name, service_by_file[name]),
        service_by_file,
    )
    schema = {"source_file": "string", "verdict": "string", "row_count": "bigint"}
    validated_files = outputs.write_parquet(
        "validated_files", create_literal_df(spark, results, schema)
    )
    for name, validation_result, _ in results:
        if validation_result != USABLE:
            landing.set_aside(name, validation_result)
    return validated_files


def quarantine_trips(
    trips: DataFrame, zones: DataFrame, outputs: OutputFolder
) -> DataFrame:
    """Write every trip with its validation result and source file, and return the written table.

    A single pass writes both partitions of ``validated_trips``: ``outcome=accepted`` and ``outcome=quarantine``.
    """
    schemas.require_columns(
        trips, [*schemas.TRIP_SCHEMA, "source_file"], "the trips to validate"
    )
    outcome = when(col("verdict") == quality.ACCEPTED, "accepted").otherwise(
        "quarantine"
    )
    validated_trips = quality.with_validation_result(trips, zones).withColumn(
        "outcome", outcome
    )
    return outputs.write_parquet(
        "validated_trips", validated_trips, partition_by=["outcome"]
    )


def quarantine_responses(responses: DataFrame, outputs: OutputFolder) -> DataFrame:
    """Write every weather response's validation result, and return the written table.

    A single pass writes both partitions of ``validated_responses``. Only ``outcome=quarantine`` retains the payloads.
    """
    is_valid = col("verdict") == weather.USABLE
    validated_responses = weather.with_verdict(responses).withColumns(
        {
            "payload": when(~is_valid, col("payload")),
            "outcome": when(is_valid, "accepted").otherwise("quarantine"),
        }
    )
    return outputs.write_parquet(
        "validated_responses", validated_responses, partition_by=["outcome"]
    )
