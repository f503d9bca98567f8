"""Queries for fare revenue, surcharge compliance and revenue leakage."""

from pyspark.sql import DataFrame, SparkSession

from cordon.operators import compliance, revenue
from cordon.sources.archive import Archive


def refund_netting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net revenue by offsetting each refund against its trip, and report unmatched refunds."""
    return revenue.refund_netting(Archive(spark, data_dir).trips())


def total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each vendor's totals with the itemized charges, and report how often the surcharge is omitted."""
    return revenue.reconcile_totals(
        Archive(spark, data_dir).trips(*revenue.ADDITIONAL_CHARGE_COLUMNS)
    )


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips that pass the fraud rules but have unusually high fares for their route."""
    return revenue.route_fare_outliers(Archive(spark, data_dir).clean_trips())


def tip_crowding_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare tips on card-paid trips with and without the surcharge."""
    return revenue.compare_tips_by_surcharge(
        Archive(spark, data_dir).clean_trips("payment_type", "tip_amount")
    )


def leakage_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate surcharge compliance by month, service and vendor, including all subtotals."""
    return compliance.leakage_cube(Archive(spark, data_dir).clean_zone_trips())


def top_leaking_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten routes with the most unpaid toll-zone trips in each month."""
    return compliance.top_unpaid_routes(Archive(spark, data_dir).clean_zone_trips())


def lost_surcharge_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lost surcharge revenue in dollars by service and month."""
    return compliance.lost_surcharge_revenue(
        Archive(spark, data_dir).clean_zone_trips()
    )


def compliance_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily compliance per vendor and flag days well below the vendor's trailing four-week baseline."""
    return compliance.compliance_drop_alerts(
        Archive(spark, data_dir).clean_zone_trips()
    )


def surcharge_overcollection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report surcharges collected on trips that neither start nor end in the toll zone."""
    archive = Archive(spark, data_dir)
    return compliance.overcollection(archive.clean_trips(), archive.zones())


def adjusted_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of the reported leakage is explained by duplicates, refunds and unrecorded surcharges."""
    return compliance.adjusted_compliance(Archive(spark, data_dir).clean_zone_trips())


def second_fee_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure CBD congestion fee compliance for toll-zone trips and its overlap with surcharge compliance."""
    return compliance.second_fee_compliance(
        Archive(spark, data_dir).clean_zone_trips("cbd_congestion_fee")
    )
