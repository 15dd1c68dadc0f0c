"""Audit the joins between assets, certificates and contracts for fan-out and unmatched rows."""

from pyspark.sql import DataFrame, SparkSession

from fleetfolio.operators.fleet import names, studies
from fleetfolio.queries.inputs import certificates, build_fleet_views
from fleetfolio.sources.tables import read_table


def view_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product lines whose multiple certificates or contracts cause join fan-out in the asset views."""
    return studies.detect_join_fanout(
        read_table(spark, data_dir, "equipment_inventory"),
        read_table(spark, data_dir, "facilities"),
        certificates(spark, data_dir),
        read_table(spark, data_dir, "manufacturer_contracts"),
    )


def certification_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find installed product lines that have no certificate and quantify their exposure."""
    return studies.find_certification_gaps(
        build_fleet_views(spark, data_dir).governed_assets()
    )


def fuzzy_manufacturer_match(
    spark: SparkSession, data_dir: str, *, max_distance: int = 2
) -> DataFrame:
    """Fuzzy-match unmatched inventory manufacturer names to certified manufacturers."""
    inventory = read_table(spark, data_dir, "equipment_inventory")
    return names.suggest_manufacturers(
        inventory, certificates(spark, data_dir), max_distance
    )


def manufacturer_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each manufacturer name variant in inventory, contracts and certificates to a canonical name."""
    feeds = [
        read_table(spark, data_dir, name)
        for name in ("equipment_inventory", "manufacturer_contracts")
    ]
    return names.cluster_names([*feeds, certificates(spark, data_dir)])
