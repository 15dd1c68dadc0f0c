"""Build the asset view by joining inventory to facilities, certificates and supplier contracts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetfolio.functions.status import expiry_status, inspection_status
from fleetfolio.operators.relational import get_top_row_per_key, lookup_join

# Certificates are joined on product line because model numbers differ between revisions.
PRODUCT_LINE_KEY = ("manufacturer", "equipment_type")

# Deduplication keeps the certificate or contract that sorts highest by these columns.
CERTIFICATE_ORDER = ("certification_id", "file_path")
CONTRACT_ORDER = (
    "end_date",
    "contract_id",
    "annual_value_usd",
    "contract_status",
    "contract_type",
    "sla_response_hours",
)

# Source column to view column name mappings.
INVENTORY_RENAMES = {
    "model_number": "inventory_model_number",
    "ip_rating": "inventory_ip_rating",
}
CERTIFICATE_RENAMES = {
    "model_number": "certified_model_number",
    "ip_rating": "certified_ip_rating",
    "file_name": "certification_document",
}
CONTRACT_RENAMES = {"annual_value_usd": "contract_annual_value_usd"}

# Output columns of the asset view, in order.
ASSET_VIEW_COLUMNS = """
    asset_id serial_number inventory_model_number equipment_type equipment_type_code manufacturer
    facility_id facility_name city state_province country region facility_type
    operational_status install_location voltage_rating inventory_ip_rating purchase_date purchase_price_usd
    warranty_expiration last_inspection_date next_inspection_due warranty_status inspection_status
    certification_id certification_status safety_rating certified_ip_rating material_type weight_kg
    operating_temp_min_c operating_temp_max_c compliance_standards certified_model_number
    certification_document has_certification
    contract_id contract_type contract_status sla_response_hours contract_annual_value_usd
""".split()


def deduplicate_certificates(certificates: DataFrame) -> DataFrame:
    """Keep the certificate with the highest ID per product line, breaking ties by highest file path."""
    return _deduplicate_by_key(certificates, PRODUCT_LINE_KEY, CERTIFICATE_ORDER)


def deduplicate_contracts(contracts: DataFrame) -> DataFrame:
    """Keep the contract with the latest end date per manufacturer."""
    return _deduplicate_by_key(contracts, ["manufacturer"], CONTRACT_ORDER)


def join_facilities(assets: DataFrame, facilities: DataFrame) -> DataFrame:
    """Inner join assets to facilities, dropping assets with no matching facility."""
    return lookup_join(assets, facilities, ["facility_id"], "inner")


def join_certificates(assets: DataFrame, certificates: DataFrame) -> DataFrame:
    """Left join assets to certificates on product line, producing one row per asset and matching certificate."""
    renamed = certificates.withColumnsRenamed(CERTIFICATE_RENAMES)
    certificate_cols = [
        name
        for name in renamed.columns
        if name in ASSET_VIEW_COLUMNS and name not in assets.columns
    ]
    joined = lookup_join(
        assets,
        renamed.selectExpr(*PRODUCT_LINE_KEY, *certificate_cols),
        PRODUCT_LINE_KEY,
    )
    return joined.withColumn("has_certification", F.isnotnull("certification_id"))


def join_contracts(assets: DataFrame, contracts: DataFrame) -> DataFrame:
    """Left join assets to contracts on manufacturer, producing one row per asset and contract, even if expired."""
    return lookup_join(
        assets, contracts.withColumnsRenamed(CONTRACT_RENAMES), ["manufacturer"]
    )


def asset_view(
    inventory: DataFrame,
    facilities: DataFrame,
    certificates: DataFrame,
    contracts: DataFrame,
    as_of: date,
) -> DataFrame:
    """Return one row per combination of inventory row and matching facility, certificate and contract.

    Inputs are not deduplicated, so the joins fan out for assets with multiple certificates or contracts.
    Apply ``deduplicate_certificates`` and ``deduplicate_contracts`` first to avoid double counting.
    """
    return (
        inventory.withColumnsRenamed(INVENTORY_RENAMES)
        .withColumn(
            "warranty_status", expiry_status(F.col("warranty_expiration"), as_of)
        )
        .withColumn(
            "inspection_status", inspection_status(F.col("next_inspection_due"), as_of)
        )
        .transform(join_facilities, facilities)
        .transform(join_certificates, certificates)
        .transform(join_contracts, contracts)
        .selectExpr(*ASSET_VIEW_COLUMNS)
    )


def compute_contract_statuses(contracts: DataFrame, as_of: date) -> DataFrame:
    """Compute each contract's status on ``as_of`` and flag the stored status as stale if it differs."""
    current_status = expiry_status(F.col("end_date"), as_of)
    return contracts.select(
        "contract_id",
        "manufacturer",
        "end_date",
        F.datediff("end_date", F.lit(as_of)).alias("days_left"),
        F.col("contract_status").alias("stored_status"),
        current_status.alias("current_status"),
        (~current_status.eqNullSafe(F.col("contract_status"))).alias("stale"),
    )


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    # dropDuplicates removes no rows here. It proves to the optimizer that the keys are unique,
    # which lets it eliminate the lookup join when a query uses none of the lookup's columns.
    return get_top_row_per_key(df, keys, order_by).dropDuplicates(list(keys))
