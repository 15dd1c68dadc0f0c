"""Source views for the fleet's metric models."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from fleetfolio.operators.fleet import assets, maintenance


@dataclass(frozen=True)
class FleetViews:
    """Lazy views over a certificates table and the operational feeds, which ``feed`` returns by name.

    Calling an instance looks up a view by name, so it can serve as a metric model's view resolver.
    """

    feed: Callable[[str], DataFrame]
    certificates: DataFrame
    as_of: date

    def __call__(self, name: str) -> DataFrame:
        views = {
            view.__name__: view
            for view in (self.asset_view, self.governed_assets, self.asset_model)
        }
        return views[name]()

    def asset_view(self) -> DataFrame:
        """Return assets joined to all their certificates and contracts."""
        return self._joined(self.certificates, self.feed("manufacturer_contracts"))

    def governed_assets(self) -> DataFrame:
        """Return assets joined to deduplicated certificates and contracts.

        The grain is one row per inventory row and matching facility row. Spark prunes unused lookup joins.
        """
        return self._joined(
            assets.deduplicate_certificates(self.certificates),
            self._governing_contracts(),
        )

    def assets_by_certificate(self, *fields: str) -> DataFrame:
        """Return the asset view, fanning out only on certificates that differ in ``fields``."""
        distinct_certificates = self.certificates.dropDuplicates(
            [*assets.PRODUCT_LINE_KEY, *fields]
        )
        return self._joined(distinct_certificates, self._governing_contracts())

    def asset_model(self) -> DataFrame:
        """Return ``governed_assets`` enriched with maintenance history, cost and risk."""
        return maintenance.with_maintenance(
            self.governed_assets(), self._work_order_summary(), self.as_of
        )

    def maintenance_view(self, asset_view: DataFrame) -> DataFrame:
        """Return maintenance history, cost and risk for each row of an asset view."""
        return maintenance.maintenance_view(
            asset_view, self._work_order_summary(), self.as_of
        )

    def _joined(self, certificates: DataFrame, contracts: DataFrame) -> DataFrame:
        inventory = self.feed("equipment_inventory")
        facilities = self.feed("facilities")
        return assets.asset_view(
            inventory, facilities, certificates, contracts, self.as_of
        )

    def _governing_contracts(self) -> DataFrame:
        return assets.deduplicate_contracts(self.feed("manufacturer_contracts"))

    def _work_order_summary(self) -> DataFrame:
        return maintenance.work_order_summary(self.feed("work_orders"))
