"""Test that long documents and large values are not truncated or dropped. The report used here is synthetic."""

from pyspark.sql import functions as F

from fleetfolio.functions import exact
from fleetfolio.queries.fleet.questions import landed_pass_rate_by_manufacturer
from fleetfolio.queries.reports.landed import describe_figures
from tests.support import (
    make_cover_table,
    collect_as_dict,
    write_input_file,
    make_html_page,
)


def test_cover_table_is_extracted_after_long_preface(spark, tmp_path):
    cover_fields = {
        "Manufacturer": "Acme",
        "Equipment Type": "Pump",
        "Certification ID": "C",
        "Certification Status": "PASS",
    }
    report = make_html_page(
        f"<p>{'preface ' * 2000}</p>",
        make_cover_table(cover_fields),
        "<figure>Cutaway</figure>",
    )
    write_input_file(
        tmp_path, "report_files", [{"file_path": "/a.pdf", "file_content": report}]
    )
    write_input_file(
        tmp_path,
        "equipment_inventory",
        [{"facility_id": "F", "manufacturer": "Acme", "equipment_type": "Pump"}],
    )
    write_input_file(tmp_path, "facilities", [{"facility_id": "F"}])
    write_input_file(tmp_path, "manufacturer_contracts", [])
    pass_rates_df = landed_pass_rate_by_manufacturer(spark, tmp_path)
    assert collect_as_dict(
        pass_rates_df, "manufacturer", "certification_pass_rate"
    ) == {"Acme": 100}
    assert "Acme Pump" in describe_figures(spark, tmp_path).first().description


def test_high_precision_mean_includes_very_large_values(spark):
    readings_df = spark.sql(
        "SELECT * FROM VALUES (1, 10D), (1, 1e11), (2, 1e300), (2, 3e300) AS readings(lot, weight)"
    )
    means_df = readings_df.groupBy("lot").agg(
        F.expr(exact.high_precision_mean("weight", 1)).alias("mean")
    )
    assert collect_as_dict(means_df, "lot", "mean") == {1: 50_000_000_005, 2: 2e300}
