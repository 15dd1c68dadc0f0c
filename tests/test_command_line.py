"""End-to-end CLI tests using files on disk."""

import pytest

from fleetfolio.__main__ import main
from fleetfolio.sources.schemas import FEEDS
from tests.support import (
    make_cover_table,
    collect_as_dict,
    write_input_file,
    make_html_page,
)


def test_list_prints_query_descriptions(capsys):
    main(["list"])
    assert (
        "The certification pass rate of each equipment type" in capsys.readouterr().out
    )


def test_run_parses_typed_options_and_rejects_unknown_options(
    spark, tiny_data, tmp_path
):
    main(
        [
            "run",
            "widest_temp_range",
            "--data",
            tiny_data,
            "--set",
            "top=2",
            "--save",
            str(tmp_path / "top"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "top")).count() == 2
    with pytest.raises(SystemExit, match="it has: top"):
        main(["run", "widest_temp_range", "--data", tiny_data, "--set", "bottom=2"])


def test_equipment_metrics_end_to_end(spark, tmp_path):
    asset = {
        "asset_id": "A",
        "facility_id": "F",
        "manufacturer": "Acme",
        "equipment_type": "Pump",
    }
    rows_by_feed = {
        "facilities": [{"facility_id": "F"}],
        "equipment_inventory": [asset],
        "work_orders": [{**asset, "status": "Open"}],
    }
    for feed in FEEDS:
        write_input_file(tmp_path / "feeds", feed, rows_by_feed.get(feed, []))
    (tmp_path / "reports").mkdir()
    cover_fields = {
        "Manufacturer": "Acme",
        "Equipment Type": "Pump",
        "Certification Status": "CONDITIONAL",
    }
    (tmp_path / "reports" / "a.pdf").write_text(
        make_html_page(make_cover_table(cover_fields))
    )
    warehouse_arg = f"--warehouse={tmp_path}/warehouse"
    main(
        [
            "refresh-equipment",
            warehouse_arg,
            f"--reports={tmp_path}/reports",
            f"--feeds={tmp_path}/feeds",
        ]
    )
    main(
        [
            "metrics",
            warehouse_arg,
            "--by=manufacturer",
            "--measures=high_risk_assets",
            f"--save={tmp_path}/result",
        ]
    )
    assert collect_as_dict(
        spark.read.parquet(f"{tmp_path}/result"), "manufacturer", "high_risk_assets"
    ) == {"Acme": 1}


def test_library_search_end_to_end(tmp_path, capsys):
    (tmp_path / "library").mkdir()
    for filename, text in {
        "a.pdf": "Replace the pump seal yearly.",
        "b.pdf": "Paint the fence.",
    }.items():
        (tmp_path / "library" / filename).write_text(make_html_page(f"<p>{text}</p>"))
    warehouse_arg = f"--warehouse={tmp_path}/warehouse"
    main(["refresh-search", warehouse_arg, f"--library={tmp_path}/library"])
    main(["search", warehouse_arg, "-k", "1", "When is a pump seal due?"])
    stdout = capsys.readouterr().out
    assert "Replace the pump seal yearly." in stdout
    assert "fence" not in stdout
