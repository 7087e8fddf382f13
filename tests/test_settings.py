from types import SimpleNamespace

import pytest

from landtally import SettingsError, build_report, load_profile
from landtally.catalog import QUERIES
from landtally.session import session_settings
from landtally.sources import settings
from landtally.sources.settings import (
    SETTINGS_TABLES,
    validate_settings,
    export_built_in_settings,
    read_settings_table,
)
from landtally.storage.workspace import get_checkpoint_dir, work_folder
from tests.support import assert_same_rows, make_fact, create_raw_facts_df


@pytest.fixture
def edited(spark, tmp_path):
    """Export the built-in settings and return a function that appends a line to a settings table."""
    export_built_in_settings(str(tmp_path))

    def append_line(table_name, line):
        with (tmp_path / f"{table_name}.csv").open("a") as file:
            print(line, file=file)
        return str(tmp_path)

    return append_line


@pytest.mark.parametrize("name", SETTINGS_TABLES)
def test_built_in_settings_match_maintained_tables(spark, data_root, name):
    maintained_df = read_settings_table(spark, name, str(data_root / "sf0.001"))
    assert_same_rows(read_settings_table(spark, name), maintained_df.distinct())


def test_custom_rule_is_applied(spark, edited):
    settings_dir = edited(
        "report_rules", "99,bioenergy,BIOU,,false,mass,BIOE,,2,false,true"
    )
    validate_settings(spark, settings_dir)
    report_df = build_report(
        create_raw_facts_df(spark, [make_fact("BIOU")]),
        load_profile(spark, "standard", settings_dir),
    )
    assert_same_rows(report_df.select("variable", "value"), [("BIOE", 0.5)])


def test_export_does_not_overwrite_existing_settings(edited):
    with pytest.raises(SettingsError, match="already holds settings"):
        export_built_in_settings(edited("unit_maps", "mass,t,t"))


def test_validate_settings_reports_all_errors(spark, edited):
    edited("report_rules", "1,twice,A,,false,nowhere,B,,,false,true")
    edited("unit_maps", "mass,1000 t,kt")
    settings_dir = edited("report_filters", "standard,drop_items,WHT")
    with pytest.raises(SettingsError) as exc_info:
        validate_settings(spark, settings_dir)
    for message in (
        "field empty",
        "a rule_id",
        "unknown unit_map",
        "a src_unit",
        "unknown list",
    ):
        assert message in str(exc_info.value)


def test_load_profile_rejects_unknown_preset_and_missing_tables(spark, tmp_path):
    with pytest.raises(SettingsError, match="Unknown preset 'full'"):
        load_profile(spark, "full")
    with pytest.raises(SettingsError, match="report_rules"):
        load_profile(spark, "standard", str(tmp_path))


@pytest.mark.parametrize(
    "name",
    [
        "report_soil_carbon",
        "scenario_counts",
        "scenario_inventory",
        "fact_fate_ledger",
        "validate_submissions",
        "stream_report_rows",
    ],
)
def test_lists_over_inline_limit_give_same_result(
    spark, hostile_dir, monkeypatch, name
):
    expected = QUERIES[name](spark, hostile_dir).collect()
    monkeypatch.setattr(settings, "INLINE_LIST_ROWS", 3)
    assert_same_rows(QUERIES[name](spark, hostile_dir), expected)


def stub_session(master, conf):
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda path: setattr(context, "folder", path)
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_work_folder_is_unique_path_under_configured_checkpoint_dir():
    cluster_session = stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert work_folder(cluster_session, "report").startswith("hdfs:///shared/report-")
    assert work_folder(cluster_session, "report") != work_folder(
        cluster_session, "report"
    )


def test_checkpoint_dir_is_required_unless_session_is_local():
    local_session = stub_session("local[2]", {})
    assert get_checkpoint_dir(local_session) == get_checkpoint_dir(local_session)
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(stub_session("yarn", {}))


def test_overridden_session_settings_are_restored(spark):
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "landtally.probe": "on"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
        assert spark.conf.get("landtally.probe") == "on"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("landtally.probe", None) is None
