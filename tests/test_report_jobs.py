"""Tests for the output files of the report jobs, read back without Spark."""

import logging
import re
from dataclasses import replace
from datetime import date
from pathlib import Path
from urllib.parse import unquote

import pytest
from pyspark.sql.functions import lit

from landtally import InputError, LayoutError, SettingsError, load_profile, read_report
from landtally.jobs import reports as report_jobs
from landtally.jobs import resumable
from landtally.jobs.loading import store_clean_facts
from landtally.jobs.reports import (
    export_reports,
    run_all_presets,
    run_legacy_report,
    run_report,
)
from landtally.jobs.resumable import ScenarioExport, open_legacy_export
from landtally.operators.ordering import with_position
from landtally.schema import RAW_COLUMNS
from landtally.session import session_settings
from landtally.sinks.report_csv import write_report
from landtally.sinks.scenario_csv import (
    read_by_scenario,
    scenario_folder,
    write_by_scenario,
)
from landtally.sources.model_output import read_raw_facts, read_symbol
from tests.support import (
    HEADER,
    INF,
    NAN,
    assert_same_rows,
    read_csv_records,
    make_fact,
    get_final_plan,
    create_raw_facts_df,
    report_row,
    reports,
)

DAY = date(2026, 3, 2)


def write_table(df, path: Path) -> str:
    df.write.parquet(str(path))
    return str(path)


def write_legacy_table(spark, facts, path: Path) -> str:
    return write_table(
        create_raw_facts_df(spark, facts).select("allrun", lit("x"), *RAW_COLUMNS[1:]),
        path,
    )


def list_part_files(directory: Path) -> set[Path]:
    return set(directory.glob("*/part-*.csv"))


def test_report_writes_dated_csv_with_header_and_overwrites_on_rerun(spark, tmp_path):
    facts = [
        make_fact(item_ag='Pulses, "other"', value=2.5),
        make_fact(allscen3="BASE", value=None),
    ]
    input_path = write_table(create_raw_facts_df(spark, facts), tmp_path / "in")
    output_dir = f"{tmp_path}/new/folder"

    result = run_report(spark, input_path, output_dir, job_date=DAY)
    assert result.path == f"{output_dir}/20260302_LANDMODEL_template.csv"
    lines = {
        line
        for part in Path(result.path).glob("*.csv")
        for line in part.read_text().splitlines()
    }
    assert lines == {
        HEADER,
        'LANDMODEL,SSP2-REF-BSALL,EUR,"Pulses, ""other""",Prod,2010,1000 t,2.5',
        "LANDMODEL,SSP2-REF-BASE,EUR,WHT,Prod,2010,1000 t,",
    }

    run_report(spark, input_path, output_dir, ["SSP2-REF-BASE", "absent"], job_date=DAY)
    assert [record[1] for record in read_csv_records(result.path)] == ["SSP2-REF-BASE"]


@pytest.mark.parametrize("preset", ["standard", "baseline"])
def test_unmatched_scenario_filter_writes_header_only(spark, tmp_path, preset):
    input_path = write_table(create_raw_facts_df(spark, [make_fact()]), tmp_path / "in")
    result = run_report(spark, input_path, str(tmp_path), ["absent"], preset=preset)
    assert [part.read_text() for part in Path(result.path).glob("*.csv")] == [
        f"{HEADER}\n"
    ]


def test_comprehensive_report_is_sorted_across_files(
    spark, hostile_dir, tmp_path, caplog
):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        with caplog.at_level(logging.INFO, "landtally"):
            result = run_report(spark, hostile_dir, str(tmp_path), preset="baseline")
    scenarios = [record[1].encode() for record in read_csv_records(result.path)]
    assert len(list(Path(result.path).glob("*.csv"))) > 1
    assert scenarios == sorted(scenarios)
    assert result.scenarios >= len(set(scenarios))
    assert f"{result.scenarios} scenario(s)" in caplog.text


def test_run_all_presets_matches_individual_runs(spark, hostile_dir, tmp_path):
    options = {"settings_dir": hostile_dir, "job_date": DAY}
    results = run_all_presets(spark, hostile_dir, f"{tmp_path}/all", **options)
    assert {preset: Path(result.path).name for preset, result in results.items()} == {
        "standard": "20260302_LANDMODEL_template.csv",
        "comprehensive": "20260302_LANDMODEL_comprehensive.csv",
        "baseline": "20260302_LANDMODEL_WP9_comprehensive.csv",
        "soc": "20260302_LANDMODEL_SOC_comprehensive.csv",
    }
    for preset, result in results.items():
        single_result = run_report(
            spark, hostile_dir, f"{tmp_path}/one", preset=preset, **options
        )
        records = read_csv_records(result.path)
        assert sorted(records) == sorted(read_csv_records(single_result.path))
        assert result.scenarios == single_result.scenarios
        if preset != "standard":
            assert records == sorted(records, key=lambda record: record[1].encode())


def test_report_larger_than_input_split_is_read_in_one_scan(spark, tmp_path):
    edge_case_rows = [report_row(None, scenario=None, item="", region='a "b",\nc')] * 2
    rows = [
        report_row(float(n), scenario="s" * 40) for n in range(30_000)
    ] + edge_case_rows
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2m"}):
        write_report(reports(spark, rows).coalesce(1), str(tmp_path))
        actual_df = read_report(spark, str(tmp_path))
    assert [Path(name).suffix for name in actual_df.inputFiles()] == [".csv"] * 2
    assert [float(record[-1]) for record in read_csv_records(tmp_path)[:-2]] == list(
        range(30_000)
    )
    assert_same_rows(actual_df, rows)


def test_export_rejects_duplicate_report_file_names(spark, tmp_path):
    profile = load_profile(spark)
    conflicting_profiles = {"a": profile, "b": replace(profile, model="OTHER")}
    with pytest.raises(SettingsError, match="overwrite each other"):
        export_reports(
            create_raw_facts_df(spark, [make_fact()]),
            conflicting_profiles,
            str(tmp_path),
        )


def test_reads_csv_input_from_symbol_directory(spark, tmp_path):
    (tmp_path / "OUTPUT_AG.csv").write_text(
        "NOTE,VAR_ID,VAR_UNIT,ANYREGION,ITEM_AG,ALLSCEN1,ALLSCEN2,ALLSCEN3,ScenYear,value\n"
        'x, Prod,1000 t,"World\n","a ""b"", c",SSP2,,BASE,2040.0,1.2E+03\n'
    )
    result = run_report(spark, str(tmp_path), f"{tmp_path}/out")
    expected = report_row(
        1200.0, scenario="SSP2-NA-BASE", region="WLD", item='a "b", c', year=2040
    )
    assert_same_rows(read_report(spark, result.path), [expected])


def test_large_csv_is_parsed_once_in_parallel(spark, tmp_path):
    variables = ["Prod", "food", "WAST"]
    facts = [
        make_fact(variables[n % 3], value=n, item_ag=f'a "{n % 50}", b')
        for n in range(3000)
    ]
    raw_df = create_raw_facts_df(spark, facts)
    raw_df.toPandas().to_csv(tmp_path / "in.csv", index=False)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "40k"}):
        assert read_symbol(spark, f"{tmp_path}/in.csv").rdd.getNumPartitions() > 3
        assert "csv" not in get_final_plan(read_raw_facts(spark, f"{tmp_path}/in.csv"))
        csv_result = run_report(spark, f"{tmp_path}/in.csv", f"{tmp_path}/a")
    parquet_result = run_report(
        spark, write_table(raw_df, tmp_path / "in"), f"{tmp_path}/b"
    )
    assert sorted(read_csv_records(csv_result.path)) == sorted(
        read_csv_records(parquet_result.path)
    )


def test_scenario_filter_is_pushed_down_to_clean_facts_scan(
    spark, hostile_dir, tmp_path, monkeypatch
):
    def run_soc_report(input_path, output_name):
        output_dir = f"{tmp_path}/{output_name}"
        result = run_report(
            spark, input_path, output_dir, preset="soc", settings_dir=hostile_dir
        )
        return result.scenarios, read_report(spark, result.path)

    def capture_pushed_filters(df):
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            pushed_filters.extend(
                re.findall(r"PushedFilters: \[.*In\(allscen3.*", get_final_plan(df))
            )
        return with_position(df)

    expected_count, expected_df = run_soc_report(hostile_dir, "raw")
    store_clean_facts(spark, hostile_dir, str(tmp_path))
    pushed_filters = []
    monkeypatch.setattr(report_jobs, "with_position", capture_pushed_filters)
    actual_count, actual_df = run_soc_report(f"{tmp_path}/clean_facts.parquet", "clean")
    assert len(pushed_filters) == 2 and actual_count == expected_count
    assert_same_rows(actual_df, expected_df)


def test_csv_record_with_wrong_field_count_raises_input_error(spark, tmp_path):
    (tmp_path / "in.csv").write_text(",".join(RAW_COLUMNS) + "\nr1,Prod,1000 t,EUR\n")
    with pytest.raises(InputError, match="^Failed to read OUTPUT_AG: "):
        run_report(spark, f"{tmp_path}/in.csv", f"{tmp_path}/out")


@pytest.mark.parametrize("name", ["absent", "absent.csv", "junk.parquet"])
def test_unreadable_input_raises_input_error(spark, tmp_path, name):
    (tmp_path / "junk.parquet").write_text(
        "This text is made up, and is no Parquet file."
    )
    with pytest.raises(InputError, match="^Failed to read OUTPUT_AG: "):
        run_report(spark, str(tmp_path / name), f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_corrupt_later_part_file_raises_input_error(spark, tmp_path):
    input_path = write_table(create_raw_facts_df(spark, [make_fact()]), tmp_path / "in")
    (tmp_path / "in" / "part-99999.parquet").write_text(
        "Made-up damage, in place of Parquet."
    )
    with pytest.raises(InputError, match="^Failed to read OUTPUT_AG: "):
        run_report(spark, input_path, f"{tmp_path}/out")


def test_missing_columns_raise_layout_error(spark, tmp_path):
    input_path = write_table(
        create_raw_facts_df(spark, [make_fact()]).drop("item_ag"), tmp_path / "in"
    )
    with pytest.raises(LayoutError, match="ITEM_AG"):
        run_report(spark, input_path, f"{tmp_path}/out")


def test_report_round_trip_is_lossless(spark, tmp_path):
    labels = [None, "", "NA", " a ", "a,b", '"', '""', "a\\", '\\"']
    labels += ["a\nb", "a\r\nb", "\r", "#", "雑"]
    values = [None, NAN, INF, -INF, 5e-324, 1.7976931348623157e308, 0.1 + 0.2]
    rows = [(*[label] * 5, None, label, None) for label in labels] + list(
        map(report_row, values)
    )
    write_report(reports(spark, rows * 2), f"{tmp_path}/report.csv")
    actual = read_report(spark, f"{tmp_path}/report.csv").collect()
    assert sorted(map(repr, actual)) == sorted(
        map(repr, reports(spark, rows * 2).collect())
    )


def test_legacy_job_writes_and_overwrites_one_output_per_scenario(spark, tmp_path):
    def run_job(input_name, facts):
        input_path = write_legacy_table(spark, facts, tmp_path / input_name)
        run_legacy_report(spark, input_path, f"{tmp_path}/out/v1.0_")
        scenario_dirs = (tmp_path / "out").glob("v1.0_*")
        return {unquote(path.name): read_csv_records(path) for path in scenario_dirs}

    def make_record(scenario, value):
        return ["LANDMODEL", scenario, "EUR", "WHT", "Prod", "2010", "1000 t", value]

    special_char_scenario = 'r2-SSP2-REF-"low", 50/50'
    first_output = run_job(
        "a", [make_fact(value=None), make_fact(allrun="r2", allscen3='"low", 50/50')]
    )
    assert first_output == {
        "v1.0_label=r1-SSP2-REF-BSALL": [make_record("r1-SSP2-REF-BSALL", "NA")],
        f"v1.0_label={special_char_scenario}": [
            make_record(special_char_scenario, "1.0")
        ],
    }
    (tmp_path / "out" / "notes.txt").write_text("kept")
    second_output = run_job("b", [make_fact(value=7.0)])
    assert second_output == first_output | {
        "v1.0_label=r1-SSP2-REF-BSALL": [make_record("r1-SSP2-REF-BSALL", "7.0")]
    }
    assert (tmp_path / "out" / "notes.txt").exists()


def test_legacy_rerun_writes_header_only_for_filtered_out_scenario(spark, tmp_path):
    def run_job(input_name, region):
        facts = [
            make_fact(),
            make_fact(allrun="r2", value=5.0, anyregion=region),
            make_fact("?", allrun="r3"),
        ]
        return run_legacy_report(
            spark, write_legacy_table(spark, facts, tmp_path / input_name), prefix
        )

    prefix = f"{tmp_path}/out/"
    run_job("a", "EUR")
    assert_same_rows(run_job("b", "ROW"), [report_row(scenario="r1-SSP2-REF-BSALL")])
    empty_scenario_dir = Path(scenario_folder(spark, prefix, "r2-SSP2-REF-BSALL"))
    assert [part.read_text() for part in empty_scenario_dir.glob("part-*")] == [
        f"{HEADER}\n"
    ]
    assert len(list((tmp_path / "out").glob("label=*"))) == 2


@pytest.mark.parametrize("job", ["legacy", "resumable", "baseline"])
def test_listing_scenarios_does_not_add_third_fact_scan(
    spark, tmp_path, monkeypatch, job
):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    raw_df = create_raw_facts_df(
        spark, [make_fact(), make_fact("food", anyregion="ROW", allscen3="emptied")]
    )
    instrumented_df = raw_df.mapInArrow(count_rows, raw_df.schema)
    monkeypatch.setattr(report_jobs, "read_raw_facts", lambda *_: instrumented_df)
    input_path = write_table(raw_df, tmp_path / "in")
    output_dir = tmp_path / "out"
    if job == "baseline":
        assert run_report(spark, input_path, str(output_dir), preset=job).scenarios == 2
    else:
        if job == "legacy":
            run_legacy_report(spark, input_path, f"{output_dir}/").collect()
        else:
            open_legacy_export(
                spark, input_path, f"{output_dir}/", f"{tmp_path}/progress", waves=1
            ).run()
        assert len(list_part_files(output_dir)) == 2
    assert rows_scanned.value == 2 * raw_df.count()


def test_legacy_csv_distinguishes_null_from_empty_string_and_literal_na(
    spark, tmp_path
):
    rows = [("M", 's "1"', None, "", "NA", None, " a,\nb", None)]
    rows += [("M", 's "1"', "r", "i", "v", 7, "u", 0.5)]
    write_by_scenario(reports(spark, rows), f"{tmp_path}/")
    header, _, records = (
        next(iter(list_part_files(tmp_path))).read_text().partition("\n")
    )
    edge_case_record = '"M","s ""1""",NA,"","NA",NA," a,\nb",NA\n'
    plain_record = '"M","s ""1""","r","i","v",7,"u",0.5\n'
    assert header == HEADER and records in (
        edge_case_record + plain_record,
        plain_record + edge_case_record,
    )


def test_long_and_special_character_labels_get_distinct_directories(spark, tmp_path):
    labels = [
        "x" * 300 + "a",
        "x" * 300 + "b",
        "/" * 60,
        "/" * 61,
        "😀" * 70,
        "../up",
        "*",
        "{a,b}",
    ]
    rows = [report_row(scenario=label) for label in labels]
    write_by_scenario(reports(spark, rows), f"{tmp_path}/out/")
    assert len(list((tmp_path / "out").glob("label=*"))) == len(labels)
    assert_same_rows(read_by_scenario(spark, f"{tmp_path}/out/"), rows)
    for row in rows:
        assert_same_rows(
            read_by_scenario(spark, f"{tmp_path}/out/", row["scenario"]), [row]
        )


def test_failed_export_resumes_unfinished_scenarios(spark, tmp_path, monkeypatch):
    rows = [report_row(float(n), scenario=f"s{n % 12}") for n in range(48)]
    output_dir = tmp_path / "out"
    files_before_wave = []

    def create_export():
        return ScenarioExport(
            spark, "the test's rows", f"{output_dir}/", f"{tmp_path}/progress"
        )

    def fail_on_second_wave(wave_df, prefix, scenarios):
        files_before_wave.append(list_part_files(output_dir))
        write_by_scenario(
            wave_df.limit(1) if len(files_before_wave) == 2 else wave_df,
            prefix,
            scenarios,
        )
        if len(files_before_wave) == 2:
            raise OSError("made-up crash")

    create_export().stage(reports(spark, rows), waves=3)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(resumable, "write_by_scenario", fail_on_second_wave)
        create_export().run()

    # The resumed export reads the staged rows, so it does not need the original input.
    resumed_export = create_export()
    finished_scenarios = {
        row.scenario for row in resumed_export.finished_scenarios().collect()
    }
    assert {f"label={name}" for name in finished_scenarios} == {
        part.parent.name for part in files_before_wave[1]
    }
    assert_same_rows(
        resumed_export.finished_rows(),
        [row for row in rows if row["scenario"] in finished_scenarios],
    )

    assert len(resumed_export.run()) == 2
    assert files_before_wave[1] < list_part_files(output_dir)
    assert_same_rows(resumed_export.finished_rows(), rows)
    assert resumed_export.run() == []


def test_progress_directory_rejects_different_input_or_prefix(spark, tmp_path):
    first_input = write_legacy_table(
        spark, [make_fact(anyregion="ROW")], tmp_path / "a"
    )
    second_input = write_legacy_table(spark, [make_fact()], tmp_path / "b")
    prefix = f"{tmp_path}/out/"
    progress_dir = f"{tmp_path}/progress"
    open_legacy_export(spark, first_input, prefix, progress_dir).run()
    for input_path, output_prefix in [
        (second_input, prefix),
        (first_input, f"{prefix}v2_"),
    ]:
        with pytest.raises(SettingsError, match="use a new progress folder"):
            open_legacy_export(spark, input_path, output_prefix, progress_dir)
    assert open_legacy_export(spark, first_input, prefix, progress_dir).run() == []
    assert [part.read_text() for part in list_part_files(tmp_path / "out")] == [
        f"{HEADER}\n"
    ]
