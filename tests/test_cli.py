import pytest
from pyspark.sql.functions import lit

from landtally.catalog import QUERIES
from landtally.cli import main
from landtally.schema import RAW_COLUMNS
from landtally.storage.versioned import VersionedTable
from tests.support import (
    assert_same_rows,
    read_csv_records,
    create_deliveries_df,
    make_delivery,
    make_fact,
    create_raw_facts_df,
)


@pytest.fixture
def run(spark, tmp_path):
    """Write sample facts and return a CLI runner that expands ``@`` to ``tmp_path``."""
    facts = [
        make_fact("CH4", "Mt CH4/yr", scenyear="2015"),
        make_fact(),
        make_fact(allscen3="BASE"),
    ]
    create_raw_facts_df(spark, facts).write.parquet(f"{tmp_path}/facts")
    return lambda command: main(
        [arg.replace("@", str(tmp_path)) for arg in command.split()]
    )


def test_options_override_preset(run, tmp_path):
    assert run("settings @/settings") == 0
    options = "--model M --file-name F --years 2000:2050:5 --gas-divisor 0.001 --drop-variable Prod"
    command = f"report @/facts @/out BSALL --preset soc --settings @/settings --latest-runs {options}"
    assert run(f"{command} --date 2026-03-02") == 0
    assert read_csv_records(tmp_path / "out/20260302_F_comprehensive.csv") == [
        ["M", "BSALL", "EUR", "WHT", "ECH4", "2015", "ktCH4", "1000.0"]
    ]


def test_written_reports_can_be_published(spark, run, tmp_path):
    assert run("presets @/facts @/out --date 2026-03-02") == 0
    publish_command = "publish @/out/20260302_LANDMODEL_{}.csv @/store {}"
    assert run(publish_command.format("template", "")) == 0
    assert run("compact @/store") == 0
    assert run(publish_command.format("SOC_comprehensive", "--whole-scenarios")) == 0
    stored_df = (
        VersionedTable.open(spark, f"{tmp_path}/store").read().select("scenario")
    )
    assert_same_rows(stored_df, [("SSP2-REF-BSALL",), ("SSP2-REF-BASE",), ("BASE",)])


def test_exports_merges_csv_files_with_different_headers(run, tmp_path):
    (tmp_path / "exports").mkdir()
    placeholders = ",".join(f"uni_{position}" for position in range(9))
    (tmp_path / "exports/a.csv").write_text(
        f"{placeholders},x\nr1,food,1000 t,R,I,a,b,c,2010,1\n"
    )
    (tmp_path / "exports/b.csv").write_text(
        "Value,Year,VAR_ID,VAR_UNIT,ANYREGION,ITEM_AG,ALLSCEN1,ALLSCEN2,ALLSCEN3\n"
        "2,2010,WAST,1000 t,R,I,a,b,c\n"
        "4,2010,WAST\n"
    )
    assert run("exports @/exports @/out --date 2026-03-02") == 0
    assert read_csv_records(tmp_path / "out/20260302_LANDMODEL_template.csv") == [
        ["LANDMODEL", "a-b-c", "R", "I", "FOOD", "2010", "1000 t", "3.0"]
    ]
    assert (tmp_path / "out/loaded_exports.parquet/outcome=quarantine").exists()


@pytest.mark.parametrize("option", ["", "--progress @/progress"])
def test_legacy_command_writes_output_partitioned_by_label(
    spark, run, tmp_path, option
):
    export_df = spark.read.parquet(f"{tmp_path}/facts").select(
        "allrun", lit("x"), *RAW_COLUMNS[1:]
    )
    export_df.write.parquet(f"{tmp_path}/old")
    assert run(f"legacy @/old @/out/ {option}") == 0
    assert len(read_csv_records(tmp_path / "out/label=r1-SSP2-REF-BASE")) == 1


def test_follow_writes_four_tables_to_output_directory(spark, run, tmp_path):
    create_deliveries_df(spark, [make_delivery(1, 8, var_id="FRTIN")]).write.parquet(
        f"{tmp_path}/feed"
    )
    assert run("follow @/feed @/live --partitions 2") == 0
    assert spark.read.parquet(f"{tmp_path}/live/report_rows").count() == 1
    for table_name in ("current_facts", "totals", "run_progress"):
        assert (
            VersionedTable.open(spark, f"{tmp_path}/live/{table_name}").read().count()
            == 1
        )


def test_query_prints_result_or_writes_parquet(
    spark, run, hostile_dir, tmp_path, capsys
):
    assert run(f"query food_total {hostile_dir}") == 0
    assert "FOOD" in capsys.readouterr().out
    assert run(f"query food_total {hostile_dir} @/out") == 0
    assert not spark.read.parquet(f"{tmp_path}/out/food_total.parquet").isEmpty()


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        f"{name}\n      {query.__doc__}" in help_text for name, query in QUERIES.items()
    )


def test_error_prints_message_and_returns_nonzero_exit_code(run, capsys):
    assert run("report @/absent @/out") == 1
    assert capsys.readouterr().err.startswith("Failed to read OUTPUT_AG: ")
