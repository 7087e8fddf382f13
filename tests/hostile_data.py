"""Generate a small, deliberately corrupted synthetic dataset for the tests.

Labels are sampled from short lists so that keys repeat and the data contains totals, pairs and
time series. The config tables cover every edge case that their columns allow.
"""

import csv
import io
from datetime import datetime, timedelta
from itertools import product
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from landtally.schema import RAW_COLUMNS, RAW_LABELS
from landtally.sources.settings import read_settings_table
from landtally.sources.tables import SCHEMAS, table_path
from landtally.vocabulary import (
    CROPLAND_ITEMS,
    NONCROP_LAND_ITEMS,
    REPORTED_LAND_CLASSES,
)
from tests.support import EM_SPACE, INF, NAN, NBSP, ZERO_WIDTH, to_arrow_table

RUNS = [
    ("r01", "SSP2", "REF", "BASE"),
    ("r02", "SSP2", "REF", "BASE"),
    ("r03", "SSP2", "TAX-lo", "BSALL"),
    ("r04", "SSP2-TAX", "lo", "BSALL"),
    ("r05", "SSP2", None, "BASE"),
    ("r06", "SSP2", "NA", "BASE"),
    (None, "SSP2", 'a/b="c", [*]{%20}\\', "雑穀" * 160),
]
SERIES = [
    *(
        (flow, "1000 t", "WHT")
        for flow in "Prod CONS IMPO EXPO food WAST FRTIN FRTON".split()
    ),
    *(("LAND2", "1000 ha", item) for item in (*CROPLAND_ITEMS, *NONCROP_LAND_ITEMS)),
    *(("Prod", "1000 t", item) for item in ("RIC", "CER", "LUCR", "deep0", "looped")),
    ("FRTIP", "1000 t", "RIC"),
    ("food", "1000 t dm", "WHT"),
    ("YILD", "t/ha", "WHT"),
    ("Area", "1000 ha", "WHT"),
    ("ABII", "1000 ha", "TOT"),
    ("NUTR", "gprot/cap/d", "WHT"),
    ("CH4", "Mt CH4/yr", "RIC"),
    ("ECH4", "Mt CO2eq/yr", "RIC"),
    ("N2O", "Mt CO2eq/yr", "RIC"),
    ("POPT", "Mln pers", "TOT"),
    ("GDPT", "Bn USD 2005", "TOT"),
    ("CTAX", "USD/tCO2e", "TOT"),
    ("EMIS", "Mt CO2eq/yr", "TOT"),
]
YEARS = ["2010", "2020", "2025", "2050"]
EDGE_CASE_YEARS = [
    *"2020.0 2020.9 2.05e3 +2010 02010 2010. -0.5 2147483647 -2147483648 2147483648".split(),
    *"1e999 2010d 0x7DA y2010 NaN Inf 2_010 ２０１０".split(),
    "2010\v",
]
EDGE_CASE_VALUES = [None, NAN, INF, -INF, 0.0, -0.0, -3.5, 4096000.0]
EDGE_CASE_LABELS = [
    None,
    "",
    " ",
    "NA",
    "WLD",
    'say "hi", twice',
    "back\\slash\\",
    "two\r\nlines",
    "😀",
]
PADDING_CHARS = [" ", "\t", "\r\n", "\v", NBSP, EM_SPACE, ZERO_WIDTH]

NAMED_HEADER = (
    "ALLRUN,VAR_ID,VAR_UNIT,ANYREGION,ITEM_AG,ALLSCEN1,ALLSCEN2,ALLSCEN3,ScenYear,value"
)
PLACEHOLDER_HEADER = ",".join(f"uni_{position}" for position in range(1, 10))


def write_hostile_data(spark: SparkSession, output_dir: str, seed: int = 7) -> None:
    """Write all twelve tables to ``output_dir`` as Parquet files."""
    rng = Random(seed)
    facts = _generate_facts(rng)
    rows_to_copy = [row for row in facts if row[0] == "r03"]
    tables = {
        "output_ag": facts
        + [(run, *row[1:]) for run in ("r10", "r11") for row in rows_to_copy],
        "output_anonymous": _generate_facts(rng)[::3],
        "output_legacy": [
            (row[0], "x", *row[1:]) for row in _generate_facts(rng, dirt=0.004)
        ],
        "export_lines": _generate_export_lines(rng, facts),
        "fact_deliveries": _generate_deliveries(rng, facts),
        "published_reports": _generate_published_rows(rng),
        "observed_history": _generate_history(rng),
        **_build_config_tables(spark),
    }
    tables["output_ag"] += _generate_land_series(rng)
    for name, rows in tables.items():
        pq.write_table(
            to_arrow_table(rows, SCHEMAS[name]), table_path(output_dir, name)
        )


def _corrupt_label(rng: Random, label: str | None, dirt: float) -> str | None:
    if label is None or rng.random() > dirt:
        return label
    pad = rng.choice(PADDING_CHARS)
    return rng.choice(
        [pad + label, label + pad, label.lower(), None, rng.choice(EDGE_CASE_LABELS)]
    )


def _random_value(rng: Random) -> float | None:
    # Multiples of 1/4 sum exactly in floating point; the factor of 3 keeps a mean of three exact.
    return (
        rng.choice(EDGE_CASE_VALUES)
        if rng.random() < 0.08
        else 0.75 * rng.randint(1, 4000)
    )


def _generate_facts(rng: Random, dirt: float = 0.02) -> list[tuple]:
    rows = []
    regions = ["World", "EUR", "ROW", "RestOfWorld", None]
    for (run, *scenario), (var, unit, item), region, year in product(
        RUNS, SERIES, regions, YEARS
    ):
        year = rng.choice(EDGE_CASE_YEARS) if rng.random() < 0.06 else year
        labels = [
            _corrupt_label(rng, x, dirt)
            for x in (run, var, unit, region, item, *scenario, year)
        ]
        rows += [
            (*labels, _random_value(rng))
            for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 2]))
        ]
    return rows + rng.sample(rows, 100)


def _generate_land_series(rng: Random) -> list[tuple]:
    """Generate land facts without gaps, so that a series has every class in several years."""
    items = (*CROPLAND_ITEMS, *NONCROP_LAND_ITEMS)
    years = YEARS + EDGE_CASE_YEARS
    return [
        (run, "LAND2", "1000 ha", None, item, *scenario, year, _random_value(rng))
        for (run, *scenario), item, year in product(RUNS[-3:], items, years)
    ]


def _generate_published_rows(rng: Random) -> list[tuple]:
    series = [
        *((item, "LAND", "1000 ha") for item in (*REPORTED_LAND_CLASSES, "TOT")),
        ("WHT", "Prod", "1000 t"),
        ("WHT", "Prod", "bushel"),
        ("CER", "FOOD", "1000 t"),
        ("WHT", "FRTON", "1000 t"),
        ("WHT", "NO_MAP", "1000 t"),
        ("RIC", "EN2O", None),
    ]
    rows = []
    for model, scenario, region, (item, variable, unit), year in product(
        ["LANDMODEL", "OTHER", "third", None],
        ["SSP2-REF-BASE", "SSP2-TAX-lo-BSALL", "draft", None],
        ["WLD", "EUR", "CHE", None],
        series,
        [1997, 2010, 2020, 2050],
    ):
        if rng.random() < 0.1:
            year = rng.choice([None, 2033, 2100, 2110, -(2**31), 2**31 - 1])
        labels = [
            _corrupt_label(rng, x, 0.01)
            for x in (model, scenario, region, item, variable)
        ]
        num_copies = rng.choice([0, 1, 1, 1, 1, 2])
        rows += [(*labels, year, unit, _random_value(rng)) for _ in range(num_copies)]
    return rows + rng.sample(rows, 50) + [(None,) * 8] * 2


def _generate_history(rng: Random) -> list[tuple]:
    rows = []
    for (
        source,
        _,
        region,
        item,
        variable,
        year,
        unit,
        value,
    ) in _generate_published_rows(rng)[::5]:
        jittered_year = year + rng.randint(-3, 3) if year in range(1990, 2030) else year
        rows.append((source, variable, unit, region, item, jittered_year, value))
    return rows


def _generate_deliveries(rng: Random, facts: list[tuple]) -> list[tuple]:
    # Daylight saving time starts on this date in much of North America.
    start = datetime(2026, 3, 8)
    keys = [row[: len(RAW_LABELS)] for row in rng.sample(facts, 300) if row[0] != "r01"]
    keys += [("r99", *key[1:5], "SSP9", *key[6:]) for key in keys[:60]]
    rows = []
    for delivery_id in rng.sample(range(-50, 5000), 900):
        computed_at = start + timedelta(minutes=30 * rng.randint(0, 9))
        delay_seconds = rng.choice([-5, 10, 3600, 3600.000001, 250_000])
        received_at = computed_at + timedelta(seconds=delay_seconds)
        computed_at = None if rng.random() < 0.1 else computed_at
        key, is_withdrawn = rng.choice(keys), rng.random() < 0.2
        rows.append(
            (
                delivery_id,
                computed_at,
                received_at,
                *key,
                _random_value(rng),
                is_withdrawn,
            )
        )
    return rows + rng.sample(rows, 150)


def _generate_export_lines(rng: Random, facts: list[tuple]) -> list[tuple]:
    all_indices = range(len(RAW_COLUMNS))
    file_layouts = [
        (NAMED_HEADER, all_indices),
        (f"{PLACEHOLDER_HEADER},value", all_indices),
        (
            ",".join(f'"{name}"' for name in reversed(NAMED_HEADER.split(",")[1:])),
            all_indices[:0:-1],
        ),
        (f"Value,,{NAMED_HEADER},Year,VAR_ID", [8, 0, *all_indices, 9, 2]),
        *(
            (header, all_indices)
            for header in (None, "", f'"{NAMED_HEADER}', NAMED_HEADER.lower())
        ),
        *(
            (header, all_indices)
            for header in (
                PLACEHOLDER_HEADER,
                f"{PLACEHOLDER_HEADER},{NAMED_HEADER}",
                "uni_1",
            )
        ),
        (NAMED_HEADER.replace(",VAR_UNIT", ", VAR_UNIT"), all_indices),
    ]
    value_strings = [
        "1.2E+03",
        " 4.5 ",
        *"Inf -Inf +Inf inf NaN NA Eps 12,5 1d".split(),
        "",
    ]
    malformed_lines = [
        "",
        " ",
        "," * 9,
        '"",' * 9 + '""',
        'a"b' + "," * 9,
        '"a"b' + "," * 9,
        '"' + "," * 9,
    ]
    rows = [(99, 1, NAMED_HEADER)]
    for file_id, (header, column_order) in enumerate(file_layouts):
        lines = [
            header,
            *malformed_lines,
            header or "",
            '"' + '""x' * 3000 + '"' + "," * 9,
        ]
        for *labels, value in rng.sample(facts, 300 if file_id < 4 else 5):
            fields = [
                *labels,
                rng.choice(value_strings) if rng.random() < 0.2 else value,
            ]
            buffer = io.StringIO()
            quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
            csv.writer(buffer, quoting=quoting).writerow(
                [fields[index] for index in column_order]
            )
            lines.append(buffer.getvalue().removesuffix("\r\n"))
        rows += [
            (file_id, line_no, line)
            for line_no, line in enumerate(lines, start=1)
            if line is not None
        ]
    return rows


def _build_config_tables(spark: SparkSession) -> dict[str, list[tuple]]:
    def load_default_rows(name: str) -> list[tuple]:
        return [tuple(row) for row in read_settings_table(spark, name).collect()]

    return {
        "report_rules": [
            *load_default_rows("report_rules"),
            (101, "zero", "CONS", None, True, None, "BY_ZERO", None, 0.0, True, True),
            (102, "food", "CONS", "WHT", True, None, "FOOD", "CER", -2.0, False, False),
            (
                103,
                "also_food",
                "IMPO",
                None,
                False,
                "mass",
                "FOOD",
                None,
                1.0,
                True,
                True,
            ),
            (
                104,
                "no_units",
                "EXPO",
                None,
                False,
                None,
                "NEVER",
                None,
                1.0,
                False,
                True,
            ),
            (
                105,
                "lost_map",
                "EXPO",
                None,
                True,
                "absent",
                "NO_MAP",
                "ANY",
                1.0,
                True,
                True,
            ),
        ],
        "unit_maps": load_default_rows("unit_maps"),
        "report_filters": [
            *load_default_rows("report_filters"),
            ("standard", "drop_variable", "FRTON"),
            ("standard", "drop_variable", "PROTO"),
            ("standard", "drop_item", "1.1.AnnualCrp"),
            ("baseline", "drop_region", "WLD"),
            ("soc", "keep_scenario", "NA"),
            ("soc", "keep_scenario", "BASE"),
            ("legacy", "keep_scenario", "ignored"),
            ("legacy", "drop_variable", "FRTN"),
        ],
        "region_groups": [
            ("EUR", "ROW"),
            ("ROW", "Elsewhere"),
            ("RestOfWorld", "Elsewhere"),
        ],
        "item_tree": [
            ("WHT", "CER"),
            ("RIC", "CER"),
            ("CER", "unlisted"),
            ("3.Forest", None),
            ("LUCR", "LUCR"),
            ("looped", "a"),
            ("a", "b"),
            ("b", "c"),
            ("c", "a"),
            *((f"deep{level}", f"deep{level + 1}") for level in range(21)),
        ],
    }
