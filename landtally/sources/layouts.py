"""Detect the layout of an export and map its columns to the raw facts schema.

* *labelled*: columns are mapped by name. The run column is optional; extra columns are ignored.
* *anonymous*: ten columns, mapped by position; the first nine names start with ``uni_``.
* *legacy*: eleven columns with arbitrary names, mapped by position; the second is a filler.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from landtally.errors import LayoutError
from landtally.functions.numbers import to_value
from landtally.operators.columns import assign_constants, union_by_name
from landtally.schema import RAW_COLUMNS, RAW_LABELS

ANONYMOUS_PREFIX = "uni_"

# Accepted header names for each column of a model export; the first is the canonical one.
HEADER_NAMES = {
    "allrun": ("ALLRUN",),
    "var_id": ("VAR_ID",),
    "var_unit": ("VAR_UNIT",),
    "anyregion": ("ANYREGION",),
    "item_ag": ("ITEM_AG",),
    "allscen1": ("ALLSCEN1",),
    "allscen2": ("ALLSCEN2",),
    "allscen3": ("ALLSCEN3",),
    "scenyear": ("Year", "ScenYear"),
    "value": ("Value", "value"),
}
REQUIRED_COLUMNS = RAW_COLUMNS[1:]

_LEGACY_COLUMNS = ("allrun", "filler", *REQUIRED_COLUMNS)


def is_anonymous(columns: Sequence[str]) -> bool:
    """Return whether all nine label columns have placeholder names."""
    labels = columns[: len(RAW_LABELS)]
    return len(labels) == len(RAW_LABELS) and all(
        n.startswith(ANONYMOUS_PREFIX) for n in labels
    )


def bind_columns(export: DataFrame) -> DataFrame:
    """Map a labelled or anonymous export to the raw facts schema."""
    if is_anonymous(export.columns):
        return _cast_columns(_rename_by_position(export, RAW_COLUMNS, "An anonymous"))
    return _cast_columns(_rename_by_header(export))


def bind_legacy_columns(export: DataFrame, keep_filler: bool = False) -> DataFrame:
    """Map a legacy export to the raw facts schema."""
    renamed_df = _rename_by_position(export, _LEGACY_COLUMNS, "A legacy")
    return _cast_columns(renamed_df, ["filler"] if keep_filler else [])


def merge_layouts(
    labelled: DataFrame, anonymous: DataFrame, legacy: DataFrame
) -> DataFrame:
    """Union one export of each layout, without cleaning it, and add a ``layout`` column."""
    merged_df = union_by_name(
        assign_constants(bind_columns(labelled), layout="labelled"),
        assign_constants(bind_columns(anonymous), layout="anonymous"),
        assign_constants(
            bind_legacy_columns(legacy, keep_filler=True), layout="legacy"
        ),
        fill_missing=True,
    )
    return merged_df.select("layout", *RAW_COLUMNS, "filler")


def _rename_by_position(
    export: DataFrame, names: Sequence[str], layout: str
) -> DataFrame:
    if len(export.columns) != len(names):
        raise LayoutError(
            f"{layout} export needs {len(names)} columns, not {len(export.columns)}"
        )
    return export.toDF(*names)


def _rename_by_header(export: DataFrame) -> DataFrame:
    """Rename columns by header, also accepting the lowercase names that catalogs store."""
    header_to_column = {
        variant: column
        for column, names in HEADER_NAMES.items()
        for name in names
        for variant in (name, name.lower())
    }
    new_names = []
    for position, name in enumerate(export.columns):
        column = header_to_column.get(name)
        new_names.append(
            column if column and column not in new_names else f"extra_{position}"
        )
    missing = [
        HEADER_NAMES[column][0]
        for column in REQUIRED_COLUMNS
        if column not in new_names
    ]
    if missing:
        raise LayoutError(f"Missing required columns: {', '.join(missing)}")
    renamed_df = export.toDF(*new_names)
    return (
        renamed_df
        if "allrun" in new_names
        else assign_constants(renamed_df, allrun=None)
    )


def _cast_columns(df: DataFrame, extra_labels: Sequence[str] = ()) -> DataFrame:
    value = col("value")
    is_string = dict(df.dtypes)["value"] == "string"
    value = to_value(value, any_spelling=True) if is_string else value.cast("double")
    labels = [
        col(name).cast("string").alias(name, metadata=df.schema[name].metadata)
        for name in (*RAW_LABELS, *extra_labels)
    ]
    return df.select(*labels, value.alias("value"))
