"""Column expressions for labels: trimming, recoding, membership tests and scenario names."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, expr, lit, replace, when

ASCII_SPACE = " \t\r\n"
# All characters with the Unicode White_Space property, which excludes U+200B.
UNICODE_SPACE = "\t\n\v\f\r " + "".join(
    map(
        chr,
        [
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)

MISSING_LABEL = "NA"

# An in-memory collection of codes, or a single-column DataFrame for lists too large to inline.
Codes = Collection[str] | DataFrame


def trim(column: str, padding: str = ASCII_SPACE) -> Column:
    """Strip the whitespace characters in ``padding`` from both ends of a column.

    Nearly all labels are ASCII with no surrounding whitespace. A fast path checks the first and
    last bytes to skip ``btrim``, which would otherwise cost more than the table scan.
    """
    if not padding:
        return col(column)
    quoted_column = f"`{column}`"
    last_byte = f"substring(CAST({quoted_column} AS BINARY), -1, 1)"
    is_trimmed = f"{quoted_column} >= '!' AND {last_byte} >= X'21'"
    if not padding.isascii():
        is_trimmed += f" AND length({quoted_column}) = octet_length({quoted_column})"
    trim_expr = f"btrim({quoted_column}, CAST(X'{padding.encode().hex()}' AS STRING))"
    return expr(f"if({is_trimmed}, {quoted_column}, {trim_expr})")


def replace_exact(label: Column, old: str, new: str) -> Column:
    """Replace labels equal to ``old`` with ``new``, leaving the rest unchanged."""
    return when(label == old, new).otherwise(label)


def replace_substring(label: Column, old: str, new: str) -> Column:
    """Replace every occurrence of ``old`` in the label with ``new``."""
    return replace(label, lit(old), lit(new))


def case_recode(label: Column, mapping: Mapping[str, str]) -> Column:
    """Recode the label using ``mapping``, returning null for unmapped labels."""
    recoded = when(lit(False), lit(None).cast("string"))
    for old, new in mapping.items():
        recoded = recoded.when(label == old, new)
    return recoded


def is_listed(label: Column, codes: Codes | Collection[int]) -> Column:
    """Check whether the label is in ``codes``. Never null, so its negation keeps null labels."""
    is_member = label.isin(codes if isinstance(codes, DataFrame) else list(codes))
    return coalesce(is_member, lit(False))


def is_indicator(variable: str, unit: str) -> Column:
    """Check whether a fact has the given variable and unit."""
    return (col("var_id") == variable) & (col("var_unit") == unit)


def scenario_label(parts: Sequence[Column | str], separator: str = "-") -> Column:
    """Concatenate the parts into a scenario name, substituting ``NA`` for null parts."""
    return concat_ws(separator, *(coalesce(part, lit(MISSING_LABEL)) for part in parts))
