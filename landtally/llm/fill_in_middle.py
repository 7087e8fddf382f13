"""Fill-in-the-middle (FIM) transformation of training texts (Bavarian et al., 2022).

A text is split at two random positions into prefix, middle and suffix. The middle is moved to the
end, and each part is preceded by a sentinel:

* ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
* ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle
* ``plain``: the unchanged text

Python workers only compute the split points, using the raw bytes of a whole batch and an index of
its multibyte characters. Spark slices and concatenates the texts, without a shuffle.
"""

from dataclasses import astuple, dataclass
from functools import partial, reduce
from itertools import permutations, product
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    conv,
    lit,
    octet_length,
    sha2,
    substr,
    substring,
    substring_index,
    when,
)

from landtally.llm import arrays
from landtally.llm.code_points import ExceptionIndex
from landtally.llm.documents import scratch_name, normalised_text
from landtally.llm.workers import make_batch_udf

UNITS = ("token", "character")

_CUT_FIELDS = (
    "n_units",
    "prefix_bytes",
    "middle_bytes",
    "prefix_chars",
    "middle_chars",
)


@dataclass(frozen=True)
class Sentinels:
    """Markers for the three parts. None may contain another or form one with adjacent text."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        markers = astuple(self)
        is_nested = any(inner in outer for inner, outer in permutations(markers, 2))
        overlaps = (
            b.startswith(a[n:])
            for a, b in product(markers, markers)
            for n in range(1, len(a))
        )
        if is_nested or any(overlaps):
            raise ValueError(f"The sentinels {markers} contain or overlap one another")


def apply_fim_transform(
    documents: DataFrame,
    unit: str = "token",
    fim_percent: int = 90,
    spm_percent: int = 20,
    seed: int = 1,
    sentinels: Sentinels = Sentinels(),
) -> DataFrame:
    """Apply FIM to ``fim_percent`` of the texts, using SPM order for ``spm_percent`` of those.

    Texts are split at unit boundaries. A ``token`` is a run of ASCII letters or any other single
    code point; a ``character`` is a code point. Every row is returned with its transformed
    ``text``, ``form``, ``n_units``, ``prefix_chars`` and ``middle_chars``. The last two count code
    points and are null in the plain form. Existing columns with these names are replaced.

    All random draws derive from the SHA-256 of ``<seed>:<doc_id>``, so duplicate rows and task
    retries give the same result; a null id is treated as an empty string. Equal split points give
    an empty middle. Null texts become empty strings. Empty texts and texts containing a sentinel
    stay plain, so :func:`restore_original_text` is always exact. Split points are sampled over the
    full length of a text, however long.
    """
    if unit not in UNITS:
        raise ValueError(f"unit must be one of {UNITS}")
    digest_col = scratch_name("digest")
    splits_col = scratch_name("cuts")
    draws = [
        conv(substring(digest_col, 1 + 8 * n, 8), 16, 10).cast("long") for n in range(4)
    ]
    result_type = ", ".join(f"{name} long" for name in _CUT_FIELDS)
    splits_udf = make_batch_udf(
        documents.sparkSession, partial(_find_cuts, unit), result_type
    )

    text, form = col("text"), col("form")
    has_sentinel = reduce(or_, map(text.contains, astuple(sentinels)))
    sampled_form = (
        when((text == "") | has_sentinel | (draws[2] % 100 >= fim_percent), "plain")
        .when(draws[3] % 100 < spm_percent, "spm")
        .otherwise("psm")
    )

    def build_segment(sentinel: str, start: Column, size: Column) -> Column:
        content = substr(text.cast("binary"), (start + 1).cast("int"), size.cast("int"))
        return concat(lit(sentinel), content.cast("string"))

    prefix_bytes = col(splits_col)["prefix_bytes"]
    middle_bytes = col(splits_col)["middle_bytes"]
    prefix = build_segment(sentinels.prefix, lit(0), prefix_bytes)
    middle = build_segment(sentinels.middle, prefix_bytes, middle_bytes)
    suffix = build_segment(
        sentinels.suffix, prefix_bytes + middle_bytes, octet_length(text)
    )
    fim_text = (
        when(form == "psm", concat(prefix, suffix, middle))
        .when(form == "spm", concat(suffix, prefix, middle))
        .otherwise(text)
    )
    span_lengths = {
        x: when(form != "plain", col(splits_col)[x])
        for x in ("prefix_chars", "middle_chars")
    }
    seeded_id = concat_ws("", lit(f"{seed}:"), col("doc_id").cast("string"))
    return (
        documents.withColumns(
            {"text": normalised_text(), digest_col: sha2(seeded_id, 256)}
        )
        .withColumns({splits_col: splits_udf(text, *draws[:2]), "form": sampled_form})
        .withColumns(
            {"text": fim_text, "n_units": col(splits_col)["n_units"], **span_lengths}
        )
        .drop(digest_col, splits_col)
    )


def restore_original_text(sentinels: Sentinels = Sentinels()) -> Column:
    """Reconstruct the original text using only the transformed ``text`` and its ``form``."""

    def extract_between(opening: str, closing: str) -> Column:
        return substring_index(substring_index("text", closing, 1), opening, -1)

    prefix, suffix, middle = astuple(sentinels)
    middle_text = substring_index("text", middle, -1)
    form = col("form")
    return (
        when(
            form == "psm",
            concat(
                extract_between(prefix, suffix),
                middle_text,
                extract_between(suffix, middle),
            ),
        )
        .when(
            form == "spm",
            concat(
                extract_between(prefix, middle),
                middle_text,
                extract_between(suffix, prefix),
            ),
        )
        .otherwise(col("text"))
    )


def _find_cuts(unit: str, texts: pa.Array, *draws: pa.Array) -> pa.Array:
    data, offsets = arrays.raw_bytes(texts)
    index = ExceptionIndex.of(data)
    if unit == "character":
        unit_offsets = index.to_code_points(offsets)
        to_bytes = index.to_bytes
    else:
        token_starts = _find_token_starts(data, offsets)
        unit_offsets = np.searchsorted(token_starts, offsets)
        to_bytes = token_starts.take
    n_units = np.diff(unit_offsets)
    split_points = np.sort([draw.to_numpy() % (n_units + 1) for draw in draws], axis=0)
    byte_offsets = np.vstack([offsets[:-1], to_bytes(unit_offsets[:-1] + split_points)])
    sizes = [
        *np.diff(byte_offsets, axis=0),
        *np.diff(index.to_code_points(byte_offsets), axis=0),
    ]
    return pa.StructArray.from_arrays([n_units, *sizes], _CUT_FIELDS)


def _find_token_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the start byte offset of each token, followed by the end offset of the last text."""
    is_letter = (data | 0x20) - ord("a") < 26
    is_start = np.append(data & 0xC0 != 0x80, True)
    is_start[1:-1] &= ~(is_letter[1:] & is_letter[:-1])
    is_start[offsets] = True
    return np.flatnonzero(is_start)
