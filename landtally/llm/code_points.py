"""Conversion between byte offsets and code point offsets in UTF-8 without decoding.

The two are equal for ASCII, so the index only stores the exceptions: the position of each multibyte
character and the cumulative number of continuation bytes. Between two multibyte characters, the
offsets differ by a constant. The index of an ASCII text is empty.
"""

from dataclasses import dataclass

import numpy as np

# Smallest lead bytes of two-, three- and four-byte characters.
_LEAD_BYTES = (0xC0, 0xE0, 0xF0)


@dataclass(frozen=True)
class ExceptionIndex:
    """Byte offsets of multibyte characters. ``excess[i]`` counts continuation bytes in the first ``i``."""

    positions: np.ndarray
    excess: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray) -> "ExceptionIndex":
        """Build the index for ``data``, which must be valid UTF-8 and smaller than 2 GB."""
        positions = np.flatnonzero(data >= _LEAD_BYTES[0]).astype(np.int32)
        lead_bytes = data[positions]
        extra_bytes = sum(
            (lead_bytes >= threshold).view(np.uint8) for threshold in _LEAD_BYTES
        )
        return cls(
            positions,
            np.cumulative_sum(extra_bytes, dtype=np.int32, include_initial=True),
        )

    def to_code_points(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets, which must be on character boundaries, to code point offsets."""
        return (
            byte_offsets
            - self.excess[
                np.searchsorted(self.positions, byte_offsets.astype(np.int32))
            ]
        )

    def to_bytes(self, char_offsets: np.ndarray) -> np.ndarray:
        """Convert code point offsets to byte offsets."""
        multibyte_offsets = self.positions - self.excess[:-1]
        return (
            char_offsets
            + self.excess[
                np.searchsorted(multibyte_offsets, char_offsets.astype(np.int32))
            ]
        )
