"""Pre-tokenize text into the words that byte-level BPE encodes independently.

The letter and number character classes depend on the Unicode version. They are taken from Arrow,
whose Unicode tables match those of the ``tokenizers`` library; Python's built-in tables are older.
"""

from __future__ import annotations

import re
import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Characters with the Unicode White_Space property.
_SPACE = r"\t-\r \x85\xa0  -     　"
_SURROGATES = range(0xD800, 0xE000)
_MAX_BMP_CODE_POINT = 0xFFFF


class WordSplitter:
    """Splits text into contractions and runs of letters, numbers, symbols or whitespace.

    Letter, number and symbol runs may include one leading space.
    """

    def __init__(self) -> None:
        self._basic = _word_pattern(_MAX_BMP_CODE_POINT)
        self._general = _word_pattern(sys.maxunicode)

    def split(self, text: str) -> list[str]:
        # ``re`` uses a lookup table for the Basic Multilingual Plane but scans higher ranges linearly.
        is_bmp_only = len(text.encode("utf-16-le")) == 2 * len(text)
        return (self._basic if is_bmp_only else self._general).findall(text)


@cache
def _word_pattern(last: int) -> re.Pattern:
    """Compile the pre-tokenization regex for texts with no code points above ``last``."""
    code_points = np.delete(np.arange(last + 1), _SURROGATES)
    characters = pa.array(map(chr, code_points.tolist()), pa.string())
    letter, number = (
        _character_ranges(
            code_points[predicate(characters).to_numpy(zero_copy_only=False)]
        )
        for predicate in (pc.utf8_is_alpha, pc.utf8_is_numeric)
    )
    return re.compile(
        f" ?[{letter}]+|'(?:s|t|re|ve|m|ll|d)| ?[{number}]+| ?[^{_SPACE}{letter}{number}]+"
        f"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
    )


def _character_ranges(code_points: np.ndarray) -> str:
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs)
