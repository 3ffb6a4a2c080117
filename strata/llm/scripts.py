"""Unicode script detection and word segmentation, where a word is a run of letters in the same script."""

from __future__ import annotations

import functools
import sys
import unicodedata

import numpy as np
import pyarrow as pa

from strata.llm.arrays import Ragged, lengths_to_offsets

# Unicode blocks for each script, as inclusive code point ranges. Letters outside these ranges map to "other".
SCRIPT_RANGES = {
    "latin": [
        (0x0041, 0x02FF),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFF21, 0xFF5A),
    ],
    "greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x0400, 0x052F), (0xA640, 0xA69F)],
    "armenian": [(0x0530, 0x058F)],
    "hebrew": [(0x0590, 0x05FF)],
    "arabic": [
        (0x0600, 0x06FF),
        (0x0750, 0x077F),
        (0x08A0, 0x08FF),
        (0xFB50, 0xFDFF),
        (0xFE70, 0xFEFF),
    ],
    "devanagari": [(0x0900, 0x097F)],
    "bengali": [(0x0980, 0x09FF)],
    "gurmukhi": [(0x0A00, 0x0A7F)],
    "gujarati": [(0x0A80, 0x0AFF)],
    "oriya": [(0x0B00, 0x0B7F)],
    "tamil": [(0x0B80, 0x0BFF)],
    "telugu": [(0x0C00, 0x0C7F)],
    "kannada": [(0x0C80, 0x0CFF)],
    "malayalam": [(0x0D00, 0x0D7F)],
    "sinhala": [(0x0D80, 0x0DFF)],
    "thai": [(0x0E00, 0x0E7F)],
    "lao": [(0x0E80, 0x0EFF)],
    "tibetan": [(0x0F00, 0x0FFF)],
    "myanmar": [(0x1000, 0x109F)],
    "georgian": [(0x10A0, 0x10FF), (0x1C90, 0x1CBF)],
    "hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "ethiopic": [(0x1200, 0x139F)],
    "khmer": [(0x1780, 0x17FF)],
    "kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
SCRIPTS = ("none", "other", *SCRIPT_RANGES)

_COMBINING_MARK = 255


@functools.cache
def _build_character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables from code point to script index (0 if not a letter or mark) and to lowercase code point."""
    scripts = np.full(sys.maxunicode + 1, SCRIPTS.index("other"), np.uint8)
    for name, ranges in SCRIPT_RANGES.items():
        for first, last in ranges:
            scripts[first : last + 1] = SCRIPTS.index(name)
    categories = np.frombuffer(
        bytes(ord(unicodedata.category(chr(cp))[0]) for cp in range(len(scripts))),
        np.uint8,
    )
    scripts[categories != ord("L")] = 0
    lowercase = np.arange(len(scripts), dtype="<u4")
    letters = np.flatnonzero(scripts)
    lowercase[letters] = [ord(chr(cp).lower()[0]) for cp in letters.tolist()]
    scripts[categories == ord("M")] = _COMBINING_MARK
    return scripts, lowercase


class ScriptWords:
    """A batch of texts segmented into words. Combining marks belong to the same word as the preceding letter.

    Attributes:
        spellings: Lowercase code points of each distinct word, padded with a space on both sides.
        scripts: Script of each distinct word, as an index into ``SCRIPTS``.
        words: Words of each text, as indices into the distinct words.
        starts, ends: Character offsets of each word within its text.
    """

    def __init__(self, texts: pa.Array):
        script_table, lowercase = _build_character_tables()
        texts = texts.to_pylist()
        code_points = np.frombuffer(
            " ".join(["", *texts, ""]).encode("utf-32-le"), "<u4"
        )
        text_offsets = lengths_to_offsets([len(text) + 1 for text in texts]) + 1

        scripts = script_table.take(code_points)
        marks = np.flatnonzero(scripts == _COMBINING_MARK)
        scripts[marks] = scripts[
            np.maximum.accumulate(
                np.where(np.diff(marks, prepend=-1) > 1, marks - 1, 0)
            )
        ]
        boundaries = np.flatnonzero(scripts[1:] != scripts[:-1]) + 1
        starts = boundaries[scripts[boundaries] > 0]
        ends = boundaries[scripts[boundaries - 1] > 0]

        encoded = (
            Ragged(
                lowercase.take(code_points[scripts > 0]),
                lengths_to_offsets(ends - starts),
            )
            .to_bytes()
            .dictionary_encode()
        )
        vocabulary = Ragged.from_bytes(encoded.dictionary, "<u4")
        padded = np.full(
            len(vocabulary.values) + 2 * len(vocabulary), ord(" "), np.uint64
        )
        padded[np.arange(len(vocabulary.values)) + 2 * vocabulary.owners() + 1] = (
            vocabulary.values
        )

        self.spellings = Ragged(padded, lengths_to_offsets(vocabulary.lengths + 2))
        self.scripts = script_table[vocabulary.values[vocabulary.offsets[:-1]]]
        self.words = Ragged(
            encoded.indices.to_numpy(), np.searchsorted(starts, text_offsets)
        )
        text_starts = text_offsets[self.words.owners()]
        self.starts = starts - text_starts
        self.ends = ends - text_starts
