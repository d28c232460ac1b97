r"""Pre-tokenization for the public byte-level vocabularies, which define words as the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Comparing the classes of adjacent characters finds the same boundaries many times faster than a regular expression.
"""

import unicodedata

import numpy as np
import pyarrow as pa

from tallyfit.functions.ragged import lengths_to_offsets

LETTER, NUMBER, WHITE_SPACE, OTHER = range(4)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def split_words(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """Split valid UTF-8 texts, returning the flattened words and per-text word counts. Null texts have no words."""
    strings = texts.fill_null("").to_pylist()
    joined = "".join(strings)
    text_starts = lengths_to_offsets(
        np.fromiter(map(len, strings), np.int64, len(strings))
    )
    boundaries = np.flatnonzero(
        _word_start_mask(
            np.frombuffer(joined.encode("utf-32-le"), np.uint32), text_starts
        )
    )
    data = joined.encode() + b" "
    byte_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)[
        boundaries
    ].astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(byte_offsets), pa.py_buffer(data)
    )
    return words, np.diff(np.searchsorted(boundaries, text_starts))


def _word_start_mask(code_points: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Return a mask of the code points that start a word, with a trailing ``True`` as an end sentinel."""
    class_lookup = np.bincount(code_points).astype(bool).view(np.uint8)
    class_lookup[class_lookup > 0] = [
        _classify_character(chr(code_point))
        for code_point in np.flatnonzero(class_lookup)
    ]
    classes = class_lookup.take(code_points)
    same_text = np.ones(len(code_points) + 1, dtype=bool)
    same_text[text_starts] = False
    is_start = ~same_text
    is_start[1:-1] |= classes[1:] != classes[:-1]

    # The last whitespace character before a word is split off, unless it is a plain space, which prefixes the word.
    last_whitespace = np.flatnonzero(
        (classes[:-1] == WHITE_SPACE) & (classes[1:] != WHITE_SPACE) & same_text[1:-1]
    )
    is_start[last_whitespace] = True
    is_start[last_whitespace + 1] = code_points[last_whitespace] != ord(" ")

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            matches = matches[same_text[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
    return is_start


def _classify_character(character: str) -> int:
    if character in "\t\n\v\f\r\x85":
        return WHITE_SPACE
    return {"L": LETTER, "N": NUMBER, "Z": WHITE_SPACE}.get(
        unicodedata.category(character)[0], OTHER
    )
