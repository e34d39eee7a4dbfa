r"""Pre-tokenization: split texts into the pre-tokens that byte-level BPE encodes independently.

Splitting is vectorized across texts using character classes, and is equivalent to this regex::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import sys

import numpy as np
import pyarrow as pa
from tokenizers import Regex, normalizers

from pairstats.llm.arrays import to_code_points, lengths_to_offsets

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_SURROGATES = slice(0xD800, 0xE000)


def character_classes() -> np.ndarray:
    """Return the class of every code point, using the ``tokenizers`` library's Unicode version."""
    code_points = np.delete(np.arange(sys.maxunicode + 1, dtype="<u4"), _SURROGATES)
    all_chars = code_points.tobytes().decode("utf-32-le")
    class_lookup = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, negated_pattern in (
        (_LETTER, r"\P{L}+"),
        (_NUMBER, r"\P{N}+"),
        (_SPACE, r"\S+"),
    ):
        matching_chars = normalizers.Replace(Regex(negated_pattern), "").normalize_str(
            all_chars
        )
        class_lookup[to_code_points(matching_chars)] = char_class
    return class_lookup


def pretokenize(
    passages: list[str], no_split_mask: np.ndarray, class_lookup: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return all pre-tokens as a binary array, and each passage's offsets into that array."""
    text = "".join(passages)
    lengths = np.array([len(passage) for passage in passages])
    offsets = lengths_to_offsets(lengths)
    code_points = to_code_points(text + "\0\0")
    classes = class_lookup.take(code_points)
    is_passage_start = np.zeros(len(code_points), bool)
    is_passage_start[offsets] = True

    split_mask = is_passage_start.copy()
    split_mask[1:] |= classes[1:] != classes[:-1]
    # Split off the last whitespace character before non-whitespace. If it is a space, attach it to
    # the next pre-token.
    is_last_space = (
        (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_passage_start[1:]
    )
    split_mask[:-1] |= is_last_space
    split_mask[1:] &= ~(is_last_space & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(split_mask & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        starts = apostrophes
        for i, char in enumerate(suffix, 1):
            starts = starts[
                (code_points[starts + i] == ord(char)) & ~is_passage_start[starts + i]
            ]
        split_mask[starts + 1] = False
        split_mask[starts + 1 + len(suffix)] = True

    for passage_idx in np.flatnonzero(no_split_mask):
        split_mask[offsets[passage_idx] + 1 : offsets[passage_idx + 1]] = False

    data = (text + "\0").encode()
    byte_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
    split_points = np.flatnonzero(split_mask[: len(text) + 1])
    buffers = [None, pa.py_buffer(byte_offsets[split_points]), pa.py_buffer(data)]
    pretokens = pa.Array.from_buffers(pa.large_binary(), len(split_points) - 1, buffers)
    return pretokens, np.searchsorted(split_points, offsets)
