"""Vectorized pre-tokenization for byte-level BPE. Merges only apply within a pre-token.

A pre-token is a special token, an English contraction, a run of letters, digits or other symbols with an optional
leading space, or a run of whitespace. The last character of a whitespace run is split off if more text follows.
"""

import re
from collections.abc import Collection
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from curbwatch.llm.arrays import (
    SPACE,
    unflatten_texts,
    flatten_texts,
    lengths_to_offsets,
)

_LETTER, _DIGIT, _WHITESPACE, _MARK = range(4)
# Contraction suffixes, without the leading apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def pretokenize(
    texts: pa.Array, special_tokens: Collection[str]
) -> tuple[pa.Array, np.ndarray]:
    """Return the bytes of all pre-tokens in order, and the offsets that delimit each text's pre-tokens."""
    data, _ = flatten_texts(texts)
    joined = data.decode()
    text_offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
    special_spans = _find_special_token_spans(joined, text_offsets, special_tokens)
    is_hard_boundary = np.zeros(len(joined) + 1, bool)
    is_hard_boundary[text_offsets] = is_hard_boundary[special_spans.ravel()] = True
    is_boundary = _find_piece_boundaries(
        np.frombuffer(joined.encode("utf-32-le"), "<u4"), is_hard_boundary
    )
    for start, end in special_spans:
        is_boundary[start + 1 : end] = False

    is_char_start = np.append(np.frombuffer(data, np.uint8) & 0xC0 != 0x80, True)
    is_pretoken_start = np.zeros(len(data) + 1, bool)
    is_pretoken_start[is_char_start] = is_boundary
    return unflatten_texts(data, np.flatnonzero(is_pretoken_start)), np.searchsorted(
        np.flatnonzero(is_boundary), text_offsets
    )


def _find_special_token_spans(
    joined: str, text_offsets: np.ndarray, special_tokens: Collection[str]
) -> np.ndarray:
    present = sorted(
        (token for token in special_tokens if token in joined), key=len, reverse=True
    )
    pattern = re.compile("|".join(map(re.escape, present)))
    text_spans = pairwise(text_offsets.tolist() if present else [])
    return np.array(
        [
            match.span()
            for span in text_spans
            for match in pattern.finditer(joined, *span)
        ],
        int,
    ).reshape(-1, 2)


def _find_piece_boundaries(
    code_points: np.ndarray, is_hard_boundary: np.ndarray
) -> np.ndarray:
    """Return a mask of pre-token starts, plus the end of the input. No pre-token crosses a hard boundary."""
    class_lookup = np.zeros(code_points.max(initial=127) + 1, np.uint8)
    used_codes = [*range(128), *np.unique(code_points[code_points > 127]).tolist()]
    class_lookup[used_codes] = list(map(_classify_code_point, used_codes))
    classes = class_lookup[code_points]

    is_boundary = is_hard_boundary.copy()
    is_boundary[1:-1] |= (classes[1:] != classes[:-1]) & (code_points[:-1] != SPACE)
    is_boundary[:-2] |= (
        (classes[:-1] == _WHITESPACE)
        & (classes[1:] != _WHITESPACE)
        & ~is_hard_boundary[1:-1]
    )
    apostrophes = np.flatnonzero(is_boundary[:-1] & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_hard_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = False, True
    return is_boundary


@cache
def _classify_code_point(code: int) -> int:
    """Return a code point's character class by probing ``tokenizers``, since Unicode tables vary between versions."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    examples = {_LETTER: "a", _DIGIT: "0", _WHITESPACE: "\t", _MARK: "!"}
    return next(
        kind
        for kind, char in examples.items()
        if len(pre_tokenizer.pre_tokenize_str(char + chr(code))) == 1
    )
