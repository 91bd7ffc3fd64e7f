"""Compact structural summaries (outlines) of blocks of a JSON document.

An outline is a block's token sequence with every complete member, object and array reduced to one symbol.
Only structures that are open at either end remain, so any part of a valid document has a short outline.
Concatenated outlines reduce further, and a document is a single array if and only if they reduce to `ARRAY`.
String and number literals are not validated, since they cannot affect record boundaries.
"""

import re
import sys
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ARRAY = b"a"

# The parser rejects deeper nesting, and each open level adds only a few symbols to an outline.
_MAX_DEPTH = 1000
_MAX_OUTLINE_LENGTH = 20 * _MAX_DEPTH

# Outside strings, each byte is punctuation, part of a scalar value (`v`) or invalid (`!`).
_TOKENS = bytes(
    (
        byte
        if byte in b'{}[]:,"'
        else ord("v" if byte in b"0123456789+-.Eeflnrstua" else "!")
    )
    for byte in range(256)
)
_REDUCTION_RULES = [
    (re.compile(rb'":(?:v++|[a"])(?:,":(?:v++|[a"]))*+'), b"m"),
    (re.compile(rb"m(?:,m)++"), b"m"),
    (re.compile(rb"\{m?\}"), b"v"),
    (re.compile(rb'(?<=[\[,])(?:v++|[a"])(?:,(?:v++|[a"]))++'), b"v"),
    (re.compile(rb'\[(?:v++|[a"])?\]'), ARRAY),
]


class BlockScan(NamedTuple):
    """The result of scanning a block from one starting state: inside or outside a string.

    `outline` is None if the block is invalid. `lowest` is the minimum object depth after a closing brace, relative to
    the block start. `ends` counts the braces that reach it; `first` and `last` are the offsets after the first and last.
    """

    outline: bytes | None
    ends_in_string: bool
    lowest: int
    ends: int
    first: int
    last: int


def scan_both_states(block: bytes) -> list[BlockScan]:
    """Scan `block` as if it starts outside a string, then inside one. It must not start within an escape sequence."""
    data = np.frombuffer(block.replace(b"\\\\", b"__").replace(b'\\"', b"__"), np.uint8)
    is_quote = data == ord('"')
    quote_parity = np.logical_xor.accumulate(is_quote)
    return [
        _scan_block(data, is_quote, in_string)
        for in_string in (quote_parity, ~quote_parity)
    ]


def reduce_outline(outline: bytes) -> bytes | None:
    """Reduce all complete structures. Return None on an invalid token or if the depth or length limit is exceeded."""
    if b"!" in outline:
        return None
    for _ in range(_MAX_DEPTH + 1):
        previous_length = len(outline)
        for pattern, symbol in _REDUCTION_RULES:
            outline = pattern.sub(symbol, outline)
        if len(outline) == previous_length:
            return outline if previous_length <= _MAX_OUTLINE_LENGTH else None
    return None


def _scan_block(
    data: np.ndarray, is_quote: np.ndarray, in_string: np.ndarray
) -> BlockScan:
    # Each string is tokenized as its opening quote: `in_string` includes that quote but not the closing one.
    outline = reduce_outline(
        data[in_string == is_quote].tobytes().translate(_TOKENS, b" \t\r\n")
    )
    brace_offsets = np.flatnonzero(
        ~in_string & ((data == ord("{")) | (data == ord("}")))
    )
    is_closing = data[brace_offsets] == ord("}")
    depths = np.cumsum(np.where(is_closing, -1, 1))[is_closing]
    min_depth = int(depths.min()) if len(depths) else 0
    offsets = (brace_offsets[is_closing][depths == min_depth] + 1).tolist()
    return BlockScan(
        outline,
        bool(in_string[-1]),
        min_depth,
        len(offsets),
        min(offsets, default=0),
        max(offsets, default=0),
    )
