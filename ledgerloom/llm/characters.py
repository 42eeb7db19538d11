"""Unicode character classes that are independent of the JVM version.

Java 17 supports Unicode 13 and treats letters and digits added in later versions as symbols. A
pre-tokenization regex would therefore split text differently from the target model's tokenizer.
"""

import re
import sys
from functools import cache

import numpy as np
import tiktoken

SURROGATES = range(0xD800, 0xE000)
BLOCK_SIZE = len(SURROGATES)


@cache
def category_ranges(category: str) -> tuple[tuple[int, int], ...]:
    """Return the inclusive code point ranges that tiktoken matches for a Unicode general category such as `L`."""
    # An encoding with only single-byte tokens acts as a filter, returning just the characters its pattern matches.
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        category,
        pat_str=rf"\p{{{category}}}",
        mergeable_ranks=byte_ranks,
        special_tokens={},
    )
    starts = (
        start
        for start in range(0, sys.maxunicode, BLOCK_SIZE)
        if start not in SURROGATES
    )
    blocks = ("".join(map(chr, range(start, start + BLOCK_SIZE))) for start in starts)
    matched_chars = "".join(
        bytes(encoding.encode_ordinary(block)).decode() for block in blocks
    )
    codes = np.frombuffer(matched_chars.encode("utf-32-le"), "<u4")
    return tuple(
        (int(run[0]), int(run[-1]))
        for run in np.split(codes, np.flatnonzero(np.diff(codes) > 1) + 1)
    )


def to_java_regex(pattern: str) -> str:
    """Convert a split pattern to Java syntax, extending its categories with characters unknown to the JVM.

    The extra ranges are only checked for unassigned characters, so ordinary text never scans them.
    """

    def extend_category(match: re.Match) -> str:
        ranges = "".join(
            f"{chr(first)}-{chr(last)}" for first, last in category_ranges(match[1])
        )
        return rf"[{match[0]}[\p{{Cn}}&&[{ranges}]]]"

    return "(?U)" + re.sub(r"\\p\{([LN])\}", extend_category, pattern)
