"""Split a large JSON response into pages as it streams in, so that no task holds all of it in memory."""

import json
import re
from collections.abc import Iterable, Iterator
from contextlib import suppress
from functools import reduce
from operator import getitem

PAGE_SIZE_CHARS = 1 << 20
WHITESPACE = re.compile(r"[ \t\r\n]*")
RECORD_SEPARATOR = re.compile(r"[ \t\r\n]*+,[ \t\r\n]*+(?=[^]])")


def _find_array_prefix(text: str, path: list[str]) -> str:
    """Return the text through the opening bracket of the array at `path`, or "" if it has not arrived yet."""
    for match in re.finditer(rf'"{re.escape(path[-1])}"\s*:\s*\[', text):
        with suppress(ValueError, LookupError, TypeError):
            if reduce(
                getitem, path, json.loads(text[: match.end()] + "0]" + "}" * len(path))
            ) == [0]:
                return text[: match.end()]
    return ""


def _find_split_point(text: str, size: int) -> re.Match | None:
    """Find the separator after about `size` characters of records, or after the last complete record if earlier."""
    decoder = json.JSONDecoder()
    separator = None
    offset = WHITESPACE.match(text).end()
    with suppress(ValueError):
        while offset < size and (
            match := RECORD_SEPARATOR.match(text, decoder.raw_decode(text, offset)[1])
        ):
            separator, offset = match, match.end()
    return separator


def cut_into_pages(
    chunks: Iterable[str], envelope: str, size: int = PAGE_SIZE_CHARS
) -> Iterator[str]:
    """Split a response into pages of about `size` characters, preserving the order and raw text of its records.

    A shorter response is yielded unchanged as a single page. Any malformed content ends up in the last page,
    so all pages are valid if and only if the response is.
    """
    path, prefix, buffer = envelope.split("."), "", ""
    for chunk in chunks:
        buffer += chunk
        if not prefix and len(buffer) > size:
            prefix = _find_array_prefix(buffer, path)
            buffer = buffer[len(prefix) :]
        while (
            prefix
            and len(buffer) > size
            and (separator := _find_split_point(buffer, size))
        ):
            yield prefix + buffer[: separator.start()] + "]" + "}" * len(path)
            buffer = buffer[separator.end() :]
    yield prefix + buffer
