"""Quality counts of texts, and compression bands that reject repetitive or incompressible ones."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW = 8
SYMBOLS = b"#*$%&|<>"
CHUNK_BYTES = 4096
#: Text length in bytes from which a band holds, and the lowest and highest ratio of plain to
#: compressed bytes of a sound text. Prose compresses better the longer it is; text under 128 bytes
#: says nothing. Random characters lie below a band, repeated words and lines above it.
BANDS = ((0, 0.0, math.inf), (128, 0.95, 3.0), (256, 1.2, 3.5), (512, 1.3, 4.0), (1024, 1.4, 5.0), (4096, 1.6, 6.0))
_SPACE = b" \t\n\x0b\x0c\r"
_NOT_COUNTED = _SPACE + bytes(range(0x80, 0xC0))  # white space, and all but the first byte of a character

QUALITY = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "ratio double, chunks_outside double, compressible boolean")


def assess(text: Column, bands: Sequence[tuple[int, float, float]] = BANDS, chunk_bytes: int = CHUNK_BYTES,
           most_outside: float = 0.3) -> Column:
    """Counts and compression of each whole text, as a struct with the fields of ``QUALITY``.

    Words are runs without ASCII white space. ``word_chars`` counts their characters, ``n_symbols``
    those of ``#*$%&|<>``, ``n_dup_lines`` the lines with a word that equal an earlier line, and
    ``n_repeat_words`` the words in runs of eight words that occur twice or more in the text.

    ``ratio`` is the text's length by that of its zstandard frame. ``compressible`` is the verdict:
    false when the ratio leaves the band for the text's length, or when more than ``most_outside`` of
    the bytes lie in chunks of ``chunk_bytes`` whose own ratio leaves the band for theirs, which finds
    junk inside a sound document. Null and empty texts have no words, no ratio and are not rejected.
    """
    floors = [b[0] for b in bands]

    def outside(size: int, packed: int) -> bool:
        _, low, high = bands[max(0, int(np.searchsorted(floors, size, "right")) - 1)]
        return not low <= size / packed <= high

    @F.arrow_udf(f"struct<{QUALITY.replace(' ', ':').replace(',:', ',')}>")
    def rated(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        from zstandard import ZstdCompressor

        packed = ZstdCompressor(level=3).compress
        for texts in batches:
            rows = []
            for t in texts.cast(pa.large_binary()):
                data = t.as_py() or b""
                ratio, share = None, 0.0
                sound = True
                if data:
                    size = len(packed(data))
                    ratio = len(data) / size
                    sound = not outside(len(data), size)
                    if len(data) > chunk_bytes:
                        chunks = (data[i : i + chunk_bytes] for i in range(0, len(data), chunk_bytes))
                        share = sum(len(c) for c in chunks if outside(len(c), len(packed(c)))) / len(data)
                rows.append((*counts(data), ratio, share, sound and share <= most_outside))
            names = [f.split()[0] for f in QUALITY.split(", ")]
            types = {"long": pa.int64(), "double": pa.float64(), "boolean": pa.bool_()}
            columns = list(zip(*rows, strict=True)) or [()] * len(names)
            yield pa.StructArray.from_arrays(
                [pa.array(c, types[f.split()[1]]) for c, f in zip(columns, QUALITY.split(", "), strict=True)], names)

    return rated(text)


def counts(data: bytes) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines and words in repeated runs of a UTF-8 text."""
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (len(words), len(data.translate(None, _NOT_COUNTED)), len(data) - len(data.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def repeated_words(words: list[bytes], size: int = WINDOW) -> int:
    """How many words lie in a run of ``size`` words that occurs twice or more."""
    table: dict[bytes, int] = {}
    names = np.array([table.setdefault(w, len(table)) for w in words], np.int64)
    if len(words) <= size or len(table) == len(words):
        return 0
    width = 1
    while width < size:  # name longer runs by the names of two shorter ones that cover them
        step = min(width, size - width)
        names = np.unique(names[:-step] * (names.max() + 1) + names[step:], return_inverse=True)[1]
        width += step
    again = np.flatnonzero(np.bincount(names)[names] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    edges[again] += 1
    np.subtract.at(edges, again + size, 1)
    return int(np.count_nonzero(np.cumsum(edges)))
