"""SentencePiece encoding and decoding with a table of distinct marked words."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

MARK = "▁"
# Words held per task. A full table drops its later half: the words met first are the common ones.
TABLE_WORDS = 150_000
# Texts encoded at a time, so that a task holds few ids whatever the size of its Arrow batches.
TEXTS = 512
_CHUNK = re.compile(" *[^ ]+| +")


def read_model(path: str) -> bytes:
    """The model file's bytes (under 1 MB), sent along with the tasks. Refuses models with pieces
    that cross a white-space marker: their words cannot be segmented one by one."""
    from sentencepiece import SentencePieceProcessor

    with open(path, "rb") as f:
        model = f.read()
    sp = SentencePieceProcessor(model_proto=model)
    if any(MARK in sp.id_to_piece(i).lstrip(MARK) for i in range(sp.get_piece_size())):
        raise ValueError(f"{path}: pieces cross white-space markers")
    return model


def encode(text: Column, model: bytes) -> Column:
    """Piece ids (``array<int>``) of each whole text, equal to the library's own encoding.

    A marked word is a run of markers with the characters up to the next marker. No piece crosses
    from a character to a marker, so merges in one word never depend on another: each distinct
    word is segmented once per task, and a text's ids are its words' ids joined by position.
    Null and empty texts give an empty array.
    """

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for _, found in _encoded(batches, _processor(model)):
            yield found

    return ids(text)


def encode_and_compare(text: Column, model: bytes) -> Column:
    """``ids`` as by :func:`encode`, and ``decodes_to_text``: whether :func:`decode` gives the text again (null: the
    empty text). Both come from one pass, so a task runs one Python worker and the ids do not leave it in between."""

    @F.arrow_udf("struct<ids:array<int>,decodes_to_text:boolean>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        sp = _processor(model)
        for texts, ids in _encoded(batches, sp):
            same = pc.equal(_decoded(ids, sp), texts.cast(pa.string()).fill_null(""))
            yield pa.StructArray.from_arrays([ids, same], ["ids", "decodes_to_text"])

    return both(text)


def _processor(model: bytes):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=model)


def _encoded(batches: Iterator[pa.Array], sp) -> Iterator[tuple[pa.Array, pa.Array]]:
    """A few texts at a time with their ids."""
    lone = np.array([sp.piece_to_id(MARK)], np.int32).tobytes()  # one marker at the end of a text
    table = {" ": lone}
    for texts in (batch.slice(k, TEXTS) for batch in batches for k in range(0, max(1, len(batch)), TEXTS)):
        rows = []
        for t in texts:
            words = marked_words(t.as_py() or "")
            new = list({w for w in words if w not in table})
            if new:
                if len(table) + len(new) > TABLE_WORDS:
                    table = dict(islice(table.items(), TABLE_WORDS // 2))
                    new = list({w for w in words if w not in table})
                # The library puts a marker before each text: drop the word's own first one.
                for w, found in zip(new, sp.encode([w[1:] for w in new], num_threads=1), strict=True):
                    table[w] = np.array(found, np.int32).tobytes()
            rows.append(b"".join(map(table.__getitem__, words)))
        ends = np.cumsum([0, *(len(r) // 4 for r in rows)])
        flat = np.frombuffer(b"".join(rows), np.int32)
        yield texts, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))


def marked_words(text: str) -> list[str]:
    """Split a text into its marked words; markers are written as spaces, one stands in front."""
    if not text:
        return []
    return _CHUNK.findall(" " + text.replace(MARK, " "))


def decode(ids: Column, model: bytes) -> Column:
    """The text of each array of piece ids, by the library's decoder; null gives the empty text."""

    @F.arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        sp = _processor(model)
        for batch in batches:
            for k in range(0, max(1, len(batch)), TEXTS):
                yield _decoded(batch.slice(k, TEXTS), sp)

    return texts(ids)


def _decoded(ids: pa.Array, sp) -> pa.Array:
    return pa.array([sp.decode(a.values.to_numpy().tolist()) if a.is_valid and len(a) else "" for a in ids], pa.string())
