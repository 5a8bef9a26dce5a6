"""Columnar handling of text batches inside tasks: bounded slices, words and tokenizer pieces."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
OUTER = string.punctuation + "«»„“”‘’…–—¿¡"
# Per byte: 1 for ASCII letters and digits, 2 for ASCII punctuation, 0 for all else.
_ASCII_KIND = np.array([1 if chr(i).isalnum() else 2 if 32 < i < 127 else 0 for i in range(128)] + [0] * 128, np.uint8)


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each slice holds about ``limit`` bytes of text, or one row.

    A task's memory then follows the longest text, not the number of rows in a batch.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(sizes, dtype=np.int64), 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def filled(texts: pa.Array) -> pa.Array:
    """``texts`` with nulls as empty strings."""
    return pc.fill_null(texts, "")


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Words between ASCII white space, as codes into their distinct spellings.

    Returns the code of every word, the distinct words, and where each text's words start
    (one entry more than there are texts). A null text has no words.
    """
    lists = pc.ascii_split_whitespace(filled(texts))
    flat, offsets = lists.flatten(), lists.offsets.to_numpy()
    present = pc.greater(pc.binary_length(flat), 0).to_numpy(zero_copy_only=False)
    before = np.concatenate([[0], np.cumsum(present, dtype=np.int64)])
    words = flat.filter(pa.array(present)).dictionary_encode()
    return words.indices.to_numpy(), words.dictionary, before[offsets - offsets[0]]


def normal_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Words as ``split_words`` gives them, in lower case, without outer punctuation or empty words."""
    codes, distinct, starts = split_words(texts)
    distinct = pc.utf8_trim(pc.utf8_lower(distinct), characters=OUTER)
    kept = pc.greater(pc.binary_length(distinct), 0).to_numpy(zero_copy_only=False)[codes] if len(codes) else np.zeros(0, bool)
    return codes[kept], distinct, np.concatenate([[0], np.cumsum(kept)])[starts]


def _utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of ``texts`` in a row and the offset of each text."""
    texts = filled(texts).cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[offsets[0]:offsets[-1]], offsets - offsets[0]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and each text's start (one entry more than texts)."""
    return _utf8(texts) if len(texts) else (np.zeros(0, np.uint8), np.zeros(1, np.int64))


def _white_space(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to a Unicode white-space character."""
    white = (data == 32) | ((data >= 9) & (data <= 13)) | ((data >= 28) & (data <= 31))
    # First two bytes of the longer ones; a few other characters that share them count as
    # white space too, which only makes pieces longer.
    nxt = np.append(data[1:], 0).astype(np.uint8)
    for lead, seconds, length in ((0xC2, (0x85, 0xA0), 2), (0xE1, (0x9A, 0xA0), 3),
                                  (0xE2, (0x80, 0x81), 3), (0xE3, (0x80,), 3)):
        at = np.flatnonzero(data == lead)
        at = at[np.isin(nxt[at], seconds)]
        for i in range(length):
            white[np.minimum(at + i, len(white) - 1)] = True
    return white


def split_pieces(texts: pa.Array, reserved: tuple[str, ...] = ()) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Pieces that a tokenizer with a word-splitting pattern encodes independently.

    A text is cut before each single space that stands between two visible characters, and
    between an ASCII letter or digit and an ASCII punctuation mark, so the pieces put together
    are the text. Patterns that split text into words never match across such a place, which
    makes the tokens of the pieces, in a row, the tokens of the text. A text that holds one of
    the ``reserved`` strings, which a tokenizer treats as one token, stays whole.
    Returns codes, distinct pieces and each text's first piece, as ``split_words`` does.
    """
    data, offsets = text_bytes(texts)
    if not len(data):
        return np.zeros(0, np.int32), pa.array([], pa.large_string()), np.zeros(len(offsets), np.int64)
    white = _white_space(data)
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-2] = (data[1:-1] == 32) & ~white[:-2] & ~white[2:]
    kind = _ASCII_KIND[data]
    cut[1:-1] |= (kind[:-1] == 1) & (kind[1:] == 2)
    for string in reserved:
        for i in np.flatnonzero(pc.match_substring(filled(texts), string).to_numpy(zero_copy_only=False)):
            cut[offsets[i]:offsets[i + 1]] = False
    cut[offsets] = True
    bounds = np.flatnonzero(cut)
    pieces = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int64)),
                                              pa.py_buffer(np.ascontiguousarray(data))).dictionary_encode()
    return pieces.indices.to_numpy(), pieces.dictionary, np.searchsorted(bounds, offsets)
