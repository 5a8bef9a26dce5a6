"""Fast exact encoding of whole texts with a ``tokenizers`` file."""

from __future__ import annotations

import os
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa

from assay.llm.texts import split_pieces

# Distinct pieces whose tokens an encoder remembers; when they are more, the rarer half goes.
REMEMBERED_PIECES = 300_000


@dataclass
class Tokens:
    """Tokens of a batch of texts: ids, where each text starts, and character spans if asked for."""

    ids: np.ndarray
    starts: np.ndarray
    char_starts: np.ndarray | None = None
    char_ends: np.ndarray | None = None


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers ``start .. start + count - 1`` of every pair, in a row."""
    ends = np.cumsum(counts)
    return np.repeat(starts - (ends - counts), counts) + np.arange(ends[-1] if len(ends) else 0)


class Encoder:
    """Encodes whole texts; each distinct piece of text goes through the tokenizer once.

    The ids equal those of ``Tokenizer.encode(text, add_special_tokens=False)`` for tokenizers
    whose pattern splits words at spaces, as ``split_pieces`` explains.
    """

    def __init__(self, definition: str, spans: bool = False, remember: int = REMEMBERED_PIECES):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer, self.spans, self.remember = Tokenizer.from_str(definition), spans, remember
        self.reserved = tuple(t.content for t in self.tokenizer.get_added_tokens_decoder().values())
        self._clear()

    def _clear(self) -> None:
        self.slots: dict[str, int] = {}
        self.uses = np.zeros(0, np.int64)
        self.first = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint32)
        self.char_starts = self.char_ends = np.zeros(0, np.int32)
        self.chars = np.zeros(0, np.int64)

    def _forget(self) -> None:
        """Keep the half of the pieces that were used most."""
        pieces, keep = list(self.slots), np.sort(np.argsort(-self.uses, kind="stable")[:self.remember // 2])
        counts = np.diff(self.first)[keep]
        at = _ranges(self.first[keep], counts)
        self.slots = {pieces[i]: n for n, i in enumerate(keep.tolist())}
        self.uses, self.chars = self.uses[keep] // 2, self.chars[keep] if self.spans else self.chars
        self.first, self.ids = np.concatenate([[0], np.cumsum(counts)]), self.ids[at]
        if self.spans:
            self.char_starts, self.char_ends = self.char_starts[at], self.char_ends[at]

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces. Those that start with a space go through the tokenizer in long
        strings, many at once, and the tokens' places tell which piece each belongs to."""
        inner = [p for p in pieces if p[0] == " " and not p[1:2].isspace() and not p[-1].isspace()]
        outer = set(pieces).difference(inner) if len(inner) < len(pieces) else ()
        groups = [inner[i:i + 500] for i in range(0, len(inner), 500)] + [[p] for p in outer]
        ordered = inner + list(outer)
        found = self.tokenizer.encode_batch(["".join(g) for g in groups], add_special_tokens=False)
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        total = int(sizes.sum())
        ids = np.fromiter(chain.from_iterable(x.ids for x in found), np.uint32, total)
        flat = chain.from_iterable(chain.from_iterable(x.offsets for x in found))
        spans = np.fromiter(flat, np.int64, 2 * total).reshape(-1, 2)
        chars = np.fromiter(map(len, ordered), np.int64, len(ordered))
        piece_start = np.cumsum(chars) - chars
        group_start = piece_start[np.cumsum([0] + [len(g) for g in groups[:-1]])] if groups else piece_start
        spans += np.repeat(group_start, sizes)[:, None]
        owner = np.searchsorted(piece_start, spans[:, 0], side="right") - 1
        counts = np.bincount(owner, minlength=len(ordered))
        self.slots.update(zip(ordered, range(len(self.slots), len(self.slots) + len(ordered))))
        self.uses = np.concatenate([self.uses, np.zeros(len(ordered), np.int64)])
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(counts)])
        self.ids = np.concatenate([self.ids, ids])
        if self.spans:
            spans -= piece_start[owner][:, None]
            self.char_starts = np.concatenate([self.char_starts, spans[:, 0].astype(np.int32)])
            self.char_ends = np.concatenate([self.char_ends, spans[:, 1].astype(np.int32)])
            self.chars = np.concatenate([self.chars, chars])

    def encode(self, texts: pa.Array) -> Tokens:
        """Tokens of every text; character spans count from the start of the whole batch."""
        codes, distinct, text_first = split_pieces(texts, self.reserved)
        pieces = distinct.to_numpy(zero_copy_only=False)
        look = lambda: np.fromiter(map(self.slots.get, pieces, repeat(-1)), np.int64, len(pieces))
        slots = look()
        if (slots < 0).any():
            if len(self.slots) > self.remember or len(self.ids) > 16 * self.remember:
                self._forget()
                slots = look()
            self._learn(pieces[slots < 0].tolist())
            slots = look()
        self.uses[slots] += 1
        slots = slots[codes]
        counts = self.first[slots + 1] - self.first[slots]
        ends = np.cumsum(counts)
        at = _ranges(self.first[slots], counts)
        starts = np.concatenate([[0], ends])[text_first]
        if not self.spans:
            return Tokens(self.ids[at], starts)
        chars = self.chars[slots]
        base = np.repeat(np.cumsum(chars) - chars, counts)
        return Tokens(self.ids[at], starts, base + self.char_starts[at], base + self.char_ends[at])


_ENCODERS: dict[tuple[int, bool], Encoder] = {}


def worker_encoder(definition: str, spans: bool = False) -> Encoder:
    """The encoder of this Python worker, kept between tasks together with what it remembers."""
    key = (hash(definition), spans)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = Encoder(definition, spans)
    return _ENCODERS[key]


def read_definition(path: str) -> str:
    """The tokenizer file at ``path``, read where the job is submitted and shipped to the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def vocabulary_size(definition: str) -> int:
    """Smallest number above every id that the tokenizer can return."""
    from tokenizers import Tokenizer

    return max(Tokenizer.from_str(definition).get_vocab(with_added_tokens=True).values()) + 1


def default_tokenizer(name: str) -> str:
    """Path of tokenizer file ``name`` in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
