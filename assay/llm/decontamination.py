"""Finding benchmark passages in documents, edited ones included.

Documents are read as words in lower case without outer punctuation. A benchmark item is found
where a stretch of the document is within a fifth of its words in edit distance. Words may be
missing or added, so the stretch may be shorter or longer than the item. Edits shift words, so equal places can't be compared directly. A random walk over the words
(the CGK embedding) copies each word zero or more times; two near sequences then agree in many
places. Sampling a few places gives the keys under which windows and items meet, and the edit
distance decides. Walks over long sequences drift apart, so long items are looked up in parts: if
a fifth of an item is edited at most, so is a fifth of one of its parts. Items of a few words must
occur word for word.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assay.llm.texts import normal_words, text_slices
from assay.sources import read_raw

SIMILARITY = 0.8
RECALL = 0.99
# In shorter items one other word makes another phrase, so no edits are allowed.
MIN_EDITED_WORDS = 8
# Longer items are searched as several passages.
MAX_WORDS = 256
# Longest part of an item that is looked up by its keys.
PART_WORDS = 32
# Places sampled for a key, keys taken from one walk, and words a walk puts out per word it reads.
KEY_PLACES, KEYS_PER_WALK, STRETCH = 2, 4, 3
# Kinds of edits in the copies that the walks are tried on: 0 takes a word out, 1 adds one, 2 changes one.
EDITS = ((0,), (1,), (2,), (0, 1, 2))
BLOCK_ITEMS, BLOCK_BYTES = 20_000, 16 << 20
CHUNK = 4_096


def edit_distances(a: np.ndarray, b: np.ndarray, anywhere: bool = False) -> np.ndarray:
    """Edit distances between row i of ``a`` and the first 0, 1, 2, ... words of row i of ``b``, for all rows at once.

    With ``anywhere``, words of ``b`` before the best start don't count.
    """
    steps = np.arange(b.shape[1] + 1, dtype=np.int32)
    row = np.broadcast_to(steps * (not anywhere), (len(a), len(steps))).copy()
    for i in range(a.shape[1]):
        new = np.empty_like(row)
        new[:, 0] = i + 1
        np.minimum(row[:, :-1] + (a[:, i:i + 1] != b), row[:, 1:] + 1, out=new[:, 1:])
        row = np.minimum.accumulate(new - steps, axis=1) + steps
    return row


def allowed_edits(length: int, similarity: float) -> int:
    return math.floor((1 - similarity) * length + 1e-9) if length >= MIN_EDITED_WORDS else 0


def best_hits(hits: np.ndarray) -> np.ndarray:
    """The nearest, then first, of the rows of each text and item (first two columns)."""
    hits = hits[np.lexsort([hits[:, 2], hits[:, 4] / np.maximum(hits[:, 5], 1), hits[:, 1], hits[:, 0]])]
    return hits[np.concatenate([[True], np.any(np.diff(hits[:, :2], axis=0) != 0, axis=1)])] if len(hits) else hits


class Sequences:
    """One key of each word sequence of one length, alike for equal sequences only."""

    def __init__(self, length: int, symbols: np.ndarray):
        self.symbols = symbols
        self.factors = np.random.default_rng(length).integers(1, 1 << 63, length, dtype=np.uint64) | np.uint64(1)

    def keys(self, words: np.ndarray) -> np.ndarray:
        return (self.symbols[words] * self.factors).sum(axis=1, keepdims=True, dtype=np.uint64)


class Walks:
    """Keys of word sequences of one length, alike for sequences within a few edits."""

    def __init__(self, length: int, edits: int, recall: float, symbols: np.ndarray):
        self.length, self.symbols, self.walks = length, symbols, 2
        draws = np.random.default_rng(length)
        pairs = self._edited(draws, edits)
        while True:
            self._draw()
            met = np.any(np.equal(*(self.keys(p, self._test) for p in pairs)), axis=1)
            # Missing words part two walks for longer than other edits, so each kind must meet often enough.
            if met.reshape(len(EDITS), -1).mean(axis=1).min() >= recall or self.walks >= 1_024:
                return
            self.walks *= 2

    def _edited(self, draws: np.random.Generator, edits: int, count: int = 400) -> tuple[np.ndarray, np.ndarray]:
        """Made-up sequences without repeated words and copies with ``edits`` random edits, ``count`` for each of ``EDITS``."""
        self._test = draws.integers(1, 1 << 63, 3 * self.length + 2 * edits + 2, dtype=np.uint64)
        spare = iter(range(self.length + 1, 1 << 62))
        left, right = [], []
        for kinds in (kinds for kinds in EDITS for _ in range(count)):
            spare = iter(range(self.length + 1, 3 * self.length + 2 * edits))
            words = list(range(1, self.length + 1))
            for _ in range(edits):
                at, kind = int(draws.integers(len(words))), kinds[int(draws.integers(len(kinds)))]
                words[at:at + (kind != 1)] = [] if kind == 0 else [next(spare)]
            words += [next(spare) for _ in range(self.length - len(words))]
            left.append(range(1, self.length + 1))
            right.append(words[:self.length])
        return np.array(left), np.array(right)

    def _draw(self) -> None:
        draws, places = np.random.default_rng(self.length), STRETCH * self.length
        self.turns = draws.integers(1, 1 << 63, (self.walks, places), dtype=np.uint64) | np.uint64(1)
        # A walk ends at the last word after about two places per word; later ones tell nothing.
        self.sampled = draws.integers(0, 2 * self.length, (self.walks, KEYS_PER_WALK, KEY_PLACES))
        self.factors = draws.integers(1, 1 << 63, KEY_PLACES, dtype=np.uint64) | np.uint64(1)

    def keys(self, words: np.ndarray, symbols: np.ndarray | None = None) -> np.ndarray:
        """Keys (columns) of word sequences (rows); ``symbols`` are random numbers for the words."""
        symbols = self.symbols if symbols is None else symbols
        padded = np.concatenate([symbols[words], np.zeros((len(words), 1), np.uint64)], axis=1)
        rows, out = np.arange(len(words)), np.zeros((len(words), self.walks * KEYS_PER_WALK), np.uint64)
        for walk in range(self.walks):
            wanted = defaultdict(list)
            for key, places in enumerate(self.sampled[walk]):
                for i, place in enumerate(places.tolist()):
                    wanted[place].append((walk * KEYS_PER_WALK + key, i))
            at = np.zeros(len(words), np.int64)
            for place in range(max(wanted) + 1):
                word = padded[rows, at]
                for key, i in wanted.get(place, ()):
                    out[:, key] += (word ^ np.uint64(place)) * self.factors[i]
                at = np.minimum(at + ((word * self.turns[walk, place]) >> np.uint64(63)).astype(np.int64), self.length)
        return out


class PassageIndex:
    """Benchmark items prepared for search; small enough to be sent to every task."""

    def __init__(self, items: list[tuple[int, str]], similarity: float = SIMILARITY, recall: float = RECALL):
        codes, distinct, starts = normal_words(pa.array([text for _, text in items], pa.string()))
        self.vocabulary = pc.unique(distinct.take(pa.array(codes))) if len(codes) else pa.array([], pa.string())
        ids = pc.index_in(distinct, value_set=self.vocabulary).fill_null(-1).to_numpy(zero_copy_only=False)[codes] + 1 if len(codes) else codes
        self.symbols = np.random.default_rng(1).integers(1, 1 << 63, len(self.vocabulary) + 1, dtype=np.uint64)
        # How often a word occurs in one part at most.
        self.most = np.zeros(len(self.vocabulary) + 1, np.int64)
        found = defaultdict(list)
        for (item, _), start, end in zip(items, starts[:-1].tolist(), starts[1:].tolist()):
            length = min(end - start, MAX_WORDS)
            if length:
                for first in np.linspace(start, end - length, math.ceil((end - start) / length)).astype(int).tolist():
                    found[tuple(ids[first:first + length].tolist())].append(item)
        self.passages, self.items = [np.array(words, np.int32) for words in found], list(found.values())
        self.lengths = np.array([len(words) for words in found], np.int64)
        self.edits = np.array([allowed_edits(len(words), similarity) for words in found], np.int64)
        parts = defaultdict(list)
        for passage, words in enumerate(self.passages):
            bounds = np.linspace(0, len(words), math.ceil(len(words) / PART_WORDS) + 1).astype(int).tolist()
            for first, end in zip(bounds, bounds[1:]):
                parts[end - first].append((passage, first, words[first:end]))
                used, times = np.unique(words[first:end], return_counts=True)
                self.most[used] = np.maximum(self.most[used], times)
        self.classes = []
        for length, same in sorted(parts.items()):
            edits, words = allowed_edits(length, similarity), np.array([w for _, _, w in same])
            walks = Walks(length, edits, recall, self.symbols) if edits else Sequences(length, self.symbols)
            known = np.zeros(len(self.vocabulary) + 1, bool)
            known[words] = True
            keys = walks.keys(words)
            order = np.argsort(keys, axis=0)
            self.classes.append((length, edits, np.array([p[:2] for p in same]), words, known, walks, order, np.take_along_axis(keys, order, axis=0)))
        # No place searched around a passage reaches into the next text.
        self.pad = 4 * int(self.edits.max(initial=0)) + 1

    def find(self, texts: pa.Array) -> list[np.ndarray]:
        """Text number, item, first word, words and edit distance of the best stretch for each item in each text."""
        codes, distinct, starts = normal_words(texts)
        if not len(codes) or not self.classes:
            return np.zeros((0, 5), np.int64)
        ids = pc.index_in(distinct, value_set=self.vocabulary).fill_null(-1).to_numpy(zero_copy_only=False) + 1
        # Texts lie in one row with gaps of unknown words, wide enough that no stretch spans two.
        text = np.repeat(np.arange(len(texts)), np.diff(starts))
        stream = np.zeros(len(codes) + self.pad * (len(texts) + 1) + 2 * MAX_WORDS, np.int32)
        stream[MAX_WORDS + np.arange(len(codes)) + self.pad * (text + 1)] = ids[codes]
        first_word = MAX_WORDS + starts[:-1] + self.pad * np.arange(1, len(texts) + 1)
        hits = [np.zeros((0, 6), np.int64)]
        near = self._near_parts(stream)
        for length in np.unique(self.lengths[near[:, 0]]).tolist():
            same = near[self.lengths[near[:, 0]] == length]
            for i in range(0, len(same), CHUNK):
                passage, start, size, distance = self._stretches(stream, same[i:i + CHUNK], length)
                owner = np.searchsorted(first_word, start, side="right") - 1
                hits.append(np.stack([owner, passage, start - first_word[owner], size, distance, np.full(len(size), length)], axis=1))
        hits = best_hits(np.concatenate(hits))
        items = [self.items[passage] for passage in hits[:, 1].tolist()]
        hits = np.repeat(hits, [len(i) for i in items], axis=0)
        hits[:, 1] = [item for same in items for item in same]
        return best_hits(hits)[:, :5]

    def _near_parts(self, stream: np.ndarray) -> np.ndarray:
        """Passages of which a part is found, and about where each would start."""
        known_before = np.concatenate([[0], np.cumsum(stream > 0, dtype=np.int32)])
        used_up, out = self._used_up(stream), [np.zeros((0, 2), np.int64)]
        for length, edits, origin, words, known, walks, order, keys in self.classes:
            windows = np.flatnonzero(known_before[length:] - known_before[:-length] >= length - edits)
            for at in range(0, len(windows), CHUNK):
                start = windows[at:at + CHUNK]
                places = start[:, None] + np.arange(length)
                inside = stream[places]
                # Within the allowed edits this many words have a partner in the part, also if the stretch is longer.
                near = (known[inside] & (used_up[places] < start[:, None])).sum(axis=1) >= length - edits
                start, inside = start[near], inside[near]
                rows, found = self._candidates(walks.keys(inside), order, keys) if len(start) else (start, start)
                for i in range(0, len(rows), CHUNK):
                    r, f = start[rows[i:i + CHUNK]], found[i:i + CHUNK]
                    near = edit_distances(words[f], stream[r[:, None] + np.arange(length + edits)]).min(axis=1) <= edits
                    out.append(np.stack([origin[f[near], 0], r[near] - origin[f[near], 1]], axis=1))
        return np.unique(np.concatenate(out), axis=0)

    def _stretches(self, stream: np.ndarray, near: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
        """Passage, start, words and distance of the best stretch around each place, where it is near enough.

        The shortest one is taken, which starts and ends with words of the passage.
        """
        passage, edits = near[:, 0], int(self.edits[near[0, 0]])
        words, begin = np.array([self.passages[p] for p in passage.tolist()]), near[:, 1] - edits
        distances = edit_distances(words, stream[begin[:, None] + np.arange(length + 3 * edits)], anywhere=True)
        kept = distances.min(axis=1) <= edits
        passage, words, end, distance = passage[kept], words[kept], (begin + distances.argmin(axis=1))[kept], distances.min(axis=1)[kept]
        size = edit_distances(words[:, ::-1], stream[end[:, None] - 1 - np.arange(length + edits)]).argmin(axis=1)
        return passage, end - size, size, distance

    def _used_up(self, stream: np.ndarray) -> np.ndarray:
        """For each place, the earlier place from which on its word occurs more often than in any part.

        In a window that holds that earlier place too, the word here has no partner left. This
        rules out windows of a few words over and over. -1 if there is no such place.
        """
        known = np.flatnonzero(stream)
        order = known[np.argsort(stream[known], kind="stable")]
        words = stream[order]
        before = np.arange(len(order)) - self.most[words]
        same = (before >= 0) & (words[before] == words)
        out = np.full(len(stream), -1)
        out[order[same]] = order[before[same]]
        return out

    @staticmethod
    def _candidates(asked: np.ndarray, order: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of window and item that share a key."""
        pairs, count = [], keys.shape[0]
        for column in range(keys.shape[1]):
            low = np.searchsorted(keys[:, column], asked[:, column], side="left")
            many = np.searchsorted(keys[:, column], asked[:, column], side="right") - low
            rows = np.repeat(np.arange(len(asked)), many)
            place = np.arange(len(rows)) - np.repeat(np.cumsum(many) - many, many) + np.repeat(low, many)
            pairs.append(rows * count + order[place, column])
        pairs = np.unique(np.concatenate(pairs))
        return pairs // count, pairs % count


def passage_indexes(benchmark: DataFrame) -> Iterator[PassageIndex]:
    """Indexes of ``benchmark`` (``item_id``, ``text``), each of a bounded number of items and bytes."""
    rows = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).where("item_id IS NOT NULL AND text IS NOT NULL")
    count, size = rows.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    blocks = max(1, math.ceil(count / BLOCK_ITEMS), math.ceil(size / BLOCK_BYTES))
    for block in range(blocks):
        yield PassageIndex(sorted(tuple(r) for r in rows.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()))


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items found in ``docs`` (``doc_id``, ``text``): one row per document and item.

    Returns ``doc_id``, ``item_id``, ``first_word`` (of the best stretch, counting the document's
    words from 0), ``words`` (of that stretch) and ``distance`` (edited words). Documents without a leak, null
    texts, and items without an id or without words yield no row.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def search(index: PassageIndex) -> DataFrame:
        def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches):
                hits = index.find(batch.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(hits[:, 0])), *(pa.array(hits[:, i]) for i in range(1, 5))],
                    ["doc_id", "item_id", "first_word", "words", "distance"])

        return texts.mapInArrow(find, "doc_id long, item_id long, first_word long, words long, distance long")

    out = None
    for index in passage_indexes(benchmark):
        out = search(index) if out is None else out.unionAll(search(index))
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` in whose ``text`` no benchmark item is found, with all their columns."""
    at = docs.columns.index("text")

    def keep_clean(index: PassageIndex, rows: DataFrame) -> DataFrame:
        def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean, start = np.ones(batch.num_rows, bool), 0
                for part in text_slices([batch.select([at]).rename_columns(["text"])]):
                    clean[start + index.find(part.column(0))[:, 0]] = False
                    start += part.num_rows
                yield batch.filter(pa.array(clean))

        return rows.mapInArrow(keep, rows.schema)

    for index in passage_indexes(benchmark):
        docs = keep_clean(index, docs)
    return docs


def run_find_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items in all documents."""
    return find_passages(read_raw(spark, data_dir, "documents"), read_raw(spark, data_dir, "benchmark"))
