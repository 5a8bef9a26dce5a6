"""How many tokens each field and section of a document takes.

A document is encoded once, as a whole, since encoding its sections one by one would count
other tokens. Each token is then given to the section that its characters lie in.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assay.llm.texts import text_bytes, text_slices
from assay.llm.tokens import default_tokenizer, read_definition, worker_encoder
from assay.sources import read_raw

RULES = ("first", "last", "most")


def exact_spans(definition: str) -> str:
    """A tokenizer whose character spans include the white space that a token holds."""
    def untrim(part):
        if isinstance(part, dict):
            return {k: False if k == "trim_offsets" else untrim(v) for k, v in part.items()}
        return [untrim(x) for x in part] if isinstance(part, list) else part

    parsed = json.loads(definition)
    return json.dumps(parsed | {k: untrim(parsed.get(k)) for k in ("pre_tokenizer", "post_processor")})


def owners(starts: np.ndarray, token_starts: np.ndarray, token_ends: np.ndarray, rule: str) -> np.ndarray:
    """The section of each token; ``starts`` are the ascending first characters of the sections.

    A token that crosses a boundary goes whole to one section: that of its first character, of
    its last one, or the one that holds most of it (the earliest of equals).
    """
    first = np.searchsorted(starts, token_starts, side="right") - 1
    last = np.searchsorted(starts, np.maximum(token_ends - 1, token_starts), side="right") - 1
    if rule != "most":
        return first if rule == "first" else last
    out, most = first.copy(), np.zeros(len(first), np.int64)
    bounds = np.append(starts, np.iinfo(np.int64).max)
    for step in range(int((last - first).max(initial=0)) + 1):
        section = np.minimum(first + step, last)
        held = np.minimum(token_ends, bounds[section + 1]) - np.maximum(token_starts, bounds[section])
        out = np.where(held > most, section, out)
        most = np.maximum(most, held)
    return out


def section_starts(joined: pa.Array, fields: list[pa.Array]) -> tuple[np.ndarray, ...]:
    """Character places, in the whole batch, where documents, fields and sections start."""
    data, offsets = text_bytes(joined)
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80, dtype=np.int64)])
    documents = chars[offsets]
    lengths = np.stack([pc.utf8_length(f).to_numpy(zero_copy_only=False).astype(np.int64) + 1 for f in fields])
    field_starts = (documents[:-1] + np.concatenate([np.zeros((1, len(joined)), np.int64), np.cumsum(lengths, axis=0)[:-1]])).T.ravel()
    line = data == 10
    lines = chars[1:][np.flatnonzero(line[:-1] & ~line[1:])] if len(data) else chars[:0]
    return documents, field_starts, lines


def count_section_tokens(docs: DataFrame, definition: str, fields: Sequence[str] = ("text",),
                         rule: str = "first") -> DataFrame:
    """Tokens of every section of ``docs``: one row per document, field and section.

    The string columns ``fields``, joined by line breaks, make up the encoded document. A
    section is a line with the line breaks after it; the break between two fields counts to
    the field before it. ``char_start`` and ``char_end`` count characters of the whole
    document. A null or empty field has one section without characters of its own. ``rule``
    says which section gets a token that crosses a boundary (see ``owners``). The counts of a
    document add up to the tokens of the whole.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    definition, names = exact_spans(definition), list(fields)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(definition, spans=True)
        for batch in text_slices(batches, "text_0"):
            parts = [pc.fill_null(batch.column(f"text_{i}"), "") for i in range(len(names))]
            joined = parts[0] if len(parts) == 1 else pc.binary_join_element_wise(*parts, "\n")
            documents, field_starts, lines = section_starts(joined, parts)
            # Fields without characters share their start with the next one; each keeps a row.
            lines = lines[~np.isin(lines, field_starts)]
            starts = np.concatenate([field_starts, lines])
            field = np.concatenate([np.arange(len(field_starts)), np.searchsorted(field_starts, lines, side="right") - 1])
            order = np.lexsort([field, starts])
            starts, field = starts[order], field[order]
            found = encoder.encode(joined)
            counts = np.bincount(owners(starts, found.char_starts, found.char_ends, rule), minlength=len(starts))
            document = field // len(names)
            ends = np.minimum(np.append(starts[1:], documents[-1]), documents[document + 1])
            section = np.arange(len(starts)) - np.searchsorted(document, document)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").take(pa.array(document)), "field": pa.array(names).take(pa.array(field % len(names))),
                "section": section.astype(np.int32), "char_start": starts - documents[document],
                "char_end": ends - documents[document], "n_tokens": counts.astype(np.int64)})

    columns = [F.col("doc_id").cast("long").alias("doc_id")] + [F.col(f"`{c}`").cast("string").alias(f"text_{i}") for i, c in enumerate(names)]
    return docs.select(*columns).mapInArrow(
        count, "doc_id long, field string, section int, char_start long, char_end long, n_tokens long")


def run_section_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every section of all documents."""
    return count_section_tokens(read_raw(spark, data_dir, "documents"), read_definition(default_tokenizer("byte_bpe_50k.json")))
