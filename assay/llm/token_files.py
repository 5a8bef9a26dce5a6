"""Token ids of a corpus as flat binary files that training jobs memory-map.

A folder holds one group of files per part: ``<part>.ids`` with the token ids of its documents
one after another (unsigned 16-bit little-endian integers, 32-bit ones for larger
vocabularies), ``<part>.offsets`` with the place of each document in them (unsigned 64-bit, one
more than there are documents) and ``<part>.documents`` with the document ids (signed 64-bit).
``manifest.json`` lists the parts in order, with the number of documents and tokens before each.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assay.llm.storage import full_path, open_filesystem
from assay.llm.texts import text_slices
from assay.llm.tokens import default_tokenizer, read_definition, vocabulary_size, worker_encoder
from assay.session import scratch_path
from assay.sources import read_raw

# How a missing document id is written; no signed 64-bit id is smaller.
NO_ID = np.iinfo(np.int64).min
READ_TOKENS = 4 << 20


def write_token_files(docs: DataFrame, folder: str, definition: str, end_id: int) -> dict:
    """Encode ``docs`` (``doc_id``, ``text``) into ``folder`` and return the manifest.

    Documents are in ascending ``doc_id`` order over all parts, those without an id first; rows
    that share an id are ordered by a hash of their text. ``end_id`` closes every document. A
    null text is an empty document. Only the parts of finished tasks reach the manifest, so
    files of lost or repeated tasks are never read. The manifest has one entry per part.
    """
    kind = "<u2" if max(vocabulary_size(definition), end_id + 1) <= 1 << 16 else "<u4"

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, files, offsets, ids = worker_encoder(definition), None, [0], []
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid.uuid4().hex}"
        system, path = open_filesystem(folder)
        for batch in text_slices(batches):
            if files is None:
                system.create_dir(path, recursive=True)
                files = system.open_output_stream(f"{path}/{name}.ids")
            found = encoder.encode(batch.column("text"))
            lengths = np.diff(found.starts)
            out = np.full(len(found.ids) + len(lengths), end_id, kind)
            out[np.arange(len(found.ids)) + np.repeat(np.arange(len(lengths)), lengths)] = found.ids
            files.write(out.tobytes())
            offsets.extend((offsets[-1] + np.cumsum(lengths + 1)).tolist())
            ids.append(batch.column("doc_id").fill_null(NO_ID).to_numpy())
        if files is None:
            return
        files.close()
        for suffix, values in (("offsets", np.array(offsets, "<u8")), ("documents", np.concatenate(ids).astype("<i8"))):
            with system.open_output_stream(f"{path}/{name}.{suffix}") as out:
                out.write(values.tobytes())
        yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "name": [name], "documents": [len(offsets) - 1], "tokens": [offsets[-1]]})

    tie = F.xxhash64("text")
    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
               .repartitionByRange("doc_id", tie).sortWithinPartitions("doc_id", tie))
    rows = ordered.mapInArrow(write, "part int, name string, documents long, tokens long").collect()
    parts, documents, tokens = [], 0, 0
    for row in sorted(rows):
        parts.append({"name": row["name"], "documents": row["documents"], "tokens": row["tokens"],
                      "documents_before": documents, "tokens_before": tokens})
        documents, tokens = documents + row["documents"], tokens + row["tokens"]
    manifest = {"dtype": kind, "end_id": end_id, "documents": documents, "tokens": tokens, "parts": parts}
    system, path = open_filesystem(folder)
    system.create_dir(path, recursive=True)
    with system.open_output_stream(f"{path}/manifest.json") as out:
        out.write(json.dumps(manifest).encode())
    return manifest


def read_manifest(folder: str) -> dict:
    system, path = open_filesystem(folder)
    with system.open_input_stream(f"{path}/manifest.json") as file:
        return json.loads(file.read())


def read_documents(folder: str, part: dict, kind: str) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Stretches of one part: document ids, offsets from the stretch's start, and token ids."""
    system, path = open_filesystem(folder)

    def whole(suffix: str, dtype: str) -> np.ndarray:
        with system.open_input_file(f"{path}/{part['name']}.{suffix}") as file:
            return np.frombuffer(file.read_buffer(), dtype)

    offsets, ids = whole("offsets", "<u8").astype(np.int64), whole("documents", "<i8")
    with system.open_input_file(f"{path}/{part['name']}.ids") as file:
        start = 0
        while start < len(ids):
            stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + READ_TOKENS, side="right")) - 1)
            width = np.dtype(kind).itemsize
            file.seek(int(offsets[start]) * width)
            tokens = np.frombuffer(file.read_buffer(int(offsets[stop] - offsets[start]) * width), kind)
            yield ids[start:stop], offsets[start:stop + 1] - offsets[start], tokens
            start = stop


def describe_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the files in ``folder``: ``doc_id``, ``start`` (tokens of all documents
    before it), ``n_tokens`` and ``ids_crc32`` (of its ids as little-endian 32-bit integers)."""
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    manifest = read_manifest(folder)
    parts, kind = manifest["parts"], manifest["dtype"]
    if not parts:
        return spark.createDataFrame([], schema)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (parts[i] for batch in batches for i in batch.column("id").to_pylist()):
            start = part["tokens_before"]
            for ids, offsets, tokens in read_documents(folder, part, kind):
                data = memoryview(tokens.astype("<u4")).cast("B")
                bounds = (offsets * 4).tolist()
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(ids, mask=ids == NO_ID), "start": start + offsets[:-1], "n_tokens": np.diff(offsets),
                    "ids_crc32": np.array([zlib.crc32(data[a:b]) for a, b in zip(bounds, bounds[1:])], np.int64)})
                start += int(offsets[-1])

    return spark.range(0, len(parts), 1, len(parts)).mapInArrow(read, schema)


def pack_tokens(docs: DataFrame, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Write ``docs`` as token files to a new folder of shared storage and describe them from there."""
    spark = docs.sparkSession
    folder = full_path(spark, scratch_path(spark, "token-files"))
    write_token_files(docs, folder, read_definition(tokenizer or default_tokenizer("word_bpe_49k.json")), end_id)
    return describe_token_files(spark, folder)


def run_pack_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token files of all documents, described per document."""
    return pack_tokens(read_raw(spark, data_dir, "documents"))
