"""Token ids of documents as compact binary files, in ascending order of document id.

A file holds: the magic bytes, Simple-8b words, the word offset of each block
of ids, each document's id and token count, and last a fixed footer with the
sizes of these parts.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellscope.llm import simple8b
from cellscope.llm.files import locate, one_per_task, write_files
from cellscope.llm.tokens import encoding, texts_of

MAGIC = b"S8BTOK01"
FOOTER = struct.Struct("<6q8s")  # words, blocks, documents, documents without an id, token ids, ids per block, magic
#: Ids encoded or decoded at a time: whole blocks, a few tens of MB of working memory.
RUN_IDS = 512 * simple8b.BLOCK


def _write(batches: Iterator[pa.RecordBatch], store: fs.FileSystem, path: str) -> dict | None:
    doc_ids, sizes, offsets, pending, n_words, held, n_null = [], [], [], [], 0, 0, 0

    with store.open_output_stream(path) as out:
        out.write(MAGIC)

        def flush(last: bool) -> None:
            nonlocal pending, n_words, held
            ids = np.frombuffer(b"".join(pending), dtype="<u4")
            whole = len(ids) if last else len(ids) // simple8b.BLOCK * simple8b.BLOCK
            for at in range(0, whole, RUN_IDS):
                words, starts = simple8b.encode(ids[at : min(at + RUN_IDS, whole)])
                out.write(words.astype("<u8").tobytes())
                offsets.append(starts + n_words)
                n_words += len(words)
            pending, held = [ids[whole:].tobytes()], len(ids) - whole

        for batch in batches:
            n_null += batch.column(0).null_count
            doc_ids.append(batch.column(0).fill_null(0).to_numpy())
            for ids in batch.column(1).to_pylist():
                pending.append(ids)
                sizes.append(len(ids) // 4)
                held += len(ids) // 4
                if held >= RUN_IDS:
                    flush(last=False)
        flush(last=True)
        blocks = np.concatenate([*offsets, np.zeros(0, np.int64)])
        docs = np.concatenate([*doc_ids, np.zeros(0, np.int64)])
        out.write(blocks.astype("<i8").tobytes())
        out.write(docs.astype("<i8").tobytes())
        out.write(np.array(sizes, dtype="<i8").tobytes())
        out.write(FOOTER.pack(n_words, len(blocks), len(docs), n_null, sum(sizes), simple8b.BLOCK, MAGIC))
    return {"first_id": None if n_null else int(docs[0]), "n_docs": len(docs), "n_ids": sum(sizes)} if len(docs) else None


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Encode every text and write the ids; returns the list of files with ``first_id, n_docs, n_ids``.

    Files follow each other by ``first_id``, and ids within a file ascend.  A
    null text holds the end id alone.  Rows without a document id come first.
    Repeated ids keep one entry a row.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = texts_of(rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    encode = encoding(tokenizer, end_id)

    def write(batches: Iterator[pa.RecordBatch], store: fs.FileSystem, path: str) -> dict | None:
        return _write(encode(batches), store, path)

    return write_files(ordered, folder, ".s8b", write, "first_id long, n_docs long, n_ids long")


def read_file(store: fs.FileSystem, path: str) -> Iterator[tuple[int, int, bytes]]:
    """``doc_id``, place of its first id in the file, and ids of each document in turn."""
    with store.open_input_file(path) as f:
        f.seek(f.size() - FOOTER.size)
        n_words, n_blocks, n_docs, n_null, n_ids, block, magic = FOOTER.unpack(f.read(FOOTER.size))
        if magic != MAGIC:
            raise ValueError(f"{path} is no token file")
        f.seek(len(MAGIC) + 8 * n_words)
        offsets = np.append(np.frombuffer(f.read(8 * n_blocks), "<i8"), n_words)
        doc_ids = [None] * n_null + np.frombuffer(f.read(8 * n_docs), "<i8")[n_null:].tolist()
        sizes = np.frombuffer(f.read(8 * n_docs), "<i8").tolist()
        f.seek(len(MAGIC))
        held, place, start, next_block, step = b"", 0, 0, 0, max(1, RUN_IDS // block)
        for doc_id, size in zip(doc_ids, sizes):
            if place + 4 * size > len(held):
                parts = [held[place:]]
                missing = place + 4 * size - len(held)
                while missing > 0:
                    upto = min(next_block + step, n_blocks)
                    words = f.read(8 * int(offsets[upto] - offsets[next_block]))
                    parts.append(simple8b.decode(np.frombuffer(words, "<u8")).astype("<u4").tobytes())
                    missing, next_block = missing - len(parts[-1]), upto
                held, place = b"".join(parts), 0
            yield doc_id, start, held[place : place + 4 * size]
            place, start = place + 4 * size, start + size


def read_token_files(files: DataFrame) -> DataFrame:
    """``doc_id, start, tokens``: every document in a list of files; ``start`` counts the ids of all before it."""
    # One row a file reaches this window.
    before = Window.orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("base"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                part, size = [], 0
                for doc_id, start, tokens in read_file(*locate(row["path"])):
                    part.append((doc_id, row["base"] + start, tokens))
                    size += len(tokens)
                    if size >= 4 * RUN_IDS:
                        yield _rows(part)
                        part, size = [], 0
                yield _rows(part)

    return one_per_task(placed).mapInArrow(run, "doc_id long, start long, tokens binary")


def _rows(part: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
    columns = list(zip(*part)) or [(), (), ()]
    kinds = (("doc_id", pa.int64()), ("start", pa.int64()), ("tokens", pa.binary()))
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, (_, k) in zip(columns, kinds)], [n for n, _ in kinds])
