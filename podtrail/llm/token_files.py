"""Token ids in flat binary files that readers memory-map.

A folder holds, for each partition of the corpus in id order,

* ``tokens-*.bin``: the ids of its documents one after another, unsigned
  little-endian integers of 16 bits, or 32 for vocabularies above 65,536;
* ``documents-*.bin``: two 64-bit integers for each document, its id and the
  offset of its first token in the partition;
* ``partitions/``: a Parquet table with one row per partition (file names,
  documents, tokens). The offset of a partition in the whole corpus is the sum
  of the tokens before it.

Every task attempt writes files of its own, and the table names those of the
attempts that Spark accepted, so retried and speculative tasks do no harm.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podtrail.llm.bpe import WORDS, load

NO_ID = np.iinfo(np.int64).min
TOKENS_AT_ONCE = 1 << 22


@lru_cache(maxsize=2)
def whole_text_encoder(tokenizer: str) -> tiktoken.Encoding:
    """A compiled encoder for a byte-level BPE file in the JSON format of the tokenizers library.

    It merges by token id, so ids must grow with the rank of their merges;
    for other files a ValueError is raised.
    """
    coder = load(tokenizer)
    merged = [coder.vocab[a + b] for a, b in coder.ranks]
    if any(a >= b for a, b in zip(merged, merged[1:])):
        raise ValueError(f"the token ids of {tokenizer} do not follow its merges")
    ranks = {coder.token_bytes[i]: i for token, i in coder.vocab.items() if token not in coder.special}
    return tiktoken.Encoding("from file", pat_str=WORDS.pattern, mergeable_ranks=ranks, special_tokens=coder.special)


def text_ids(text: str, tokenizer: str) -> np.ndarray:
    """The ids of a whole text; the streaming transducer takes texts whose runs of white space are too long for the compiled encoder's stack."""
    try:
        return whole_text_encoder(tokenizer).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        return load(tokenizer).encode(text)


def _opened(folder: str) -> tuple[pafs.FileSystem, str]:
    """The file system and path of a folder; local files are memory-mapped when read."""
    system, path = pafs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder))
    return (pafs.LocalFileSystem(use_mmap=True) if isinstance(system, pafs.LocalFileSystem) else system), path


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, id: str = "doc_id", text: str = "text") -> None:
    """Encodes every text, ends it with ``end_id`` and writes the files of this module to ``folder`` in ascending id order.

    Null and empty texts hold the end id alone. Rows without an id come first;
    repeated ids are written as often as they occur.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, attempt = TaskContext.get().partitionId(), uuid.uuid4().hex
        width = "<u2" if max(end_id, whole_text_encoder(tokenizer).max_token_value) < 1 << 16 else "<u4"
        system, path = _opened(folder)
        system.create_dir(path, recursive=True)
        names = [f"{kind}-{part:06d}-{attempt}.bin" for kind in ("tokens", "documents")]
        n_docs = n_tokens = 0
        with system.open_output_stream(f"{path}/{names[0]}") as tokens, system.open_output_stream(f"{path}/{names[1]}") as index:
            for batch in batches:
                for key, value in zip(*batch.columns):
                    ids = np.append(text_ids(value.as_py() or "", tokenizer), end_id)
                    tokens.write(ids.astype(width).tobytes())
                    index.write(np.array([key.as_py() if key.is_valid else NO_ID, n_tokens], "<i8").tobytes())
                    n_docs, n_tokens = n_docs + 1, n_tokens + len(ids)
        yield pa.RecordBatch.from_pylist(
            [{"part": part, "tokens_file": names[0], "documents_file": names[1], "width": width, "n_docs": n_docs, "n_tokens": n_tokens}])

    ordered = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text")).repartitionByRange("id").sortWithinPartitions("id")
    written = ordered.mapInArrow(write, "part long, tokens_file string, documents_file string, width string, n_docs long, n_tokens long")
    written.write.parquet(f"{folder.rstrip('/')}/partitions")


def read_token_files(spark: SparkSession, folder: str, id: str = "doc_id") -> DataFrame:
    """(id, start, n_tokens, ids) of every document in ``folder``.

    ``start`` counts the tokens of all documents before it; ``ids`` holds the
    document's token ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _opened(folder)
        for row in (row for batch in batches for row in batch.to_pylist()):
            if not row["n_docs"]:
                continue
            with system.open_input_file(f"{path}/{row['documents_file']}") as file:
                keys, starts = np.frombuffer(file.read_buffer(), "<i8").reshape(-1, 2).T
            bounds, width = np.append(starts, row["n_tokens"]), np.dtype(row["width"])
            with system.open_input_file(f"{path}/{row['tokens_file']}") as file:
                at = 0
                while at < len(keys):
                    to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + TOKENS_AT_ONCE)) - 1)
                    first, last = int(bounds[at]), int(bounds[to])
                    ids = np.frombuffer(file.read_at((last - first) * width.itemsize, first * width.itemsize), width).astype("<u4")
                    ends = bounds[at : to + 1] - first
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys[at:to], mask=keys[at:to] == NO_ID), pa.array(row["base"] + starts[at:to]), pa.array(np.diff(ends)),
                         pa.array([ids[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())], [id, "start", "n_tokens", "ids"])
                    at = to

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = spark.read.parquet(f"{folder.rstrip('/')}/partitions").withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    # A given number of tasks, because adaptive execution would join these few small rows, and with them all files, into one.
    return parts.repartitionByRange(max(1, parts.count()), "part").mapInArrow(read, f"`{id}` long, start long, n_tokens long, ids binary")
