"""Token ids as Arrow files of equal-length sequences with masks, readable in place.

Each file has record batches of two fixed-size-list columns, `ids` (uint16, or uint32 for a large
vocabulary) and `mask` (one bit, false where the last sequence is padded).  A memory-mapped file
gives any sequence as views without copying.  A second file per part lists its documents.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courierflow.llm.storage import stash
from courierflow.llm.tokens import library_encoder

BATCH_SEQUENCES = 256
FILES = "part long, path string, first_doc long, n_tokens long"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


class TokenFile:
    """Random access to the sequences of one local file."""

    def __init__(self, path: str):
        self.reader = pa.ipc.open_file(pa.memory_map(_open(path)[1]))
        self.length = self.reader.schema.field("ids").type.list_size

    def sequence(self, i: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Views of the ids and the mask of sequence i."""
        batch = self.reader.get_batch(i // BATCH_SEQUENCES)
        ids, mask = (batch[c].values.slice(i % BATCH_SEQUENCES * self.length, self.length) for c in ("ids", "mask"))
        return ids.to_numpy(), mask


class _Writer:
    """Writes a stream of ids as full batches, the last one padded."""

    def __init__(self, sink, length: int, largest_id: int):
        self.length, self.room, self.kind = length, length * BATCH_SEQUENCES, np.uint16 if largest_id < 1 << 16 else np.uint32
        self.schema = pa.schema({"ids": pa.list_(pa.from_numpy_dtype(self.kind), length), "mask": pa.list_(pa.bool_(), length)})
        self.file, self.held, self.size = pa.ipc.new_file(sink, self.schema), [], 0

    def add(self, ids: np.ndarray) -> None:
        self.held.append(ids)
        self.size += len(ids)
        if self.size >= self.room:
            every = np.concatenate(self.held)
            full = len(every) // self.room * self.room
            for at in range(0, full, self.room):
                self._write(every[at : at + self.room])
            self.held, self.size = [every[full:]], len(every) - full

    def _write(self, ids: np.ndarray) -> None:
        padded = np.zeros(-(-len(ids) // self.length) * self.length, self.kind)
        padded[: len(ids)] = ids
        mask = np.arange(len(padded)) < len(ids)
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (padded, mask)]
        self.file.write_batch(pa.record_batch(lists, schema=self.schema))

    def close(self) -> None:
        if self.size:
            self._write(np.concatenate(self.held))
        self.file.close()


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 2, length: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the ids of all texts, each followed by `end_id`, in ascending id order; returns the files in that order.

    Every attempt of a task writes files of its own, and only those of finished tasks are
    returned, so a repeated task does no harm.  `folder` must be seen by all executors.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, path = library_encoder(tokenizer), f"{folder}/{uuid.uuid4().hex}"
        store, name = _open(path)
        store.create_dir(_open(folder)[1], recursive=True)
        first = total = None
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, len(batch), 256)):
                if first is None:
                    first, total, number = part["id"][0].as_py(), 0, part["part"][0].as_py()
                    sink, index = store.open_output_stream(f"{name}.arrow"), store.open_output_stream(f"{name}.docs")
                    writer = _Writer(sink, length, max(end_id, encode.encode.largest))
                    listed = pa.ipc.new_stream(index, pa.schema({"doc": pa.int64(), "n_tokens": pa.int64()}))
                sizes = []
                for ids in encode(part["text"]):
                    writer.add(np.append(ids, np.uint32(end_id)))
                    sizes.append(len(ids) + 1)
                listed.write_batch(pa.record_batch({"doc": part["id"], "n_tokens": pa.array(sizes, pa.int64())}))
                total += sum(sizes)
        if first is not None:
            for x in (writer, listed, sink, index):
                x.close()
            yield pa.record_batch({"part": [number], "path": [path], "first_doc": [first], "n_tokens": [total]})

    chosen = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = chosen.repartitionByRange(parts, "id").sortWithinPartitions("id").withColumn("part", F.spark_partition_id().cast("long"))
    return stash(ordered.select("part", "id", "text").mapInArrow(run, FILES), "files")


def read_token_files(files: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Columns (id_col, start, n_tokens, ids_crc32) of every document, from the files alone; start counts all ids before it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist(), strict=True):
                store, name = _open(path)
                with store.open_input_stream(f"{name}.docs") as f:
                    index = pa.ipc.open_stream(f).read_all().combine_chunks()
                sizes = index["n_tokens"].to_numpy()
                ends = np.cumsum(sizes)
                sums, doc, at = np.zeros(len(sizes), np.int64), 0, 0
                with store.open_input_file(f"{name}.arrow") as f:
                    reader = pa.ipc.open_file(f)
                    for i in range(reader.num_record_batches):
                        found = reader.get_batch(i)
                        ids = found["ids"].values.to_numpy()[: found["mask"].values.true_count].astype(np.uint32)
                        here = 0
                        while here < len(ids):
                            upto = min(len(ids), int(ends[doc]) - at)
                            sums[doc] = zlib.crc32(ids[here:upto], int(sums[doc]))
                            here = upto
                            doc += at + here == ends[doc]
                        at += len(ids)
                yield pa.record_batch({"id": index["doc"].combine_chunks(), "start": start + ends - sizes, "n_tokens": sizes, "ids_crc32": sums})

    before = Window.orderBy("first_doc", "part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))).select("path", "start")
    spread = placed.repartition(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return spread.mapInArrow(run, "id long, start long, n_tokens long, ids_crc32 long").withColumnRenamed("id", id_col)
