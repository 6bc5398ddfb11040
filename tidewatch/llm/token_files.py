"""Token ids in Arrow files that a training loop reads at random without copying.

The ids of all documents, in the order of `doc_id`, run on through sequences of equal length.
A file is in Arrow's random-access format, and each of its batches holds the same number of
sequences, so sequence i is found by division and read straight from the mapped file:

    sequences = TokenFolder(folder)
    ids, mask = sequences[123_456]     # Arrow arrays that view the file, no copies

Columns: `ids` and `mask` (true for an id, false for padding) as fixed-size lists, and for the
documents that end in a sequence their `doc_ids` and `ends` (the place after their last id).
Only the last sequence of a file is padded; documents never go on in another file. The
folder's `index.json` lists the files in order with their ids and sequences. It is written
last, so files of failed or repeated tasks are never read.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage

from tidewatch.llm.columns import small_batches, text_of
from tidewatch.llm.packing import cut_pieces
from tidewatch.llm.warc import open_folder

INDEX = "index.json"
#: Sequences in a batch.
BATCH = 256


def file_schema(length: int, id_type: pa.DataType) -> pa.Schema:
    lists = {"ids": pa.list_(id_type, length), "mask": pa.list_(pa.bool_(), length), "doc_ids": pa.list_(pa.int64()), "ends": pa.list_(pa.int32())}
    return pa.schema(list(lists.items()))


class SequenceFile:
    """Writes documents into one file, a batch at a time."""

    def __init__(self, stream: pa.NativeFile, length: int, id_type: pa.DataType):
        self.length, self.schema, self.stream = length, file_schema(length, id_type), stream
        self.type = np.dtype(id_type.to_pandas_dtype())
        self.out = pa.ipc.new_file(stream, self.schema)
        self.held, self.n_held, self.tokens, self.sequences = [], 0, 0, 0
        self.ended: list[tuple[int | None, int]] = []  # documents and where they end among the held ids

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        if len(ids) and ids.max() > np.iinfo(self.type).max:
            raise ValueError(f"id {ids.max()} does not fit in {self.type}")
        self.held.append(ids.astype(self.type))
        self.n_held += len(ids)
        self.tokens += len(ids)
        self.ended.append((doc_id, self.n_held))
        if self.n_held >= BATCH * self.length:
            self._write(self.n_held // (BATCH * self.length) * BATCH)

    def _write(self, sequences: int) -> None:
        """Write that many sequences from the front of what is held, padded at the end."""
        size = sequences * self.length
        ids, taken = np.concatenate([*self.held, np.zeros(max(0, size - self.n_held), self.type)]), min(size, self.n_held)
        mask = np.arange(size) < taken
        done = bisect_right(self.ended, taken, key=lambda e: e[1])
        last = np.array([end for _, end in self.ended[:done]], np.int64) - 1
        offsets = pa.array(np.searchsorted(last // self.length, np.arange(sequences + 1)), pa.int32())
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(ids[:size]), self.length),
            pa.FixedSizeListArray.from_arrays(pa.array(mask), self.length),
            pa.ListArray.from_arrays(offsets, pa.array([d for d, _ in self.ended[:done]], pa.int64())),
            pa.ListArray.from_arrays(offsets, pa.array(last % self.length + 1, pa.int32())),
        ]
        self.out.write_table(pa.Table.from_arrays(columns, schema=self.schema), max_chunksize=BATCH)
        self.held, self.n_held, self.sequences = [ids[taken:]] if taken < self.n_held else [], self.n_held - taken, self.sequences + sequences
        self.ended = [(d, end - taken) for d, end in self.ended[done:]]

    def close(self) -> dict:
        if self.n_held:
            self._write(-(-self.n_held // self.length))
        self.out.close()
        self.stream.close()
        return {"tokens": self.tokens, "sequences": self.sequences}


@dataclass
class Written(WriterCommitMessage):
    files: list[dict]


class TokenWriter(DataSourceArrowWriter):
    """Writes rows `doc_id, ids` (little-endian unsigned 32-bit integers) in the order they come."""

    def __init__(self, options: dict):
        self.folder = options["path"]
        self.length = int(options.get("length", 2048))
        self.id_type = pa.type_for_alias(options.get("idType", "uint32"))
        self.most = int(options.get("maxFileTokens", 64 << 20))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        system, folder = open_folder(self.folder)
        system.create_dir(folder)
        task, files, out = TaskContext.get().partitionId(), [], None
        for batch in iterator:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), batch["ids"]):
                if out and out.tokens >= self.most:
                    files[-1] |= out.close()
                    out = None
                if out is None:
                    files.append({"name": f"{task:06d}-{len(files):04d}-{uuid.uuid4().hex}.arrow"})
                    out = SequenceFile(system.open_output_stream(f"{folder}/{files[-1]['name']}"), self.length, self.id_type)
                out.add(doc_id, np.frombuffer(ids.as_buffer(), "<u4"))
        if out:
            files[-1] |= out.close()
        return Written(files)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        system, folder = open_folder(self.folder)
        files = sorted((f for m in messages if m for f in m.files), key=lambda f: f["name"])
        with system.open_output_stream(f"{folder}/{INDEX}") as out:
            out.write(json.dumps({"length": self.length, "files": files}).encode())

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        system, folder = open_folder(self.folder)
        for f in (f for m in messages if m for f in m.files):
            system.delete_file(f"{folder}/{f['name']}")


def read_index(path: str) -> dict:
    system, folder = open_folder(path)
    with system.open_input_stream(f"{folder}/{INDEX}") as found:
        return json.loads(found.read())


@dataclass
class TokenFile(InputPartition):
    name: str | None
    start: int  # ids in all files before


class TokenReader(DataSourceReader):
    """Reads whole documents back, a file per task and a batch at a time."""

    def __init__(self, options: dict):
        self.folder = options["path"]

    def partitions(self) -> list[InputPartition]:
        files = read_index(self.folder)["files"]
        starts = accumulate((f["tokens"] for f in files), initial=0)
        return [TokenFile(f["name"], start) for f, start in zip(files, starts)] or [TokenFile(None, 0)]

    def read(self, partition: TokenFile) -> Iterator[pa.RecordBatch]:
        if partition.name is None:
            return
        system, folder = open_folder(self.folder)
        with system.open_input_file(f"{folder}/{partition.name}") as stream:
            file, begun, start = pa.ipc.open_file(stream), [], partition.start
            for i in range(file.num_record_batches):
                batch = file.get_batch(i)
                length = batch.schema.field("ids").type.list_size
                ids, filled = batch["ids"].flatten().to_numpy(), batch["mask"].flatten().true_count
                sequence = np.repeat(np.arange(len(batch)), np.diff(batch["ends"].offsets.to_numpy()))
                ends = sequence * length + batch["ends"].flatten().to_numpy()
                docs, at = [], 0
                for end in ends.tolist():
                    docs.append(b"".join([*begun, ids[at:end].astype("<u4").tobytes()]))
                    begun, at = [], end
                begun.append(ids[at : filled].astype("<u4").tobytes())
                sizes = np.array([len(d) // 4 for d in docs], np.int64)
                starts = start + np.cumsum(sizes) - sizes
                start += int(sizes.sum())
                yield pa.RecordBatch.from_arrays([batch["doc_ids"].flatten(), pa.array(starts), pa.array(docs, pa.binary())], ["doc_id", "start", "ids"])


class TokenSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "tokens"

    def schema(self) -> str:
        return "doc_id long, start long, ids binary"

    def reader(self, schema) -> TokenReader:
        return TokenReader(self.options)

    def writer(self, schema, overwrite: bool) -> TokenWriter:
        return TokenWriter(self.options)


class TokenFolder:
    """The sequences of a folder on a mounted disk, by number: `(ids, mask)` as views of the files."""

    def __init__(self, folder: str):
        index, path = read_index(folder), open_folder(folder)[1]
        self.files = [pa.ipc.open_file(pa.memory_map(f"{path}/{f['name']}")) for f in index["files"]]
        self.first = list(accumulate((f["sequences"] for f in index["files"]), initial=0))

    def __len__(self) -> int:
        return self.first[-1]

    def __getitem__(self, i: int) -> tuple[pa.Array, pa.BooleanArray]:
        if not 0 <= i < len(self):
            raise IndexError(i)
        file = bisect_right(self.first, i) - 1
        batch, row = divmod(i - self.first[file], BATCH)
        found = self.files[file].get_batch(batch)
        return found["ids"][row].values, found["mask"][row].values


def write_documents(docs: DataFrame, vocabulary: str, folder: str, length: int = 2048, end_id: int = 2, id_type: str = "uint32") -> None:
    """Tokenise whole texts, end each with `end_id`, and write them to a new `folder`.

    `docs` has `doc_id` and `text`; other columns are ignored. A null or empty text is its end
    id alone. A null `doc_id` comes first, and rows that repeat one follow each other in the
    order of a hash of their texts. An empty table gives an index without files. `vocabulary`
    must be readable on every executor, and `id_type` must hold its ids.
    """
    docs.sparkSession.dataSource.register(TokenSource)
    rows = docs.select(F.col("doc_id").cast("long"), text_of().alias("text")).withColumn("_tie", F.xxhash64("text"))
    in_order = rows.repartitionByRange("doc_id", "_tie").sortWithinPartitions("doc_id", "_tie")
    whole = cut_pieces(small_batches(in_order), vocabulary, length=1 << 40, end_id=end_id)
    whole.select("doc_id", "ids").write.format("tokens").mode("append").option("length", length).option("idType", id_type).save(folder)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """`doc_id, start, ids` of every document in `folder`; `start` counts the ids before it."""
    spark.dataSource.register(TokenSource)
    return spark.read.format("tokens").load(folder)
