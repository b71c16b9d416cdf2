"""Token ids of a corpus in compressed files.

A file holds the ids of consecutive documents in blocks of ``BLOCK`` ids,
packed by patched frame of reference: a block stores its smallest id, the
differences from it at a width that fits most of them, and the few larger
differences in an exception list. An index gives the start of every block,
so that any id can be read without unpacking those before it.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from orderlens.llm.tokens import ID_TYPE, text_encoder

BLOCK = 256
#: The share of a block's differences that its width must fit.
FITTING = 0.9
#: A file is closed once it holds so many ids.
FILE_IDS = 4_000_000

FILE_SCHEMA = "part int, number int, path string, n_ids long"
DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def _bits(x: np.ndarray) -> np.ndarray:
    """Bits needed for each value; 0 for 0."""
    return np.ceil(np.log2(x.astype(np.float64) + 1)).astype(np.uint8)


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of 64 values as rows of ``width`` 64-bit words."""
    out = np.zeros((len(values), width), np.uint64)
    for i in range(64 if width else 0):
        word, shift = divmod(i * width, 64)
        out[:, word] |= values[:, i] << np.uint64(shift)
        if shift + width > 64:
            out[:, word + 1] |= values[:, i] >> np.uint64(64 - shift)
    return out


def _unpack(words: np.ndarray, width: int) -> np.ndarray:
    out = np.zeros((len(words), 64), np.uint64)
    mask = np.uint64((1 << width) - 1)
    for i in range(64 if width else 0):
        word, shift = divmod(i * width, 64)
        out[:, i] = words[:, word] >> np.uint64(shift)
        if shift + width > 64:
            out[:, i] |= words[:, word + 1] << np.uint64(64 - shift)
    return out & mask


def compress(ids: np.ndarray) -> dict[str, np.ndarray]:
    """The arrays that make up a file's id section."""
    rows = -(-len(ids) // BLOCK)
    blocks = np.pad(ids.astype(np.uint64), (0, rows * BLOCK - len(ids)), mode="edge" if len(ids) else "constant")
    blocks = blocks.reshape(rows, BLOCK)
    least = blocks.min(axis=1) if rows else np.zeros(0, np.uint64)
    over = blocks - least[:, None]
    k = int(FITTING * (BLOCK - 1))
    width = _bits(np.partition(over, k, axis=1)[:, k]) if rows else np.zeros(0, np.uint8)
    row, column = np.nonzero(over >> width.astype(np.uint64)[:, None])
    exceptions = over[row, column].astype(np.uint32)
    over[row, column] = 0
    starts = np.r_[0, np.cumsum(width.astype(np.int64) * (BLOCK // 64))]
    packed = np.zeros(starts[-1], np.uint64)
    for w in np.unique(width):
        mine = np.flatnonzero(width == w)
        words = _pack(over[mine].reshape(-1, 64), int(w)).reshape(len(mine), -1)
        packed[starts[mine][:, None] + np.arange(words.shape[1])] = words
    return {
        "least": least.astype(np.uint32),
        "width": width,
        "block_start": starts,
        "packed": packed,
        "exception_start": np.searchsorted(row, np.arange(rows + 1)),
        "exception_place": column.astype(np.uint8),
        "exception": exceptions,
    }


def decompress(a: dict[str, np.ndarray], first: int, last: int) -> np.ndarray:
    """The ids of blocks ``first`` to ``last - 1``."""
    width, starts = a["width"][first:last], a["block_start"][first:last]
    over = np.zeros((len(width), BLOCK), np.uint64)
    for w in np.unique(width):
        mine = np.flatnonzero(width == w)
        words = a["packed"][starts[mine][:, None] + np.arange(int(w) * (BLOCK // 64))]
        over[mine] = _unpack(words.reshape(-1, int(w)) if w else np.zeros((len(mine) * (BLOCK // 64), 0), np.uint64), int(w)).reshape(-1, BLOCK)
    at = a["exception_start"]
    row = np.repeat(np.arange(last - first), np.diff(at[first : last + 1]))
    over[row, a["exception_place"][at[first] : at[last]]] = a["exception"][at[first] : at[last]]
    return (over + a["least"][first:last, None]).astype(ID_TYPE).ravel()


def write_token_files(documents: DataFrame, tokenizer_path: str, end_id: int, folder: str) -> list[tuple[str, int]]:
    """Encode ``documents`` (doc_id, text) and write the ids in ascending doc_id order.

    Each document's ids end with ``end_id``; a null text counts as empty, a
    null doc_id comes first, rows with the same doc_id follow each other by
    text. Returns path and number of ids of each file in order. A task that
    runs twice writes under another name, and only the files of the attempt
    that Spark accepted are returned.
    """
    end = np.array([end_id], ID_TYPE).tobytes()

    def save(number: int, doc_ids: list[int | None], ids: list[bytes]) -> pa.RecordBatch:
        joined = np.frombuffer(b"".join(ids), ID_TYPE)
        known = np.array([d is not None for d in doc_ids])
        arrays = compress(joined) | {
            "doc_id": np.array([d or 0 for d in doc_ids], np.int64),
            "doc_known": known,
            "doc_end": np.cumsum([len(x) // ID_TYPE.itemsize for x in ids], dtype=np.int64),
        }
        part = TaskContext.get().partitionId()
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        name = f"ids-{part:06d}-{number:04d}-{uuid.uuid4().hex}.pfor"
        with io.BytesIO() as whole:
            np.savez(whole, **arrays)
            with store.open_output_stream(f"{root}/{name}") as out:
                out.write(whole.getbuffer())
        return pa.RecordBatch.from_pydict(
            {"part": pa.array([part], pa.int32()), "number": pa.array([number], pa.int32()), "path": [f"{folder}/{name}"], "n_ids": [len(joined)]}
        )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_path)
        doc_ids, ids, held, number = [], [], 0, 0
        for batch in batches:
            for i in range(0, len(batch), 256):
                some = batch.slice(i, 256)
                new = [x + end for x in encoder.encode(some.column("text").to_pylist())]
                doc_ids += some.column("doc_id").to_pylist()
                ids += new
                held += sum(map(len, new)) // ID_TYPE.itemsize
                if held >= FILE_IDS:
                    yield save(number, doc_ids, ids)
                    doc_ids, ids, held, number = [], [], 0, number + 1
        if ids:
            yield save(number, doc_ids, ids)

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = ordered.mapInArrow(write, FILE_SCHEMA).collect()  # one small row for each file
    return [(f.path, f.n_ids) for f in sorted(files, key=lambda f: (f.part, f.number))]


def read_token_files(spark: SparkSession, files: list[tuple[str, int]]) -> DataFrame:
    """One row for each document of ``files``: its ids and how many ids stand before it in all files."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(batch.column("path").to_pylist(), batch.column("before").to_pylist()):
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as file:
                    arrays = dict(np.load(io.BytesIO(file.read())))
                ids = decompress(arrays, 0, len(arrays["width"]))
                ends = arrays["doc_end"]
                for i in range(0, len(ends), 1000):
                    end = ends[i : i + 1000]
                    start = np.r_[ends[i - 1] if i else 0, end[:-1]]
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(arrays["doc_id"][i : i + 1000], pa.int64(), mask=~arrays["doc_known"][i : i + 1000]),
                        "start": start + before,
                        "n_tokens": end - start,
                        "ids": pa.array([ids[a:b].tobytes() for a, b in zip(start, end)], pa.binary()),
                    })

    before = np.cumsum([0, *(n for _, n in files)]).tolist()
    rows = [(path, start) for (path, _), start in zip(files, before)]
    if not rows:
        return spark.createDataFrame([], DOCUMENT_SCHEMA)
    listed = spark.sparkContext.parallelize(rows, len(rows)).toDF("path string, before long")
    return listed.mapInArrow(read, DOCUMENT_SCHEMA)
