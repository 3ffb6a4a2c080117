"""Read and write binary token files for a training data loader, sorted by document id.

Token ids are remapped to their corpus frequency rank, most frequent first, so most fit in one byte when encoded with
:mod:`strata.llm.varbyte`. The output folder contains ``part-*.tok`` files, whose names sort in document order, and a
Parquet ``manifest`` listing each ``file``, its ``n_tokens`` and global ``start`` offset. Integers are little-endian:

    header      ``STRTOK01``, rank count (uint32), document count (uint32)
    rank table  token id for each rank (uint32)
    index       per document: id (int64), 1 if the id is null (uint8), token count (uint32), byte length (uint32)
    records     per document: control bytes followed by data bytes
"""

from __future__ import annotations

import functools
import itertools
import math
import os
import struct
import uuid
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm import varbyte
from strata.llm.arrays import Ragged, lengths_to_offsets
from strata.llm.frames import with_struct_fields
from strata.llm.word_cache import PACKED_ID, WORD_SLICE_BYTES, WordCache
from strata.llm.workers import apply_model, sanitize_utf8, ship_package, iter_slices
from strata.names import quoted
from strata.runtime import scratch_folder, materialize_at
from strata.sources.storage import Storage

FILE_BYTES = 16 << 20

_MAGIC = b"STRTOK01"
_HEADER = struct.Struct("<8sII")
_INDEX_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("is_null", "?"), ("n_tokens", "<u4"), ("n_bytes", "<u4")]
)
_MANIFEST_SCHEMA = "file string, start bigint, n_tokens bigint"
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"
_FILES_PER_TASK = 2


class TextTokenizer:
    """Wrapper for a ``tokenizers`` tokenizer loaded from a JSON file. Executors do not need access to the file.

    With ``by_word``, each distinct word is encoded only once; see :mod:`strata.llm.word_cache`. Disable it for
    tokenizers that do not split on word boundaries or that add a prefix to every text.
    """

    # Batch words into lines delimited by a control character, since each call costs as much as encoding several words.
    _WORDS_PER_LINE = 200
    _DIVIDER = " \x01 "

    def __init__(self, path: str | Path, *, by_word: bool = True):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._words = WordCache() if by_word else None

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids for each text."""
        if self._words is None:
            return pa.array(self._encode_each(texts.to_pylist()), pa.binary())
        return self._words.encode(texts, self._encode_words)

    def _encode_each(self, texts: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [
            struct.pack(f"<{len(encoding)}I", *encoding.ids) for encoding in encodings
        ]

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        packed = []
        for batch in itertools.batched(map(bytes.decode, words), self._WORDS_PER_LINE):
            parts = (
                self._encode_each([self._DIVIDER.join(batch)])[0].split(self._divider)
                if self._divider
                else ()
            )
            # The split is misaligned if an encoded word happens to contain the delimiter's bytes.
            is_aligned = len(parts) == len(batch) and not any(
                len(part) % 4 for part in parts
            )
            packed += parts if is_aligned else self._encode_each(list(batch))
        return packed

    @functools.cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark allocates one core per task, so the library's own threads would only contend for it.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @functools.cached_property
    def _divider(self) -> bytes | None:
        """The delimiter's packed ids, or None if whitespace is preserved, as the delimiter would then alter words."""
        whitespace_ids, delimiter_ids = self._encode_each(["  ", self._DIVIDER])
        return None if whitespace_ids else delimiter_ids


def tokenize(
    docs: DataFrame,
    tokenizer: TextTokenizer,
    *,
    text: str = "text",
    end_id: int | None = None,
) -> DataFrame:
    """Add packed ``token_ids`` for each full text, appending ``end_id`` if given. Null texts are treated as empty.

    Special tokens are not added, but any that appear literally in a text follow the tokenizer's configuration.
    Duplicate rows get the same ids, an existing ``token_ids`` column is replaced, and empty input gives empty output.
    """
    spark = docs.sparkSession
    texts = sanitize_utf8(text)
    ids = apply_model(
        spark,
        tokenizer,
        TextTokenizer.encode,
        texts,
        returns="binary",
        slice_bytes=WORD_SLICE_BYTES,
    )
    suffix = b"" if end_id is None else struct.pack("<I", end_id)
    return with_struct_fields(
        docs, F.struct(F.concat(ids, F.lit(suffix)).alias("token_ids"))
    )


def write_token_files(
    docs: DataFrame, folder: str, *, key: str = "doc_id", file_bytes: int = FILE_BYTES
) -> None:
    """Write the packed ``token_ids`` of all rows to a new ``folder``, in ascending order of the integer ``key``.

    The folder must be accessible to PyArrow on every executor. Null keys sort last, rows with duplicate keys are all
    written in content hash order, and null ``token_ids`` are treated as empty. Documents are never split, so a file can
    exceed ``file_bytes`` by at most one document. Empty input produces an empty manifest.

    Each file is renamed to its final path once complete, task retries are idempotent, and the manifest is written last.
    """
    spark = docs.sparkSession
    storage = Storage(spark, folder)
    if storage.exists(folder):
        raise FileExistsError(f"Token files go to a new folder, but {folder} exists")
    ship_package(spark)
    df = docs.select(F.col(quoted(key)).cast("bigint").alias("doc_id"), "token_ids")

    with scratch_folder(spark, "token-records") as scratch:
        # Materialize both stages so tokenization and encoding each run once, even though the sort samples its input.
        with scratch_folder(spark, "token-ids") as ids_scratch:
            df = materialize_at(df, f"{ids_scratch}/ids", "zstd")
            id_of_rank = _ids_by_frequency(df)
            rank_of_id = np.zeros(int(id_of_rank.max(initial=0)) + 1, PACKED_ID)
            rank_of_id[id_of_rank] = np.arange(len(id_of_rank))
            record = apply_model(
                spark, rank_of_id, _code_records, F.col("token_ids"), returns="binary"
            ).alias("record")
            n_tokens = F.expr("coalesce(octet_length(token_ids), 0) DIV 4 AS n_tokens")
            records = materialize_at(
                df.select("doc_id", n_tokens, record), f"{scratch}/records", "zstd"
            )

        total_tokens = records.agg(F.sum("n_tokens")).first()[0] or 0
        n_partitions = max(
            spark.sparkContext.defaultParallelism, math.ceil(total_tokens / file_bytes)
        )
        sort_keys = F.asc_nulls_last("doc_id"), F.xxhash64("n_tokens", "record")
        sorted_records = records.repartitionByRange(
            n_partitions, *sort_keys
        ).sortWithinPartitions(*sort_keys)
        writer = functools.partial(
            _write_files, storage.qualified(folder), id_of_rank, file_bytes
        )
        files = materialize_at(
            sorted_records.mapInArrow(writer, f"part int, {_MANIFEST_SCHEMA}"),
            f"{scratch}/files",
        )

        # An unpartitioned window is safe here: it processes one row per task, not per document or file.
        window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
        partitions = files.groupBy("part").agg(F.sum("n_tokens").alias("total"))
        partitions = partitions.select(
            "part", F.coalesce(F.sum("total").over(window), F.lit(0)).alias("base")
        )
        files.join(partitions, "part").selectExpr(
            "file", "base + start AS start", "n_tokens"
        ).write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and packed ``token_ids``."""
    ship_package(spark)
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    files = manifest.repartition(manifest.count() // _FILES_PER_TASK + 1)
    return files.mapInArrow(
        functools.partial(_read_files, Storage(spark, folder).qualified(folder)),
        _DOCUMENTS_SCHEMA,
    )


def _ids_by_frequency(df: DataFrame) -> np.ndarray:
    """Collect distinct token ids by descending frequency, then by id. The result is bounded by the vocabulary size."""
    partial_counts = df.select("token_ids").mapInArrow(
        _count_ids, "id bigint, count bigint"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    return (
        totals.sort_by([("count", "descending"), ("id", "ascending")])["id"]
        .to_numpy()
        .astype(PACKED_ID)
    )


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(0, np.int64)
    for batch in batches:
        for chunk in iter_slices(batch[0]):
            new_counts = np.bincount(
                Ragged.from_bytes(batch[0][chunk], PACKED_ID).values,
                minlength=len(counts),
            )
            new_counts[: len(counts)] += counts
            counts = new_counts
    ids = np.flatnonzero(counts)
    yield pa.record_batch({"id": ids, "count": counts[ids]})


def _code_records(rank_of_id: np.ndarray, packed: pa.Array) -> pa.Array:
    return pa.array(
        [
            varbyte.encode(rank_of_id.take(ids))
            for ids in Ragged.from_bytes(packed, PACKED_ID)
        ],
        pa.binary(),
    )


def _resolve_file_system(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    scheme, _, path = folder.partition(":")
    if scheme == "file":
        return pyarrow.fs.LocalFileSystem(), path
    return pyarrow.fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{path}"
    )


def _write_files(
    folder: str,
    id_of_rank: np.ndarray,
    file_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write one sorted partition, yielding a manifest row per file with ``start`` relative to the partition."""
    file_system, path = _resolve_file_system(folder)
    file_system.create_dir(path)
    partition_id = TaskContext.get().partitionId()
    start = 0
    for file_number, chunks in itertools.groupby(
        _split_by_file(batches, file_bytes), lambda pair: pair[0]
    ):
        rows = pa.concat_batches([chunk for _, chunk in chunks])
        records = Ragged.from_bytes(rows["record"])
        index = np.zeros(len(rows), _INDEX_DTYPE)
        index["doc_id"], index["is_null"] = (
            rows["doc_id"].fill_null(0),
            rows["doc_id"].is_null(),
        )
        index["n_tokens"], index["n_bytes"] = rows["n_tokens"], records.lengths

        name = f"part-{partition_id:08d}-{file_number:06d}.tok"
        temp_path = f"{path}/_{uuid.uuid4().hex}"
        with file_system.open_output_stream(temp_path) as file:
            file.write(
                _HEADER.pack(_MAGIC, len(id_of_rank), len(index))
                + id_of_rank.tobytes()
                + index.tobytes()
            )
            file.write(records.values)
        file_system.move(temp_path, f"{path}/{name}")

        n_tokens = int(index["n_tokens"].sum())
        yield pa.record_batch(
            {
                "part": np.int32([partition_id]),
                "file": [name],
                "start": [start],
                "n_tokens": [n_tokens],
            }
        )
        start += n_tokens


def _split_by_file(
    batches: Iterator[pa.RecordBatch], file_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield ``(file_number, rows)`` pairs. File assignment is independent of input batch boundaries."""
    bytes_written = 0
    for batch in batches:
        offsets = bytes_written + lengths_to_offsets(
            Ragged.from_bytes(batch["record"]).lengths + _INDEX_DTYPE.itemsize
        )
        file_ranges = np.unique(
            offsets[:-1] // file_bytes, return_index=True, return_counts=True
        )
        for file_number, first_row, n_rows in zip(*file_ranges):
            yield int(file_number), batch.slice(first_row, n_rows)
        bytes_written = offsets[-1]


def _read_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, path = _resolve_file_system(folder)
    for entry in itertools.chain.from_iterable(batch.to_pylist() for batch in batches):
        with file_system.open_input_stream(f"{path}/{entry['file']}") as file:
            magic, n_ranks, n_documents = _HEADER.unpack(file.read(_HEADER.size))
            if magic != _MAGIC:
                raise ValueError(f"{entry['file']} is not a token file")
            id_of_rank = np.frombuffer(file.read(4 * n_ranks), PACKED_ID)
            index = np.frombuffer(
                file.read(_INDEX_DTYPE.itemsize * n_documents), _INDEX_DTYPE
            )
            records = Ragged(
                np.frombuffer(file.read(), np.uint8),
                lengths_to_offsets(index["n_bytes"]),
            )
        n_tokens = index["n_tokens"].astype(np.int64)
        if (
            records.offsets[-1] != len(records.values)
            or n_tokens.sum() != entry["n_tokens"]
        ):
            raise ValueError(
                f"{entry['file']} is cut off, or is not the file that the manifest lists"
            )

        doc_ids = pa.array(index["doc_id"].copy(), mask=index["is_null"].copy())
        starts = entry["start"] + lengths_to_offsets(n_tokens)
        encoded = records.to_bytes()
        for chunk in iter_slices(encoded):
            ranks = map(
                varbyte.decode,
                Ragged.from_bytes(encoded[chunk]),
                n_tokens[chunk].tolist(),
            )
            ids = pa.array(
                [id_of_rank.take(doc_ranks).tobytes() for doc_ranks in ranks],
                pa.binary(),
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[chunk],
                    "start": starts[chunk],
                    "n_tokens": n_tokens[chunk],
                    "token_ids": ids,
                }
            )
