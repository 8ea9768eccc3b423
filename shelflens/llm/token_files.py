"""Store token ids in Arrow IPC files as fixed-length sequences that a trainer can memory-map.

Documents are packed contiguously in ascending `doc_id` order, each followed by an end token. Each row is one
sequence: `input_ids` and `attention_mask` are fixed-size lists, and only a file's last sequence is padded. `doc_ids`
and `doc_ends` list the documents that end in the sequence and their end offsets. Every batch except a file's last has
the same number of sequences, so any sequence can be located directly from the file footer.

Each task attempt writes to a unique file name, and only files listed in the committed index are part of the output.
"""

import json
import posixpath
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import lru_cache
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelflens.llm.rows import exclusive_running_sum
from shelflens.llm.slices import split_batches_by_size
from shelflens.llm.text import text_or_empty
from shelflens.llm.token_ids import (
    PACKED_DTYPE,
    WordCache,
    unpack_token_ids,
    load_tokenizer,
    pack_token_ids,
    splits_at_words,
)
from shelflens.sources.folders import resolve_file_system
from shelflens.sources.staging import stage
from shelflens.sources.storage import (
    get_current_release,
    new_release,
    qualify_path,
    escape_glob,
)

_INDEX_SCHEMA = "part int, file string, n_docs long, n_sequences long, n_tokens long"
_STRINGS_PER_CALL = 256
_MAX_OPEN_FILES = 256


@dataclass(frozen=True)
class TokenFileLayout:
    """Layout settings for a token file. `end_id` terminates every document and is also the padding token."""

    sequence_length: int = 2048
    sequences_per_batch: int = 256
    end_id: int = 0


class TokenFile:
    """Random-access reader for the sequences in one file. Local files are memory-mapped for zero-copy reads."""

    def __init__(self, location: str):
        file_system, path = resolve_file_system(
            location if ":" in location else f"file:{location}"
        )
        source = (
            pa.memory_map(path)
            if isinstance(file_system, fs.LocalFileSystem)
            else file_system.open_input_file(path)
        )
        self._reader = pa.ipc.open_file(source)
        self.layout = TokenFileLayout(
            **json.loads(self._reader.schema.metadata[b"layout"])
        )
        last_batch_idx = self._reader.num_record_batches - 1
        self._n_sequences = last_batch_idx * self.layout.sequences_per_batch + len(
            self._reader.get_batch(last_batch_idx)
        )

    def __len__(self) -> int:
        return self._n_sequences

    def __getitem__(self, sequence_idx: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask, which is false for padding."""
        if not 0 <= sequence_idx < len(self):
            raise IndexError(sequence_idx)
        batch_idx, row_idx = divmod(sequence_idx, self.layout.sequences_per_batch)
        batch = self._reader.get_batch(batch_idx)
        return (
            batch["input_ids"][row_idx].values.to_numpy(),
            batch["attention_mask"][row_idx].values,
        )

    def documents(self) -> Iterator[tuple[pa.Array, np.ndarray, pa.ListArray]]:
        """Yield batches of documents as (document ids, start offsets in the file, token ids)."""
        pending, start = [], 0
        for batch in map(
            self._reader.get_batch, range(self._reader.num_record_batches)
        ):
            n_pending = sum(map(len, pending))
            pending.append(batch["input_ids"].flatten().to_numpy())
            rows = batch["doc_ends"].value_parent_indices().to_numpy()
            ends = batch["doc_ends"].flatten().to_numpy()
            if len(ends):
                offsets = np.append(
                    0, n_pending + rows * self.layout.sequence_length + ends
                )
                tokens = np.concatenate(pending, dtype=np.int32, casting="unsafe")
                token_lists = pa.ListArray.from_arrays(
                    offsets.astype(np.int32), tokens[: offsets[-1]]
                )
                yield batch["doc_ids"].flatten(), start + offsets[:-1], token_lists
                pending = [tokens[offsets[-1] :]]
                start = start + offsets[-1]


_open_file = lru_cache(_MAX_OPEN_FILES)(TokenFile)


class TokenSequences:
    """Random-access reader for the sequences in all files listed by `read_token_file_index`, in document order.

    Stores only a path and an offset per file and no Spark objects, so it can be pickled for training workers.
    """

    def __init__(self, index_df: DataFrame):
        entries = index_df.toArrow().sort_by("first_sequence")
        self._files = entries["file"].to_pylist()
        self._borders = np.append(0, np.cumsum(entries["n_sequences"]))

    def __len__(self) -> int:
        return int(self._borders[-1])

    def __getitem__(self, sequence_idx: int) -> tuple[np.ndarray, pa.BooleanArray]:
        if not 0 <= sequence_idx < len(self):
            raise IndexError(sequence_idx)
        file_idx = np.searchsorted(self._borders, sequence_idx, "right") - 1
        return _open_file(self._files[file_idx])[
            int(sequence_idx - self._borders[file_idx])
        ]


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    layout: TokenFileLayout = TokenFileLayout(),
) -> DataFrame:
    """Tokenize `docs` into a new release of token files in `folder`, and return its index (see `read_token_file_index`).

    Null or empty text produces only the end token, and long text spans as many sequences as needed. Null ids sort
    last. Rows with duplicate ids are all written, in an order determined only by their text. Extra columns are
    ignored, and empty input produces a release with no token files.
    """
    spark = docs.sparkSession
    tokenizer = load_tokenizer(spark, tokenizer_path)
    id_type = (
        np.uint16
        if max(tokenizer.get_vocab_size() - 1, layout.end_id) < 2**16
        else np.uint32
    )
    by_word = splits_at_words(tokenizer)
    broadcast_state = spark.sparkContext.broadcast((tokenizer, {}))

    # Break ties by input partition id so that heavily duplicated rows are still spread across several files.
    keyed_df = docs.select(
        F.col("doc_id").cast("long"),
        text_or_empty().alias("text"),
        F.spark_partition_id().alias("tie"),
    )
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    sorted_df = (
        keyed_df.repartitionByRange(*sort_keys, "tie")
        .sortWithinPartitions(*sort_keys)
        .drop("tie")
    )

    with new_release(spark, folder, **asdict(layout)) as release:
        location = qualify_path(spark, release)

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            worker_tokenizer, cache_state = broadcast_state.value
            word_cache = WordCache(
                lambda strings: _encode_strings(worker_tokenizer, strings),
                by_word,
                cache_state,
            )
            slices = split_batches_by_size(batches, "text")
            parts = (
                (
                    batch["doc_id"],
                    unpack_token_ids(word_cache.packed_ids(batch["text"])),
                )
                for batch in slices
            )
            yield from _write_file(location, _pack(parts, layout, id_type))

        file_stats = stage(sorted_df.mapInArrow(write_partition, _INDEX_SCHEMA))
        offset_cols = {"first_sequence": "n_sequences", "first_token": "n_tokens"}
        index_df = file_stats.rows.withColumns(
            {
                name: exclusive_running_sum(count_col, Window.orderBy("part"))
                for name, count_col in offset_cols.items()
            }
        )
        index_df.drop("part").write.parquet(f"{release}/index")
    return read_token_file_index(spark, folder)


def read_token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current release's index: `file`, `n_docs`, `n_sequences`, `n_tokens`, `first_sequence`, `first_token`."""
    release = qualify_path(spark, get_current_release(spark, folder))
    index_df = spark.read.parquet(escape_glob(f"{release}/index"))
    return index_df.withColumn("file", F.concat(F.lit(f"{release}/"), "file"))


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read one row per document in `folder`: `doc_id`, `start` (global token offset), `n_tokens` and `token_ids`.

    The end token is included. `token_ids` is an array or, if `packed` is set, a single binary value of little-endian
    unsigned 32-bit integers.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            for doc_ids, starts, tokens in TokenFile(entry["file"]).documents():
                lengths = tokens.value_lengths().cast(pa.int64())
                token_ids = pack_token_ids(tokens) if packed else tokens
                columns = [doc_ids, entry["first_token"] + starts, lengths, token_ids]
                yield pa.record_batch(
                    columns, ["doc_id", "start", "n_tokens", "token_ids"]
                )

    index_df = read_token_file_index(spark, folder).select("file", "first_token")
    schema = f"doc_id long, start long, n_tokens long, token_ids {'binary' if packed else 'array<int>'}"
    return index_df.repartition(max(index_df.count(), 1)).mapInArrow(
        read_partition, schema
    )


def _encode_strings(tokenizer: Tokenizer, strings: list[str]) -> list[bytes]:
    """Encode each string as packed ids. Batching them as one pretokenized input avoids most per-call overhead."""
    packed = []
    for batch in batched(strings, _STRINGS_PER_CALL):
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        id_bytes = np.array(encoding.ids, PACKED_DTYPE).tobytes()
        offsets = PACKED_DTYPE.itemsize * np.searchsorted(
            encoding.word_ids, np.arange(len(batch) + 1)
        )
        packed += [id_bytes[start:end] for start, end in pairwise(offsets.tolist())]
    return packed


def _pack(
    parts: Iterator[tuple[pa.Array, pa.ListArray]],
    layout: TokenFileLayout,
    id_type: type,
) -> Iterator[pa.RecordBatch]:
    """Pack (document ids, token lists) chunks into batches of sequences. Only the last batch may be partial."""
    tokens_per_batch = layout.sequence_length * layout.sequences_per_batch
    tokens = np.empty(0, id_type)
    ends = np.empty(0, np.int64)
    doc_ids = pa.array([], pa.int64())
    for new_doc_ids, token_lists in parts:
        lengths = token_lists.value_lengths().to_numpy().astype(np.int64)
        ends = np.append(ends, len(tokens) + (lengths + 1).cumsum())
        doc_ids = pa.concat_arrays([doc_ids, new_doc_ids])
        tokens = np.append(
            tokens,
            np.insert(
                token_lists.flatten().to_numpy().astype(id_type),
                lengths.cumsum(),
                layout.end_id,
            ),
        )
        while len(tokens) >= tokens_per_batch:
            n_complete = np.searchsorted(ends, tokens_per_batch, side="right")
            yield _build_sequence_batch(
                tokens[:tokens_per_batch],
                doc_ids[:n_complete],
                ends[:n_complete],
                layout,
            )
            tokens = tokens[tokens_per_batch:]
            doc_ids = doc_ids[n_complete:]
            ends = ends[n_complete:] - tokens_per_batch
    if len(tokens):
        yield _build_sequence_batch(tokens, doc_ids, ends, layout)


def _build_sequence_batch(
    tokens: np.ndarray, doc_ids: pa.Array, ends: np.ndarray, layout: TokenFileLayout
) -> pa.RecordBatch:
    length = layout.sequence_length
    padded = np.pad(tokens, (0, -len(tokens) % length), constant_values=layout.end_id)
    doc_offsets = np.searchsorted(
        ends, np.arange(0, len(padded) + 1, length), side="right"
    ).astype(np.int32)
    columns = {
        "input_ids": pa.FixedSizeListArray.from_arrays(padded, length),
        "attention_mask": pa.FixedSizeListArray.from_arrays(
            np.arange(len(padded)) < len(tokens), length
        ),
        "doc_ids": pa.ListArray.from_arrays(doc_offsets, doc_ids),
        "doc_ends": pa.ListArray.from_arrays(
            doc_offsets, ((ends - 1) % length + 1).astype(np.int32)
        ),
    }
    return pa.record_batch(columns, metadata={"layout": json.dumps(asdict(layout))})


def _write_file(
    location: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write this task's batches to one file and yield its index row. Empty partitions are skipped."""
    if (first_batch := next(batches, None)) is None:
        return
    partition_id = TaskContext.get().partitionId()
    file_name = f"part-{partition_id:06d}-{uuid.uuid4().hex}.arrow"
    counts = np.zeros(3, np.int64)
    file_system, base_dir = resolve_file_system(location)
    file_system.create_dir(base_dir)
    with file_system.open_output_stream(
        posixpath.join(base_dir, file_name)
    ) as sink, pa.ipc.new_file(sink, first_batch.schema) as writer:
        for batch in chain([first_batch], batches):
            writer.write_batch(batch)
            counts += (
                len(batch["doc_ids"].flatten()),
                len(batch),
                batch["attention_mask"].flatten().true_count,
            )
    columns = [
        pa.array([partition_id], pa.int32()),
        pa.array([file_name]),
        *counts[:, None],
    ]
    yield pa.record_batch(
        columns, ["part", "file", "n_docs", "n_sequences", "n_tokens"]
    )
