"""Corpus-wide group-by and lookup for keys too numerous to shuffle as individual Spark rows, such as one per word.

Documents are stored once in *blocks* of a few megabytes. Each block deduplicates its keys and sends the entries to
hash buckets, as one compressed payload per bucket (the ``parcel`` column). Spark groups the payloads by bucket and
joins the responses back to the blocks. A key is sent once per block however often it occurs, and responses need no
keys because they preserve request order. When there are more buckets than keys in a block, this degrades to an
ordinary shuffle of one row per key.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    isnotnull,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from cordon.llm.arrays import (
    to_binary_array,
    segment_offsets,
    run_start_mask,
    find_runs,
    split_by_weight,
)
from cordon.llm.frames import MAX_DOC_ID, store, estimate_row_bytes
from cordon.llm.texts import Texts
from cordon.operators.rows import union_all

BLOCK_BYTES = 4 * 2**20
_MIN_COMPRESS_BYTES = 256

# Takes a block's columns and returns its request entries and the bucket of each entry.
RequestBuilder = Callable[[dict], tuple[np.ndarray, np.ndarray]]


class DocumentBlock:
    """A deserialized block, with ``rows`` sorted by ``ids`` and null IDs last."""

    def __init__(self, block: dict):
        self.rows = pa.ipc.open_stream(block["documents"]).read_next_batch()
        self.texts = Texts.of(self.rows["text"])
        self.ids = self.rows["doc_id"].fill_null(MAX_DOC_ID).to_numpy()


def build_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Pack documents into blocks without a shuffle. The ``block`` IDs are unstable until the result is materialized."""

    def pack_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for batch in batches:
            row_bytes = estimate_row_bytes(batch["text"])
            for chunk in split_by_weight(row_bytes, block_bytes):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                    writer.write_batch(batch[chunk].sort_by("doc_id"))
                yield pa.record_batch(
                    {
                        "n_bytes": [row_bytes[chunk].sum()],
                        "documents": [sink.getvalue().to_pybytes()],
                    }
                )

    packed = docs.mapInArrow(pack_documents, "n_bytes long, documents binary")
    return packed.withColumn("block", monotonically_increasing_id())


def total_bytes(blocks: DataFrame) -> int:
    return blocks.agg(F.sum("n_bytes")).first()[0] or 0


def bucket_count(blocks: DataFrame, bucket_bytes: int) -> int:
    """Return the number of buckets needed for ``bucket_bytes`` of text each, with at least one bucket per core."""
    return max(
        blocks.sparkSession.sparkContext.defaultParallelism,
        total_bytes(blocks) // bucket_bytes + 1,
    )


def map_blocks(
    blocks: DataFrame, func: Callable[[dict], dict], schema: str
) -> DataFrame:
    """Apply ``func`` to each block. It must return its output rows as a dictionary of columns."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                yield pa.record_batch(func(batch.slice(i, 1).to_pylist()[0]))

    return blocks.mapInArrow(map_batches, schema)


def scatter_requests(blocks: DataFrame, build_requests: RequestBuilder) -> DataFrame:
    """Group each block's requests into one payload (``parcel``) per ``block`` and ``bucket``."""

    def build_payloads(block: dict) -> dict:
        entries, buckets = build_requests(block)
        order = np.argsort(buckets, kind="stable")
        run_starts, sizes = find_runs(run_start_mask(buckets[order]))
        return {
            "bucket": buckets[order[run_starts]].astype(np.int64),
            "block": np.full(len(run_starts), block["block"]),
            "parcel": compress_payloads(entries.take(order), sizes),
        }

    return map_blocks(blocks, build_payloads, "bucket long, block long, parcel binary")


def scatter_gather(
    blocks: DataFrame,
    build_requests: RequestBuilder,
    entry_dtype: np.dtype,
    handler: Callable[[int, np.ndarray], np.ndarray],
    output_col: str,
    n_eager_buckets: int = 0,
    materialize: Callable[[DataFrame, str], DataFrame] = store,
) -> DataFrame:
    """Run ``handler`` on all entries of each bucket and collect the responses per ``block`` in ``output_col``.

    Blocks with no requests have no output row. Use ``restore_request_order`` to decode the column.

    If ``handler`` also writes files, set ``n_eager_buckets`` to the number of buckets. Every bucket then runs eagerly
    in its own task, even if it has no requests, and ``materialize`` stores the responses to prevent recomputation.
    """

    def process_bucket(payloads: pa.Table) -> pa.Table:
        entries, sizes = decompress_payloads(
            payloads["parcel"].combine_chunks(), entry_dtype
        )
        results = handler(payloads["bucket"][0].as_py(), entries)
        return payloads.drop_columns("parcel").append_column(
            "parcel", compress_payloads(results, sizes)
        )

    def process_requests(payloads: DataFrame) -> DataFrame:
        return payloads.groupBy("bucket").applyInArrow(process_bucket, payloads.schema)

    requests = scatter_requests(blocks, build_requests)
    if n_eager_buckets:
        placeholders = blocks.sparkSession.range(n_eager_buckets).selectExpr(
            "id AS bucket", "NULL AS block", "X'' AS parcel"
        )
        requests = union_all([requests, placeholders]).withColumn(
            "bucket", col("bucket").cast("int")
        )
        responses = materialize(
            process_requests(requests.repartitionById(n_eager_buckets, "bucket")),
            output_col,
        ).filter(isnotnull("block"))
    else:
        responses = process_requests(requests)
    return responses.groupBy("block").agg(
        sort_array(collect_list(struct("bucket", "parcel"))).parcel.alias(output_col)
    )


def restore_request_order(
    payloads: Sequence[bytes] | None, buckets: np.ndarray, dtype: np.dtype
) -> np.ndarray:
    """Decode a block's response payloads into the original order of the requests it sent to ``buckets``."""
    inverse_order = np.empty(len(buckets), np.int64)
    inverse_order[np.argsort(buckets, kind="stable")] = np.arange(len(buckets))
    return decompress_payloads(pa.array(payloads or [], pa.binary()), dtype)[0].take(
        inverse_order
    )


def make_records(record_dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    result = np.empty(len(next(iter(fields.values()))), record_dtype)
    for name, values in fields.items():
        result[name] = values
    return result


def compress_array(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress an array, so the high bytes of small or sorted numbers take almost no space.

    Arrays under ``_MIN_COMPRESS_BYTES`` are left uncompressed, which ``unpack`` detects from the payload length.
    """
    if values.nbytes < _MIN_COMPRESS_BYTES:
        return values.tobytes()
    byte_planes = (
        np.ascontiguousarray(values)
        .view(np.uint8)
        .reshape(len(values), values.itemsize)
        .T
    )
    return zstandard.compress(np.ascontiguousarray(byte_planes).ravel(), 1).ljust(
        _MIN_COMPRESS_BYTES, b"\0"
    )


def unpack(payload: bytes, dtype: np.dtype) -> np.ndarray:
    if len(payload) < _MIN_COMPRESS_BYTES:
        return np.frombuffer(payload, dtype)
    byte_planes = np.frombuffer(zstandard.decompress(payload), np.uint8).reshape(
        np.dtype(dtype).itemsize, -1
    )
    return byte_planes.T.ravel().view(dtype)


def compress_payloads(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Encode each segment as ``compress_array`` does. Small ones, common with many buckets, skip the Python call."""
    n_bytes = sizes * values.itemsize
    offsets = segment_offsets(sizes)
    should_compress = n_bytes >= _MIN_COMPRESS_BYTES
    compressed = pa.array(
        [
            compress_array(values[offsets[i] : offsets[i + 1]])
            for i in np.flatnonzero(should_compress)
        ],
        pa.binary(),
    )
    return pc.replace_with_mask(
        to_binary_array(values, n_bytes), pa.array(should_compress), compressed
    )


def decompress_payloads(
    payloads: pa.Array, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decompress the payloads and return their concatenated values and the number of values in each."""
    is_compressed = pc.greater_equal(pc.binary_length(payloads), _MIN_COMPRESS_BYTES)
    decompressed = pa.array(
        (
            unpack(payload.as_py(), dtype).tobytes()
            for payload in payloads.filter(is_compressed)
        ),
        pa.binary(),
    )
    decoded = Texts.of(pc.replace_with_mask(payloads, is_compressed, decompressed))
    return decoded.data.view(dtype), decoded.sizes // np.dtype(dtype).itemsize
