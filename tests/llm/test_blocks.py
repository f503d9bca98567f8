"""Tests for the utilities shared by the corpus operators."""

import os
import subprocess
import sys

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from cordon.llm import arrays, blocks, frames, near_dedup
from cordon.llm.__main__ import main

ENTRY_DTYPE = np.dtype([("key", np.uint64), ("count", np.uint8)])


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 28, 29, 255, 256, 3000])),
    st.sampled_from([ENTRY_DTYPE, np.dtype(bool)]),
)
def test_payload_compression_round_trips_for_any_size(sizes, dtype):
    values = (
        np.random.default_rng(0)
        .integers(0, 2, sum(sizes) * dtype.itemsize, np.uint8)
        .view(dtype)
    )
    decompressed, counts = blocks.decompress_payloads(
        blocks.compress_payloads(values, np.array(sizes, np.int64)), dtype
    )
    assert (decompressed.tobytes(), counts.tolist()) == (values.tobytes(), sizes)


@given(st.lists(st.integers(1, 50)), st.integers(1, 100))
def test_split_by_weight_covers_input_and_respects_limit(weights, limit):
    chunks = [
        weights[chunk] for chunk in arrays.split_by_weight(np.array(weights), limit)
    ]
    assert sum(chunks, []) == weights and all(
        chunk and sum(chunk[:-1]) < limit for chunk in chunks
    )


@given(st.lists(st.integers(0, 5)), st.sampled_from([1, 2**61]))
def test_distinct_matches_numpy_unique_for_small_and_large_keys(keys, scale):
    keys = np.array(keys, np.uint64) * np.uint64(scale)
    expected = np.unique(keys, return_index=True, return_inverse=True)[1:]
    assert [indices.tolist() for indices in arrays.distinct(keys)] == [
        indices.tolist() for indices in expected
    ]


def test_temp_table_is_deleted_on_error_and_config_is_unchanged(spark):
    original_setting = spark.conf.get(
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    )
    with pytest.raises(ZeroDivisionError), frames.store_briefly(
        spark.range(3), "brief"
    ) as temp_df:
        files = [path.removeprefix("file://") for path in temp_df.inputFiles()]
        assert files and all(map(os.path.exists, files))
        raise ZeroDivisionError
    assert not any(map(os.path.exists, files))
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == original_setting
    )


def test_task_code_unpickles_without_package_installed(tmp_path):
    script = "import pickle, sys; sys.modules['cordon'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(near_dedup),
        cwd=tmp_path,
        check=True,
    )


def test_cli_writes_output_table(spark, data_dir, tmp_path):
    main(["license_labels", data_dir, str(tmp_path)])
    output_path = f"{tmp_path}/license_labels.parquet"
    input_path = f"{data_dir}/documents.parquet"
    assert (
        spark.read.parquet(output_path).count()
        == spark.read.parquet(input_path).count()
    )
