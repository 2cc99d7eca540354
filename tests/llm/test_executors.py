"""Tests that operators need neither the package installed on executors nor their local storage."""

import subprocess
import sys

import numpy as np
import pytest
from pyspark import cloudpickle

from statmarts.llm import bloom, ordinal, recurrent, run_length_index
from statmarts.llm.documents import working_tables

EXECUTOR_CLASSES = [
    bloom.LogFrequencyBloomFilter,
    recurrent.ByteTagger,
    run_length_index.RunLengthIndex,
]


def test_executor_code_unpickles_without_package_installed(tmp_path):
    model = ordinal.OrdinalModel(np.arange(2), np.zeros(1), np.zeros(3))
    script = "import pickle, sys; sys.modules['statmarts'] = None; pickle.load(sys.stdin.buffer)"
    pickled = cloudpickle.dumps([model, *EXECUTOR_CLASSES])
    subprocess.run(
        [sys.executable, "-c", script], input=pickled, cwd=tmp_path, check=True
    )


def test_working_tables_use_checkpoint_dir_and_restore_session_config(spark):
    original_conf = spark.conf.getAll
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    with pytest.raises(ZeroDivisionError), working_tables(spark, "test") as scratch:
        (file,) = scratch.save(spark.range(3).repartition(1)).inputFiles()
        assert checkpoint_dir.removeprefix("file:").lstrip("/") in file
        raise ZeroDivisionError
    assert spark.conf.getAll == original_conf
