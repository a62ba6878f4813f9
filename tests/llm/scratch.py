"""Helpers for measuring the disk usage of a job's scratch tables and shuffle files."""

import os
import random
import threading
from collections.abc import Iterator
from contextlib import contextmanager, suppress

from pyspark.sql import SparkSession

from deskpulse.sources.storage import CHECKPOINT_DIR_SETTING


def make_high_cardinality_rows(n_docs: int) -> list[tuple]:
    """Generate (doc_id, text, lang) rows whose bigrams and trigrams are nearly all unique, producing large models."""
    rng = random.Random(0)
    vocabulary = [f"word{i}" for i in range(5000)]
    return [
        (doc_id, " ".join(rng.choices(vocabulary, k=500)), "en")
        for doc_id in range(n_docs)
    ]


@contextmanager
def scratch_sizes(spark: SparkSession) -> Iterator[list[int]]:
    """Sample the total bytes in a local session's new scratch files, periodically during the block and once on exit."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    root_dirs = [spark.conf.get(CHECKPOINT_DIR_SETTING), *local_dirs]
    existing_files = _get_file_sizes(root_dirs)
    sizes = []
    stop_event = threading.Event()

    def record_usage() -> None:
        sizes.append(
            sum(
                size
                for path, size in _get_file_sizes(root_dirs).items()
                if path not in existing_files
            )
        )

    def poll_usage() -> None:
        while not stop_event.wait(0.05):
            record_usage()

    monitor_thread = threading.Thread(target=poll_usage)
    monitor_thread.start()
    try:
        yield sizes
    finally:
        stop_event.set()
        monitor_thread.join()
        record_usage()


def _get_file_sizes(root_dirs: list[str]) -> dict[str, int]:
    sizes = {}
    for path in (
        f"{folder}/{name}"
        for root in root_dirs
        for folder, _, names in os.walk(root)
        for name in names
    ):
        with suppress(FileNotFoundError):
            sizes[path] = os.path.getsize(path)
    return sizes
