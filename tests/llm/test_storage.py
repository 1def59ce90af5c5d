"""Kernels leave the Python processes as small as they were."""

import os
import time

import numpy as np
import pyarrow as pa

from ridership.llm import texts
from ridership.llm.storage import map_batches


def test_tasks_release_their_memory(spark):
    """Forty tasks in few processes, each of which needs and keeps tens of MB, as kernels with tables do."""

    def run(batches):
        with open("/proc/self/statm") as f:
            before = int(f.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") / 1e6
        for batch in batches:
            texts.powers(6_000_000)
            words = [b"x" * 100 for _ in range(200_000)]
            column = pa.array(np.arange(4_000_000))
            yield pa.RecordBatch.from_arrays([pa.array([os.getpid()]), pa.array([before]), pa.array([time.time_ns()])], ["pid", "before", "at"])
            del words, column, batch

    seen = {}
    rows = map_batches(spark.range(0, 40, numPartitions=40), run, "pid long, before double, at long").collect()
    for pid, before, _ in sorted(rows, key=lambda r: r["at"]):
        seen.setdefault(pid, []).append(before)
    assert max(map(len, seen.values())) > 1
    assert all(max(sizes) < sizes[0] + 40 for sizes in seen.values())
