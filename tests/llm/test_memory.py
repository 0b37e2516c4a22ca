"""What a worker still holds after a task."""

import subprocess
import sys

GROWTH = """
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions


def held():
    with open("/proc/self/smaps_rollup") as f:
        return int(re.search(r"Anonymous: +([0-9]+) kB", f.read())[1]) / 1024


rng = np.random.default_rng(1)
texts = [" ".join(map(str, rng.integers(0, 99999, 300))).encode() for _ in range(6000)]
batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts, pa.binary())], ["key", "text"])
del texts
before = held()
from pricebook.llm.linking import describe_sets
from pricebook.llm.repeats import anchor_rows

for task in (lambda b: describe_sets(b, 5), lambda b: anchor_rows(b, 100)):
    for _ in task([batch]):
        pass
del _
print(held() - before)
"""


def test_a_finished_task_leaves_little_memory_behind():
    grown = subprocess.run([sys.executable, "-c", GROWTH], capture_output=True, text=True, check=True).stdout
    assert float(grown) < 20
