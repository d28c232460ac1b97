"""Test for releasing session memory. Runs in a subprocess because the result depends on the JVM garbage collector."""

import subprocess
import sys
from pathlib import Path

SCRIPT = """
from tallyfit.llm.memory import release_session_memory
from tallyfit.session import build_session

spark = build_session("local[1]", {"spark.driver.extraJavaOptions": "-XX:+UseG1GC -XX:InitialHeapSize=512m"})
runtime = spark._jvm.java.lang.Runtime.getRuntime()
runtime.gc()
after_collection = runtime.totalMemory()
release_session_memory(spark)
print(runtime.totalMemory() / after_collection)
"""


def test_releases_free_heap_retained_after_gc():
    stdout = subprocess.check_output(
        [sys.executable, "-c", SCRIPT], cwd=Path(__file__).parents[2], timeout=300
    )
    assert float(stdout.split()[-1]) < 0.75
