"""Session settings, in a process of their own because a running session keeps its settings."""

import os
import subprocess
import sys

WITHOUT_FOLDER = """
from failwatch.session import build_session, scratch_path
spark = build_session("plain", "local[1]", 1)
paths = [scratch_path(spark, name) for name in ("a", "b")]
for path in paths:
    spark.range(3).write.parquet(path)
    assert spark.read.parquet(path).checkpoint().count() == 3
"""


def test_local_session_needs_no_checkpoint_folder(tmp_path):
    settings = os.environ | {"SPARK_CONF_DIR": str(tmp_path)}  # no defaults from the installation
    done = subprocess.run([sys.executable, "-c", WITHOUT_FOLDER], capture_output=True, text=True, timeout=120, env=settings)
    assert done.returncode == 0, done.stderr[-2000:]
