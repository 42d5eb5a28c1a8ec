import json
import os
import subprocess
import sys
import time

from pyspark.sql import functions as F

from quarry.session import output_dir, shared_dir, stored, write_report


def test_output_folders_are_new_and_under_the_shared_folder(spark):
    base = shared_dir(spark)
    a, b = output_dir(spark, "job"), output_dir(spark, "job")
    assert a != b and a.startswith(base.rstrip("/")) and b.startswith(base.rstrip("/"))


def test_report_round_trip(spark):
    folder = write_report(spark, "probe", {"rows": 3, "rate": 0.5})
    assert json.loads(spark.read.text(folder).first().value) == {"rate": 0.5, "rows": 3}


def test_checkpoints_start_without_a_folder_set():
    code = ("from quarry.session import build_session, checkpointed; s = build_session('local[1]'); "
            "assert checkpointed(s.range(3)).count() == 3")
    env = {k: v for k, v in os.environ.items() if k != "PYSPARK_SUBMIT_ARGS"}
    assert subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, timeout=120).returncode == 0


def test_stored_rows_leave_no_shuffle_files(spark):
    local, setting = spark.conf.get("spark.local.dir"), "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    files = lambda: {f for _, _, names in os.walk(local) for f in names if f.startswith("shuffle_")}
    before, given = files(), spark.conf.get(setting, None)
    kept = stored(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counts")
    until = time.time() + 20
    while files() - before and time.time() < until:
        time.sleep(0.2)
    assert not files() - before and kept.count() == 7 and spark.conf.get(setting, None) == given
