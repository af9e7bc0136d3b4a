"""The panel and the fitted trees are the same to the last bit on clusters of different sizes."""

import os
import subprocess
import sys

from conftest import sf_dir

# Runs in its own process, since a Spark session keeps its number of cores.
RUN = """
import sys, tempfile
from pyspark.sql import functions as F
from tillwise import jobs
from tillwise.config import Settings
from tillwise.session import build_session
cores, source = int(sys.argv[1]), sys.argv[2]
spark = build_session(f"local[{cores}]", 2 * cores, extra={"spark.local.dir": tempfile.mkdtemp(prefix="tillwise-cores-")})
settings = Settings(max_iter=4, max_bins=64)
for table in (jobs.daily_of(spark, source, settings), jobs.score_daily_demand(spark, source, settings)):
    rows = F.xxhash64(*table.columns).cast("decimal(20,0)")
    print("digest", *table.agg(F.count(F.lit(1)), F.sum(rows)).first())
"""


def digests(cores):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = subprocess.run([sys.executable, "-c", RUN, str(cores), sf_dir("sf0.01")], cwd=root, check=True,
                         env={**os.environ, "PYTHONPATH": root}, capture_output=True, text=True, timeout=600).stdout
    return [line for line in out.splitlines() if "digest" in line]


def test_two_and_four_cores_agree():
    two = digests(2)
    assert len(two) == 2 and two == digests(4)
