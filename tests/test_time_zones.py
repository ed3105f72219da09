"""Loads give the same rows wherever the planning machine's clock is set."""

from __future__ import annotations

import os
import subprocess
import sys

SCRIPT = """
import sys
from transitlake.plans import loads, register
from transitlake.session import build_session
spark = build_session("local[2]", shuffle_partitions=2, checkpoint_dir=sys.argv[2])
print("ROWS", loads.ingest_register_snapshots(spark, sys.argv[1]).count(), register.upsert_register_latest(spark, sys.argv[1]).count())
"""


def test_register_loads_do_not_depend_on_the_machine_zone(sf0001, scratch):
    found = set()
    for zone in ("UTC", "Europe/Paris"):
        run = subprocess.run([sys.executable, "-c", SCRIPT, sf0001, scratch], env=os.environ | {"TZ": zone}, capture_output=True, text=True, timeout=300)
        found.add(next((line for line in run.stdout.splitlines() if line.startswith("ROWS")), run.stderr[-500:]))
    assert len(found) == 1
    assert all(int(n) > 0 for n in found.pop().split()[1:])
