"""Every batch job's output columns are the ones the README documents."""

from __future__ import annotations

import os
import re

from lexisense.__main__ import JOBS

README = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "README.md")


def documented_outputs() -> dict[str, str]:
    rows = re.findall(r"^\| `(\w+)` \| (.+) \|$", open(README, encoding="utf-8").read(), re.M)
    return dict(rows)


def test_documented_columns_match(spark):
    docs = documented_outputs()
    assert set(docs) == set(JOBS)
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for name, job in sorted(JOBS.items()):
        if name.startswith("stream_") or name.startswith("learned_"):
            continue  # streams and model training are exercised by their own tests
        schema = job(spark, data_dir).schema
        got = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
        assert got == docs[name], name
