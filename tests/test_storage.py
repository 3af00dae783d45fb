"""Test scratch space in the shared checkpoint directory and append-based table upserts."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from tests.support.tables import make_df
from tuneprep.sources import scratch
from tuneprep.sources.latest import LatestTable

SCHEMA = "key int, version int, value string"


def make_latest_table(spark, path):
    return LatestTable(spark, str(path), SCHEMA, ["key"], ["version"])


def upsert(table, *rows):
    table.upsert(make_df(table.spark, rows, SCHEMA))


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
