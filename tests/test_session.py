"""Where jobs keep their output when no checkpoint folder is set."""

from types import SimpleNamespace

import pytest

from sensorwatch.session import checkpoint_root


def _session(master, warehouse):
    """A stand-in for a session without a checkpoint folder."""
    chosen = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: chosen[-1] if chosen else None,
        getConf=dict,
        setCheckpointDir=chosen.append,
    )
    return SimpleNamespace(sparkContext=context, conf={"spark.sql.warehouse.dir": warehouse})


def test_local_warehouse_is_refused_on_a_cluster():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(_session("spark://host:7077", "file:/home/me/spark-warehouse"))


@pytest.mark.parametrize("master, warehouse", [("local[4]", "file:/tmp/w"), ("yarn", "hdfs://nn/w")])
def test_shared_warehouse_holds_the_checkpoints(master, warehouse):
    assert checkpoint_root(_session(master, warehouse)).startswith(warehouse)
