from unittest.mock import Mock

import pytest

from cartcast.sources.locations import (
    Location,
    resolve_output_dir,
    resolve_checkpoint_dir,
)
from cartcast.sources.stages import Stage
from cartcast.sources.tables import read_table, stream_table
from tests.shops import write_rows
from tests.support import Stopped


def make_session(master, checkpoint_setting=None):
    session = Mock()
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = checkpoint_setting
    return session


def test_default_output_dirs_are_unique_under_checkpoint_dir():
    session = make_session("yarn", "hdfs:///shared")
    first = resolve_output_dir(session)
    second = resolve_output_dir(session)
    assert first.path.startswith("hdfs:///shared/") and first.path != second.path


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        resolve_checkpoint_dir(make_session(master))


def test_local_session_gets_default_checkpoint_dir():
    session = make_session("local[2]")
    checkpoint_dir = resolve_checkpoint_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir.path)


def test_stage_reruns_only_when_inputs_change(spark, tmp_path):
    marker = Location(spark, str(tmp_path / "new" / "stage.json"))
    assert Stage(marker, {"days": (1, 2)}).run_once(lambda: {"n": 1}) == {"n": 1}
    assert Stage(marker, {"days": (1, 2)}).run_once(lambda: {"n": 2}) == {"n": 1}
    assert Stage(marker, {"days": (1, 3)}).run_once(lambda: {"n": 3}) == {"n": 3}


def test_failed_stage_invalidates_previous_marker(spark, tmp_path):
    marker = Location(spark, str(tmp_path / "stage.json"))
    Stage(marker, {"version": 1}).run_once(lambda: {"n": 1})
    with pytest.raises(Stopped):
        Stage(marker, {"version": 2}).run_once(Mock(side_effect=Stopped))
    assert Stage(marker, {"version": 1}).run_once(lambda: {"n": 3}) == {"n": 3}


def test_truncated_marker_is_ignored(spark, tmp_path):
    (tmp_path / "stage.json").write_text('{"inputs": {}, "fig')
    assert Stage(Location(spark, str(tmp_path / "stage.json"))).run_once(
        lambda: {"n": 1}
    ) == {"n": 1}


def test_rejects_table_with_missing_columns(spark, tmp_path):
    write_rows(tmp_path / "behavior_log.parquet", "item_catalog", [(1, 2, 3)])
    for reader in (read_table, stream_table):
        with pytest.raises(
            ValueError, match="lacks the columns: user_id, behavior_type, time_text"
        ):
            reader(spark, tmp_path, "behavior_log")
