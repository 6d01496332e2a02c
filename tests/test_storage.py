"""Tests for checkpoint directory resolution and cleanup of intermediate results."""

from pathlib import Path
from urllib.parse import urlsplit

import pytest

from tallyflow.errors import DeclarationError
from tallyflow.operators.graphs import connected_components, follow_links
from tallyflow.storage import materialize, new_checkpoint_path


@pytest.fixture
def without_shared_folder(spark, monkeypatch):
    original_get = spark.conf.get
    monkeypatch.setattr(
        spark.conf,
        "get",
        lambda key, *args: None if "checkpoint" in key else original_get(key, *args),
    )
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(
        spark.sparkContext,
        "setCheckpointDir",
        lambda _: pytest.fail("the context was changed"),
    )
    monkeypatch.delenv("TALLYFLOW_WORK_DIR", raising=False)


def test_local_mode_uses_work_dir_or_falls_back_to_warehouse(
    spark, tmp_path, monkeypatch, without_shared_folder
):
    conf_before = spark.conf.getAll
    assert "/warehouse" in materialize(spark.range(3), "rows").inputFiles()[0]
    monkeypatch.setenv("TALLYFLOW_WORK_DIR", str(tmp_path))
    assert str(tmp_path) in new_checkpoint_path(spark, "rows")
    assert spark.conf.getAll == conf_before


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(
    spark, monkeypatch, without_shared_folder, master
):
    monkeypatch.setattr(spark.sparkContext, "master", master)
    with pytest.raises(DeclarationError, match="spark.checkpoint.dir"):
        new_checkpoint_path(spark, "rows")


@pytest.mark.parametrize("follow", [follow_links, connected_components])
def test_graph_job_retains_only_final_checkpoint(spark, follow):
    checkpoint_dir = Path(urlsplit(new_checkpoint_path(spark, "any")).path).parent
    paths_before = set(checkpoint_dir.iterdir())
    assert (
        follow(spark.range(9).selectExpr("id", "id + 1 AS next"), "id", "next").count()
        == 9
    )
    assert len(set(checkpoint_dir.iterdir()) - paths_before) == 1
