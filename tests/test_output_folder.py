"""The default output folder on a cluster: used where tasks and driver share it, refused elsewhere."""

from types import SimpleNamespace

import pytest

from orderstar import session


class ClusterSession:
    """The test session as it looks on a cluster whose warehouse folder is the default one."""

    def __init__(self, spark, warehouse):
        self._spark = spark
        self.conf = {"spark.sql.warehouse.dir": f"file:{warehouse}"}
        self.sparkContext = SimpleNamespace(master="spark://cluster:7077", applicationId=str(warehouse), defaultParallelism=3)

    def __getattr__(self, name):
        return getattr(self._spark, name)


def test_a_shared_default_folder_is_used(spark, tmp_path, monkeypatch):
    monkeypatch.chdir(tmp_path)
    warehouse = tmp_path / "spark-warehouse"
    assert session.output_root(ClusterSession(spark, warehouse)) == f"file:{warehouse}/orderstar"
    assert not list(warehouse.iterdir())


def test_a_default_folder_of_one_machine_is_refused(spark, tmp_path, monkeypatch):
    monkeypatch.chdir(tmp_path)
    monkeypatch.setattr(session, "_is_shared", lambda *_: False)
    with pytest.raises(RuntimeError, match="shared folder"):
        session.output_root(ClusterSession(spark, tmp_path / "spark-warehouse"))
