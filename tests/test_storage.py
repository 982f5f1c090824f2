from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from homeworth.sources.folders import Folder, get_shared_directory

SCHEMA = "id int, version int, text string"


def test_store_is_atomic_and_idempotent(spark, out):
    failing_df = spark.range(4).selectExpr(
        "if(id = 3, raise_error('made-up failure'), id) AS id"
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        out.store("numbers", failing_df.coalesce(1))
    assert out.entries() == {}
    assert out.store("numbers", spark.range(3)).count() == 3
    assert out.store("numbers", lambda: pytest.fail("built twice")).count() == 3


def test_scratch_folders_are_unique_and_under_shared_directory(spark):
    first = Folder.scratch(spark)
    second = Folder.scratch(spark)
    assert first != second
    assert first.path.startswith(get_shared_directory(spark))


def test_shared_directory_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="Set spark.checkpoint.dir"):
        get_shared_directory(SimpleNamespace(sparkContext=spark_context, conf={}))
