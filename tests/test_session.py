from types import SimpleNamespace

import pytest

from tests.builders import configured
from wirelake.errors import WirelakeError
from wirelake.lake.scratch import get_checkpoint_dir
from wirelake.session import (
    RECOMMENDED_SETTINGS,
    apply_recommended_settings,
    run_concurrently,
)


def test_recommended_settings_do_not_override_explicit_config(spark):
    conf_key = "spark.sql.parquet.columnarReaderBatchSize"
    assert spark.conf.get(conf_key) == RECOMMENDED_SETTINGS[conf_key]
    with configured(spark, {conf_key: "77"}):
        apply_recommended_settings(spark)
        assert spark.conf.get(conf_key) == "77"


def test_run_concurrently_raises_after_other_steps_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=context
    )
    assert get_checkpoint_dir(configured_session) == "hdfs:///shared"
    with pytest.raises(WirelakeError, match="all executors share"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
