import os

import pytest

from tollhouse.session import using_settings


@pytest.fixture(autouse=True)
def cluster_like(spark):
    """Simulate a large corpus: disable auto-broadcast joins and shrink Arrow batches so that groups span batches."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
    }
    with using_settings(spark, conf):
        yield


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ.get("TOKENIZER_DIR") or pytest.fail(
        "set TOKENIZER_DIR to the folder of the tokenizer files"
    )
