import pytest
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallyhouse.llm.queries import default_vocabulary


@pytest.fixture(scope="session")
def scattered(spark: SparkSession) -> SparkSession:
    """Return a session that simulates large tables: small Arrow batches, multiple partitions, no auto-broadcast."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "16k")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session


@pytest.fixture(scope="session")
def token_ids():
    """Return a reference encoder that tokenizes the full text with `tokenizers` and appends the EOS token ID."""
    tokenizer = Tokenizer.from_file(default_vocabulary().path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
