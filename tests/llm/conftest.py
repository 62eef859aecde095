import os

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

DOCUMENTS = StructType([StructField("doc_id", LongType()), StructField("text", StringType())])


@pytest.fixture(scope="session")
def make_docs(spark):
    """A table of documents from (id, text) pairs, spread over three partitions."""

    def make(rows):
        return spark.createDataFrame(list(rows), DOCUMENTS).repartition(3)

    return make


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
