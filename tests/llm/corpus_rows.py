"""Fixtures that build small documents tables."""

import pytest
from pyspark.sql import functions as F

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, key string, component string"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table, with extra columns named like an operator's own."""
    def build(texts):
        rows = [(i, t, None, "s", None if t is None else len(t), "mine", "mine") for i, t in texts]
        return spark.createDataFrame(rows, DOCUMENTS)
    return build


@pytest.fixture(scope="session")
def stored_documents(documents, tmp_path_factory, spark):
    """The same, read back from files."""
    def build(texts):
        path = str(tmp_path_factory.mktemp("documents") / "t.parquet")
        documents(texts).repartition(3, F.col("doc_id")).write.parquet(path)
        return spark.read.parquet(path)
    return build
