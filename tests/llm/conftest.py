import pytest
from pyspark.sql import types as T


@pytest.fixture
def documents(spark):
    """Build a small documents table; every row is (doc_id, text), other columns are set to clash."""
    schema = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                           *[T.StructField(name, T.StringType())
                             for name in ("source", "id", "key", "row", "score", "copy", "n_lines", "halves", "edits")]])

    def build(rows):
        return spark.createDataFrame([(i, text, "a" if i and i % 3 else None, *["x"] * 8) for i, text in rows], schema)
    return build
