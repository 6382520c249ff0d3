import os

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """Builds a document table from texts; ids count from 0."""
    def build(texts, **columns):
        rows = [(i, t, columns.get("lang", ["en"] * len(texts))[i], columns.get("source", ["src1"] * len(texts))[i],
                 None) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, SCHEMA)
    return build


@pytest.fixture
def odd_documents(documents):
    """Null, empty, blank, tiny, repeated and very long made-up texts, with columns named like results."""
    from pyspark.sql import functions as F
    docs = documents([None, "", " \n\t ", "a", "one two", "one two", "1 2 3 !?", "wort " * 60000, "x" * 300000,
                      "línea uno\nlínea dos\nlínea tres\n" * 4, "été où 漢字 слово"])
    docs = docs.unionByName(docs.where("doc_id = 4")).withColumn("source", F.when(F.col("doc_id") != 2, F.col("source")))
    return docs.withColumns({c: F.lit("clash") for c in
                             ("digest", "kept", "score", "fingerprint", "language", "epoch", "name", "component_id")})


@pytest.fixture
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]
