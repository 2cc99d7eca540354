import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.llm import corpora

CLASHING_NAMES = (
    "id _id digest _digest row _row _computed count SIZE _size _source _cell start end content "
    "rank target copies kept n_words fingerprint component_id removed score ids grade term a.b"
).split()


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory) -> DataFrame:
    """Edge-case documents with extra columns that collide with output and internal column names."""
    folder = str(tmp_path_factory.mktemp("odd") / "documents")
    extra_columns = [F.lit("extra").alias(name) for name in CLASHING_NAMES]
    docs = corpora.documents(spark, corpora.edge_case_rows()).select(
        "*", *extra_columns
    )
    docs.coalesce(2).write.parquet(folder)
    return spark.read.parquet(folder)


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return corpora.documents(spark, [])


@pytest.fixture(scope="session")
def odd_source(spark, odd_docs, tmp_path_factory) -> str:
    """A source folder with the edge-case documents and null, duplicate and conflicting labels."""
    folder = tmp_path_factory.mktemp("odd-source")
    odd_docs.write.parquet(str(folder / "documents.parquet"))
    labels = [
        (1, 1, 0),
        (1, 1, 0),
        (9, 0, 0),
        (9, 1, 1),
        (3, 0, None),
        (2, None, 0),
        (None, 1, 0),
    ]
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    labels_df.coalesce(1).write.parquet(str(folder / "labels.parquet"))
    return str(folder)
