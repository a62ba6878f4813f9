import random
from collections.abc import Callable, Iterable

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

_DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Column names that the operators also use, added to test inputs to expose name collisions.
_CONFLICTING_COLUMNS = (
    "count size kept row first root shard bucket pattern start ids model half language document doc_order "
    "text_hash digest fingerprint spans draw target copies quality"
).split()


@pytest.fixture(autouse=True)
def few_partitions(spark):
    """Use fewer shuffle partitions, since these jobs run many stages on small inputs."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture(scope="session")
def documents(spark) -> Callable[[Iterable[tuple]], DataFrame]:
    """Return a factory that builds documents from tuples, padding with nulls and adding conflicting columns."""

    def make_documents(rows: Iterable[tuple]) -> DataFrame:
        table = pa.Table.from_pylist(
            [dict(zip(_DOCUMENTS_SCHEMA.names, row)) for row in rows], _DOCUMENTS_SCHEMA
        )
        return (
            spark.createDataFrame(table)
            .coalesce(3)
            .withColumns(dict.fromkeys(_CONFLICTING_COLUMNS, lit("clash")))
        )

    return make_documents


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Return unsorted (doc_id, text) edge cases: nulls, blanks, duplicate rows, duplicate IDs and very long texts."""
    words = random.Random(0).choices([f"word{i}" for i in range(3000)], k=30_000)
    return [
        (7, "Plain text, twice."),
        (1, None),
        (2, ""),
        (3, " \t\r\n\v\f"),
        (None, "No id here"),
        (7, "Plain text, twice."),
        (
            None,
            "Nor here: é, e\u0301, ΟΔΟΣ İ 漢字 😀\xa0 \u2003\n\x00 it's <|endoftext|> 12,5!  ",
        ),
        (-4, "Plain  text,\ttwice."),
        (9, "One id"),
        (9, "for two texts"),
        (2**40, " ".join(words)),
        (5, "x" * 20_000),
        (None, None),
    ]


@pytest.fixture(scope="session")
def sample_rows(samples) -> list[tuple]:
    table = pq.read_table(
        samples / "sf0.001" / "documents.parquet", columns=_DOCUMENTS_SCHEMA.names
    )
    return [tuple(row.values()) for row in table.to_pylist()]
