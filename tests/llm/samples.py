"""Synthetic text and small document DataFrames for the corpus tests."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names the operators use internally, any of which may collide with a caller's columns.
CLASHING_COLUMNS = """_record _word _bits _found _variant _verdict _statistics _score _leaks _lookup _site
    _host _layout _extra row digest variant doc_order node size start ranges label count length
    offset""".split()


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo zu ñé öß".split()
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def prose(seed: int, word_count: int) -> str:
    """Generate text with ten words per sentence and five sentences per line."""
    endings = {9: ". ", 19: ". ", 29: ". ", 39: ". ", 49: ".\n"}
    delimited_words = (
        word + endings.get(i % 50, " ")
        for i, word in enumerate(words(seed, word_count))
    )
    return "".join(delimited_words)[:-1]


def replace_random_words(text: str, seed: int, count: int) -> str:
    """Replace ``count`` randomly chosen words in ``text`` with unique tokens."""
    tokens = text.split(" ")
    for i in random.Random(seed).sample(range(len(tokens)), count):
        tokens[i] = f"x{seed}y{i}"
    return " ".join(tokens)


def table(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    """Create a DataFrame through Arrow so that reading it does not require a Python worker."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    return table(spark, rows, "doc_id BIGINT, text STRING").coalesce(partitions)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(f"my {name}") for name in CLASHING_COLUMNS})


def assert_clashing_columns_survive(result: DataFrame) -> None:
    actual = result.select(*CLASHING_COLUMNS).distinct().collect()
    assert [tuple(row) for row in actual] == [
        tuple(f"my {name}" for name in CLASHING_COLUMNS)
    ]
