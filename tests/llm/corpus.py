"""Small test corpora. All texts are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ordermill.llm.batches import SLICE_BYTES

# Names that the operators use for their intermediate and output columns.
CLASHING_NAMES = (
    "row salt range number content claim run kept keep_id doc lines removed_lines repeated_lines score leaks length "
    "offset count position shard slot counts n_tokens digest component_id host noise payload key quality with.dot"
).split()


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices("aeioubdklmnprst", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def very_long_text() -> str:
    """Generate a text with tens of thousands of lines that is larger than `SLICE_BYTES`."""
    rng = random.Random(99)
    text = "\n".join(random_text(rng, 12) for _ in range(32_000))
    assert len(text) > SLICE_BYTES
    return text


def make_documents(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    id_col: str = "doc_id",
) -> DataFrame:
    schema = pa.schema([(id_col, pa.int64()), ("text", pa.string())])
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("theirs") for name in CLASHING_NAMES if name not in df.columns}
    )


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
