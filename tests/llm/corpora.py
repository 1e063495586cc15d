"""Builders for small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from isotherm.llm.corpus import SCHEMAS

VOCABULARY = """
    about account after again apple before between bridge build change circle client create current data default
    delete early engine every field file first follow garden group handle house index island item kitchen large
    letter light list manager market message method morning mountain name number object open order other paper people
    place point process query read record request result river school second server service simple small string
    summer system table thing time train under update user value village water window winter with world write
""".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two words",
    "İstanbul Straße ÉCOLE \U0001f600 a\xa0b \x00 end",
]
# Column names that collide with the operators' output and intermediate columns, or that need quoting.
CLASHING_NAMES = """
    address amount aside_0 before count counts digest document draw fences fingerprint group host identity kept length
    n_tokens n_words offset position positions rank root row rule score secrets SIZE stretch target words a.b c`d
""".split()


def make_prose(seed: int, n_words: int) -> str:
    """Generate seeded random text with ten words per sentence and three sentences per line."""
    words = random.Random(seed).choices(VOCABULARY, k=n_words)
    separators = (
        ".\n" if i % 30 == 0 else ". " if i % 10 == 0 else " "
        for i in range(1, n_words + 1)
    )
    return "".join(
        word + separator for word, separator in zip(words, separators)
    ).strip()


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from a DDL schema and rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema)
    ).repartition(3)


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create documents from (id, text, language, source, length) tuples. Omitted trailing fields are null."""
    return table(spark, SCHEMAS["documents"], rows)


def make_edge_case_rows(first_id: int = 9_000) -> list[tuple]:
    """Build rows covering edge-case and very long texts, a duplicate row and a null ID."""
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, make_prose(first_id, 40_000), "x" * 20_000], first_id
        )
    )
    return [
        *rows,
        *[(first_id - 1, make_prose(first_id - 1, 60))] * 2,
        (None, make_prose(first_id - 2, 60)),
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CLASHING_NAMES))


def assert_extra_columns_preserved(result: list, *replaced: str) -> None:
    for row in result:
        assert [
            name for name in CLASHING_NAMES if row.asDict().get(name) != "extra"
        ] == sorted(replaced, key=str.lower)
