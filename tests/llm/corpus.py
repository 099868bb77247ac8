"""Small synthetic corpora for tests."""

from __future__ import annotations

import random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from boardwright.definitions import get_sql_definition
from tests.compare import assert_same_rows

# Names that collide with the operators' output and intermediate columns.
CLASHING_NAMES = (
    "key key_ row hash count number leader leads best root spans kept kept_bytes kept_text keep_id "
    "group_size score lang_pred label token_ids decoded fingerprint failures words start length "
    "task ids id checksum status capture ruling pattern _lookup_hash _lookup_capture a.b"
).split()

EDGE_CASE_TEXTS = [
    " ",
    "\n\n \t\r\n",
    "it's  they'RE  x  y　\nz \x1c \x1f\x85 end.\n\n  Next,'s  ",
    "é ́x İSTANBUL ΟΔΟΣ ß é è à. 語言 😀👍🏽 \x00 nul",
    "<|endoftext|> stays text <|startoftext|>",
    "1234567 3.14 a.b,c!d x--y /path/to",
]


def random_text(seed: int, num_words: int, letters: str = "abcdefghiklmnoprstu") -> str:
    """Generate space-separated random words from the given letters."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return ``(doc_id, text)`` rows with nulls, duplicates, extreme IDs and one very long text."""
    duplicate_text = random_text(1, 70)
    return [
        (1, None),
        (2, ""),
        (None, None),
        (None, random_text(2, 60)),
        (None, random_text(3, 60)),
        (3, duplicate_text),
        (3, duplicate_text),
        (4, random_text(4, 50)),
        (4, random_text(5, 50)),
        (-(2**63), duplicate_text.upper()),
        (2**63 - 1, random_text(6, 40_000)),
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang])`` rows and add the clashing columns."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_clashing_columns(spark.createDataFrame(table).coalesce(partitions))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in CLASHING_NAMES))


def assert_other_columns_preserved(result: DataFrame, *replaced_cols: str) -> None:
    assert len(set(result.columns)) == len(result.columns)
    other_cols = [f"`{name}`" for name in CLASHING_NAMES if name not in replaced_cols]
    assert set(result.select(other_cols).first()) == {"mine"}


def reference_token_ids(
    tokenizer_file: str, texts: list[str | None]
) -> list[list[int]]:
    """Encode each full text with the ``tokenizers`` library and return its token IDs."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def assert_matches_sql(result: DataFrame, name: str, data_dir: str) -> None:
    with duckdb.connect() as conn:
        conn.sql(
            f"CREATE VIEW documents AS SELECT * FROM '{data_dir}/documents.parquet'"
        )
        expected = conn.sql(get_sql_definition(name))
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
