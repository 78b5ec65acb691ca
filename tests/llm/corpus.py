"""Small corpora. All their texts, the damaged ones included, are made up for the tests."""

import re
import string
from collections.abc import Iterable, Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from windrow.llm.batches import TextBatch

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "X",
    "É é",
    "a\0b c\0",
    "no\N{NO-BREAK SPACE}break \N{GRINNING FACE} 漢字\x1f\x85",
    "1234 5678 ...",
    "\n\nline\r\nline\n",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    count size rest group keep_id kept component shingle score lang_pred n_tokens lines runs
    target copies pool item_id edits part problem _salt _slot _size
""".split()

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only ASCII letters."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER_CASE))


def random_text(rng: Random, num_words: int, letters: str = "abcdefghijklmnopé") -> str:
    """Generate space-separated random words from the given letters."""
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(1, 9))) for _ in range(num_words)
    )


def make_text_batch(strings: Sequence[str | None]) -> TextBatch:
    """Wrap strings in a ``TextBatch``, the format that the operators' tasks process."""
    return TextBatch.of(pa.array(strings, pa.string()))


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Build a DataFrame with extra columns that collide with the operators' internal names."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, arrow_schema)
    extra_columns = {
        name: F.lit("extra")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in arrow_schema.names
    }
    return spark.createDataFrame(table).coalesce(3).withColumns(extra_columns)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` rows."""
    return make_df(spark, rows, "doc_id BIGINT, text STRING")
