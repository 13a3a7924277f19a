"""Small test corpora. All texts are synthetic."""

import random
import re
import string
from collections import Counter
from collections.abc import Iterable
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = {
    "en": "the ing tion er an th ou wh ly ed sh ble".split(),
    "de": "sch ein ung keit über ge ach pf tz lich ö ß".split(),
    "fi": "kaa lla ssä yö uu kk inen sta ää mi ja vo".split(),
}
# Column names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = "score row_key row key owner count kept shingles ids start queue host _salt _0 lang_pred spans a.b".split()


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    tokens = words(text)
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, 1))
    } - {()}


def generate_text(rng: random.Random, num_words: int, language: str = "en") -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    tokens = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(tokens))
        tokens[index : index + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(tokens)


def make_edge_case_rows(
    long_text_words: int = 60_000,
) -> list[tuple[int | None, str | None]]:
    """Build rows with nulls, blanks, unusual characters, extreme and duplicate IDs, duplicate rows and one very long text."""
    rng = random.Random(5)
    duplicate_text = generate_text(rng, 120)
    base_text = generate_text(rng, 90)
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\n\x0b\x0c\r "),
        (-4, "ONE"),
        (-5, "one"),
        (-6, "É 漢字 😀\u00a0x\u2003y \x00 z\x1f"),
        (-7, "é 漢字 😀\u00a0x\u2003y \x00 z\x1f"),
        (-8, duplicate_text),
        (-8, duplicate_text),
        (-9, base_text),
        (-9, generate_text(rng, 70)),
        (None, base_text.upper()),
        (None, generate_text(rng, 30)),
        (None, None),
        (-(2**63), "12 345 !!"),
        (2**63 - 1, generate_text(rng, long_text_words)),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from rows of ID, text and optionally language and source, adding ``CONFLICTING_COLUMNS``."""
    rows = [(*row, None, None)[:4] for row in rows]
    schema = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
    columns = {
        name: pa.array([row[i] for row in rows], dtype)
        for i, (name, dtype) in enumerate(schema.items())
    }
    extra_columns = {
        name: pa.repeat("extra", len(rows)) for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).repartition(
        num_partitions
    )


def make_embeddings_df(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from rows of ID, vector and optionally label, adding columns whose names the vector operators use."""
    rows = [(*row, None)[:3] for row in rows]
    schema = {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float64()),
        "label": pa.int32(),
    }
    columns = {
        name: pa.array([row[i] for row in rows], dtype)
        for i, (name, dtype) in enumerate(schema.items())
    }
    extra_columns = {
        name: pa.repeat("extra", len(rows))
        for name in [*CONFLICTING_COLUMNS, "query", "low", "rank", "tree", "landmark"]
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).repartition(
        num_partitions
    )


def collect_multiset(df: DataFrame) -> Counter:
    """Collect a DataFrame as a multiset of rows."""
    return Counter(map(tuple, df.collect()))


def broadcast_disabled(spark: SparkSession):
    """Temporarily disable broadcasts to get the plans used for tables too large to broadcast."""
    return _with_settings(
        spark,
        {
            "spark.isopleth.broadcastBytes": -1,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    )


def partition_coalescing_disabled(spark: SparkSession):
    """Temporarily disable AQE partition coalescing so each shuffle partition gets its own task, as with large tables."""
    return _with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    )


@contextmanager
def _with_settings(spark: SparkSession, settings: dict):
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)
