"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.operators.frames import dataframe_from_rows

CLASHING_NAMES = [
    *(
        "row",
        "row_id",
        "draw",
        "rank",
        "source",
        "lane",
        "count",
        "counts",
        "group",
        "length",
    ),
    *(
        "fingerprint",
        "text_hash",
        "trimmed",
        "payload",
        "content",
        "_salts",
        "a.b",
        "odd name",
    ),
]


def generate_prose(word_count: int, seed: int) -> str:
    """Generate random words mixed with stop words. Each seed gives a different text."""
    rng = random.Random(seed)
    random_words = (
        "".join(rng.choices("bdfgkmnprvaeou", k=6)) for _ in range(word_count)
    )
    return " ".join(
        "the" if i % 5 == 4 else word for i, word in enumerate(random_words)
    )


EDGE_CASE_DOCUMENTS = [
    (900, None),
    (901, ""),
    (902, " \t\n\x0b\x0c\r"),
    (903, "one"),
    (904, "Ünï côdé 漢字 😀 no\u00a0break\u2003here\x00 İ\x1c\x85 end"),
    (905, generate_prose(60, 905)),
    (905, generate_prose(60, 905)),
    (905, generate_prose(70, 906)),
    (None, generate_prose(80, 907)),
    (None, None),
    (-(2**63), generate_prose(55, 908)),
    (2**63 - 1, generate_prose(55, 909)),
    (910, "x" * 20_000),
    (911, generate_prose(60_000, 911)),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    return dataframe_from_rows(spark, rows, "doc_id long, text string").repartition(
        partitions
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.select("*", *(lit(name).alias(name) for name in CLASHING_NAMES))


def has_its_extra_columns(row) -> bool:
    return all(row[name] == name for name in CLASHING_NAMES)


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("Python", "Pandas", "Arrow"))
