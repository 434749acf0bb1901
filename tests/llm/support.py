"""Shared test data and pure Python reference implementations for the corpus tests. All texts are synthetic."""

import random
import re
import string
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tripleweave.operators.frames import constant_table

# Names that collide with the operators' internal columns, plus one that requires quoting.
CLASHING_COLUMNS = "id doc_key document size words lines key host kept position partition start ids spans a.b".split()


def random_text(seed: int, word_count: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        for _ in range(word_count)
    )


def replace_word(text: str, index: int, replacement: str) -> str:
    words = text.split(" ")
    words[index] = replacement
    return " ".join(words)


EDGE_CASE_DOCUMENTS = [
    (9000, None, "src1"),
    (9001, "", None),
    (9002, " \t\n\v\f\r ", "src2"),
    (9003, "One", "src2"),
    (9004, "two  WORDS\n", None),
    (
        9005,
        "Ünï\xa0cödé İstanbul ΟΔΟΣ 漢字 😀 é\x00\x1c   <|endoftext|> #*$%&|<>\r\n﻿end\r\n﻿end\r",
        "é",
    ),
    (9006, random_text(1, 70_000), "src3"),
    (9007, "again and again\n" * 3000, "src3"),
    (9008, random_text(2, 80), "src4"),
    (9008, random_text(2, 80), "src4"),
    (9009, random_text(3, 60), "src5"),
    (9009, random_text(4, 70), "src5"),
    (None, random_text(5, 90), None),
    (-(2**63), random_text(6, 55), ""),
]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CLASHING_COLUMNS))


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, source])`` rows and append ``CLASHING_COLUMNS``."""
    return with_clashing_columns(
        constant_table(spark, rows, "doc_id long, text string, source string")
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def reference_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a].update(components[b])
            components.update(dict.fromkeys(components[b], components[a]))
    return components


def assert_runs_in_the_jvm(df: DataFrame) -> None:
    assert not re.search(
        "Python|Pandas|InArrow|ExistingRDD",
        df._jdf.queryExecution().executedPlan().toString(),
    )
