"""Helpers for building small test corpora. All words and texts are synthetic."""

import random
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallystar.operators.sizing import create_local_dataframe

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va wä zé ño 水".split()

# Names that collide with the operators' internal columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    *(
        "doc",
        "version",
        "row",
        "salt",
        "block",
        "number",
        "node",
        "first",
        "group",
        "section",
    ),
    *(
        "origin",
        "removed",
        "lines",
        "features",
        "probability",
        "links",
        "had_text",
        "a.b`c",
    ),
)


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def mutate_text(rng: random.Random, text: str, num_changes: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = f"x{rng.getrandbits(40)}"
    return " ".join(words)


def generate_edge_case_rows(rng: random.Random) -> list[tuple]:
    """Generate duplicate rows, null, empty and very long texts, and null, extreme and reused ids."""
    duplicate_text = "\n".join(generate_text(rng, 12) for _ in range(6))
    long_text = "\n".join(generate_text(rng, 10) for _ in range(2500))
    return [
        *((-5, None), (-4, None), (-3, ""), (-2, ""), (-1, " \n\n ")),
        *(
            (None, duplicate_text),
            (None, None),
            (-(2**63), "tiny"),
            (2**63 - 1, duplicate_text),
        ),
        *(
            (9000, duplicate_text),
            (9000, duplicate_text),
            (9000, generate_text(rng, 30)),
            (9001, duplicate_text),
            (9001, duplicate_text),
        ),
        *((9002, long_text), (9003, long_text[1000:] + "\n" + generate_text(rng, 9))),
    ]


def make_documents_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return with_clashing_columns(
        create_local_dataframe(spark, rows, "doc_id long, text string").repartition(3)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CLASHING_COLUMNS})


def assert_columns_untouched(results: Sequence) -> None:
    assert all(row[name] == name for row in results for name in CLASHING_COLUMNS)


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component by merging sets."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
