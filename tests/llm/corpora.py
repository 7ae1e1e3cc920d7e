"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.runtime import create_small_df
from tests.support import data_folder

SYLLABLES = (
    "an",
    "Ber",
    "é",
    "ção",
    "th",
    "ing",
    "ü",
    "ko",
    "漢",
    "re",
    "st",
    "😀",
    "lo",
)

# Names that the operators use for output or intermediate columns.
CLASHING_NAMES = (
    "id",
    "row",
    "address",
    "content",
    "size",
    "rank",
    "tokens",
    "shard",
    "host",
    "line",
    "lane",
    "block",
    "slot",
    "kept",
    "N_WORDS",
    "n_bytes",
    "n_tokens",
    "component_id",
    "odd.name",
)


def generate_text(rng: random.Random, num_words: int) -> str:
    def generate_word() -> str:
        return "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) + "." * (
            rng.random() < 0.1
        )

    return " ".join(generate_word() for _ in range(num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
    return " ".join(words)


def generate_edge_case_corpus(seed: int = 0) -> list[tuple[int | None, str | None]]:
    """Generate (doc_id, text) rows that cover edge cases.

    Includes exact and near duplicates, shared passages, periodic and long texts, nulls and
    duplicate ids.
    """
    rng = random.Random(seed)
    passage = generate_text(rng, 60)
    base = generate_text(rng, 150)
    texts = [None, "", " \t\n", "one", "ONE", "two words"]
    texts += ["a" * 400, "a" * 90, "\0" * 70, "\0" * 60]
    texts += [
        "ab " * 120,
        "ab " * 30 + "cd " * 30,
        base,
        base,
        base.upper(),
        f"{base}\n{base}",
    ]
    texts += ["once " * 21, "to fro " * 11]
    texts += [apply_random_edits(rng, base, rng.randint(1, 7)) for _ in range(25)]
    texts += [
        f"{generate_text(rng, rng.randint(0, 20))} {passage}\t{generate_text(rng, n)}"
        for n in range(20)
    ]
    texts += [passage[: rng.randint(40, 200)] for _ in range(6)]
    texts += [generate_text(rng, rng.randint(1, 80)) for _ in range(15)]
    texts += [f"{generate_text(rng, 12_000)} {passage} {generate_text(rng, 9_000)}"]
    rng.shuffle(texts)
    rows = list(zip(rng.sample(range(-50, 5000), len(texts)), texts, strict=True))
    duplicate_text = generate_text(rng, 70)
    rows += [(2**62, base), (None, base), (None, duplicate_text), (None, None)]
    return [
        *rows,
        (6000, duplicate_text),
        (6000, duplicate_text),
        (6000, f"more {duplicate_text}"),
        (6001, duplicate_text),
    ]


def load_sample_corpus() -> list[tuple[int, str]]:
    table = pq.read_table(f"{data_folder('sf0.001')}/documents.parquet")
    return list(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


def create_documents_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return create_small_df(spark, rows, "doc_id bigint, text string").repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CLASHING_NAMES})


def rank(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id
