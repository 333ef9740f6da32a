"""Small test corpora. All words, addresses, numbers and credentials in them are synthetic."""

import random
import string
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Row = tuple[int | None, str | None]

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "doc_rank text_key row kept keep_id score fingerprint first count salt n_salts label spans lines length word start "
    "target tag token_ids threshold"
).split()

_word_rng = random.Random(0)
WORDS = [
    "".join(
        _word_rng.choices(string.ascii_lowercase + "éß", k=_word_rng.randint(2, 11))
    )
    for _ in range(3000)
]


def random_text(seed: int, n_words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n_words))


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words in the text."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = rng.choice(WORDS)
    return " ".join(words)


EDGE_CASE_ROWS: list[Row] = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c"),
    (None, None),
    (None, random_text(900, 40)),
    (None, random_text(901, 40)),
    (903, random_text(901, 40)),
    (904, random_text(902, 40)),
    (904, random_text(902, 40)),
    (905, random_text(903, 40)),
    (905, random_text(904, 40)),
    (-7, "x"),
    (2**62, "Two Words"),
    (906, "ÉCOLE İstanbul 東京 😀\x00\x1c\x85 end\n\n"),
    (907, "a" * 3000),
    (908, "\n".join(random_text(1000 + line, 100) for line in range(150))),
]


def make_documents_df(
    spark: SparkSession, rows: Iterable[Row], n_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text``, plus columns that collide with the operators' internal names."""
    rows = list(rows)
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        "lang": pa.nulls(len(rows), pa.string()),
        **{
            name: pa.array(["extra"] * len(rows), pa.string())
            for name in CLASHING_COLUMNS
        },
    }
    return spark.createDataFrame(pa.table(columns)).repartition(n_partitions)


def labels(
    spark: SparkSession, rows: Iterable[tuple[int | None, int | None]]
) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, label int")


def id_sort_key(doc_id: int | None) -> tuple[bool, int]:
    return doc_id is None, doc_id or 0


def deduplicate_and_sort(rows: Iterable[Row]) -> list[tuple[int | None, str]]:
    """Return the distinct documents sorted by id. Distinct test documents that share an id have unrelated text."""
    return sorted(
        dict.fromkeys((doc_id, text or "") for doc_id, text in rows),
        key=lambda row: id_sort_key(row[0]),
    )


def brute_force_components(nodes: list, has_edge) -> list[int]:
    """Label each node with the lowest index in its connected component by comparing all pairs."""
    component_ids = list(range(len(nodes)))
    for i, a in enumerate(nodes):
        for j, b in enumerate(nodes[:i]):
            if component_ids[j] != component_ids[i] and has_edge(b, a):
                low, high = sorted((component_ids[j], component_ids[i]))
                component_ids = [
                    low if component_id == high else component_id
                    for component_id in component_ids
                ]
    return component_ids
