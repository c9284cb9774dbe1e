"""Small synthetic corpora with the edge-case rows and columns that every operator must handle."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that the operators use for their own columns.
CONFLICTING_COLUMNS = (
    "row row_key text_key node group label score verdict ids decoded block words lines removed "
    "site rank matches kept component_id n_links item_id count"
).split()
_SYLLABLES = "ba de fi go hu ka lé mi no pü ra se ti vo wa".split()


def prose(rng: Random, n_words: int) -> str:
    """Generate ``n_words`` random words of one to four syllables each."""
    lengths = rng.choices((1, 2, 3, 4), k=n_words)
    return " ".join("".join(rng.choices(_SYLLABLES, k=length)) for length in lengths)


def generate_sentences(rng: Random, count: int) -> str:
    return " ".join(
        f"{prose(rng, rng.randint(4, 16)).capitalize()}." for _ in range(count)
    )


def apply_random_edits(rng: Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_rows(first_id: int) -> list[tuple]:
    """Return edge-case (id, text) rows.

    Covers null, empty, blank, very long and whitespace-free texts, duplicate rows, and null or
    duplicate ids.
    """
    rng = Random(first_id)
    texts = [
        None,
        "",
        " \t\r\n",
        "one",
        "İ ΣΑΣ é 😀\x00",
        prose(rng, 120_000),
        "z" * 30_000,
    ]
    duplicate_row = (first_id + 20, prose(rng, 70))
    duplicate_id = first_id + 21
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        (duplicate_id, prose(rng, 70)),
        (duplicate_id, prose(rng, 70)),
        (None, prose(rng, 70)),
        (None, None),
    ]


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from (id, text[, source]) rows, with conflicting columns."""
    padded_rows = [
        (doc_id, text, None, (*rest, None)[0], None) for doc_id, text, *rest in rows
    ]
    return add_conflicting_columns(create_df(spark, padded_rows, DOCUMENTS_SCHEMA))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("other") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def find_component_min_ids(
    ids: list[int | None], edges: list[tuple[int, int]]
) -> list[int | None]:
    """Return the minimum id in each row's connected component. ``edges`` are row index pairs."""
    components = [{node} for node in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for node in merged:
                components[node] = merged
    return [
        min({ids[node] for node in component} - {None}, default=None)
        for component in components
    ]
