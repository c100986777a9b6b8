"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.sources.frames import create_local_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "1234 !?",
    "one",
    "a  b \n\n c   d  e 'll ' s \x1c f ",
    "ÄÖÜ İstanbul ΟΔΟΣ é ́x 漢字かな 🙂🙂",
    "nul\x00byte \x01 \x02 <|endoftext|> x<|startoftext|>",
]

# Names that the operators use for intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "count digest end hash key lang_x node rank row size start width words a.b".split()
)


def generate_text(
    seed: object, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate random words deterministically from `seed`."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: object, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen words in `text`."""
    words = text.split(" ")
    for index in random.Random(str(seed)).sample(range(len(words)), num_edits):
        words[index] = generate_text((seed, index), 1)
    return " ".join(words)


def make_documents_df(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Build a DataFrame of `doc_id` and `text`. By default, ids are sequential from 0."""
    rows = zip(range(len(texts)) if ids is None else ids, texts, strict=True)
    return create_local_dataframe(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add the `CONFLICTING_COLUMN_NAMES` columns, each with its own name as its value."""
    return df.select(
        "*", *[F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def assert_conflicting_columns_preserved(rows: Sequence) -> None:
    """Assert that the columns added by `with_conflicting_columns` are unchanged."""
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text."""
    return df._jdf.queryExecution().executedPlan().toString()
