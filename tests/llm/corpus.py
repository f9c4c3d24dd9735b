"""Small test corpora. All of the text is synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from scorelake.llm.queries import END_ID, WORD_VOCABULARY

Row = tuple[int | None, str | None]

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "carried",
        "result",
        "row",
        "content",
        "digest",
        "salt",
        "count",
        "standing",
        "kept",
        "ids",
        "offsets",
        "data",
    ),
    *(
        "start",
        "length",
        "offset",
        "fingerprint",
        "size",
        "id",
        "ranges",
        "score",
        "n_words",
        "words",
        "license",
    ),
    "a.b",
)


def generate_text(seed: int, n_words: int, alphabet: str = "aeinorstl") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def make_edge_case_rows(longest: int = 30_000) -> list[Row]:
    """Return edge cases: null, empty, blank and long texts, unusual characters, null IDs, and duplicate IDs and rows."""
    special_text = "İstanbul ΟΔΟΣ e\u0301 \u0301x 漢字かな 😀👩\u200d🔬 a\u00a0b\u2003c\u0085d\x1ce \x00 "
    special_text += "it's I'LL <|endoftext|> 1,234.5"
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\v\f\r"),
        (4, special_text),
        (5, generate_text(5, longest)),
        (6, "x" * 5000),
        (None, generate_text(7, 90)),
        (None, None),
        (8, generate_text(8, 100)),
        (8, generate_text(8, 100)),
        (8, generate_text(9, 100)),
        (-(2**63), "one"),
        (2**63 - 1, "Two\r\nwords"),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Row], clashing: bool = True
) -> DataFrame:
    """Build a three-partition DataFrame, by default adding conflicting columns that each hold their own name."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows], schema
    )
    extra_columns = [
        f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES if clashing
    ]
    return spark.createDataFrame(table).repartition(3).selectExpr("*", *extra_columns)


def sort_rows(rows: Iterable) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def get_vocabulary_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(
    texts: Iterable[str | None], vocabulary: str = WORD_VOCABULARY
) -> list[list[int]]:
    """Encode each full text directly with the ``tokenizers`` library and append ``END_ID``."""
    tokenizer = Tokenizer.from_file(str(get_vocabulary_path(vocabulary)))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID]
        for text in texts
    ]
