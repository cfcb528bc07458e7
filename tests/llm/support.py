"""Small test corpora and pure-Python reference implementations of the corpus operators. All texts are synthetic."""

import random
import re
from collections.abc import Iterable
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Internal and output column names used by the operators, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "a",
    "b",
    "anchor",
    "block",
    "bucket",
    "component_id",
    "end",
    "fingerprint",
    "fold",
    "ids",
    "kept",
    "kept_text",
    "kind",
    "length",
    "n_removed",
    "n_words",
    "name",
    "node",
    "odd.name",
    "offset",
    "pool",
    "probabilities",
    "rank",
    "root",
    "rule",
    "score",
    "size",
    "spans",
    "start",
    "version",
    "words",
    "_carried0",
    "_rank",
]

Rows = list[tuple[int | None, str | None]]


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id BIGINT, text STRING").coalesce(2)


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.select(
        "*",
        *(
            lit("extra").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in rows.columns
        ),
    )


def random_words(seed: object, length: int, vocab_size: int = 5000) -> list[str]:
    rng = random.Random(str(seed))
    return [f"w{rng.randrange(vocab_size)}" for _ in range(length)]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def duplicate_word_positions(rows: Rows, window: int = 50) -> list[set[int]]:
    """Return each row's word positions covered by a window that also occurs in a document with a smaller id."""
    tokenized_docs = (split_words(text) for _, text in rows)
    windows = [
        [
            " ".join(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        for words in tokenized_docs
    ]
    min_doc_ids = {}
    for (doc_id, _), doc_windows in zip(rows, windows):
        for passage in doc_windows if doc_id is not None else ():
            min_doc_ids[passage] = min(doc_id, min_doc_ids.get(passage, doc_id))
    return [
        {
            position
            for start, passage in enumerate(doc_windows)
            if doc_id is not None and min_doc_ids[passage] < doc_id
            for position in range(start, start + window)
        }
        for (doc_id, _), doc_windows in zip(rows, windows)
    ]


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = split_words(
        (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def near_duplicate_rows(rows: Rows) -> list[tuple]:
    """Return the expected near-duplicate output, sorted, using all-pairs Jaccard similarity. Ids must be unique."""
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (a, set_a), (b, set_b) in combinations(shingle_sets.items(), 2):
        if (
            4 * min(len(set_a), len(set_b)) >= 3 * max(len(set_a), len(set_b)) > 0
            and components[a] is not components[b]
        ):
            if 100 * (overlap := len(set_a & set_b)) >= 75 * (
                len(set_a) + len(set_b) - overlap
            ):
                components |= dict.fromkeys(
                    merged := components[a] | components[b], merged
                )
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), min(ids), doc_id == min(ids))
        for doc_id, ids in components.items()
    )


def as_tuples(rows: DataFrame) -> list[tuple]:
    return sorted(map(tuple, rows.collect()), key=repr)


def has_python_operator(rows: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", rows._jdf.queryExecution().executedPlan().toString()
        )
    )
