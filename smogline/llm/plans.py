"""Predefined pipelines that run the corpus operators on a dataset folder with one Parquet table per record type.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality, toxic), `embeddings`
(vec_id, embedding) and `pages` (page_id, url, html).
"""

from pyspark.sql import DataFrame, SparkSession

from smogline.functions.expressions import aliased_columns
from smogline.llm import bpe, packing, toxicity
from smogline.llm.collision_search import nearest_neighbours
from smogline.llm.near_duplicates import near_duplicate_groups
from smogline.llm.repeats import remove_repeated_passages
from smogline.llm.tag_paths import extract_main_text
from smogline.llm.vocabulary import Vocabulary, resolve_vocabulary_path

# The label columns in classifier chain order, and the subset that causes a document to be rejected.
CATEGORIES = ("quality", "toxic")
HARMFUL_CATEGORIES = ("toxic",)

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def train_chain_from_folder(
    spark: SparkSession, folder: str
) -> toxicity.ClassifierChain:
    """Train a classifier chain on the labelled documents in `folder`."""
    return toxicity.train_chain(
        read_table(spark, folder, "documents"),
        read_table(spark, folder, "labels"),
        CATEGORIES,
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's category probabilities and whether it is rejected as toxic."""
    scores = toxicity.score_documents(
        read_table(spark, folder, "documents"),
        train_chain_from_folder(spark, folder),
        HARMFUL_CATEGORIES,
    )
    probabilities = aliased_columns(
        **{f"p_{category}": f"probabilities['{category}']" for category in CATEGORIES}
    )
    return scores.select("doc_id", *probabilities, "rejected")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate passages and return each document's total and removed word counts and a digest of the kept words."""
    normalised_text_expr = (
        r"trim(regexp_replace(coalesce(kept_text, ''), r'\s{2,}|[\x09-\x0D]', ' '))"
    )
    deduplicated = remove_repeated_passages(read_table(spark, folder, "documents"))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        *aliased_columns(kept_sha256=f"sha2({normalised_text_expr}, 256)"),
    )


def embedding_neighbours(
    spark: SparkSession, folder: str, query_stride: int = 20, k: int = 20
) -> DataFrame:
    """Find the `k` nearest neighbours among all embeddings for each one whose id is divisible by `query_stride`."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(
        vectors.where(f"vec_id % {query_stride:d} = 0"), vectors, k
    )


def token_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and of the decoded bytes."""
    vocabulary = Vocabulary.from_ranks(
        resolve_vocabulary_path(RANKS_FILE, tokenizer_dir)
    )
    encoded = bpe.encode_documents(
        read_table(spark, folder, "documents"), vocabulary, round_trip=True
    )
    digests = aliased_columns(
        n_tokens="bigint(size(ids))",
        ids_sha256="sha2(array_join(CAST(ids AS ARRAY<STRING>), ' '), 256)",
        decoded_sha256="sha2(decoded, 256)",
    )
    return encoded.select("doc_id", *digests)


def packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None, with_ids: bool = False
) -> DataFrame:
    """Return the sequence, offset and token id checksum of each piece of `docs`, optionally including its `ids`."""
    vocabulary = Vocabulary.from_json(
        resolve_vocabulary_path(TOKENIZER_FILE, tokenizer_dir)
    )
    payload = ["ids"] if with_ids else []
    pieces = packing.split_into_pieces(docs, vocabulary).selectExpr(
        "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens", *payload
    )
    packed_pieces = packing.pack_pieces(pieces, packing.pool_count(docs))
    return packed_pieces.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        *payload,
    )


def packed_sequences(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence packing manifest for all documents in `folder`."""
    return packing_manifest(read_table(spark, folder, "documents"), tokenizer_dir)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(read_table(spark, folder, "pages"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is kept as the group's representative."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))
