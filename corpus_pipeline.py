"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the dataset directory. All stages but the last preserve the
columns of `docs`, including any extra columns regardless of their names. Empty input produces empty output.
Stages can run standalone, so each lowers the session's Arrow batch size, as workers hold several copies of a batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from smogline.llm import plans
from smogline.llm.batches import limit_arrow_batch_size
from smogline.llm.columns import alias_passthrough_columns
from smogline.llm.near_duplicates import drop_near_duplicates
from smogline.llm.repeats import remove_repeated_passages
from smogline.llm.toxicity import drop_toxic
from smogline.storage import materialize


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier chain trained on the dataset's labelled documents.

    Rows are classified by text only, and null text is treated as empty. If there are no labels, all rows are kept.
    """
    limit_arrow_batch_size(spark)
    return drop_toxic(
        docs, plans.train_chain_from_folder(spark, sf_dir), plans.HARMFUL_CATEGORIES
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id from each group of near duplicates.

    Rows with the same id are deduplicated, keeping the longest text. Rows with a null id or no words never match.
    """
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that also occur in a document with a smaller id, and update `n_chars`.

    Documents with all words removed are dropped. Those with none removed are unchanged, even with a null id or text.
    """
    limit_arrow_batch_size(spark)
    aliased = alias_passthrough_columns(docs, "doc_id", "text", "n_chars")
    deduped = (
        remove_repeated_passages(aliased)
        .where("n_removed = 0 OR n_removed < n_words")
        .withColumn("text", col("kept_text"))
    )
    if "n_chars" in docs.columns:
        deduped = deduped.withColumn(
            "n_chars", expr("if(n_removed = 0, n_chars, length(text))")
        )
    return deduped.select(*aliased.columns).toDF(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack documents, returning one row per segment with its position and token `ids`.

    Every row is packed, including duplicates and rows with a null id. Null or empty text yields only a separator.
    """
    limit_arrow_batch_size(spark)
    return plans.packing_manifest(docs, with_ids=True)


STAGES = [
    ("toxicity", reject_toxic),
    ("near_dedup", keep_one_of_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the folder's documents. Each result is written under `spark.checkpoint.dir` and read back."""
    docs = plans.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
