"""Helpers for selecting an operator's input columns and avoiding name collisions with passthrough columns."""

from pyspark.sql import DataFrame


def select_clean_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string and invalid UTF-8 with U+FFFD."""
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        "make_valid_utf8(coalesce(string(text), '')) AS text",
    )


def alias_passthrough_columns(df: DataFrame, *keep_names: str) -> DataFrame:
    """Give every column not in `keep_names` a positional alias. `toDF(*df.columns)` restores the original names."""
    return df.toDF(
        *(
            name if name in keep_names else f"_carried{i}"
            for i, name in enumerate(df.columns)
        )
    )


def alias_document_columns(docs: DataFrame) -> DataFrame:
    """Apply `alias_passthrough_columns`, keeping `doc_id` (cast to BIGINT) and `text` (cast to STRING)."""
    df = alias_passthrough_columns(docs, "doc_id", "text")
    return df.withColumns(
        {"doc_id": df["doc_id"].cast("bigint"), "text": df["text"].cast("string")}
    )
