"""Key-based deduplication, which ensures that every row of a corpus has a unique ID."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, col, max_by, struct, to_json


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Return one row per ``key``, preserving all columns.

    Rows with a null key are dropped. Among duplicates, the row with the greatest ``content_col``
    is kept. The duplicate check reads only the key column, so full rows are not shuffled when the
    keys are already unique.
    """
    valid_df = df.filter(col(key).isNotNull())
    if valid_df.groupBy(key).count().filter("count > 1").isEmpty():
        return valid_df
    row_struct = row_as_struct(df)
    max_row = max_by(
        row_struct, struct(col(content_col), to_json(row_struct).alias("row"))
    )
    return valid_df.groupBy(key).agg(max_row.alias("row")).select("row.*")


def get_document_texts(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text``, deduplicated by ID, with null texts as empty strings."""
    texts_df = documents.select(col("doc_id").cast("long"), col("text").cast("string"))
    return deduplicate_by_key(texts_df).fillna({"text": ""})


def row_as_struct(df: DataFrame) -> Column:
    """Wrap all columns in a struct to avoid name collisions with an operator's own columns."""
    return struct(*(col("`" + name.replace("`", "``") + "`") for name in df.columns))


def count_blocks(weight: Column, block_weight: int) -> Column:
    """Return the number of blocks that a group of the given weight is split into."""
    return ceil(weight / block_weight)
