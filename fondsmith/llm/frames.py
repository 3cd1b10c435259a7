"""DataFrame helpers shared by the operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fondsmith.operators.frames import lookup_join

# A hash table of this many integers takes about 150 MB.
MAX_BROADCAST_IDS = 4_000_000


def sanitize_text(column: str) -> Column:
    """Cast the column to a valid UTF-8 string, replacing null with the empty string."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `rows`."""
    existing_names = {column.lower() for column in rows.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def filter_by_ids(rows: DataFrame, id_col: str, ids: DataFrame, how: str) -> DataFrame:
    """Keep rows whose id is (`left_semi`) or is not (`left_anti`) in the `id` column of `ids`.

    Uses a broadcast join if there are few enough ids, and a shuffle join otherwise. The ids are
    counted first, so they should be cheap to read.
    """
    ids = ids.select(F.col("id").alias(id_col)).distinct()
    if ids.count() <= MAX_BROADCAST_IDS:
        return rows.join(F.broadcast(ids), rows[id_col] == ids[id_col], how)
    return lookup_join(rows, ids, id_col, how)
