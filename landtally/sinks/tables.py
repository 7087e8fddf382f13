"""Write job outputs as Parquet tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from landtally.sources.tables import table_path


def write_table(
    df: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as the table ``name`` in ``folder``, in overwrite mode, and read it back."""
    path = table_path(folder, name)
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
