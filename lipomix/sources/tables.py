"""Input tables, stored as one Parquet dataset per table name in a data directory."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lipomix import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the laboratory's tables with its declared schema."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(
        table_path(data_dir, name)
    )


def load_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [load_table(spark, data_dir, name) for name in names]


def create_local_table(
    spark: SparkSession, rows: list[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows, with size statistics known to the optimizer."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def add_missing_columns(
    df: DataFrame, schema: StructType, columns: Iterable[str] | None = None
) -> DataFrame:
    """Add any ``columns`` of ``schema`` (default: all) missing from ``df`` as typed nulls."""
    missing = [name for name in (columns or schema.names) if name not in df.columns]
    return df.withColumns(
        {name: lit(None).cast(schema[name].dataType) for name in missing}
    )


def get_max_id(df: DataFrame, id_column: str) -> int:
    """Return the maximum ID, used as the offset for new IDs, or 0 for an empty table."""
    return df.agg(coalesce(F.max(id_column), lit(0))).first()[0]
