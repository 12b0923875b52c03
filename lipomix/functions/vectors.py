"""Build Spark ML vectors from columns without Python UDFs."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit, struct, to_json
from pyspark.sql.types import StructType


def sparse_vector(size: Column | int, indices: Column, values: Column) -> Column:
    """Build a sparse vector of length ``size`` from ascending ``indices`` and their ``values``.

    Spark has no built-in function for this, but ``from_json`` accepts a serialized ``VectorUDT``.
    """
    vector_struct = struct(
        lit(0).alias("type"),
        lit(size).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    vector_json = to_json(struct(vector_struct.alias("vector")))
    return from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]
