"""Read Parquet or CSV spreadsheet exports with a declared schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from lipomix.sources.columns import require_columns

SUPPORTED_FORMATS = ("parquet", "csv")

# Maps lab sheet headers to column names. An export may use either form.
HEADER_TO_COLUMN = {
    "Sr. no.": "sr_no",
    "L-1": "l_1",
    "Qty": "qty",
    "L-2": "l_2",
    "Qty.1": "qty_1",
    "L-3": "l_3",
    "Qty.2": "qty_2",
    "Drug": "drug",
    "Unnamed: 8": "unnamed_8",
    "Qty of drug": "qty_of_drug",
    "EE (%)": "ee_pct",
    "API name": "api_name",
    "Lipid name": "lipid_name",
    "Full name": "full_name",
    "Lipid class": "lipid_class",
    "Molecular weight (g/mol)": "molecular_weight",
    "LogP": "logp",
    "Rotatable bond count": "rotatable_bond_count",
    "Hydrogen bond acceptor count": "hbond_acceptor_count",
    "Hydrogen bond donor count": "hbond_donor_count",
    "Heavy atom count": "heavy_atom_count",
    "Topological polar surface area (Å2)": "tpsa",
    "Complexity": "complexity",
    "Defined atom stereocenter count": "defined_atom_stereocenter_count",
    "Defined bond stereocenter count": "defined_bond_stereocenter_count",
    "Number of rings": "number_of_rings",
    "Formal charge": "formal_charge",
    "Number of tails": "number_of_tails",
    "Tail length mean": "tail_length_mean",
    "Tail length max": "tail_length_max",
    "Average double bonds per tail": "avg_double_bonds_per_tail",
    "Is mixture": "is_mixture",
    "Is zwitterionic": "is_zwitterionic",
    "Is cationic": "is_cationic",
    "Is anionic": "is_anionic",
}

# Cells may contain quotes, line breaks and surrounding whitespace, which must all be preserved.
CSV_OPTIONS = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "enforceSchema": False,
    "mode": "FAILFAST",
}


def read_sheet(
    spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet"
) -> DataFrame:
    """Read the sheets under ``path`` and cast them to ``schema``, ignoring extra columns.

    Spark would fill a missing column with nulls, and an import would then silently drop or blank
    every row. To prevent this, the headers of every file are validated, and a missing header
    raises an error naming the file. Headers must be spelled consistently across files.
    """
    if fmt not in SUPPORTED_FORMATS:
        raise ValueError(
            f"Unknown sheet format {fmt!r}; choose from {SUPPORTED_FORMATS}"
        )
    reader = spark.read.format(fmt).options(**(CSV_OPTIONS if fmt == "csv" else {}))
    headers = reader.load(path).columns
    column_to_header = {
        HEADER_TO_COLUMN.get(header, header): header for header in headers
    }
    if missing_columns := [
        name for name in schema.names if name not in column_to_header
    ]:
        raise ValueError(f"The sheet at {path} lacks the columns {missing_columns}")

    if fmt == "csv":
        fields = [StructField(header, StringType()) for header in headers]
    else:
        fields = [
            StructField(column_to_header[field.name], field.dataType)
            for field in schema
        ]
        require_columns(spark, path, StructType(fields))
    raw_df = (
        reader.schema(StructType(fields))
        .load(path)
        .withColumnsRenamed(HEADER_TO_COLUMN)
    )
    return raw_df.select([col(field.name).try_cast(field.dataType) for field in schema])
