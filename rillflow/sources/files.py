"""File sources: Parquet layers, JSON lines and delimited text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rillflow.session import work_root
from rillflow.sinks.files import delimited_options

CORRUPT_COLUMN = "_corrupt_record"


def parquet_scan(spark: SparkSession, path: str, view: str | None = None) -> DataFrame:
    """Read a Parquet layer and optionally name it for SQL."""
    df = spark.read.parquet(path)
    if view:
        df.createOrReplaceTempView(view)
    return df


def parquet_scan_merged(spark: SparkSession, root: str,
                        partition_types: dict[str, str] | None = None) -> DataFrame:
    """Read every run below ``root`` with the union of their schemas.

    Partition columns are discovered from the folder names; their types are
    cast as given (run labels stay text rather than being inferred as numbers).
    """
    df = (spark.read.option("mergeSchema", "true")
          .option("basePath", root).parquet(root))
    for name, dtype in (partition_types or {}).items():
        df = df.withColumn(name, F.col(name).cast(dtype))
    return df


def json_scan(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read JSON lines; the schema is inferred unless given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


EMPTY_TEXT = "\u0001empty\u0001"


def delimited_scan(spark: SparkSession, paths, schema: StructType, delimiter: str = "|",
                   encoding: str = "UTF-8",
                   timestamp_format: str = "yyyy-MM-dd HH:mm:ss") -> tuple[DataFrame, DataFrame]:
    """Read delimited text with a declared schema: ``(rows, malformed)``.

    Quoted fields may span lines.  A line whose field count does not match
    the schema is not returned as a row; it is returned in ``malformed``
    with its text so it can be counted or inspected.
    """
    # The reader tells quoted empty text from a missing field only by such a mark.
    opts = delimited_options(delimiter, timestamp_format, encoding) | {"emptyValue": EMPTY_TEXT}
    full = StructType([*schema.fields]).add(CORRUPT_COLUMN, "string")
    df = (spark.read.options(**opts).option("multiLine", "true").option("mode", "PERMISSIVE")
          .option("columnNameOfCorruptRecord", CORRUPT_COLUMN).schema(full).csv(paths))
    df = df.withColumns({f.name: F.when(F.col(f.name) == EMPTY_TEXT, "").otherwise(F.col(f.name))
                         for f in schema if f.dataType.typeName() == "string"})
    # Parse once into the shared checkpoint folder: the rows and the malformed
    # lines are then two filters over the same parsed table.
    work_root(spark)
    flagged = df.checkpoint(eager=True).withColumn("_malformed", F.col(CORRUPT_COLUMN).isNotNull())
    rows = flagged.where(~F.col("_malformed")).drop(CORRUPT_COLUMN, "_malformed")
    malformed = flagged.where(F.col("_malformed")).select(CORRUPT_COLUMN)
    return rows, malformed


def generated_scan(spark: SparkSession, rows_per_slice: int, slices: int,
                   columns: dict[str, str]) -> DataFrame:
    """Rows made from a column spec: name -> SQL expression over ``id``."""
    base = spark.range(0, rows_per_slice * slices, numPartitions=slices)
    return base.select(*[F.expr(e).alias(n) for n, e in columns.items()])
