"""The six input tables, with the schemas the jobs declare when reading them.

Reading with a declared schema (instead of trusting whatever the files say)
means a producer that adds or retypes a column cannot silently change a job's
result; Parquet still prunes to the columns a plan uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


DAILY_METRICS = _schema(
    ("iso_code", _S), ("continent", _S), ("location", _S), ("date", T.DateType()),
    ("population", _L), ("total_cases", _L), ("new_cases", _L), ("total_deaths", _L),
    ("new_deaths", _L), ("new_vaccinations", _L), ("reported_at", _TS),
)

PROPERTY_SALES = _schema(
    ("unique_id", _L), ("parcel_id", _S), ("land_use", _S), ("property_address", _S),
    ("sale_date", _S), ("sale_price", _L), ("legal_reference", _S), ("sold_as_vacant", _S),
    ("owner_name", _S), ("owner_address", _S), ("acreage", _D), ("tax_district", _S),
    ("land_value", _L), ("building_value", _L), ("total_value", _L), ("year_built", _I),
    ("bedrooms", _I), ("full_bath", _I), ("half_bath", _I),
)

ASSIGNMENTS = _schema(("project_id", _I), ("employee_id", _I), ("hours", _I))

ASSIGNMENT_AUDIT = _schema(
    ("audit_id", _L), ("project_id", _I), ("employee_id", _I), ("hours", _I),
    ("assigned_at", _TS),
)

ASSIGNMENT_REQUESTS = _schema(
    ("request_id", _L), ("requested_at", _TS), ("received_at", _TS), ("project_id", _I),
    ("employee_id", _I), ("hours", _I),
)

ASSIGNMENT_INSERTS = _schema(
    ("statement_id", _L), ("row_no", _I), ("submitted_at", _TS), ("project_id", _I),
    ("employee_id", _I), ("hours", _I),
)

SCHEMAS: dict[str, T.StructType] = {
    "daily_metrics": DAILY_METRICS,
    "property_sales": PROPERTY_SALES,
    "assignments": ASSIGNMENTS,
    "assignment_audit": ASSIGNMENT_AUDIT,
    "assignment_requests": ASSIGNMENT_REQUESTS,
    "assignment_inserts": ASSIGNMENT_INSERTS,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema, appended batches included."""
    return (spark.read.schema(SCHEMAS[name]).option("recursiveFileLookup", "true")
            .parquet(table_path(base_dir, name)))


def read_table_with_extras(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` with all its columns: declared ones by their type, others as they are.

    Columns keep the order that they have in the files; declared ones that the
    files lack come last, as NULL.
    """
    found = spark.read.option("recursiveFileLookup", "true").parquet(table_path(base_dir, name))
    declared = {f.name: f.dataType for f in SCHEMAS[name]}
    columns = [F.col(c).cast(declared[c]).alias(c) if c in declared else F.col(f"`{c}`") for c in found.columns]
    missing = [F.lit(None).cast(t).alias(c) for c, t in declared.items() if c not in found.columns]
    return found.select(*columns, *missing)


def read_table_stream(spark: SparkSession, path: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of Parquet files for table ``name`` as a file stream."""
    reader = spark.readStream.schema(SCHEMAS[name]).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)
