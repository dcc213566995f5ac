"""Stage wide CSV feeds as all-text rows bound by position.

The schema is declared, never inferred: twelve text columns bound by position,
whatever the header says. Text is kept exactly: leading spaces stay, a quoted
empty field ``""`` is an empty string and a bare empty field is null. Quoted fields may hold line breaks. A
record with another number of fields, a blank one too, fails the whole load. Each row also
gets its file name and its record's place in the file (the header is 1), and files are still
split and read in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gesso.functions.text import trim_ws
from gesso.session import stored

# Staging columns of the catalog feed (one order line per row), by position.
CATALOG_COLUMNS = (
    "category_name", "category_description", "product_name", "product_description",
    "product_price", "product_stock_quantity", "inventory_quantity", "inventory_location",
    "order_date", "order_total_amount", "shipment_date", "shipment_status",
)
# Staging columns of the people feed (a customer, a supplier and an employee per row).
PEOPLE_COLUMNS = (
    "first_name", "last_name", "email", "phone", "address",
    "supplier_name", "supplier_contact_info", "country",
    "employee_name", "employee_surname", "role", "employee_contact_info",
)
FILE_COLUMNS = ("source_file", "line_no")

_BAD = "__malformed"
# Spark reports names as in a URL, with spaces as %20; a plus sign stands for itself there.
_FILE_NAME = "url_decode(replace(_metadata.file_name, '+', '%2B'))"
# Marker that no field holds, so only a bare empty field reads as null.
_NULL_MARKER = "\u0000"


def staged_schema(columns: Sequence[str]) -> T.StructType:
    """All-text schema of a staged feed with its file name and line number."""
    return T.StructType([T.StructField(c, T.StringType()) for c in columns]
                        + [T.StructField("source_file", T.StringType()),
                           T.StructField("line_no", T.IntegerType())])


def file_names(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """The names of all files below the paths as ``source_file``, without reading them."""
    files = spark.read.format("binaryFile").load([paths] if isinstance(paths, str) else list(paths))
    return files.select(F.expr(_FILE_NAME).alias("source_file")).distinct()


def _records(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """One row per CSV record: source_file, line_no (the header is 1) and its text.

    Files are read in parallel blocks of whole lines. A line break belongs to a
    field if an odd number of quotes stands before it in its file. That is known
    within a block after counting its quotes, and across blocks once the counts
    of the earlier ones are added; only records of several lines are gathered.
    """
    place = ["__path", "__block"]
    line = F.col("value")
    lines = (spark.read.option("lineSep", "\n").text(list(paths))
             .select("value", F.expr(_FILE_NAME).alias("source_file"),
                     F.col("_metadata.file_path").alias("__path"),
                     F.col("_metadata.file_block_start").alias("__block"),
                     F.monotonically_increasing_id().alias("__at"),
                     ((F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))) % 2)
                     .alias("__odd")))
    so_far = Window.partitionBy(*place).orderBy("__at")
    # 1 where a line starts inside a field, if its block starts outside of one.
    lines = lines.withColumn("__inside", (F.sum("__odd").over(so_far) - F.col("__odd")) % 2)
    lines = stored(lines.withColumn("__n_inside", F.sum("__inside").over(so_far))
                   .withColumn("__n", F.row_number().over(so_far)))

    earlier = Window.partitionBy("__path").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (lines.groupBy(*place, "source_file")
              .agg(F.sum("__odd").alias("odd"), F.count(F.lit(1)).alias("n"),
                   F.sum("__inside").alias("n_inside"))
              .withColumn("__starts", F.coalesce(F.sum("odd").over(earlier), F.lit(0)) % 2)
              .withColumn("records", F.when(F.col("__starts") == 0, F.col("n") - F.col("n_inside"))
                          .otherwise(F.col("n_inside")))
              .withColumn("__before", F.coalesce(F.sum("records").over(earlier), F.lit(0))))
    open_end = (blocks.groupBy("__path", "source_file").agg((F.sum("odd") % 2).alias("odd"))
                .where("odd = 1").limit(1).collect())
    if open_end:
        raise ValueError(f"malformed file {open_end[0]['source_file']}: a quoted field never ends")

    numbered = (lines.join(blocks.select(*place, "__starts", "__before"), place)
                .withColumn("line_no", (F.col("__before") + F.when(
                    F.col("__starts") == 0, F.col("__n") - F.col("__n_inside"))
                    .otherwise(F.col("__n_inside"))).cast("int")))
    alone = (F.col("__inside") == F.col("__starts")) & (F.col("__odd") == 0)
    single = numbered.where(alone).select("source_file", "line_no", "value")
    parts = F.sort_array(F.collect_list(F.struct("__block", "__at", "value")))
    several = (numbered.where(~alone).groupBy("__path", "source_file", "line_no")
               .agg(F.array_join(F.transform(parts, lambda x: x["value"]), "\n").alias("value"))
               .select("source_file", "line_no", "value"))
    return single.unionByName(several).withColumn("value", F.regexp_replace("value", "\r$", ""))


def stage_csv(spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str],
              trim: bool = False) -> DataFrame:
    """Read CSV files into staged text rows with ``source_file`` and ``line_no``.

    Raises ``ValueError`` naming the first malformed record when any record has
    a field count other than ``len(columns)``, is blank or never ends. With
    ``trim`` every field loses its surrounding white space. The result is
    written to the shared folder, so later reads do not rescan the files.
    """
    schema = ", ".join(f"`{c}` string" for c in [*columns, _BAD])
    fields = F.from_csv("value", schema, {
        "multiLine": "true", "quote": '"', "escape": '"', "nullValue": _NULL_MARKER,
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
        "mode": "PERMISSIVE", "columnNameOfCorruptRecord": _BAD})
    records = _records(spark, [paths] if isinstance(paths, str) else list(dict.fromkeys(paths)))
    blank = F.col("value").rlike(r"^[\x00-\x20]*$")
    staged = stored(
        records.where("line_no > 1").withColumn("fields", fields)
        .select("fields.*", "source_file", "line_no", F.when(blank, F.col("value")).alias("__blank")))
    bad = (staged.where(F.col(_BAD).isNotNull() | F.col("__blank").isNotNull())
           .select("source_file", "line_no", _BAD, "__blank").limit(1).collect())
    if bad:
        why = "it is blank" if bad[0]["__blank"] is not None else f"wrong field count: {bad[0][_BAD]!r}"
        raise ValueError(f"malformed record {bad[0]['line_no']} in {bad[0]['source_file']}: {why}")
    values = [trim_ws(c).alias(c) if trim else F.col(c) for c in columns]
    return staged.select(*values, "source_file", "line_no")


def stage_catalog(spark: SparkSession, paths: str | Sequence[str], trim: bool = False) -> DataFrame:
    """Stage catalog feed files."""
    return stage_csv(spark, paths, CATALOG_COLUMNS, trim=trim)


def stage_people(spark: SparkSession, paths: str | Sequence[str], trim: bool = False) -> DataFrame:
    """Stage people feed files."""
    return stage_csv(spark, paths, PEOPLE_COLUMNS, trim=trim)
