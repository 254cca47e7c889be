"""Reading and writing tables as CSV files with a header.

Files follow RFC 4180: a quote inside quoted text is doubled, an empty field is null. Readers take one
file, a list of files or a folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countml.sources.tables import feature_array

_QUOTING = {"header": True, "quote": '"', "escape": '"'}
_BAD_LINE = "_bad_line"


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` into a new folder of CSV files; text keeps its spaces, doubles all their digits."""
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.options(**_QUOTING, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)


def read_count_csv(spark: SparkSession, paths: str | list[str], n_features: int = 93,
                   labelled: bool = True) -> tuple[DataFrame, DataFrame]:
    """Count rows of CSV files: ``id, features, label``, and the lines set aside.

    A line is set aside, with its fields as text, when its id or a count is missing or no whole number,
    or when it has too few or too many fields. Spark compares every file's header with the expected
    names and stops the job where they differ. Labels may hold line breaks, so a file is one task's work.
    """
    feats = [f"feat_{i}" for i in range(1, n_features + 1)]
    fields = ["id", *feats, *(["target"] if labelled else [])]
    lines = (spark.read.options(**_QUOTING, multiLine=True, enforceSchema=False, recursiveFileLookup=True,
                                columnNameOfCorruptRecord=_BAD_LINE)
             .schema(", ".join(f"`{c}` STRING" for c in [*fields, _BAD_LINE])).csv(paths))
    numbers = F.array("id", *feats)
    usable = F.col(_BAD_LINE).isNull() & F.forall(
        numbers, lambda x: F.coalesce(x.rlike("^-?[0-9]{1,18}$"), F.lit(False)))
    label = F.nullif(F.col("target"), F.lit("")) if labelled else F.lit(None).cast("string")
    checked = lines.withColumn("_usable", usable)
    rows = checked.filter("_usable").select(
        F.col("id").cast("long").alias("id"), feature_array(feats).alias("features"), label.alias("label"))
    return rows, checked.filter("NOT _usable").select(*fields)


def _decoded(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def _file_headers(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """``path, model, header`` of every file.

    The model is the ``model=NAME`` folder that holds the file, as partitioned writers lay it out, else
    the file's own name without ``.csv``.
    """
    lines = spark.read.option("recursiveFileLookup", True).text(paths).select(
        F.col("_metadata.file_path").alias("file"), "value", F.monotonically_increasing_id().alias("line"))
    first = lines.groupBy("file").agg(F.min_by("value", "line").alias("header"))
    path = _decoded(F.col("file"))
    folder = F.regexp_extract(path, r"/model=([^/]*)/[^/]*$", 1)
    own = F.regexp_extract(path, r"([^/]*?)(\.csv)?$", 1)
    return first.select(path.alias("path"), F.when(folder != "", _decoded(folder)).otherwise(own).alias("model"),
                        F.regexp_replace("header", r'["\r\x{FEFF}]', "").alias("header"))


def read_prediction_csv(spark: SparkSession, paths: str | list[str], classes: list[str]
                        ) -> tuple[DataFrame, DataFrame]:
    """Prediction files, one model each, as one table ``model, id, <classes>``, and the rejected files.

    A file whose header is not ``id`` and the classes in their order is rejected whole; the second
    table lists it as ``path, model, header``. The driver holds one row per file, as it does to plan a scan.
    """
    headers = _file_headers(spark, paths).collect()
    wanted = ",".join(["id", *classes])
    columns = "path STRING, model STRING, header STRING"
    rejected = spark.createDataFrame([h for h in headers if h["header"] != wanted], columns)
    accepted = [h for h in headers if h["header"] == wanted]
    schema = ", ".join(["id LONG", *(f"`{c}` DOUBLE" for c in classes)])
    if not accepted:
        return spark.createDataFrame([], f"model STRING, {schema}"), rejected
    rows = (spark.read.options(**_QUOTING, recursiveFileLookup=True).schema(schema).csv([h["path"] for h in accepted])
            .withColumn("path", _decoded(F.col("_metadata.file_path"))))
    models = spark.createDataFrame(accepted, columns).select("path", "model")
    return rows.join(F.broadcast(models), "path").select("model", "id", *classes), rejected  # one row per file
