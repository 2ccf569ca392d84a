"""Raw batch files: routing by name, choosing the newest batch, reading and writing batches.

A *batch* is the set of records one fetch run of one portal stored, named
``<portal>_batch_<yyyyMMdd_HHmm>.json``. The listing of the batch folder
(``batch_files``) is a small manifest; the records themselves
(``raw_postings``) are the large table.
"""

from __future__ import annotations

from itertools import chain
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from jobtide.functions.json import is_json_array
from jobtide.sources.tables import PORTALS

# Routing order: the longer prefix must be tested before the shorter one it contains.
ROUTING_PREFIXES = (
    "jobspy_linkedin",
    "linkedin",
    "jobspy",
    "computrabajo",
    "multitrabajos",
    "jooble",
    "encuentra_empleo",
    "coresignal",
)


def portal_of(file_name: Column) -> Column:
    """Portal of a batch file from its name prefix, ignoring case; null for unknown prefixes."""
    low = F.lower(file_name)
    out = F.when(F.lit(False), F.lit(None).cast("string"))
    for prefix in ROUTING_PREFIXES:
        out = out.when(low.startswith(prefix), F.lit(prefix))
    return out


def batch_stamp(file_name: Column) -> Column:
    """The ``yyyyMMdd_HHmm`` stamp after ``_batch_`` as a UTC timestamp; null if absent or invalid."""
    raw = F.regexp_extract(F.lower(file_name), r"_batch_([0-9]{8}_[0-9]{4})", 1)
    return F.when(raw != "", F.try_to_timestamp(F.concat(raw, F.lit("Z")), F.lit("yyyyMMdd_HHmmX")))


def route_batch_files(files: DataFrame) -> DataFrame:
    """Label each listed file with its portal; files of unknown prefix are dropped."""
    return (
        files.select(
            "file_name",
            portal_of(F.col("file_name")).alias("portal"),
            batch_stamp(F.col("file_name")).alias("batch_stamp"),
            "mtime",
            "n_bytes",
        )
        .where(F.col("portal").isNotNull())
    )


def latest_batch_by_mtime(routed: DataFrame) -> DataFrame:
    """Per portal, every file at the portal's largest mtime (ties all kept).

    Empty and zero-byte files count like any other, so a newest empty file
    hides older ones. Done as an aggregate and a join rather than a window,
    so a portal with many files is never sorted in one task.
    """
    newest = routed.groupBy("portal").agg(F.max("mtime").alias("mtime"))
    return routed.join(newest, ["portal", "mtime"], "left_semi").select("portal", "file_name", "mtime")


def latest_batch_by_name(files: DataFrame, portals=PORTALS) -> DataFrame:
    """Per portal, the file whose name sorts last, with an exact, case-sensitive name pattern."""
    portal = F.when(F.lit(False), F.lit(None).cast("string"))
    for p in portals:
        portal = portal.when(F.col("file_name").rlike("^" + p + r"_batch_.*\.json$"), F.lit(p))
    return (
        files.select(portal.alias("portal"), "file_name")
        .where(F.col("portal").isNotNull())
        .groupBy("portal")
        .agg(F.max("file_name").alias("file_name"))
    )


def records_of_files(records: DataFrame, chosen: DataFrame, require_files: bool = False) -> DataFrame:
    """Records whose ``batch_file`` is among the ``chosen`` files, stamped with the file's portal.

    The chosen files are the newest of each portal, so a few names. They are pushed into the
    record scan as a literal ``IN`` filter, so that Parquet row groups of other files are skipped.
    """
    names = {r.file_name: r.portal for r in chosen.select("file_name", "portal").collect()}
    if require_files and not names:
        raise ValueError("no batch file matches a known portal prefix")
    portal = F.element_at(F.create_map(*map(F.lit, chain(*names.items()))), F.col("batch_file")) if names else F.lit(None).cast("string")
    return records.where(F.col("batch_file").isin(list(names))).withColumn("portal", portal)


def read_latest_records(records: DataFrame, files: DataFrame) -> DataFrame:
    """Raw records of the newest batch file of each portal (by mtime).

    Fails when no listed file belongs to a known portal at all, since the run
    would otherwise silently produce an empty table.
    """
    chosen = latest_batch_by_mtime(route_batch_files(files))
    out = records_of_files(records, chosen, require_files=True)
    rest = [c for c in records.columns if c not in ("record_id", "portal", "batch_file", "row_ord")]
    return out.select("record_id", "portal", "batch_file", "row_ord", *rest)


def batch_history(records: DataFrame, files: DataFrame) -> DataFrame:
    """Every record of every routed batch, with its batch stamp and the file's 1-based rank by name."""
    routed = route_batch_files(files)
    seq = routed.select(
        F.col("file_name").alias("batch_file"),
        "portal",
        "batch_stamp",
        F.row_number().over(Window.partitionBy("portal").orderBy("file_name")).cast("int").alias("batch_seq"),
    )
    return records.join(seq, "batch_file").select(
        "record_id", "portal", "batch_file", "batch_stamp", "batch_seq", "row_ord"
    )


def write_raw_batch(records: DataFrame, root: str, portal: str, stamp: str) -> str:
    """Store one run's records under ``root/portal=<portal>/batch_stamp=<stamp>`` as JSON lines.

    ``row_ord`` travels with the records, so the order survives a split into
    many part files. Writing the same batch again replaces it and leaves other
    batches alone. Returns the batch folder.
    """
    (
        records.withColumn("portal", F.lit(portal))
        .withColumn("batch_stamp", F.lit(stamp))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("portal", "batch_stamp")
        .json(root)
    )
    return f"{root.rstrip('/')}/portal={portal}/batch_stamp={stamp}"


def read_raw_batch(spark: SparkSession, folder: str, schema) -> DataFrame:
    """Read a batch written by :func:`write_raw_batch` with an explicit schema.

    A batch of no records leaves no folder behind; it reads back as an empty
    frame of the same schema.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).json(folder)


def scan_json_batches(spark: SparkSession, folder: str, record_schema: str) -> DataFrame:
    """Records of a folder of JSON batch files: file_name, pos (in the file's array, from 0), status, and the record's fields.

    Records have the status ``ok``. A file without any gives one row without a position:
    ``empty`` if it has no content or an empty array, ``broken`` if it is no valid JSON array, such as
    one cut off in the middle. Other files are not affected. A folder without files is an error.

    An array can't be split, so a file is read by one task; a large folder has many of them.
    """
    raw = spark.read.text(folder, wholetext=True)
    # Spark's readers skip files of no length, so those are only known from the listing.
    names = [(unquote(path.rsplit("/", 1)[1]),) for path in raw.inputFiles()]
    if not names:
        raise FileNotFoundError(f"no batch file in {folder}")
    files = spark.createDataFrame(names, "file_name string")
    valid = F.when(is_json_array(F.col("value")), F.from_json("value", "array<string>"))
    read = raw.select(F.col("_metadata.file_name").alias("file_name"), F.lit(True).alias("has_text"), "value").withColumn("items", valid)
    read = read.select("file_name", "has_text", "items", (F.btrim("value", F.lit(" \t\r\n")) == "").alias("is_blank"))
    no_record = F.coalesce("is_blank", F.lit(True)) | (F.size("items") == 0)
    status = F.when(F.size("items") > 0, "ok").when(no_record, "empty").otherwise("broken")
    rows = files.join(read, "file_name", "left").select("file_name", status.alias("status"), F.posexplode_outer("items").alias("pos", "item"))
    record = F.from_json("item", record_schema).alias("r")
    return rows.select("file_name", F.col("pos").cast("long").alias("pos"), "status", record).select("file_name", "pos", "status", "r.*")


def broken_files(scanned: DataFrame) -> DataFrame:
    """Names of the files of a scan that could not be read."""
    return scanned.where("status = 'broken'").select("file_name")
