"""Reading the delivered CSV feed files and loading the raw product table.

A delivery is a gzip CSV file with one header line, fields quoted with ``"`` where needed
(inner quotes doubled) and NULL written as an empty field. Every column is read as text by a
declared schema (never inferred); empty values, quoted or not, and the token ``NULL`` become
NULL afterwards, because Spark's reader keeps a quoted empty field as ``''``.

Files are addressed relative to a delivery root (``<root>/incoming/catalog/dt=.../x.csv.gz``)
on any Hadoop file system; ``feed_file`` / ``source_file`` carry that relative path.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skuline.functions.cleaning import WHOLE_NUMBER_PATTERN, whole_number_decimal
from skuline.plans.staging import RAW_COLUMNS
from skuline.session import STORED_COMPRESSION, new_run_dir
from skuline.sources.tables import ensure_layers, new_version_path, publish_table, register_table, warehouse_dir

FEED_COLUMNS = [*RAW_COLUMNS, "feed_file"]
FEED_CSV_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in FEED_COLUMNS])
CORRUPT = "_corrupt_record"
# Text read as NULL besides the empty field.
NULL_TOKEN = "NULL"
# Delivered feed files end like this; other objects (partial uploads, temp files) are skipped.
FEED_FILE_SUFFIX = ".csv.gz"


def _null_rules(c: Column) -> Column:
    return F.when((c != F.lit("")) & (c != F.lit(NULL_TOKEN)), c)


def _path_part(uri: str) -> str:
    """The path of a URI or plain path, without scheme and authority."""
    m = re.match(r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?(/.*)$", uri)
    return m.group(2) if m else uri


def relative_path(path_col: Column, root: str) -> Column:
    """A read file's path relative to ``root`` (scheme and authority ignored)."""
    prefix = re.escape(_path_part(root).rstrip("/") + "/")
    return F.regexp_replace(path_col, "^.*?" + prefix, "")


def read_feed_csv(
    spark: SparkSession,
    root: str,
    path_regex: str | None = None,
    only: Column | None = None,
    with_corrupt: bool = False,
) -> DataFrame:
    """Read the delivered CSV files under ``root`` as raw text.

    ``path_regex`` (matched against the whole relative path) and ``only`` (a predicate on the
    relative path column ``source_file``) select files. Both are filters on file metadata,
    which Spark applies while listing, so files they exclude are never opened and no path
    list passes through the driver.

    Output: the 15 feed columns after the NULL rules, plus ``source_file`` (the relative path
    actually read) and, with ``with_corrupt``, the ``_corrupt_record`` of malformed lines.
    """
    schema = FEED_CSV_SCHEMA
    if with_corrupt:
        schema = T.StructType([*FEED_CSV_SCHEMA.fields, T.StructField(CORRUPT, T.StringType())])
    reader = (
        spark.read.schema(schema)
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", "true")
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", "true")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", f"*{FEED_FILE_SUFFIX}")
    )
    if with_corrupt:
        reader = reader.option("columnNameOfCorruptRecord", CORRUPT)
    raw = reader.csv(root)
    source = relative_path(F.col("_metadata.file_path"), root)
    if path_regex:
        raw = raw.where(source.rlike(f"^(?:{path_regex})$"))
    if only is not None:
        raw = raw.where(only)
    return raw.select(
        *[_null_rules(F.col(c)).alias(c) for c in FEED_COLUMNS],
        source.alias("source_file"),
        *([F.col(CORRUPT)] if with_corrupt else []),
    )


def _file_is(files: Sequence[str], root: str) -> Column:
    return relative_path(F.col("_metadata.file_path"), root).isin(list(files))


def reject_reason() -> Column:
    """Why a read line is rejected (NULL when it is accepted)."""
    return (
        F.when(F.col(CORRUPT).isNotNull(), F.lit("malformed line"))
        .when(~F.coalesce(F.col("index").rlike(WHOLE_NUMBER_PATTERN), F.lit(False)), F.lit("index is not a whole number"))
    )


def split_raw_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted raw rows, rejected lines with file and reason) from :func:`read_feed_csv` output."""
    tagged = lines.withColumn("reject_reason", reject_reason())
    good = tagged.where(F.col("reject_reason").isNull()).select(
        whole_number_decimal("index").alias("index"), *RAW_COLUMNS[1:], "source_file"
    )
    bad = tagged.where(F.col("reject_reason").isNotNull()).select(
        F.col("source_file").alias("file"), "reject_reason", *FEED_COLUMNS, F.col(CORRUPT).alias("raw_line")
    )
    return good, bad


def _landed(lines: DataFrame) -> DataFrame:
    """Parsed lines as Parquet in the shared work folder, so that each delivered file is read only once
    and a lost executor takes nothing with it."""
    path = new_run_dir(lines.sparkSession, "landed-lines")
    lines.write.parquet(path)
    return lines.sparkSession.read.schema(lines.schema).parquet(path)


def _write_divided(rows: DataFrame, column: str, path: str) -> None:
    """Write rows as Parquet into a folder for each value of ``column``, which has very few values.

    Each task keeps a file open for every value, so it does not have to sort its rows first.
    """
    conf, setting = rows.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(setting)
    conf.set(setting, "4")
    try:
        rows.write.option("compression", STORED_COMPRESSION).partitionBy(column).parquet(path)
    finally:
        conf.set(setting, before)


def lines_of_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Lines of the delivered files that ``files`` names in ``source_file``, once each, with its other columns.

    These few rows go to every task. So the lines stay where they are, and no task has to take in all lines of a long file.
    """
    return lines.join(F.broadcast(files), "source_file")


def delivered_files(spark: SparkSession, root: str) -> DataFrame:
    """``source_file`` of every delivered file under ``root``, from the listing alone; no file is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", f"*{FEED_FILE_SUFFIX}").load(root)
    return files.select(relative_path(F.col("path"), root).alias("source_file"))


def reload_raw_table(spark: SparkSession, root: str, files: Sequence[str] | None = None) -> DataFrame | None:
    """Full reload of ``staging.raw_products`` from delivered files, skipping bad lines.

    Creates the layer databases if absent. Lines whose index is not a whole number, and
    malformed lines, go to ``staging.raw_products_rejects`` with their file and reason. Each file is read
    once and its accepted lines are written once, in the place where the table then finds them. The raw
    table is replaced only after the new version is fully written; with no input file there
    is no load and ``None`` is returned. ``files`` limits the load to those relative paths.
    """
    ensure_layers(spark)
    only = _file_is(files, root) if files is not None else None
    lines = read_feed_csv(spark, root, only=only, with_corrupt=True).withColumn("reject_reason", reject_reason())
    accepted = F.col("reject_reason").isNull()
    path = new_version_path(spark, "staging", "raw_products")
    # a rejected line also keeps its index as text, its file and its raw form
    kept_apart = {"delivered_index": "index", "file": "source_file", "feed_file": "feed_file", "raw_line": CORRUPT}
    stored = lines.select(
        F.when(accepted, whole_number_decimal("index")).alias("index"), *RAW_COLUMNS[1:], "reject_reason",
        *[F.when(~accepted, F.col(c)).alias(name) for name, c in kept_apart.items()], accepted.alias("accepted"),
    )
    _write_divided(stored, "accepted", path)
    stored = spark.read.schema(stored.schema).parquet(path)
    if stored.isEmpty():
        return None
    rejects = stored.where(~F.col("accepted")).withColumn("index", F.col("delivered_index"))
    publish_table(rejects.select("file", "reject_reason", *FEED_COLUMNS, "raw_line"), "staging", "raw_products_rejects")
    return register_table(spark, "staging", "raw_products", f"{path}/accepted=true", schema=stored.select(*RAW_COLUMNS).schema)


def quarantined_lines(spark: SparkSession) -> DataFrame:
    """The lines that the last reload kept out of the raw table, each with its file and reason, as they were delivered."""
    rejects = spark.table("staging.raw_products_rejects")
    return rejects.select(F.col("file").alias("source_file"), F.col("reject_reason").alias("reason"), *RAW_COLUMNS)


def contract_checked_load(spark: SparkSession, root: str, agreed: Sequence[str] = RAW_COLUMNS, most_columns: int = 64) -> DataFrame | None:
    """Full reload of ``staging.raw_products`` from files whose headers drift.

    Columns are found by the names in each file's header, in any order; columns that nobody agreed on are ignored.
    A file without one of the ``agreed`` columns is refused whole and reported in ``staging.raw_products_refused_files``
    with what it lacks; the others load. Rejected lines of accepted files go to ``staging.raw_products_rejects``.
    Every header is checked before a table changes. Fields after the first ``most_columns`` of a line are not seen,
    so an agreed column out there counts as missing. Without an accepted file there is no load and ``None`` is returned.
    """
    ensure_layers(spark)
    fields = [f"field_{i}" for i in range(most_columns)]
    raw = (
        spark.read.schema(", ".join(f"{f} string" for f in fields))
        .options(header="false", quote='"', escape='"', multiLine="true", recursiveFileLookup="true", pathGlobFilter=f"*{FEED_FILE_SUFFIX}")
        .csv(root)
    )
    # one task reads a file from its start to its end, so the header has the lowest number
    lines = _landed(raw.select(relative_path(F.col("_metadata.file_path"), root).alias("source_file"), F.monotonically_increasing_id().alias("line"), F.array(*fields).alias("fields")))
    headers = lines.groupBy("source_file").agg(F.min("line").alias("header_line"), F.min_by("fields", "line").alias("header"))
    headers = headers.withColumn("missing_columns", F.array_except(F.array(*[F.lit(c) for c in agreed]), "header"))
    accepted = headers.where(F.size("missing_columns") == 0).select("source_file", "header_line", "header")
    none_accepted = accepted.isEmpty()
    publish_table(headers.where(F.size("missing_columns") > 0).select("source_file", "missing_columns"), "staging", "raw_products_refused_files")
    if none_accepted:
        return None
    named = lines_of_files(lines, accepted).where(F.col("line") > F.col("header_line")).select(
        *[_null_rules(F.get("fields", (F.array_position("header", F.lit(c)) - 1).cast("int"))).alias(c) for c in agreed],
        F.col("source_file").alias("feed_file"), "source_file", F.lit(None).cast("string").alias(CORRUPT),
    )
    good, bad = split_raw_lines(named)
    publish_table(bad, "staging", "raw_products_rejects")
    return publish_table(good.drop("source_file"), "staging", "raw_products")


def listed_files_load(spark: SparkSession, root: str, listing: DataFrame, first_day, last_day) -> DataFrame | None:
    """Load the delivered files named in a file listing for a range of feed days.

    Distinct ``file_path`` values with ``feed_date`` in [first_day, last_day] ending in
    ``.csv.gz`` are loaded once each; listed paths with no file are skipped, and files not on
    the list are not read. The key list covers one range of days, so it stays small.
    """
    wanted = (
        listing.where(F.col("feed_date").between(F.lit(first_day), F.lit(last_day)) & F.col("file_path").endswith(FEED_FILE_SUFFIX))
        .select("file_path")
        .distinct()
    )
    keys = sorted(r["file_path"] for r in wanted.collect())
    return reload_raw_table(spark, root, keys)


def strict_append(spark: SparkSession, root: str, files: Sequence[str] | None = None, table_path: str | None = None) -> DataFrame:
    """Append delivered files to a raw table where one bad line rejects its whole file.

    Every file is one load: it is appended entirely or not at all. Files already present in
    the table (by ``source_file``) are skipped, so rerunning the same files adds nothing. All
    accepted files are appended by one distributed write, which commits as a whole. The table
    lives at ``table_path`` (default: under the work folder) and is registered as
    ``staging.raw_products_appended``; a ledger of loaded and rejected files is appended to
    ``<table_path>_ledger``.
    """
    ensure_layers(spark)
    path = table_path or f"{warehouse_dir(spark)}/staging.db/raw_products_appended"
    raw_schema = T.StructType(
        [T.StructField("index", T.DecimalType(38, 0))]
        + [T.StructField(c, T.StringType()) for c in RAW_COLUMNS[1:]]
        + [T.StructField("source_file", T.StringType())]
    )
    try:
        loaded = spark.read.schema(raw_schema).parquet(path).select("source_file").distinct()
    except AnalysisException:  # the table does not exist yet
        loaded = None
    only = None
    if files is not None or loaded is not None:
        # only files new to the table are opened; their names are a part of the listing that Spark keeps on the driver anyway
        wanted = delivered_files(spark, root)
        if files is not None:
            wanted = wanted.where(F.col("source_file").isin(list(files)))
        if loaded is not None:
            wanted = wanted.join(loaded, "source_file", "left_anti")
        only = _file_is([r["source_file"] for r in wanted.collect()], root)
    lines = _landed(read_feed_csv(spark, root, only=only, with_corrupt=True).withColumn("reject_reason", reject_reason()))
    verdict = lines.groupBy("source_file").agg(F.count_if(F.col("reject_reason").isNotNull()).alias("bad_lines"))
    accepted = verdict.where(F.col("bad_lines") == 0).select("source_file")
    rows = lines_of_files(lines, accepted).select(
        whole_number_decimal("index").alias("index"), *RAW_COLUMNS[1:], "source_file"
    )
    rows.write.mode("append").parquet(path)
    verdict.select(
        "source_file", "bad_lines", F.when(F.col("bad_lines") == 0, "appended").otherwise("rejected").alias("outcome"),
        F.current_timestamp().alias("loaded_at"),
    ).write.mode("append").parquet(f"{path}_ledger")
    return register_table(spark, "staging", "raw_products_appended", path, schema=raw_schema)


def csv_feed_scan(spark: SparkSession, root: str) -> DataFrame:
    """All delivered lines as the 15 text columns of the feed, NULL rules applied."""
    return read_feed_csv(spark, root).select(*FEED_COLUMNS)


def feed_file_pattern_scan(spark: SparkSession, root: str, path_regex: str) -> DataFrame:
    """Lines of the delivered files whose relative path matches ``path_regex`` (whole path).

    ``feed_file`` is the path actually read; other files are never opened.
    """
    lines = read_feed_csv(spark, root, path_regex=path_regex)
    return lines.select(*RAW_COLUMNS, F.col("source_file").alias("feed_file"))


def convert_to_parquet(spark: SparkSession, root: str, out_path: str, days: Sequence[str] | None = None) -> DataFrame:
    """Convert deliveries once into Parquet partitioned by ``delivery_date``.

    With ``days`` only those delivery days are read and only their partitions replaced
    (dynamic partition overwrite); other days stay untouched.
    """
    regex = None
    if days:
        regex = ".*/dt=(?:" + "|".join(re.escape(d) for d in days) + ")/[^/]*"
    lines = read_feed_csv(spark, root, path_regex=regex).select(*FEED_COLUMNS)
    day = F.regexp_extract("feed_file", r"dt=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1).try_cast("date")
    (
        lines.withColumn("delivery_date", day)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("delivery_date")
        .parquet(out_path)
    )
    return spark.read.parquet(out_path).select(*FEED_COLUMNS, "delivery_date")
