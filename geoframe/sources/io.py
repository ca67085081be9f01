"""Reading and writing address tables: CSV files and folders, catalog tables.

CSV is read as text with no type inference (``01`` stays ``01``), with double
quotes escaped by doubling and embedded newlines allowed. Writes keep outer
spaces and timestamps to the microsecond, so a write followed by a read gives
back the same rows.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

VERSION_PROPERTY = "geoframe.version"  # names the table behind a published view
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

READ_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "mode": "PERMISSIVE",
}

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
}


def _input_bytes(spark: SparkSession, path: str) -> int:
    """Size of a file, a folder or all that a pattern matches."""
    fs, p, _ = _fs(spark, path)
    return sum(fs.getContentSummary(found.getPath()).getLength() for found in fs.globStatus(p) or [])


def _csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of large CSV files as texts (``value``), without headers, each file read by many tasks.

    A line break inside a quoted field does not end a record. Whether a part of
    a file starts inside such a field depends on the number of quotes before it,
    so the quotes of each part are counted first; the parts that start inside one
    are few. Each part then joins its own lines to records, and records that
    cross from one part into the next are put together from their pieces.
    """
    place = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start")]
    lines = spark.read.option("lineSep", "\n").text(path).select(*place, "value")
    odd = F.sum(F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))) % 2
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    inside = lines.groupBy("file", "start").agg(odd.alias("odd")).withColumn("inside", F.sum("odd").over(before) % 2 == 1)
    # one row for each part of a file that starts inside a field
    lines = lines.join(F.broadcast(inside.filter("inside").select("file", "start", "inside")), ["file", "start"], "left")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """``piece`` is null for whole records, else the piece's place among those of its part."""
        at, open_, pending = None, False, None  # ``pending`` holds the lines of an unfinished record

        def rows(values: pa.Array, piece: int | None) -> pa.RecordBatch:
            same = [pa.array([x] * len(values), kind) for x, kind in zip((*at, piece), (pa.string(), pa.int64(), pa.int32()), strict=True)]
            return pa.RecordBatch.from_arrays([*same, values], ["file", "start", "piece", "value"])

        for batch in batches:
            files, starts = batch["file"].to_pylist(), batch["start"].to_numpy()
            cuts = [0, *(i for i in range(1, len(files)) if starts[i] != starts[i - 1] or files[i] != files[i - 1]), len(files)]
            for low, high in zip(cuts[:-1], cuts[1:], strict=True):
                if at != (files[low], int(starts[low])):
                    if pending:
                        yield rows(pa.array(["\n".join(pending)]), 0 if first else 1)
                    at = files[low], int(starts[low])
                    first = open_ = bool(batch["inside"][low].as_py())  # the record at hand began in an earlier part
                    header, pending = at[1] == 0, []
                values = batch["value"].slice(low, high - low)
                quotes = np.cumsum(pc.count_substring(values, '"').to_numpy()) + open_
                ends = np.flatnonzero(quotes % 2 == 0)  # lines that end a record
                open_ = bool(quotes[-1] % 2)
                if not len(ends):
                    pending += values.to_pylist()
                    continue
                if pending or first:
                    text = pa.array(["\n".join([*pending, *values.slice(0, ends[0] + 1).to_pylist()])])
                    if first or not header:
                        yield rows(text, 0 if first else None)
                    header = header and first
                    values, ends, pending, first = values.slice(ends[0] + 1), ends[1:] - ends[0] - 1, [], False
                whole = int(ends[-1]) + 1 if len(ends) else 0
                pending = values.slice(whole).to_pylist()
                joined = values.slice(0, whole)
                if len(ends) < whole:
                    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, *(ends + 1)], pa.int32()), joined), "\n")
                if header and len(joined):
                    joined, header = joined.slice(1), False
                yield rows(joined, None)
        if pending:
            yield rows(pa.array(["\n".join(pending)]), 0 if first else 1)

    found = lines.mapInArrow(records, "file string, start long, piece int, value string")
    pieces = found.filter(F.col("piece").isNotNull())
    order = Window.partitionBy("file").orderBy("start", "piece")  # two pieces at most for each part of a file
    pieces = pieces.withColumn("record", F.sum("piece").over(order)).groupBy("file", "record")
    crossing = pieces.agg(F.array_sort(F.collect_list(F.struct("start", "piece", "value"))).alias("p")).select(F.array_join("p.value", "\n").alias("value"))
    return found.filter(F.col("piece").isNull()).select("value").unionAll(crossing).filter("value NOT IN ('', '\r')")


def csv_scan(
    spark: SparkSession, path: str, schema=None, keep_empty: bool = False, multi_line: bool = True
) -> DataFrame:
    """Read CSV with a header row; every column is text unless ``schema`` is given.

    Empty fields and quoted empty fields both read as NULL. With
    ``keep_empty`` a quoted empty field (how ``csv_sink`` writes an empty
    string) reads back as an empty string and only an empty field is NULL, so
    a sink followed by this scan returns exactly the rows written.

    With ``multi_line`` fields may hold line breaks. Input of more than one
    partition's size is then read in parallel within each file, which needs
    quotes to stand only around fields and, doubled, inside quoted ones; all
    files must have the same columns. Turn it off for files without line breaks
    in fields.
    """
    options = READ_OPTIONS | ({"nullValue": "\u0000"} if keep_empty else {})
    reader = spark.read.options(**options).option("multiLine", multi_line)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(path)
    partition = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get("spark.sql.files.maxPartitionBytes"))
    if multi_line and _input_bytes(spark, path) > partition:
        columns = ", ".join("`{}` {}".format(f.name.replace("`", "``"), f.dataType.simpleString()) for f in df.schema)
        parsed = F.from_csv(F.regexp_replace("value", "\r$", ""), columns, options)
        df = _csv_records(spark, path).select(parsed.alias("r")).select("r.*")
    if keep_empty:
        return df
    cols = []
    for f in df.schema.fields:
        c = F.col("`{}`".format(f.name))
        if f.dataType.simpleString() == "string":
            c = F.when(c != "", c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def csv_sink(df: DataFrame, path: str) -> None:
    """Replace the folder ``path`` with CSV part files, each with a header row."""
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def csv_folders(df: DataFrame, path: str, by: str, empty: DataFrame) -> None:
    """Replace the folder ``path`` with one folder of CSV part files, ``<by>=<value>``, per value of the column ``by``.

    ``empty`` holds values of ``by`` without rows; their folders get a file with
    the header row alone. Deal the rows of ``df`` to tasks by ``by`` beforehand,
    or every task writes a file for every value.
    """
    df.write.mode("overwrite").partitionBy(by).options(**WRITE_OPTIONS).csv(path)
    quoted = lambda c: '"{}"'.format(c.replace('"', '""')) if set(c) & set(',"\r\n') else c
    header = ",".join(quoted(c) for c in df.columns if c != by)
    empty.select(by, F.lit(header).alias("value")).write.mode("append").partitionBy(by).text(path)


def read_csv_folders(spark: SparkSession, path: str, schema: StructType, by: str) -> DataFrame:
    """The rows that ``csv_folders`` wrote, with the value of each row's folder first, as a long."""
    typed = StructType([*schema.fields, StructField(by, LongType())])
    # one task for each file, since fields may hold line breaks
    read = spark.read.options(**READ_OPTIONS, nullValue="\u0000", multiLine="true").schema(typed).csv(path)
    return read.select(by, *schema.names)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is at ``path``; trouble reaching the store is an error, not an absence."""
    fs, p, _ = _fs(spark, path)
    return fs.exists(p)


def single_part(fs, folder):
    """The one CSV part file in ``folder``; none or several are an error."""
    parts = [st.getPath() for st in fs.listStatus(folder) if st.getPath().getName().endswith(".csv")]
    if len(parts) != 1:
        raise RuntimeError("expected exactly one CSV part in {}, found {}".format(folder, len(parts)))
    return parts[0]


def csv_export(df: DataFrame, path: str) -> str:
    """Publish ``df`` as exactly one CSV file at ``path`` (with header); returns ``path``.

    Rows are written to a fresh staging folder beside the target by a single
    task after a shuffle (``repartition(1)`` keeps the upstream plan parallel).
    The staging folder must hold exactly one CSV part, otherwise this raises
    and leaves the target untouched. The part then replaces the target, and
    only after that is the staging folder (with its checksum files) removed.
    This is meant for outputs small enough for one file; large results belong
    in ``csv_sink`` or a table.
    """
    spark = df.sparkSession
    staging = "{}.staging-{}".format(path.rstrip("/"), uuid.uuid4().hex)
    df.repartition(1).write.mode("errorifexists").options(**WRITE_OPTIONS).csv(staging)
    fs, staging_p, jvm = _fs(spark, staging)
    try:
        part = single_part(fs, staging_p)
    except RuntimeError:
        fs.delete(staging_p, True)
        raise
    target = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), conf)
    overwrite = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    overwrite[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context.rename(part, target, overwrite)
    # local file systems move the part's checksum file along
    fs.delete(jvm.org.apache.hadoop.fs.Path(target.getParent(), ".{}.crc".format(target.getName())), False)
    if not fs.delete(staging_p, True):
        raise RuntimeError("could not remove staging folder {}".format(staging))
    return path


def table_scan(spark: SparkSession, name: str, by_sql: bool = False) -> DataFrame:
    """Every row of the catalog table ``name``, by name or by a plain ``SELECT *``."""
    if by_sql:
        return spark.sql("SELECT * FROM {}".format(name))
    return spark.table(name)


def _replaces_tables(spark: SparkSession, name: str) -> bool:
    """Whether the catalog of table ``name`` can create or replace a table in one step."""
    parts = name.split(".")
    catalog = parts[0] if len(parts) > 2 else spark.catalog.currentCatalog()
    return catalog != "spark_catalog" or spark.conf.get("spark.sql.catalog.spark_catalog", None) is not None


_FOLDERS: dict[str, str] = {}  # data folders of the external versions that this process has made


def _drop_version(spark: SparkSession, version: str) -> None:
    """Drop one version; the catalog deletes a managed table's data, and external data go if this process made them."""
    spark.sql("DROP TABLE IF EXISTS {}".format(version))
    if version in _FOLDERS:
        fs, folder, _ = _fs(spark, _FOLDERS.pop(version))
        fs.delete(folder, True)


def _published_version(spark: SparkSession, name: str) -> str | None:
    """The version table behind ``name``, if ``table_replace`` published it."""
    properties = dict(tuple(r) for r in spark.sql("SHOW TBLPROPERTIES {}".format(name)).collect())
    return properties.get(VERSION_PROPERTY)


def _publish(spark: SparkSession, name: str, version: str) -> str | None:
    """Let ``name`` stand for the table ``version``; returns the table that is no longer in use."""
    view = "CREATE OR REPLACE VIEW {} TBLPROPERTIES ('{}' = '{}') AS SELECT * FROM {}".format(name, VERSION_PROPERTY, version, version)
    if not spark.catalog.tableExists(name):
        spark.sql(view)
        return None
    if spark.catalog.getTable(name).tableType == "VIEW":
        earlier = _published_version(spark, name)
        spark.sql(view)
        return earlier
    # a table of another origin makes room once; it comes back if the new one can't take its place
    aside = "{}_before_{}".format(name, version.rpartition("_")[2])
    spark.sql("ALTER TABLE {} RENAME TO {}".format(name, aside))
    try:
        spark.sql(view)
    except Exception:
        spark.sql("ALTER TABLE {} RENAME TO {}".format(aside, name))
        raise
    return aside


def table_replace(df: DataFrame, name: str, fmt: str = "parquet", path: str | None = None) -> DataFrame:
    """Create or replace the catalog table ``name`` with exactly the rows and columns of ``df``.

    Catalogs that can replace a table in one step do so. With others, every
    content is a table of its own, ``<name>_version_<key>``, and ``name`` is a
    view of the newest. All rows are written first; then one catalog step
    switches the view, so readers always find a complete table and a failure at
    any point leaves the old one. The replaced version is dropped afterwards. A
    table that is not such a view yet is renamed first, which leaves a moment
    without ``name``, the first time only.

    With ``path`` a version's data live in a new folder below ``path``. Spark
    does not delete the data of such tables, and this function deletes only
    folders that the same process wrote. Returns the table as read back.
    """
    spark = df.sparkSession
    if path is None and _replaces_tables(spark, name):
        df.writeTo(name).using(fmt).createOrReplace()
        return spark.table(name)
    key = uuid.uuid4().hex
    version = "{}_version_{}".format(name, key)
    folder = None if path is None else posixpath.join(path, "version-{}".format(key))
    if folder is not None:
        _FOLDERS[version] = folder
    try:
        spark.catalog.createTable(version, path=folder, source=fmt, schema=df.schema)
        df.write.insertInto(version)
        earlier = _publish(spark, name, version)
    except Exception:
        _drop_version(spark, version)
        raise
    if earlier:
        _drop_version(spark, earlier)
    return spark.table(name)
