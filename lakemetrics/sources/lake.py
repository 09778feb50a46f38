"""The Parquet lake: ``ROOT/year=YYYY/month=MM/day=DD/app=NAME/*.parquet``.

Readers always pass an explicit schema so folder values stay text ('0815' is
not 815, '03' is not 3).  Writers use Spark's partitioned writer with dynamic
partition overwrite: a job rewrites exactly the (day, app) partitions it
touches.  Range data is upserted: the touched partitions are read, rows the new
data replaces are removed with an anti join, and the union is written back, so
rows of other slices in the same partition survive.  One writer per root.
"""

from __future__ import annotations

import csv
import io
import re
from functools import cache, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lakemetrics.functions import times as T
from lakemetrics.schema import LAKE, LAKE_COLUMNS, PARTITION_COLUMNS, RECORD, RECORD_COLUMNS
from lakemetrics.session import configure, shuffle_tasks, work_dir

CODECS = ("snappy", "gzip", "lz4", "zstd", "none", "uncompressed")
DEFAULT_ROW_GROUP_BYTES = 128 * 1024 * 1024
# Upper bound on rows per written file (a few hundred MB of records).
MAX_RECORDS_PER_FILE = 5_000_000
POINT_KEY = ["app", "metric_name", "labels", "timestamp"]
# Glob of the folders of the lake layout.
PARTITION_GLOB = "year=*/month=*/day=*/app=*"


def _fs_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def _fs_glob(spark: SparkSession, pattern: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(p)
    return [str(s.getPath().toString()) for s in (found or [])]


def read_lake(spark: SparkSession, root: str) -> DataFrame:
    """All rows of a partitioned lake, folder keys as text.  An absent root is
    an empty lake."""
    if not _fs_exists(spark, root):
        return spark.createDataFrame([], LAKE)
    return _read_folders(spark, root, root)


def _read_folders(spark: SparkSession, root: str, *folders: str) -> DataFrame:
    """Rows of some folders of a lake.  An empty app name is stored like a missing
    one, and reads back as the empty text that it was."""
    rows = spark.read.schema(LAKE).option("basePath", root).parquet(*folders)
    return rows.withColumn("app", F.coalesce("app", F.lit(""))).select(*LAKE_COLUMNS)


def _day_folder(root: str, key) -> str:
    return "{}/year={}/month={}/day={}".format(root.rstrip("/"), *key)


def read_days(spark: SparkSession, root: str, days) -> DataFrame:
    """Rows of the given (year, month, day) folders, as texts, as far as they exist.  No
    other folder is listed."""
    folders = [f for f in (_day_folder(root, key) for key in days) if _fs_exists(spark, f)]
    return _read_folders(spark, root, *folders) if folders else spark.createDataFrame([], LAKE)


def _folder_texts(n: int, width: int) -> list[str]:
    """Folder spellings of a number: zero-padded first, then unpadded."""
    padded = str(n).zfill(width)
    return [padded] if padded == str(n) else [padded, str(n)]


def day_folders(spark: SparkSession, root: str, start, end) -> list[str]:
    """Existing ``year=/month=/day=`` folders of ``root`` for the days
    ``[start, end]``.  The candidates are built from the parameters (folder numbers
    padded or not), so no other day is ever listed, however large the lake is."""
    import datetime as dt

    d0, d1 = T.to_date(start), T.to_date(end)
    root = root.rstrip("/")
    found = []
    d = d0
    while d <= d1:
        for mm in _folder_texts(d.month, 2):
            for dd in _folder_texts(d.day, 2):
                path = f"{root}/year={d.year}/month={mm}/day={dd}"
                if _fs_exists(spark, path):
                    found.append(path)
        d += dt.timedelta(days=1)
    return found


def _folder_pattern(app: str) -> str:
    """Wildcard for the folder names of an app: any sign may be written as its hex code."""

    def spellings(sign):
        plain = [sign if sign.isalnum() else f"\\{sign}"] * (sign != "/")
        codes = [f"%{ord(sign):02X}", f"%{ord(sign):02x}"] if ord(sign) < 256 else []
        return "{" + ",".join(plain + codes) + "}"

    return "".join(map(spellings, app)) or "{,__HIVE_DEFAULT_PARTITION__}"


def _app_folders(spark: SparkSession, day: str, apps) -> list[str]:
    """Folders of the chosen apps in a day's folder, as paths for Spark, which takes them for wildcards."""
    found = _fs_glob(spark, f"{day}/app={{{','.join(_folder_pattern(a) for a in apps if a is not None)}}}")
    names = [path.rsplit("/", 1)[1] for path in found]
    return [f"{day}/" + re.sub(r"[{}\[\]*?\\]", r"\\\g<0>", name) for name in names]


def scan_lake(spark: SparkSession, roots, start, end, apps) -> DataFrame:
    """Rows of the chosen folder days ``[start, end]`` and app folders of one
    or more lake roots.  Only the folders of these apps on these days are listed and
    opened; folder values stay text ('0815' is not 815).  No matching folder gives an empty frame."""
    roots = [roots] if isinstance(roots, str) else list(roots)
    apps = list(apps)
    frames = []
    for root in roots:
        folders = [f for day in day_folders(spark, root, start, end) for f in _app_folders(spark, day, apps)]
        if folders:
            frames.append(_read_folders(spark, root, *folders).where(F.col("app").isin(apps)))
    if not frames:
        return spark.createDataFrame([], LAKE)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def lake_roots(spark: SparkSession, parent: str) -> list[str]:
    """Lake roots directly below ``parent``: folders holding ``year=`` folders."""
    return sorted({p.rsplit("/year=", 1)[0] for p in _fs_glob(spark, f"{parent.rstrip('/')}/*/year=*")})


def write_encoded(records: DataFrame, root: str, compression: str = "snappy",
                  row_group_bytes: int = DEFAULT_ROW_GROUP_BYTES, mode: str = "overwrite",
                  max_records_per_file: int = MAX_RECORDS_PER_FILE) -> None:
    """Write lake rows partitioned by day and app with a chosen codec and
    row-group size; timestamps are stored as milliseconds.

    Rows are range-partitioned on (day, app, metric, time): each (day, app)
    folder is written by the few tasks whose key range covers it, so it gets
    few files, while a very busy proxy's day is split over several tasks
    instead of landing in one.  Files are capped at ``max_records_per_file``.

    The folders are counted first, so ``records`` should be cheap to read again."""
    if compression not in CODECS:
        raise ValueError(f"unknown codec {compression!r}; choose one of {CODECS}")
    configure(records.sparkSession)
    # Rows that are appended replace none, so each task can put its own files in place.
    committing = {"mapreduce.fileoutputcommitter.algorithm.version": "2"} if mode == "append" else {}
    order = [*PARTITION_COLUMNS, "metric_name", "timestamp"]
    # Spark merges small partitions, but thousands of folders keep a task busy however few rows they get.
    tasks = shuffle_tasks(records.sparkSession)
    many = records.select(*PARTITION_COLUMNS).distinct().count() >= tasks
    (
        records.select(*LAKE_COLUMNS)
        .repartitionByRange(*[tasks] * many, *order)
        .sortWithinPartitions(*order)
        .write.mode(mode)
        .option("compression", compression)
        .option("parquet.block.size", str(int(row_group_bytes)))
        .option("maxRecordsPerFile", str(int(max_records_per_file)))
        .options(**committing)
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(root)
    )


def stage(df: DataFrame, name: str) -> DataFrame:
    """Materialise ``df`` under the shared checkpoint folder and read it back,
    so a later overwrite of its source cannot change it and lineage is cut."""
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def upsert_range(records: DataFrame, root: str, compression: str = "snappy",
                 row_group_bytes: int = DEFAULT_ROW_GROUP_BYTES) -> None:
    """Replace the points ``records`` re-collects and keep every other row of
    the partitions it touches.  Only folders of the touched days are read.
    Re-running with the same records leaves the lake unchanged."""
    spark = records.sparkSession
    new = stage(records.select(*LAKE_COLUMNS), "upsert-new")
    if not _fs_exists(spark, root):
        # Nothing to merge with.
        write_encoded(new, root, compression, row_group_bytes, "append")
        return
    touched = new.select(*PARTITION_COLUMNS).distinct()
    keys = [tuple(r) for r in touched.select("year", "month", "day").distinct().collect()]
    # Days that the lake doesn't have yet need no merge either.
    added = ["-".join(key) for key in keys if None not in key and not _fs_exists(spark, _day_folder(root, key))]
    is_added = F.concat_ws("-", "year", "month", "day").isin(added)
    if len(added) < len(keys):
        old = read_days(spark, root, keys).join(touched, PARTITION_COLUMNS, "left_semi")
        kept = old.join(new.select(*POINT_KEY), POINT_KEY, "left_anti")
        merged = stage(kept.select(*LAKE_COLUMNS).unionByName(new.where(~is_added)), "upsert-merged")
        write_encoded(merged, root, compression, row_group_bytes)
    if added:
        write_encoded(new.where(is_added), root, compression, row_group_bytes, "append")


def write_snapshot(records: DataFrame, root: str, compression: str = "snappy",
                   row_group_bytes: int = DEFAULT_ROW_GROUP_BYTES) -> None:
    """Overwrite each (day, app) partition present in ``records`` as a whole;
    other partitions stay.  Empty input leaves the lake untouched."""
    staged = stage(records.select(*LAKE_COLUMNS), "snapshot")
    if staged.limit(1).count() == 0:
        return
    write_encoded(staged, root, compression, row_group_bytes)


def empty_partitions(spark: SparkSession, root: str, keys) -> None:
    """Overwrite the listed ``(year, month, day, app)`` partitions of a lake
    this job writes with no rows, so a partition whose content was withdrawn
    reads back empty.  Partitions that do not exist are left alone."""
    for year, month, day, app in keys:
        names = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
        folder = names.getPartitionPathString("app", app)
        path = f"{root.rstrip('/')}/year={year}/month={month}/day={day}/{folder}"
        if _fs_exists(spark, path):
            spark.createDataFrame([], RECORD).write.mode("overwrite").parquet(path)


def replace_partitions(records: DataFrame, root: str, compression: str = "snappy",
                       row_group_bytes: int = DEFAULT_ROW_GROUP_BYTES) -> None:
    """Rewrite the partitions present in ``records`` with exactly its rows."""
    staged = stage(records.select(*LAKE_COLUMNS), "replace")
    write_encoded(staged, root, compression, row_group_bytes)


def replace_all(records: DataFrame, root: str) -> None:
    """Make ``records``, which may come from the lake itself, its whole content.

    Partitions that get rows are written first, so a run stopped in between loses none."""
    spark = records.sparkSession
    staged = stage(records.select(*LAKE_COLUMNS), "replace")
    write_encoded(staged, root)
    keys = lambda df: df.select(*PARTITION_COLUMNS).distinct()
    left_over = keys(read_lake(spark, root)).join(keys(staged), PARTITION_COLUMNS, "left_anti")
    empty_partitions(spark, root, left_over.collect())


def _hidden(name: str) -> bool:
    """Whether Spark's scans leave out a file or folder of this name."""
    return name.startswith(".") or name.endswith("._COPYING_") or (name.startswith("_") and "=" not in name)


@cache
def _file_system(scheme: str, host: str):
    import pyarrow.fs as pafs

    return pafs.FileSystem.from_uri(f"{scheme}://{host}/")


def _located(path: str):
    """The pyarrow file system of an address, and the path inside it."""
    # Only the start is read as an address: folder names may hold any character.
    scheme, host, inner = re.fullmatch(r"([^:/]+):(?://([^/]*))?(/.*)", path, re.DOTALL).groups()
    fs, top = _file_system(scheme, host or "")
    return fs, top.rstrip("/") + inner


def files_below(spark: SparkSession, parent: str, names=()) -> DataFrame:
    """Path and size of every file below ``parent``, without hidden ones.  With ``names``,
    entries on the first levels must match these regular expressions, one for each level.

    A lake has about as many folders as files, so tasks list the folders of a level side
    by side, and no list passes through the driver.  pyarrow must be able to open the folder."""

    def lister(pattern):
        def entries(batches):
            import pyarrow as pa
            import pyarrow.fs as pafs

            for batch in batches:
                paths, sizes, folders = [], [], []
                for folder in batch.column("path").to_pylist():
                    fs, inner = _located(folder)
                    for entry in fs.get_file_info(pafs.FileSelector(inner)):
                        name = entry.base_name
                        if not _hidden(name) and (pattern is None or re.fullmatch(pattern, name, re.DOTALL)):
                            paths.append(f"{folder}/{name}")
                            sizes.append(entry.size or 0)
                            folders.append(entry.type == pafs.FileType.Directory)
                columns = [pa.array(paths, pa.string()), pa.array(sizes, pa.int64()), pa.array(folders, pa.bool_())]
                yield pa.RecordBatch.from_arrays(columns, ["path", "size_bytes", "is_folder"])

        return entries

    top = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(parent)
    top = top.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(top).toString()
    level = spark.createDataFrame([(top,)], "path string")
    patterns, levels = list(names), []
    while n_folders := level.count():
        entries = lister(patterns.pop(0) if patterns else None)
        dealt = level.repartition(min(n_folders, shuffle_tasks(spark)))
        found = stage(dealt.mapInArrow(entries, "path string, size_bytes long, is_folder boolean"), "listing")
        # A file above the last level of a wildcard path does not match it.
        levels.append(found.where(~F.col("is_folder") & F.lit(not patterns)).select("path", "size_bytes"))
        level = found.where("is_folder").select("path")
    return reduce(DataFrame.unionByName, levels)


# Rows of small files that are handed to Spark together.
_ROWS_AT_ONCE = 10_000


def read_files(files: DataFrame, skip_unreadable: bool = False) -> DataFrame:
    """Record columns of every row in the Parquet files that ``files`` names, with the text
    columns ``path`` and ``source_key`` of its file.

    Lake files hold a few rows each, and opening one costs Spark's own reader about ten
    times as much as reading it here."""

    def rows(batches):
        import pyarrow as pa
        import pyarrow.parquet as pq

        text = pa.string()
        labels = pa.list_(pa.struct([("key", text), ("value", text)]))
        types = dict(zip(RECORD_COLUMNS, [pa.timestamp("us", "UTC"), text, pa.float64(), text, labels, text]))

        def record_columns(part, path, key):
            own = part.schema.names
            columns = [
                part.column(name).cast(kind, safe=False) if name in own else pa.nulls(part.num_rows, kind)
                for name, kind in types.items()
            ]
            return pa.RecordBatch.from_arrays([*columns, pa.repeat(path, part.num_rows), pa.repeat(key, part.num_rows)], [*types, "path", "source_key"])

        held, n_held = [], 0
        for batch in batches:
            for path, key in zip(batch.column("path").to_pylist(), batch.column("source_key").to_pylist()):
                try:
                    fs, inner = _located(path)
                    with fs.open_input_file(inner) as file:
                        for part in pq.ParquetFile(file).iter_batches(_ROWS_AT_ONCE, use_threads=False):
                            held.append(record_columns(part, path, key))
                            n_held += part.num_rows
                            if n_held >= _ROWS_AT_ONCE:
                                yield from pa.Table.from_batches(held).combine_chunks().to_batches()
                                held, n_held = [], 0
                except FileNotFoundError:
                    raise
                except (pa.ArrowException, OSError):
                    if not skip_unreadable:
                        raise
        if held:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()

    k = path_key_columns("path")
    key = F.concat_ws("-", k["year"], k["month"], k["day"], k["app"], k["file"]).alias("source_key")
    dealt = files.where("size_bytes > 0").select("path", key).repartition(shuffle_tasks(files.sparkSession))
    of_file = [StructField("path", StringType()), StructField("source_key", StringType())]
    return dealt.mapInArrow(rows, StructType([*RECORD.fields, *of_file]))


def scan_with_provenance(spark: SparkSession, parent: str) -> DataFrame:
    """Every readable ``.parquet`` file below ``parent``, each row tagged with
    ``year-month-day-app-file`` from its path.  Other files and files that
    cannot be read are skipped without error, and listed under the checkpoint folder.

    Every file is opened once: its rows are staged, and tell which files gave any."""
    files = files_below(spark, parent)
    rows = stage(_parquet_rows(files), "scanned-rows")
    stage(_without_rows(files, rows), "skipped-files")
    return rows.select("source_key", *RECORD_COLUMNS)


def _parquet_rows(files: DataFrame) -> DataFrame:
    return read_files(files.where(F.col("path").endswith(".parquet")), skip_unreadable=True)


def _without_rows(files: DataFrame, rows: DataFrame) -> DataFrame:
    return files.where("size_bytes > 0").select("path").join(rows.select("path").distinct(), "path", "left_anti")


def skipped_files(spark: SparkSession, parent: str) -> DataFrame:
    """Files below ``parent`` that a provenance scan does not read rows from:
    non-Parquet names, and Parquet files that give no rows."""
    files = files_below(spark, parent)
    return _without_rows(files, _parquet_rows(files))


FILE_STATES = "path string, size_bytes long, n_rows long, status string"
_MAGIC = b"PAR1"


def _footer_state(file, name: str, size: int) -> tuple[int, str]:
    """Rows and status of an open file, from its first bytes and its footer."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    if size == 0:
        return 0, "empty"
    starts = file.read(len(_MAGIC)) == _MAGIC
    file.seek(max(size - len(_MAGIC), 0))
    ends = file.read(len(_MAGIC)) == _MAGIC
    if not starts and not name.endswith(".parquet"):
        return 0, "not_parquet"
    if starts and not ends:
        return 0, "truncated"
    try:
        n = pq.read_metadata(file).num_rows
    except (pa.ArrowException, OSError):
        return 0, "corrupt"
    return n, "read" if n else "no_rows"


def file_states(spark: SparkSession, parent: str) -> DataFrame:
    """Size, row count and status of every file below ``parent``: 'read', 'no_rows',
    'empty' (no bytes), 'truncated' (the end is missing), 'corrupt' or 'not_parquet'.

    Tasks list the folders, open the files side by side and read only footers, so the cost
    grows with the number of files and not with the data.  The folder must be one that
    pyarrow can open."""

    def probe(batches):
        import pyarrow as pa

        names = ["path", "size_bytes", "n_rows", "status"]
        types = [pa.string(), pa.int64(), pa.int64(), pa.string()]
        for batch in batches:
            found = []
            for path in batch.column("path").to_pylist():
                fs, inner = _located(path)
                with fs.open_input_file(inner) as file:
                    size = file.size()
                    found.append((path, size, *_footer_state(file, path, size)))
            columns = [[row[i] for row in found] for i in range(len(names))]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    files = files_below(spark, parent).select("path")
    return files.repartition(shuffle_tasks(spark)).mapInArrow(probe, FILE_STATES)


def path_key_columns(path):
    """Root, year, month, day, app and file name of ``key=value`` lake paths,
    as written; a missing folder gives null."""
    p = F.col(path) if isinstance(path, str) else path

    def key(name):
        v = F.regexp_extract(p, rf"(?:^|/){name}=([^/]*)/", 1)
        return F.when(p.rlike(rf"(^|/){name}=[^/]*/"), v)

    root = F.when(p.contains("/year="), F.substring_index(p, "/year=", 1))
    return {
        "root": root,
        "year": key("year"),
        "month": key("month"),
        "day": key("day"),
        "app": key("app"),
        "file": F.element_at(F.split(p, "/"), -1),
    }


def path_keys(listing: DataFrame) -> DataFrame:
    """Lake path parts of every listed path, with whether it names a Parquet file."""
    k = path_key_columns("path")
    return listing.select(
        "path", *[v.alias(n) for n, v in k.items()], k["file"].endswith(".parquet").alias("is_parquet")
    )


def lake_audit(listing: DataFrame, records: DataFrame) -> DataFrame:
    """Per listed file: day, app, rows read and status (read, no_rows,
    skipped); plus one 'no_parquet' row per app folder holding no Parquet file.
    Row counts are aggregated per file before the join."""
    k = path_key_columns("path")
    date = F.when(k["year"].isNotNull() & k["month"].isNotNull() & k["day"].isNotNull(),
                  F.concat_ws("-", k["year"], k["month"], k["day"]))
    counts = records.groupBy(F.col("file_path").alias("path")).agg(F.count(F.lit(1)).alias("n_rows"))
    files = listing.select("path", date.alias("date"), k["app"].alias("app"), k["file"].alias("file"))
    files = files.join(counts, "path", "left").withColumn("n_rows", F.coalesce("n_rows", F.lit(0)).cast("long"))
    is_pq = F.col("file").endswith(".parquet")
    files = files.withColumn(
        "status",
        F.when(is_pq & (F.col("n_rows") > 0), "read").when(is_pq, "no_rows").otherwise("skipped"),
    )
    folder = F.regexp_extract("path", r"^(.*/app=[^/]*)/[^/]*$", 1)
    folders = listing.select(folder.alias("folder"), F.col("path").endswith(".parquet").alias("pq")).where(
        F.col("folder") != ""
    ).groupBy("folder").agg(F.max(F.col("pq").cast("int")).alias("has_pq")).where("has_pq = 0")
    fk = path_key_columns(F.concat(F.col("folder"), F.lit("/")))
    fdate = F.when(fk["year"].isNotNull() & fk["month"].isNotNull() & fk["day"].isNotNull(),
                   F.concat_ws("-", fk["year"], fk["month"], fk["day"]))
    empty = folders.select(
        F.col("folder").alias("path"), fdate.alias("date"), fk["app"].alias("app"),
        F.lit(None).cast("string").alias("file"), F.lit(0).cast("long").alias("n_rows"),
        F.lit("no_parquet").alias("status"),
    )
    return files.select("path", "date", "app", "file", "n_rows", "status").unionByName(empty)


def scan_date_folders(spark: SparkSession, root: str, dates) -> DataFrame:
    """Flat layout ``ROOT/YYYY-MM-DD/APP.parquet``: rows of the listed days
    whose folder exists.  Fails when none of the days has a folder."""
    paths = [f"{root.rstrip('/')}/{d}" for d in dates]
    present = [p for p in paths if _fs_exists(spark, p)]
    if not present:
        raise FileNotFoundError(f"no folder for any of the days {list(dates)} under {root}")
    return spark.read.schema(RECORD).option("pathGlobFilter", "*.parquet").parquet(*present).select(*RECORD_COLUMNS)


def _glob_choices(pattern: str) -> list[str]:
    """A wildcard path for every choice that its ``{a,b}`` parts leave."""
    m = re.search(r"\{([^{}]*)\}", pattern)
    if not m:
        return [pattern]
    return [p for choice in m[1].split(",") for p in _glob_choices(pattern[: m.start()] + choice + pattern[m.end():])]


def _glob_name(part: str) -> str:
    """Regular expression of one part of a wildcard path."""
    def token(m):
        t = m[0]
        if t[0] == "[" and len(t) > 1:
            return t.replace("[!", "[^", 1)
        return {"*": ".*", "?": "."}.get(t) or re.escape(t[-1])

    return re.sub(r"\\.|\[[^\]]+\]|.", token, part, flags=re.DOTALL)


def scan_glob(spark: SparkSession, pattern: str) -> DataFrame:
    """Rows of every file matched by a path wildcard (one file, one day, or
    many days across roots)."""
    matched = []
    for path in _glob_choices(pattern.rstrip("/")):
        parts = path.split("/")
        fixed = next((i for i, part in enumerate(parts) if re.search(r"[*?\[\\]", part)), len(parts) - 1)
        if _fs_exists(spark, "/".join(parts[:fixed]) or "/"):
            matched.append(files_below(spark, "/".join(parts[:fixed]) or "/", map(_glob_name, parts[fixed:])))
    files = reduce(DataFrame.unionByName, matched).distinct() if matched else None
    if files is None or files.isEmpty():
        raise FileNotFoundError(f"no file matches {pattern}")
    return read_files(files).select(*RECORD_COLUMNS)


def export_csv(rows: DataFrame, path: str, order=("timestamp",)) -> bool:
    """Write the rows to one CSV file with a header line and no index, in order.  An empty
    selection writes nothing; returns whether anything was written.

    Rows are sorted and written out in parallel, as parts that follow each other; only
    the finished bytes are then copied, a buffer at a time, into the one file.  Timestamps
    are ISO text with milliseconds and offset, so reading back with the header and
    a schema gives the same instants."""
    spark = rows.sparkSession
    if rows.isEmpty():
        return False
    parts = work_dir(spark, "csv-parts")
    (
        rows.orderBy(*order)
        .write.option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSXXX")
        .csv(parts)
    )
    header = io.StringIO()
    csv.writer(header, lineterminator="\n", escapechar="\\", doublequote=False).writerow(rows.columns)
    _join_files(spark, header.getvalue().encode(), sorted(_fs_glob(spark, f"{parts}/part-*")), path)
    return True


def _join_files(spark: SparkSession, start: bytes, files: list[str], path: str) -> None:
    """Write ``start`` and then the files to one new file."""
    hadoop, conf = spark.sparkContext._jvm.org.apache.hadoop, spark.sparkContext._jsc.hadoopConfiguration()
    target = hadoop.fs.Path(path)
    out = target.getFileSystem(conf).create(target, True)
    try:
        out.write(bytearray(start))
        for name in files:
            source = hadoop.fs.Path(name)
            part = source.getFileSystem(conf).open(source)
            try:
                hadoop.io.IOUtils.copyBytes(part, out, conf, False)
            finally:
                part.close()
    finally:
        out.close()


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSXXX")
        .csv(path)
    )


def exists(spark: SparkSession, path: str) -> bool:
    return _fs_exists(spark, path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    return _fs_glob(spark, pattern)
