"""Landing CSV files: reading them by header name, and writing them.

Feeds drop comma-separated UTF-8 files with a header line.  Files may pad
names with spaces, move columns, add unknown ones or lack some.  Spark's CSV
reader binds fields by position, so a folder's files are read as whole records, header
lines included, and every task binds a file's records by the header it has just read.  One plan serves any mix of layouts, batch or stream, and no
list of files or headers reaches the driver.
Quotes are doubled inside quoted fields (``escape='"'``), never
backslash-escaped, so a name such as ``Rack, 12" deep`` stays one field.
"""

from __future__ import annotations

import csv
from collections.abc import Iterable, Iterator
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.csv as pa_csv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from salesmart.functions import normalize_name
from salesmart.schema import (
    DECLARED_HEADER,
    HEADER_RENAMES,
    ORDER_LINE_SCHEMA,
    REQUIRED_COLUMNS,
)
from salesmart.session import setting

LISTING_TASKS_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# A number as a feed writes it: optional sign, digits with an optional
# fraction and exponent, or NaN / Infinity.
NUMBER_PATTERN = r"^\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|Infinity)\s*$"

# On a local or mounted disk, Hadoop by default writes a checksum file beside every file and
# may start a process for each permission it sets, which takes longer than writing the few
# hundred rows of a landing file.  Its plain file system writes no checksums and sets fewer.
PLAIN_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# Reading: an unquoted empty field is NULL and a quoted one ("") is empty
# text.  Spark turns any field equal to ``nullValue`` into NULL, quoted or
# not, so ``nullValue`` is set to a character no landing file carries and
# the parser's own NULL for unquoted empty fields is that same character.
READ_OPTIONS = PLAIN_FILES | {
    "header": "true",
    "nullValue": "\u0000",
    "emptyValue": "",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}

# Writing keeps values exactly: no trimming, empty text quoted apart from NULL.
WRITE_OPTIONS = PLAIN_FILES | {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class HeaderError(ValueError):
    """A landing header that cannot be bound to columns by name."""


def split_header(header: str) -> list[str]:
    return header.split(",")


def normalized_names(header_names: Iterable[str]) -> list[str]:
    """Normalise header names and map the feed's names to ours; reject clashes."""
    names = [HEADER_RENAMES.get(normalize_name(n), normalize_name(n)) for n in header_names]
    seen, clashes = set(), []
    for n in names:
        if n in seen and n not in clashes:
            clashes.append(n)
        seen.add(n)
    if clashes:
        raise HeaderError(f"header names clash after normalising: {', '.join(clashes)}")
    return names


def _typed(c, target) -> F.Column:
    """Cast landing text to its column type; text that is not a number gives NULL."""
    if isinstance(target, StringType):
        return c
    number = F.when(c.rlike(NUMBER_PATTERN), F.trim(c).try_cast("double"))
    if isinstance(target, DoubleType):
        return number
    if isinstance(target, (IntegerType, LongType)):
        # Plain digits are read as they are; '3.0' and '2.7' read as 3 and 2, as a
        # float column written by a feed.
        whole = F.when(c.rlike(r"^\s*[+-]?\d+\s*\z"), F.trim(c).try_cast(target.simpleString()))
        return F.coalesce(whole, number.try_cast(target.simpleString()))
    return c.try_cast(target.simpleString())


def bind_by_name(raw: DataFrame, file_column: str | None = "file_name", root: str | None = None) -> DataFrame:
    """Project text columns named by a header onto the order-line columns.

    Columns the header lacks are NULL; unknown columns are dropped.  When
    the header has no file-name column, the file each row came from fills
    it (relative to ``root`` when given).
    """
    names = normalized_names(raw.columns)
    renamed = raw.toDF(*names)
    out = []
    for field in ORDER_LINE_SCHEMA.fields:
        if field.name in names:
            out.append(_typed(F.col(field.name), field.dataType).alias(field.name))
        elif field.name == "file_name" and file_column:
            path = F.col("_metadata.file_path")
            out.append((_relative_to(root, path) if root else path).alias("file_name"))
        else:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
    return renamed.select(*out)


def read_landing_csv(
    spark: SparkSession,
    paths: str | list[str],
    header: str | list[str] | None = None,
    multi_line: bool = True,
    root: str | None = None,
) -> DataFrame:
    """Read landing files that share one header layout, bound by name.

    ``header`` is the layout's header line (or its names); by default the
    declared 26-column layout.  Every value is read as text first, so no
    field is silently lost to a type, then cast.  ``multi_line`` allows line
    breaks inside quoted fields; it stops Spark splitting a file, which
    costs nothing for files of a few hundred rows.
    """
    names = (
        split_header(header) if isinstance(header, str) else list(header or DECLARED_HEADER)
    )
    schema = StructType([StructField(n, StringType()) for n in names])
    raw = (
        spark.read.options(**READ_OPTIONS)
        .option("enforceSchema", "false")
        .option("multiLine", "true" if multi_line else "false")
        .schema(schema)
        .csv(paths)
    )
    return bind_by_name(raw, root=root)


# Spark hands over a record as it stands in the file when it has more fields than the
# schema, which here is every record of two fields or more.  So Spark finds where records
# end, also across quoted line breaks, and headers of any width can share a folder.
RECORD_OPTIONS = READ_OPTIONS | {
    "header": "false", "multiLine": "true", "recursiveFileLookup": "true",
    "columnNameOfCorruptRecord": "record",
}
RECORD_SCHEMA = "field string, record string"


def bind_by_file_header(records: DataFrame, root: str) -> DataFrame:
    """Bind records read with ``RECORD_OPTIONS`` as ``RECORD_SCHEMA`` by their files' headers.

    Returns the order-line columns, ``landing_file`` (the file's path below ``root``, which
    also fills ``file_name`` where the header has no such column), ``written_at`` and
    ``header``.  Every file gives one row with its header line and nothing else, and its
    data rows without ``header``.  Columns a header lacks are NULL and unknown ones are
    dropped.  Files whose header names clash give their header only.
    """
    written = F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("written_at")
    # A record of one field is read as its value.
    single = F.concat(F.lit('"'), F.replace("field", F.lit('"'), F.lit('""')), F.lit('"'))
    record = F.coalesce("record", single, F.lit("")).alias("record")
    names = [field.name for field in ORDER_LINE_SCHEMA.fields]
    texts = StructType(
        [StructField(n, StringType()) for n in ("landing_file", "header", *names)]
    ).add("written_at", "timestamp_ntz")

    def bind(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, file, places = None, None, None
        for batch in batches:
            for uri, start, stop in _file_runs(batch.column(0)):
                written_at = batch.column(1)[start]
                if uri != current:
                    header = batch.column(2)[start].as_py()
                    current, file, places = uri, _below(root, uri), _places(header)
                    yield _landed(texts, file, written_at, 1, {"header": pa.array([header])})
                    start += 1
                if places is None or start == stop:
                    continue
                for fields in _split_fields(batch.column(2)[start:stop].to_pylist()):
                    found = {n: fields[at] for n, at in places.items() if at < len(fields) and n in names}
                    if "file_name" not in places:
                        found["file_name"] = pa.repeat(pa.scalar(file), len(fields[0]))
                    yield _landed(texts, file, written_at, len(fields[0]), found)

    bound = records.select("_metadata.file_path", written, record).mapInArrow(bind, texts)
    return bound.select(
        "landing_file", "written_at", "header",
        *[_typed(F.col(f.name), f.dataType).alias(f.name) for f in ORDER_LINE_SCHEMA.fields],
    )


def _landed(
    schema: StructType, file: str, written_at: pa.Scalar, count: int, columns: dict[str, pa.Array]
) -> pa.RecordBatch:
    """``count`` rows of one file; columns not given are NULL."""
    given = columns | {
        "landing_file": pa.repeat(pa.scalar(file), count), "written_at": pa.repeat(written_at, count)
    }
    empty = pa.nulls(count, pa.string())
    return pa.RecordBatch.from_arrays([given.get(n, empty) for n in schema.names], schema.names)


def _file_runs(files: pa.Array) -> Iterator[tuple[str, int, int]]:
    """(file, first row, row after the last) of each run of rows from one file."""
    runs, start = pc.run_end_encode(files), 0
    for file, stop in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
        yield file, start, stop
        start = stop


def _places(header: str) -> dict[str, int] | None:
    """Where each column stands in a file's rows; None when header names clash."""
    try:
        return {name: n for n, name in enumerate(normalized_names(next(csv.reader([header]))))}
    except HeaderError:
        return None


def _split_fields(records: list[str]) -> Iterator[list[pa.Array]]:
    """The columns of ``records``, for each number of fields that occurs among them.

    An unquoted empty field is NULL, a quoted one empty text.
    """
    while records:
        width = len(next(csv.reader([records[0]])))
        others: list[str] = []

        def put_aside(row: pa_csv.InvalidRow) -> str:
            others.append(row.text)
            return "skip"

        names = [str(n) for n in range(width)]
        table = pa_csv.read_csv(
            pa.BufferReader("\n".join(records).encode()),
            pa_csv.ReadOptions(column_names=names, use_threads=False, block_size=1 << 30),
            pa_csv.ParseOptions(
                newlines_in_values=True, ignore_empty_lines=False, invalid_row_handler=put_aside
            ),
            pa_csv.ConvertOptions(
                column_types=dict.fromkeys(names, pa.string()), null_values=[""],
                strings_can_be_null=True, quoted_strings_can_be_null=False,
            ),
        )
        if len(table):
            yield [pa.concat_arrays(column.chunks) for column in table.columns]
        records = others


def scan_landing_folder(spark: SparkSession, root: str, pattern: str = "*.csv") -> DataFrame:
    """A landing folder's headers and rows in one pass (see :func:`bind_by_file_header`)."""
    reader = spark.read.options(**RECORD_OPTIONS).option("pathGlobFilter", pattern)
    # Spark lists many folders in a task each, which costs far more than the listing.
    tasks = 4 * spark.sparkContext.defaultParallelism
    with setting(spark, LISTING_TASKS_CONF, str(tasks)):
        records = reader.schema(RECORD_SCHEMA).csv(root)
    return bind_by_file_header(records, root)


def scanned_listing(scan: DataFrame) -> DataFrame:
    """The files of a scanned folder: file_name (below the root), written_at and header."""
    return scan.where(F.col("header").isNotNull()).select(
        F.col("landing_file").alias("file_name"), "written_at", "header"
    )


def scanned_rows(scan: DataFrame, listing: DataFrame | None = None) -> DataFrame:
    """The order lines of a scanned folder, with ``listing`` only those of its files."""
    rows = scan.where(F.col("header").isNull())
    if listing is not None:
        wanted = listing.select(F.col("file_name").alias("landing_file"))
        rows = rows.join(wanted, "landing_file", "left_semi")
    return rows.select(*[f.name for f in ORDER_LINE_SCHEMA.fields])


def read_landing_folder(
    spark: SparkSession, root: str, listing: DataFrame | None = None, pattern: str = "*.csv"
) -> DataFrame:
    """Read a landing folder's files, each bound by its own header of any width.

    With ``listing`` only the files in its ``file_name`` (relative to ``root``) are kept.
    """
    return scanned_rows(scan_landing_folder(spark, root, pattern), listing)


def export_landing_csv(
    df: DataFrame, path: str, size: int = 200, batch_column: str = "batch_no"
) -> None:
    """Append ``df`` to a landing folder as CSV files, one file per batch.

    ``batch_column`` numbers batches of ``size`` rows as
    :func:`salesmart.operators.assign_batches` does: every batch is full but
    the highest-numbered one.  Rows are hashed on the batch so that each
    batch sits whole in one task; each task writes its batches in ascending
    order and starts a new file every ``size`` rows, so every file holds
    exactly one batch (the short one always comes last in its task).  The
    folder stays flat, and files already in it are left alone.
    """
    data_cols = [c for c in df.columns if c != batch_column]
    (
        df.repartition(batch_column)
        .sortWithinPartitions(batch_column)
        .select(*data_cols)
        .write.options(**WRITE_OPTIONS)
        .option("maxRecordsPerFile", size)
        .mode("append")
        .csv(path)
    )


def read_inferred_export(
    spark: SparkSession,
    path: str,
    required: Iterable[str] | None = REQUIRED_COLUMNS,
    multi_line: bool = True,
) -> DataFrame:
    """Read a raw source export: names from its header, types inferred from its text.

    Header names are normalised (trimmed, lower-cased, '.' as '_', the
    feed's group column named as in bronze).  When ``required`` columns are
    missing, every missing one is named in the error, before any row is
    read; extra columns are allowed.  Type inference costs one extra pass
    over the files; use it for exports, not for the landing feed, whose
    schema is declared.  One task reads each file whole, as line breaks may stand inside
    quotes; for exports known to have none, ``multi_line=False`` splits large files.
    """
    raw = (
        spark.read.options(**READ_OPTIONS)
        .option("inferSchema", "true")
        .option("multiLine", "true" if multi_line else "false")
        .csv(path)
    )
    names = normalized_names(raw.columns)
    missing = [c for c in (required or []) if c not in names]
    if missing:
        raise HeaderError(f"export lacks required columns: {', '.join(missing)}")
    return raw.toDF(*names)


def _without_scheme(root: str) -> str:
    return root.rstrip("/").split("://", 1)[-1].removeprefix("file:")


def _below(root: str, uri: str) -> str:
    """As :func:`_relative_to` for one URI; the URI itself if it is not below ``root``."""
    _, found, name = unquote(uri).partition(_without_scheme(root) + "/")
    return name if found else uri


def _relative_to(root: str, uri: F.Column) -> F.Column:
    """The part of a file URI below ``root`` (which may carry a scheme or not), decoded."""
    tail = _without_scheme(root)
    # URIs keep a plus sign as it is, where form data would mean a space.
    path = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    start = F.locate(tail + "/", path) + F.lit(len(tail) + 1)
    return F.when(F.locate(tail + "/", path) > 0, F.substring(path, start, F.lit(1 << 30)))


def landing_listing(spark: SparkSession, root: str, pattern: str = "*.csv") -> DataFrame:
    """List a landing folder with Spark: file (relative to ``root``), when it
    was written, and its header line.

    Files are read line by line, and only the first line of each leaves its task.
    Spark skips names starting with '_' or '.' (unfinished writes).
    """
    lines = (
        spark.read.option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .text(root)
        .where("_metadata.file_block_start = 0")
        .select(
            _relative_to(root, F.col("_metadata.file_path")).alias("file_name"),
            F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("written_at"),
            F.col("value").alias("header"),
        )
    )

    def first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            for file, start, _ in _file_runs(batch.column(0)):
                if file != current:
                    current = file
                    yield batch.slice(start, 1)

    return lines.mapInArrow(first_lines, lines.schema)
