"""The landing tree: survey files as they arrive, loose or inside ZIP archives.

The tree is read as a binary-file listing (``path``, ``modification_time``,
``length``, ``content``), the shape ``spark.read.format("binaryFile")`` gives.
Paths follow ``<survey root>/<year>/<period>/[...]/<file>``.  Everything here
is a DataFrame transformation: archives are opened on executors, one archive
per row, and CSV text is split with native string and array functions.
"""

from __future__ import annotations

import io
import zipfile

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lfsurvey.functions import text as tx

SURVEY_ROOT = "/landing/encuesta"
REPORTS_ROOT = "/resultados"


def read_landing_tree(spark: SparkSession, root: str) -> DataFrame:
    """List a folder tree as binary files (recursive), the shape every landing job consumes."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
            .select("path", "modificationTime", "length", "content")
            .withColumnRenamed("modificationTime", "modification_time"))


def _basename(c: Column) -> Column:
    return F.regexp_extract(c, r"([^/]*)$", 1)


def _tree_parts(path: Column, root: str) -> list[Column]:
    """Year folder, period folder and the rest of a path under ``root`` ('' when outside)."""
    rx = "^" + root.rstrip("/").replace(".", r"\.") + r"/([^/]+)/([^/]+)/(.+)$"
    return [F.regexp_extract(path, rx, i) for i in (1, 2, 3)]


def year_of(folder: Column) -> Column:
    return F.when(folder.rlike(r"^[0-9]+$"), folder.try_cast("int"))


def _ends_with_ci(c: Column, ext: str) -> Column:
    return F.lower(c).endswith(ext)


def raw_file_catalog(landed: DataFrame, root: str = SURVEY_ROOT) -> DataFrame:
    """CSV and ZIP files under ``<root>/<year>/<period>/`` with year, period, name, kind and size."""
    year, period, rest = _tree_parts(F.col("path"), root)
    name = _basename(F.col("path"))
    kind = F.when(_ends_with_ci(name, ".csv"), "csv").when(_ends_with_ci(name, ".zip"), "zip")
    return landed.select(
        "path", year_of(year).alias("year"), period.alias("period"), name.alias("name"),
        kind.alias("kind"), "length", (rest != "").alias("_in_tree"),
    ).filter(F.col("_in_tree") & F.col("kind").isNotNull()).drop("_in_tree")


# ---------------------------------------------------------------- archives

ARCHIVE_SCHEMA = T.StructType([
    T.StructField("archive", T.StringType()),
    T.StructField("member", T.StringType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("error", T.StringType()),
])

_ARROW_SCHEMA = pa.schema([
    ("archive", pa.string()), ("member", pa.string()), ("length", pa.int64()),
    ("content", pa.binary()), ("error", pa.string()),
])

# Bytes of member content gathered before an output batch is emitted.
_BATCH_BYTES = 64 << 20


def _expand_zip(data: bytes, prefix: str, label) -> list[tuple]:
    """Members of one archive as ``(member, content, error)``, nested archives expanded.

    An archive that cannot be opened or fully read gives a single error row
    labelled ``label`` and nothing else.
    """
    try:
        with zipfile.ZipFile(io.BytesIO(data)) as zf:
            members = [(i.filename, zf.read(i)) for i in zf.infolist() if not i.is_dir()]
    except Exception as exc:  # any failure to read makes the whole archive unusable
        return [(label, None, f"{type(exc).__name__}: {exc}")]
    out = []
    for name, content in members:
        full = prefix + name
        if name.lower().endswith(".zip"):
            out.extend(_expand_zip(content, full + "/", full))
        else:
            out.append((full, content, None))
    return out


def _expand_batches(batches):
    rows: list[tuple] = []
    size = 0
    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content").to_pylist()
        for path, data in zip(paths, contents):
            for member, content, error in _expand_zip(data or b"", "", None):
                rows.append((path, member, None if content is None else len(content), content, error))
                size += len(content or b"")
                if size >= _BATCH_BYTES:
                    yield _to_batch(rows)
                    rows, size = [], 0
    if rows:
        yield _to_batch(rows)


def _to_batch(rows: list[tuple]) -> pa.RecordBatch:
    cols = list(zip(*rows))
    return pa.RecordBatch.from_arrays(
        [pa.array(c, type=f.type) for c, f in zip(cols, _ARROW_SCHEMA)], schema=_ARROW_SCHEMA)


def archive_expand(landed: DataFrame, root: str = SURVEY_ROOT) -> DataFrame:
    """One row per member file of every ZIP under ``root``, nested archives expanded in place.

    Inner archives are not returned themselves; their members are named
    ``<inner member>/<name>``.  An unreadable archive gives one row with a
    non-NULL ``error`` and no members.  Archives are opened on executors.
    """
    zips = landed.filter(F.col("path").startswith(root.rstrip("/") + "/")
                         & _ends_with_ci(F.col("path"), ".zip")).select("path", "content")
    return zips.mapInArrow(_expand_batches, ARCHIVE_SCHEMA)


# ---------------------------------------------------------------- CSV text

def without_bom(content: Column) -> Column:
    """Binary content with a leading UTF-8 byte-order mark (EF BB BF) removed."""
    return F.when(F.hex(F.substring(content, 1, 3)) == "EFBBBF",
                  F.substring(content, 4, 2147483647)).otherwise(content)


def decode_utf8(content: Column) -> Column:
    """Bytes as UTF-8 text, each invalid sequence replaced by U+FFFD."""
    return F.make_valid_utf8(content.cast("string"))


def decode_latin1(content: Column) -> Column:
    return F.decode(without_bom(content), "ISO-8859-1")


def text_lines(text: Column) -> Column:
    """Non-empty lines of a text split at LF, a trailing CR removed from each."""
    return F.filter(F.transform(F.split(text, "\n"), lambda s: F.regexp_replace(s, r"\r\z", "")),
                    lambda s: s != "")


def first_lines(text: Column, n: int = 3, window: int = 1024) -> Column:
    """The first ``n`` non-empty lines of a text.

    Only the first ``window`` lines are split unless fewer than ``n`` of them
    are non-empty, in which case the whole text is split.
    """
    head = F.split(text, "\n", window + 1)
    near = F.filter(F.transform(F.slice(head, 1, window), lambda s: F.regexp_replace(s, r"\r\z", "")),
                    lambda s: s != "")
    return F.when((F.size(near) >= n) | (F.size(head) <= window), F.slice(near, 1, n))\
        .otherwise(F.slice(text_lines(text), 1, n))


def _count(line: Column, ch: str) -> Column:
    return F.size(F.split(line, "\\" + ch if ch in ".|" else ch, -1)) - 1


def detect_separator(lines: Column) -> Column:
    """';' or ',' when its count is the same non-zero number on every line, ';' first; else NULL."""
    def steady(ch):
        counts = F.array_distinct(F.transform(lines, lambda s: _count(s, ch)))
        return (F.size(counts) == 1) & (F.element_at(counts, 1) > 0)
    return F.when(steady(";"), F.lit(";")).when(steady(","), F.lit(","))


def csv_layout_profile(landed: DataFrame) -> DataFrame:
    """Delimiter, header fields and column count of every landed CSV file."""
    csvs = landed.filter(_ends_with_ci(F.col("path"), ".csv"))
    lines = first_lines(decode_latin1(F.col("content")))
    prof = csvs.select("path", lines.alias("_lines")).select(
        "path", "_lines", detect_separator(F.col("_lines")).alias("sep"))
    header = F.when(F.col("sep").isNull(), F.array().cast("array<string>")).otherwise(
        F.split(F.element_at("_lines", 1), F.col("sep"), -1))
    return prof.select("path", "sep", header.alias("header")).withColumn(
        "n_columns", F.size("header"))


def layout_groups(profile: DataFrame) -> DataFrame:
    """Files of one delimiter and normalised header (trimmed, lower-cased, in order) grouped."""
    norm = F.transform("header", lambda h: F.lower(tx.strip(h)))
    return profile.filter(F.col("sep").isNotNull()).select("sep", norm.alias("header"), "path") \
        .groupBy("sep", "header").agg(
            F.count(F.lit(1)).alias("n_files"),
            F.array_sort(F.collect_list("path")).alias("paths"))


def explode_cells(df: DataFrame, text: Column, sep: Column, keep: tuple[str, ...] = ("path",)) -> DataFrame:
    """Long form of delimited text: one row per data line and header field.

    The first non-empty line is the header.  ``row_no`` numbers data lines
    from 1; a cell is NULL when empty or missing from a short line; a line
    with more fields than the header gives no rows.
    """
    lined = df.select(*keep, sep.alias("_sep"), text_lines(text).alias("_lines"))
    ok = F.col("_sep").isNotNull() & (F.size("_lines") > 0)
    lined = lined.select(*keep, F.split(F.element_at("_lines", 1), F.col("_sep"), -1).alias("_header"),
                         F.when(ok, F.slice("_lines", 2, 2147483646)).alias("_data"), "_sep")
    rows = lined.select(*keep, "_header", "_sep", F.posexplode("_data").alias("_pos", "_line"))
    rows = rows.select(*keep, "_header", (F.col("_pos") + 1).alias("row_no"),
                       F.split("_line", F.col("_sep"), -1).alias("_fields"))
    rows = rows.filter(F.size("_fields") <= F.size("_header"))
    cells = rows.select(*keep, "row_no", "_fields", F.posexplode("_header").alias("_i", "column"))
    value = F.when(F.col("_i") < F.size("_fields"),
                   F.nullif(F.element_at("_fields", F.col("_i") + 1), F.lit("")))
    return cells.select(*keep, "row_no", "column", value.alias("value"))


def union_by_name(files: DataFrame) -> DataFrame:
    """Delimited files of any layout stacked into one wide table by column name.

    Each file's delimiter and header come from its first lines; names are
    trimmed and lower-cased, and a column absent from a file is NULL for its
    rows.  A name that a header repeats gets its count appended (``name#2``), an
    unnamed column its position (``#3``), and cells beyond the header are kept in
    ``extra_cells``.  Repeated rows are kept.  Only the distinct column names (schema
    metadata) reach the driver, to declare the output columns.
    """
    text = decode_latin1(F.col("content"))
    head = first_lines(text)
    prof = files.select("path", text.alias("_text"), head.alias("_head"))
    prof = prof.select("path", "_text", detect_separator(F.col("_head")).alias("sep"), "_head")
    prof = prof.select("path", "_text", "sep", F.transform(
        F.split(F.element_at("_head", 1), F.col("sep"), -1), lambda h: F.lower(tx.strip(h))).alias("_named"))

    def distinct_name(name, i):
        earlier = F.size(F.filter(F.slice("_named", 1, i), lambda other: other == name))
        return F.when(name == "", F.concat(F.lit("#"), i + 1)) \
            .when(earlier > 0, F.concat(name, F.lit("#"), earlier + 1)).otherwise(name)
    prof = prof.select("path", "_text", "sep", F.transform("_named", distinct_name).alias("_cols"))
    names = [r[0] for r in prof.select(F.explode("_cols")).distinct().orderBy(F.col("col")).collect()]
    positions = F.array(*[F.array_position("_cols", n).cast("int") for n in names])
    rows = prof.select("path", "sep", F.size("_cols").alias("_width"), positions.alias("_at"),
                       F.posexplode(F.when(F.col("sep").isNotNull(),
                                           F.slice(text_lines(F.col("_text")), 2, 2147483646))).alias("_i", "_line"))
    rows = rows.select("path", (F.col("_i") + 1).alias("row_no"), "_width", "_at",
                       F.split("_line", F.col("sep"), -1).alias("_f"))

    def cell(i, name):
        p = F.col("_at")[i]
        return F.when((p > 0) & (p <= F.size("_f")), F.nullif(F.element_at("_f", p), F.lit(""))).alias(name)
    extra = F.when(F.size("_f") > F.col("_width"), F.slice("_f", F.col("_width") + 1, F.size("_f")))
    return rows.select("path", "row_no", *[cell(i, n) for i, n in enumerate(names)], extra.alias("extra_cells"))
