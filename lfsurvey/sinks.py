"""Stored tables: declaring them, and writing typed rows, rejects, reports and staged files.

Tables are plain Parquet folders.  Rewrites use dynamic partition overwrite,
so replaying a write replaces exactly the partitions it touches and leaves
the others alone, which keeps every job safe to re-run after a failure.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lfsurvey import schemas as S

PERSON_TABLE = "enemdu_persona"
DWELLING_TABLE = "enemdu_vivienda"
DICTIONARY_TABLE = "diccionario_provincias"
BY_AREA_TABLE = "indicadores_persona_nacionales"
BY_PARISH_TABLE = "indicadores_persona_canton"
POVERTY_TABLE = "indicadores_pobreza"

# Partition layout of each stored table.  Fact tables are partitioned by the
# staged file, so a later delivery of a file replaces exactly that file's rows.
TABLE_PARTITIONS = {
    PERSON_TABLE: ("source_file",),
    DWELLING_TABLE: ("source_file",),
    DICTIONARY_TABLE: (),
    BY_AREA_TABLE: (),
    BY_PARISH_TABLE: (),
    POVERTY_TABLE: (),
}

_FACT_KEYS = [T.StructField("source_file", T.StringType(), False),
              T.StructField("file_modified", T.TimestampType(), False),
              T.StructField("line_no", T.IntegerType(), False)]


def stored_schema(table: str) -> T.StructType:
    """Schema of a stored table; fact tables also carry their line keys."""
    base = S.TABLE_SCHEMAS[table]
    if TABLE_PARTITIONS[table]:
        return T.StructType(_FACT_KEYS + list(base.fields))
    return base


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for intermediate output under the session's checkpoint folder.

    The checkpoint folder is the shared location a cluster names in
    ``spark.checkpoint.dir``.  Without one, a session on a single machine gets a
    temporary folder; on a cluster, whose machines don't share such folders, that is an error.
    """
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        base = tempfile.mkdtemp(prefix="lfsurvey-checkpoints-")
        spark.sparkContext.setCheckpointDir(base)
        base = spark.sparkContext.getCheckpointDir()
    return f"{base.rstrip('/')}/lfsurvey/{name}-{uuid.uuid4().hex[:12]}"


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str, fmt: str = "parquet",
                  options: dict | None = None) -> DataFrame:
    """The table stored at ``path``, or no rows if nothing has been stored there; other errors are raised."""
    try:
        return spark.read.schema(schema).options(**(options or {})).format(fmt).load(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet under the session's checkpoint folder and read back.

    Used where one intermediate result feeds several outputs, so the work
    behind it (archive expansion, layout resolution, typed coercion) runs
    once and a lost executor re-reads the saved copy instead of recomputing
    it.  A plain write keeps the optimizer from deriving constraints over
    the wide coercion plan, which a Dataset checkpoint would do.
    """
    path = work_dir(df.sparkSession, "saved")
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def declare_tables(spark: SparkSession, store_dir: str, database: str = "indicadores") -> list[str]:
    """Create the database and the six stored tables at ``store_dir`` if they do not exist."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    names = []
    for table in TABLE_PARTITIONS:
        loc = os.path.join(store_dir, table)
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{table}` ({_ddl(stored_schema(table))}) "
                  f"USING parquet LOCATION '{loc}'")
        names.append(f"{database}.{table}")
    return names


def replace_table(df: DataFrame, name: str, folder: str, keys: list[str]) -> None:
    """Write ``df`` to the new ``folder``, clustered by ``keys``, and let the declared table ``name`` point there.

    Readers see the old rows until all new ones are stored; the old files stay.  As each file holds a
    narrow range of keys, a filter on the first of them skips most files.
    """
    schema = df.sparkSession.table(name).schema
    df.select(*[F.col(f.name).cast(f.dataType) for f in schema]).repartitionByRange(*keys).sortWithinPartitions(*keys) \
        .write.parquet(folder)
    df.sparkSession.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
    df.sparkSession.catalog.refreshTable(name)


def write_partitions(df: DataFrame, path: str, partitions: tuple[str, ...], fmt: str = "parquet",
                     options: dict | None = None) -> None:
    """Overwrite only the partitions ``df`` holds rows for (or the whole folder when unpartitioned)."""
    w = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    for k, v in (options or {}).items():
        w = w.option(k, v)
    if partitions:
        w = w.partitionBy(*partitions)
    w.format(fmt).save(path)


def write_fact_table(typed: DataFrame, path: str) -> None:
    """Store typed fact rows, one partition per staged file, rows sorted by period for skipping.

    Each file is spread over tasks by blocks of a million lines, so a file
    holding a large share of all rows is still written in parallel.
    """
    block = F.floor(F.col("line_no") / F.lit(LINES_PER_WRITE_TASK))
    write_partitions(typed.repartition("source_file", block).sortWithinPartitions("periodo", "line_no"),
                     path, ("source_file",))


LINES_PER_WRITE_TASK = 1_000_000


def write_rejects(rejects: DataFrame, path: str) -> None:
    """Write rejected lines as one ';' CSV with a header per source file."""
    write_partitions(rejects.repartition("source_file").sortWithinPartitions("line_no"), path,
                     ("source_file",), fmt="csv", options={"sep": ";", "header": "true"})


def store_indicators(df: DataFrame, path: str, measures: tuple[str, ...], keys: list[str]) -> None:
    """Store an indicator table with its measures as 4-byte floats, clustered by its keys."""
    out = df.select(*[F.col(c).cast("float") if c in measures else F.col(c) for c in df.columns])
    out.repartitionByRange(*keys).sortWithinPartitions(*keys).write.mode("overwrite").parquet(path)


# ---------------------------------------------------------------- staged files

_WRITE_RESULT = T.StructType([
    T.StructField("source_id", T.StringType()),
    T.StructField("staged_path", T.StringType()),
    T.StructField("bytes", T.LongType()),
])


def _write_files(out_dir: str):
    def run(batches):
        fs, base = pafs.FileSystem.from_uri(out_dir)
        ids, paths, sizes = [], [], []
        for batch in batches:
            for sid, dataset, content in zip(batch.column("source_id").to_pylist(),
                                             batch.column("dataset").to_pylist(),
                                             batch.column("content").to_pylist()):
                folder = f"{base.rstrip('/')}/{dataset}"
                fs.create_dir(folder, recursive=True)
                target = f"{folder}/{sid}"
                with fs.open_output_stream(target) as out:
                    out.write(content or b"")
                ids.append(sid)
                paths.append(target)
                sizes.append(len(content or b""))
        if ids:
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.string()), pa.array(paths, pa.string()), pa.array(sizes, pa.int64())],
                names=["source_id", "staged_path", "bytes"])
    return run


def write_staged_files(staged: DataFrame, out_dir: str) -> DataFrame:
    """Write each staged file's bytes to ``<out_dir>/<dataset>/<source_id>`` from the executors.

    ``staged`` holds ``source_id``, ``dataset`` and ``content``; the result
    lists what was written.  Writing the same staged name again replaces it.
    """
    return staged.select("source_id", "dataset", "content").mapInArrow(_write_files(out_dir), _WRITE_RESULT)
