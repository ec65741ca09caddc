"""Stored tables: vacancy snapshots, statistics and quarantine outputs.

Every write is a full overwrite of its own path, so storing twice leaves no
duplicate rows and an empty result leaves an empty table rather than stale
rows.  Statistics live one per folder, ``<root>/stat=<statistic name>``:
each is its own table (an empty result is written as an empty table rather
than skipped, as a dynamic partition overwrite would), and together they
form one table partitioned by ``stat`` that can be written and read in a
single job when all three are computed at once.

``replace_table`` keeps a table safe while it is replaced.  The new version is
written once, to one of two places inside the table's folder, and then a small
pointer file is switched to it in one step.  A stop at any moment leaves the old
or the new version whole, a rerun writes the unused place again, and the version
before last is overwritten by the next one.  Read such tables with ``read_table``
or find their files with ``current_version``.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vacancyscope.schemas import LABEL_STAT, SKILL_STAT, VACANCY

# Statistic names accepted by the compute entry point, and the kind of count
# each one stores.
SKILL_STAT_NAME = "skillWordCount"
SCHEDULE_STAT_NAME = "scheduleWordCount"
EXPERIENCE_STAT_NAME = "experienceWordCount"
STAT_SCHEMAS = {
    SKILL_STAT_NAME: SKILL_STAT,
    SCHEDULE_STAT_NAME: LABEL_STAT,
    EXPERIENCE_STAT_NAME: LABEL_STAT,
}


_POINTER = "_current"
_PLACES = ("_a", "_b")


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = (), fmt: str = "parquet",
                options: dict[str, str] | None = None) -> None:
    """Overwrite ``path`` with ``df``."""
    writer = df.write.mode("overwrite").format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
               options: dict[str, str] | None = None) -> DataFrame:
    return spark.read.format(fmt).options(**(options or {})).schema(schema).load(current_version(spark, path)[0])


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything is stored at ``path`` (lists files, reads no data)."""
    try:
        spark.read.schema("_probe int").parquet(current_version(spark, path)[0])
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def current_version(spark: SparkSession, path: str) -> tuple[str, str]:
    """The folder that holds the table at ``path`` now, and the note it was published with."""
    pointer = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{_POINTER}")
    files = pointer.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if not files.exists(pointer):
        return path, ""
    stream = files.open(pointer)
    try:
        place, _, note = spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").partition(" ")
    finally:
        stream.close()
    return f"{path.rstrip('/')}/{place}", note


def _publish(spark: SparkSession, path: str, place: str, note: str) -> None:
    """Switch the pointer of ``path``: written beside it, then moved over it in one step."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    pointer, new = (hadoop.Path(f"{path.rstrip('/')}/{name}") for name in (_POINTER, f"{_POINTER}-{uuid.uuid4().hex}"))
    stream = new.getFileSystem(conf).create(new, True)
    stream.write(bytearray(f"{place} {note}".encode()))
    stream.close()
    overwrite = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 1)
    overwrite[0] = getattr(hadoop, "Options$Rename").OVERWRITE
    hadoop.FileContext.getFileContext(new.getFileSystem(conf).getUri(), conf).rename(new, pointer, overwrite)


def replace_table(spark: SparkSession, df: DataFrame, path: str, schema: T.StructType,
                  partition_by: tuple[str, ...] = (), fmt: str = "parquet", options: dict[str, str] | None = None,
                  note: str = "") -> DataFrame:
    """Replace the table at ``path`` once ``df`` has been fully written; returns it read back with ``schema``.

    ``df`` may read the table that it replaces. ``note`` is kept with the version.
    """
    now = current_version(spark, path)[0]
    place = _PLACES[1] if now.endswith(f"/{_PLACES[0]}") else _PLACES[0]
    write_table(df, f"{path.rstrip('/')}/{place}", partition_by, fmt, options)
    _publish(spark, path, place, note)
    return read_table(spark, path, schema, fmt, options)


def write_vacancies(df: DataFrame, path: str) -> None:
    """Store vacancy documents (the snapshot) at ``path``, replacing it."""
    write_table(df.select(*[F.col(f.name).cast(f.dataType) for f in VACANCY.fields]), path)


def read_vacancies(spark: SparkSession, path: str, fmt: str = "parquet",
                   options: dict[str, str] | None = None) -> DataFrame:
    """Read stored vacancy documents with the declared schema.

    ``fmt="json"`` reads JSON-lines documents through the wire schema, so ids
    and salary bounds may be quoted or bare and unknown fields are ignored;
    other formats are read with the stored schema directly.
    """
    if fmt == "json":
        from vacancyscope.functions.json import vacancy_from_wire
        from vacancyscope.schemas import VACANCY_WIRE

        wire = read_table(spark, path, VACANCY_WIRE, fmt, options)
        return wire.select(F.struct(*wire.columns).alias("_w")).select(*vacancy_from_wire(F.col("_w")))
    return read_table(spark, path, VACANCY, fmt, options)


def stat_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/stat={name}"


def write_all_stats(spark: SparkSession, combined: DataFrame, root: str) -> None:
    """Store ``stat, keyword, count double`` rows (``stat`` a statistic name) in one write.

    Replaces every statistic under ``root``; a statistic with no rows is
    stored as an empty table.
    """
    write_table(combined.select("keyword", F.col("count").cast("double").alias("count"), "stat"),
                root, ("stat",))
    for name in STAT_SCHEMAS:
        if not table_exists(spark, stat_path(root, name)):
            write_table(spark.createDataFrame([], "keyword string, count double"), stat_path(root, name))


def read_all_stats(spark: SparkSession, root: str) -> DataFrame:
    """All stored statistics as ``stat, keyword, count double``, however each was stored."""
    stored = [read_stat(spark, root, name).select(F.lit(name).alias("stat"), "keyword", F.col("count").cast("double").alias("count"))
              for name in STAT_SCHEMAS if table_exists(spark, stat_path(root, name))]
    return reduce(DataFrame.union, stored) if stored else spark.createDataFrame([], "stat string, keyword string, count double")


def write_stat(df: DataFrame, root: str, name: str) -> None:
    """Store statistic ``name`` (``keyword, count``) in its own table."""
    schema = STAT_SCHEMAS[name]
    write_table(df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]),
                stat_path(root, name))


def read_stat(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read stored statistic ``name`` as typed rows.

    Counts written as text by other writers are parsed back to numbers.
    """
    schema = STAT_SCHEMAS[name]
    raw = spark.read.parquet(current_version(spark, stat_path(root, name))[0])
    return raw.select(F.col("keyword").cast("string").alias("keyword"),
                      F.col("count").cast(schema["count"].dataType).alias("count"))
