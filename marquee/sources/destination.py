"""A destination database: catalog tables stored under one folder.

Tables are Parquet, registered in the session catalog so that views over
them see later appends.  Appends go through ``insertInto``, which also
refreshes every cached plan that reads the table.

New contents of a whole table are written to a folder of their own.  A small
record then names that folder as the table's, in one step, so a write that
fails leaves the old rows in place.  Frames read before the switch keep the
rows they were made of.  Old folders stay until someone removes them.
"""

from __future__ import annotations

import json
import uuid
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.session import new_work_dir
from marquee.sources import catalog


class Destination:
    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark = spark
        self.database = database
        self.location = location.rstrip("/")
        catalog.create_database(spark, database, f"{self.location}/_db")
        self._register_stored()

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> "Destination":
        """A new, empty destination in the shared work folder."""
        location = new_work_dir(spark, label)
        safe = "".join(ch if ch.isalnum() else "_" for ch in label)
        return cls(spark, f"mq_{safe}_{uuid.uuid4().hex[:10]}", location)

    def name(self, table: str) -> str:
        return catalog.qualified(self.database, table)

    def exists(self, table: str) -> bool:
        return catalog.table_exists(self.spark, self.database, table)

    def create(self, table: str, schema: T.StructType, partition_by: tuple[str, ...] = (),
               replace: bool = False) -> str:
        """Create the table empty; with ``replace``, also where it exists."""
        if replace or not self.exists(table):
            folder = self._new_folder(table)
            catalog.ensure_folder(self.spark, folder)
            self._publish(table, schema, partition_by, folder)
        return self.name(table)

    # -- which folder a table's rows are in ---------------------------------

    def _records(self, table: str) -> list[str]:
        fs, folder = self._file(f"_tables/{table}")
        return sorted(s.getPath().getName() for s in fs.listStatus(folder)) if fs.exists(folder) else []

    def _layout(self, table: str) -> T.StructField:
        """The table's schema, with its folder and partition columns as metadata."""
        return T.StructType.fromJson(json.loads(self._read_text(f"_tables/{table}/{self._records(table)[-1]}"))).fields[0]

    def _new_folder(self, table: str) -> str:
        return f"{self.location}/{table}-{uuid.uuid4().hex[:12]}"

    def _publish(self, table: str, schema: T.StructType, partition_by: tuple[str, ...], folder: str) -> None:
        """Make a written folder the table's contents."""
        records = self._records(table)
        before = self._layout(table) if records else None
        layout = T.StructField("_", schema, metadata={"partition_by": list(partition_by), "folder": folder})
        self._write_text(f"_tables/{table}/{int(records[-1]) + 1 if records else 0:010d}", T.StructType([layout]).json())
        self.forget_last_id(table)
        if before and self.exists(table) and before.dataType == schema and not partition_by and not before.metadata["partition_by"]:
            self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION '{folder}'")
        else:
            catalog.create_table(self.spark, self.database, table, schema, folder, partition_by, replace=True)

    def _register_stored(self) -> None:
        """Register the tables an earlier session left here.

        The catalog may live no longer than its session; the folder keeps each
        table's layout beside its data.
        """
        fs, folder = self._file("_tables")
        if not fs.exists(folder):
            return
        for status in fs.listStatus(folder):
            table = status.getPath().getName()
            if not self._records(table):
                continue
            layout = self._layout(table)
            partition_by = tuple(layout.metadata["partition_by"])
            if not self.exists(table):
                catalog.create_table(self.spark, self.database, table, layout.dataType, layout.metadata["folder"], partition_by)
            if partition_by:
                # Also of a table that exists: its writer may have stopped before listing the partitions.
                self.spark.sql(f"MSCK REPAIR TABLE {self.name(table)}")

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def insert(self, df: DataFrame, table: str, overwrite: bool = False) -> None:
        """Append rows, or with ``overwrite`` replace the table's.

        Of a partitioned table, only partitions that have new rows are replaced.
        """
        layout = self._layout(table) if overwrite else None
        if overwrite and not layout.metadata["partition_by"]:
            self.load(table, df, layout.dataType)
            return
        self.forget_last_id(table)
        catalog.insert(df, self.name(table), overwrite=overwrite)

    def load(self, table: str, df: DataFrame, schema: T.StructType | None = None,
             partition_by: tuple[str, ...] = ()) -> str:
        """Fill ``table`` with the frame's rows, under its (or the given) schema.

        What the table held before is replaced once all rows are written.
        """
        schema, folder = schema or df.schema, self._new_folder(table)
        rows = df.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])
        rows.write.partitionBy(*partition_by).parquet(folder)
        self._publish(table, schema, partition_by, folder)
        if partition_by:
            self.spark.sql(f"MSCK REPAIR TABLE {self.name(table)}")
        return self.name(table)

    def count(self, table: str) -> int:
        return self.table(table).count()

    # -- small files beside the tables -------------------------------------
    #
    # Reading one is a file-system call on the Spark driver, not a Spark job.

    def _file(self, name: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.location}/{name}")
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def _write_text(self, name: str, text: str) -> None:
        """Write a small file; a name that is new appears only once it is whole."""
        fs, path = self._file(name)
        written = path if fs.exists(path) else self._file(f"_written/{uuid.uuid4().hex}")[1]
        stream = fs.create(written, True)
        stream.write(bytearray(text.encode()))
        stream.close()
        if written != path:
            fs.mkdirs(path.getParent())
            if not fs.rename(written, path):
                raise RuntimeError(f"another writer has just stored {path}")

    def _read_text(self, name: str) -> str:
        fs, path = self._file(name)
        stream = fs.open(path)
        text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        stream.close()
        return text

    # A marker is a file under ``_markers`` that says whether a step is done.

    @staticmethod
    def _marker(marker: str) -> str:
        return "_markers/" + "".join(ch if ch.isalnum() or ch in "-_." else "_" for ch in marker)

    def has_marker(self, marker: str) -> bool:
        fs, path = self._file(self._marker(marker))
        return bool(fs.exists(path)) and self._read_text(self._marker(marker)) == "done"

    def write_marker(self, marker: str) -> None:
        self._write_text(self._marker(marker), "done")

    def withdraw_marker(self, marker: str) -> None:
        """Say that the step is no longer done, before repeating it."""
        if self.has_marker(marker):
            self._write_text(self._marker(marker), "withdrawn")

    # The largest id a table has or has given out, kept so that nobody has to
    # scan for it.  Any write that may bring other ids makes it unknown.

    def last_id(self, table: str) -> int | None:
        fs, path = self._file(f"_last_ids/{table}")
        text = self._read_text(f"_last_ids/{table}") if fs.exists(path) else ""
        return int(text) if text else None

    def keep_last_id(self, table: str, value: int) -> None:
        self._write_text(f"_last_ids/{table}", str(value))

    def forget_last_id(self, table: str) -> None:
        if self.last_id(table) is not None:
            self._write_text(f"_last_ids/{table}", "")

    # A note is a short text filed under a folder and a name.

    def write_note(self, folder: str, name: str, text: str) -> None:
        self._write_text(f"_notes/{folder}/{quote(name, safe='')}", text)

    def note_names(self, folder: str) -> list[str]:
        fs, path = self._file(f"_notes/{folder}")
        return sorted(unquote(s.getPath().getName()) for s in fs.listStatus(path)) if fs.exists(path) else []

    def note(self, folder: str, name: str) -> str | None:
        file = f"_notes/{folder}/{quote(name, safe='')}"
        fs, path = self._file(file)
        return self._read_text(file) if fs.exists(path) else None
