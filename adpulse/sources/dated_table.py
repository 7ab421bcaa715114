"""A Parquet table by date whose changes take effect whole, one after the other.

Layout under the table's folder::

    change=C/date=D/    the rows that one change gave a date
    _versions/N         which folder holds each date since version N

A change writes its dates beside the old ones and then the next version, which only one writer
can create. A crash before that leaves the table as it was, and what it wrote is never read. A
writer that finds the version taken starts again if the other one changed a date of its own, so
no change is lost and an older one never comes back. Readers keep the version they began with.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class DatedTable:
    """A table with a `date` column, kept under one folder."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path, schema

    def _hadoop_path(self, *parts: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path("/".join([self.path, *parts]))

    def _files(self):
        return self._hadoop_path().getFileSystem(self.spark._jsc.hadoopConfiguration())

    def create(self) -> None:
        """Make the table's folder if it is missing."""
        self._files().mkdirs(self._hadoop_path("_versions"))

    def version(self) -> tuple[int, dict[str, str]]:
        """The newest version and the folder of each date (``date=D``) in it."""
        files, folder = self._files(), self._hadoop_path("_versions")
        found = files.listStatus(folder) if files.exists(folder) else []
        numbers = [int(name) for f in found if (name := f.getPath().getName()).isdigit()]
        if not numbers:
            return 0, {}
        stream = files.open(self._hadoop_path("_versions", f"{max(numbers):012d}"))
        try:
            return max(numbers), json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _record(self, number: int, folders: dict[str, str]) -> bool:
        """Make ``folders`` the given version; False if another writer was first."""
        draft = self._hadoop_path("_versions", f"draft-{uuid.uuid4().hex}")
        stream = self._files().create(draft)
        stream.write(json.dumps(folders, indent=0).encode())
        stream.close()
        context = self.spark._jvm.org.apache.hadoop.fs.FileContext.getFileContext(
            self._files().getUri(), self.spark._jsc.hadoopConfiguration()
        )
        no_option = self.spark.sparkContext._gateway.new_array(self.spark._jvm.org.apache.hadoop.fs.Options.Rename, 0)
        try:
            context.rename(draft, self._hadoop_path("_versions", f"{number:012d}"), no_option)
        except Py4JJavaError as err:
            if "FileAlreadyExists" not in err.java_exception.getClass().getName():
                raise
            self._files().delete(draft, False)
            return False
        return True

    def _rows(self, folders: dict[str, str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        paths = [f"{self.path}/{change}/{day}" for day, change in folders.items()]
        rows = self.spark.read.schema(self.schema).option("basePath", self.path).parquet(*paths)
        return rows.select(*self.schema.fieldNames())

    def read(self, dates: list[dt.date] | None = None) -> DataFrame:
        """Rows of the newest version, of some dates only if given."""
        _, folders = self.version()
        return self._rows(_of_dates(folders, dates))

    def locations(self) -> dict[str, str]:
        """The folder of each date, for a catalog."""
        return {day.removeprefix("date="): f"{self.path}/{change}/{day}" for day, change in self.version()[1].items()}

    def change(self, make: Callable[[DataFrame], DataFrame], dates: list[dt.date] | None = None) -> None:
        """Replace the rows of ``dates`` (all rows without it) by what ``make`` returns for the stored ones."""
        while True:
            number, before = self.version()
            own = _of_dates(before, dates)
            change = f"change={number + 1:012d}-{uuid.uuid4().hex[:12]}"
            rows = make(self._rows(own)).select(*self.schema.fieldNames())
            rows.hint("rebalance", "date").write.option("compression", "zstd").partitionBy("date").parquet(f"{self.path}/{change}")
            written = self._files().globStatus(self._hadoop_path(change, "date=*")) or []
            new = {f.getPath().getName(): change for f in written}
            latest = before
            while _of_dates(latest, dates) == own:
                if self._record(number + 1, {d: c for d, c in latest.items() if d not in own} | new):
                    return
                number, latest = self.version()


def _of_dates(folders: dict[str, str], dates: list[dt.date] | None) -> dict[str, str]:
    if dates is None:
        return folders
    wanted = {f"date={d}" for d in dates}
    return {day: change for day, change in folders.items() if day in wanted}
