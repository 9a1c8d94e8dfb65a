"""A set of quads that batches of changes keep up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..plans import program as prog
from ..plans.feed import base_versions, change_versions, is_present, present
from ..schema import QUAD_COLUMNS

# ``before`` is the quad's version before the batch that wrote the row; null if it is new.
VERSION_SCHEMA = "s string, p string, o string, g string, version long, before long"
LAYOUT_SCHEMA = "part int, batch long, parts int"
START = -1  # the batch before the first one

PART_ROWS = 2_000_000
MAX_PARTS = 4_096
# A graph lies in so many parts at most, so a change to a large one rewrites a piece of it.
PIECES_OF_A_GRAPH = 8
# So many tasks at most write a part, so none has to hold a whole one.
FILES_OF_A_PART = 8


class LiveQuads:
    """Quads in Parquet, divided into parts by graph and subject.

    A batch of changes rewrites the parts it touches, under its own number, and then writes
    the layout: for every part, the batch that wrote it last. Files of earlier batches are
    never changed. So readers see whole batches only, and a batch that is applied again, in
    part or in full, gives the same store. Batches are numbered from 0 without gaps, as
    Structured Streaming does. Retracted quads stay as rows with their version, which tells
    when an older change arrives late; readers don't see them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def start(self, base: DataFrame) -> None:
        """Begin with the quads of ``base``, unless the store exists."""
        if prog.path_exists(self.spark, f"{self.path}/layout/batch={START}/_SUCCESS"):
            return
        parts = min(MAX_PARTS, 8 + base.count() // PART_ROWS)
        self._write(base_versions(base).withColumn("before", F.lit(None).cast("long")), START, {}, parts)

    def update(self, changes: DataFrame, batch_id: int) -> None:
        """Apply feed rows. For each quad the highest sequence number of all batches decides."""
        written, parts = self._layout(batch_id - 1)
        versions = change_versions(changes)
        touched = versions.select(self._part(parts)).distinct().collect()  # MAX_PARTS at most
        before = self._versions({r.part: written[r.part] for r in touched if r.part in written})
        rows = before.withColumn("before", F.col("version")).unionByName(versions, True)
        self._write(rows, batch_id, written, parts)

    def changed_predicates(self, batch_id: int) -> set[str]:
        """Predicates of the quads that a batch added or removed; few, as they are a vocabulary."""
        rows = self.spark.read.schema(VERSION_SCHEMA).parquet(f"{self.path}/quads/batch={batch_id}")
        was = F.coalesce(is_present(F.col("before")), F.lit(False))
        return {r.p for r in rows.where(is_present(F.col("version")) != was).select("p").distinct().collect()}

    def quads(self) -> DataFrame:
        """The quads after the last complete batch."""
        fs, path = prog._fs_path(self.spark, f"{self.path}/layout")
        names = [s.getPath().getName() for s in fs.listStatus(path)]
        batches = sorted((int(n.removeprefix("batch=")) for n in names), reverse=True)
        last = next(
            b for b in batches
            if prog.path_exists(self.spark, f"{self.path}/layout/batch={b}/_SUCCESS")
        )
        return present(self._versions(self._layout(last)[0]))

    @staticmethod
    def _part(parts: int):
        piece = F.pmod(F.xxhash64("s"), F.lit(PIECES_OF_A_GRAPH))
        return F.pmod(F.xxhash64("g", piece), F.lit(parts)).cast("int").alias("part")

    def _layout(self, batch_id: int) -> tuple[dict[int, int], int]:
        path = f"{self.path}/layout/batch={batch_id}"
        rows = self.spark.read.schema(LAYOUT_SCHEMA).parquet(path).collect()
        return {r.part: r.batch for r in rows if r.part is not None}, rows[0].parts

    def _versions(self, written: dict[int, int]) -> DataFrame:
        if not written:
            return self.spark.createDataFrame([], VERSION_SCHEMA)
        paths = [f"{self.path}/quads/batch={b}/part={k}" for k, b in written.items()]
        return self.spark.read.schema(VERSION_SCHEMA).parquet(*paths)

    def _laid_out(self, versions: DataFrame, parts: int) -> DataFrame:
        """The newest version of each quad, with its part.

        One shuffle brings a quad's versions together and deals out the parts. One sort finds the
        newest and leaves rows in the order of predicates, so that a pattern skips most row groups.
        """
        file = F.pmod(F.shiftright(F.xxhash64("s"), 8), F.lit(FILES_OF_A_PART)).alias("file")
        dealt = versions.select("*", self._part(parts), file).repartition("part", "file")
        newest_first = Window.partitionBy("part", "p", "file", "s", "o", "g").orderBy(F.desc("version"))
        whole = newest_first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        return (
            dealt.withColumn("place", F.row_number().over(newest_first))
            .withColumn("before", F.max("before").over(whole))
            .where("place = 1")
            .select(*QUAD_COLUMNS, "version", "before", "part")
        )

    def _write(
        self, versions: DataFrame, batch_id: int, written: dict[int, int], parts: int
    ) -> None:
        path = f"{self.path}/quads/batch={batch_id}"
        laid_out = self._laid_out(versions, parts)
        laid_out.write.mode("overwrite").partitionBy("part").parquet(path)
        new = self.spark.read.schema(f"{VERSION_SCHEMA}, part int").parquet(path)
        written = written | {r.part: batch_id for r in new.select("part").distinct().collect()}
        # A store without quads has one row without a part.
        rows = [(k, b, parts) for k, b in written.items()] or [(None, None, parts)]
        layout = self.spark.createDataFrame(rows, LAYOUT_SCHEMA).coalesce(1)
        layout.write.mode("overwrite").parquet(f"{self.path}/layout/batch={batch_id}")
