"""Read monthly Parquet trip files into one table, tracking each row's source file and original order."""

from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from curbpulse.schema import ROW_SEQ, SOURCE_FILE, TRIP_FIELD_TYPES
from curbpulse.settings import get_default_source
from curbpulse.sources.deliveries import Deliveries, PartFile
from curbpulse.sources.folders import FileEntry, files_under, literally, glob_entries
from curbpulse.sources.sinks import write_parquet
from curbpulse.sources.tables import SchemaValidationError

Source = str | Sequence[str] | None

SKIPPED = "skipped.parquet"
_SUFFIX = ".parquet"
_TYPES = {ROW_SEQ: "bigint", SOURCE_FILE: "string", **TRIP_FIELD_TYPES}


class TripFiles(Deliveries):
    """The trip files in ``source``, which may be a trip file, a folder of them, a glob pattern, or a list of those.

    A trip file is any single file or folder of part files named ``*.parquet``. If ``source`` is None, the configured
    default is used. Raises :class:`SchemaValidationError` if no file is usable.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source = None,
        needed: Sequence[str] = (),
        strict: bool = False,
    ):
        self._source = get_default_source(spark) if source is None else source
        patterns = [self._source] if isinstance(self._source, str) else self._source
        matches = {
            pattern: glob_entries(spark, literally(pattern))
            or glob_entries(spark, pattern)
            for pattern in patterns
        }
        parts = _parts(
            spark, [entry for entries in matches.values() for entry in entries]
        )
        super().__init__(spark, parts, _TYPES, needed, strict)
        for pattern in (pattern for pattern, entries in matches.items() if not entries):
            self.set_aside(pattern, "it does not exist")
        self._require_some()

    def process[T](self, action: Callable[[DataFrame], T], **read_options) -> T:
        """Run :meth:`Deliveries.process`, raising an error if no usable file remains."""
        result = super().process(action, **read_options)
        self._require_some()
        return result

    def skipped(self) -> DataFrame:
        """Return the ``source_file`` and ``reason`` for every skipped file."""
        return (
            self.inventory()
            .filter("reason IS NOT NULL")
            .selectExpr(f"file_name AS {SOURCE_FILE}", "reason")
        )

    def report(self, output: str) -> None:
        """Store :meth:`skipped` as ``skipped.parquet``, if there is anything to say or an earlier list to replace."""
        if self.unusable or glob_entries(self.spark, literally(f"{output}/{SKIPPED}")):
            write_parquet(self.skipped(), f"{output}/{SKIPPED}")

    def _require_some(self) -> None:
        if not self.usable:
            raise SchemaValidationError(f"Found no usable trip file in {self._source}.")


def read_trip_files(
    spark: SparkSession,
    source: Source = None,
    needed: Sequence[str] = (),
    strict: bool = False,
) -> DataFrame:
    """Read trips from the usable :class:`TripFiles`, with ``source_file``, ``row_seq`` and the standard types."""
    return TripFiles(spark, source, needed, strict).read()


def _parts(spark: SparkSession, entries: Sequence[FileEntry]) -> list[PartFile]:
    """List the part files of the trip files at or under ``entries``, sorted by entry and then by path."""
    roots = {}
    for index, entry in enumerate(entries):
        roots.setdefault(entry.path.rpartition(":/")[2].strip("/"), (index, entry))
    indexed_parts = []
    for uri in files_under(spark, [entry.path for entry in entries]):
        segments = unquote(uri).rpartition(":/")[2].strip("/").split("/")
        depth = next(
            depth
            for depth in range(len(segments), -1, -1)
            if "/".join(segments[:depth]) in roots
        )
        index, entry = roots["/".join(segments[:depth])]
        if not entry.is_folder or entry.name.endswith(_SUFFIX):
            indexed_parts.append((index, PartFile(uri, entry.path)))
        elif segments[depth].endswith(_SUFFIX):
            indexed_parts.append(
                (index, PartFile(uri, f"{entry.path}/{segments[depth]}"))
            )
    return [part for _, part in sorted(indexed_parts)]
