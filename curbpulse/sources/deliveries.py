"""Read delivered Parquet files with varying column names and types into one table with declared types.

Files are grouped by footer schema and each group is read in one scan, so the plan does not grow with the file count.
Unusable files are skipped and the reason is recorded. Storage errors never cause a skip: they fail the job.
"""

import itertools
import re
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbpulse.functions.clock import from_epoch_nanos
from curbpulse.functions.parsing import parse_timestamp
from curbpulse.functions.values import alias_columns
from curbpulse.operators.ordering import union_all
from curbpulse.reporting import log
from curbpulse.schema import ROW_SEQ, SOURCE_FILE
from curbpulse.sources.folders import literally
from curbpulse.sources.footers import Footer, StoredColumn, read_footers
from curbpulse.sources.tables import SchemaValidationError, create_small_table

STORED_AS = "stored_as"
INVENTORY_SCHEMA = "file_name string, path string, n_rows bigint, reason string"

_TIME_KINDS = ("millis", "micros", "nanos", "utc")
_CONVERTIBLE_KINDS = {
    "bigint": ("number",),
    "double": ("number",),
    "string": ("text", *_TIME_KINDS),
    "timestamp_ntz": ("text", *_TIME_KINDS),
}
_PATH = "_metadata.file_path"
_ROW_INDEX = "_metadata.row_index"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class PartFile(NamedTuple):
    """A part file's URI as listed by Spark, and the path of the delivery it belongs to."""

    uri: str
    delivery: str

    @property
    def name(self) -> str:
        """The base name of the delivery path."""
        return _basename(self.delivery)

    @property
    def key(self) -> str:
        """The URI without its scheme, which Spark formats inconsistently."""
        return self.uri.rpartition(":/")[2].lstrip("/")


class Deliveries:
    """A reader that combines deliveries (files or directories of part files) into one table with the given ``types``.

    An entire delivery is skipped if any part is not Parquet, is corrupt, or has one of ``required_columns`` missing
    or stored in an incompatible type. In ``strict`` mode, the job fails instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        parts: Iterable[PartFile],
        types: Mapping[str, str],
        required_columns: Sequence[str] = (),
        strict: bool = False,
    ):
        self.spark = spark
        self._parts = list(parts)
        self._types = types
        self._strict = strict
        self._footers = read_footers(spark, [part.uri for part in self._parts])
        self.unusable: dict[str, str] = {}
        for part in self._parts:
            if reason := self._footers[part.uri].fault or self._column_faults(
                part, required_columns
            ):
                self.set_aside(part.delivery, reason)

    @property
    def usable(self) -> list[PartFile]:
        """The part files of deliveries that have not been skipped, in input order."""
        return [part for part in self._parts if part.delivery not in self.unusable]

    def set_aside(self, delivery: str, reason: str) -> None:
        """Skip a delivery and log the reason, or raise in strict mode."""
        if self._strict:
            raise SchemaValidationError(f"{delivery}: {reason}")
        log.warning("skipped %s: %s", delivery, reason)
        self.unusable.setdefault(delivery, reason)

    def lacking(self, column: str) -> list[PartFile]:
        """Return the usable part files that are missing ``column``."""
        return [part for part in self.usable if column not in self._kinds(part)]

    def row_counts(self, parts: Iterable[PartFile]) -> Counter[str]:
        """Count the rows in ``parts`` per delivery name, using footer metadata to avoid a scan."""
        counts: Counter[str] = Counter()
        for part in parts:
            counts[part.name] += self._footers[part.uri].n_rows
        return counts

    def inventory(self) -> DataFrame:
        """Return one row per delivery with its ``n_rows``, or the ``reason`` it was skipped."""
        counts: Counter[str] = Counter()
        for part in self.usable:
            counts[part.delivery] += self._footers[part.uri].n_rows
        inventory_rows = [
            (_basename(path), path, counts.get(path), self.unusable.get(path))
            for path in [*counts, *self.unusable]
        ]
        return create_small_table(
            self.spark, inventory_rows, INVENTORY_SCHEMA
        ).coalesce(1)

    def read(self, first_row: int = 0, storage_of: str | None = None) -> DataFrame:
        """Read the usable files with lowercase column names and the declared types. Missing columns are null.

        Timestamps are truncated to microseconds, and those marked as UTC keep their wall-clock time. If declared
        but missing from a file, ``source_file`` defaults to the delivery name and ``row_seq`` to the global row
        index starting at ``first_row``. If ``storage_of`` names a column, its storage kind is added as ``stored_as``.
        """
        if not (parts := self.usable):
            raise SchemaValidationError(
                f"Found no usable file among the {len(self.unusable)} given."
            )
        offsets = itertools.accumulate(
            (self._footers[part.uri].n_rows for part in parts), initial=first_row
        )
        offsets_by_layout: dict[tuple, dict[PartFile, int]] = {}
        for part, offset in zip(parts, offsets):
            layout = frozenset(self._footers[part.uri].columns), self._folder_columns(
                part
            )
            offsets_by_layout.setdefault(layout, {})[part] = offset
        return union_all(
            [
                self._scan(part_offsets, storage_of)
                for part_offsets in offsets_by_layout.values()
            ]
        )

    def process[T](self, action: Callable[[DataFrame], T], **read_options) -> T | None:
        """Run ``action`` on the output of :meth:`read`, retrying without any delivery found to be corrupt.

        The action must be idempotent. Returns None if no usable delivery remains.
        """
        while self.usable:
            try:
                return action(self.read(**read_options))
            except (Py4JJavaError, PySparkException) as error:
                message = str(error)
                failed_part = next(
                    (part for part in self.usable if part.key in message), None
                )
                if (
                    failed_part is None
                    or (decode_error := self._damage(failed_part)) is None
                ):
                    raise
                self.set_aside(
                    failed_part.delivery, f"its content is damaged: {decode_error}"
                )
        return None

    def _damage(self, part: PartFile) -> str | None:
        """Return the part's decode error, or None if there is no reproducible one.

        To rule out storage failures, two scans must fail identically with a successful full read in between.
        """

        def get_scan_error() -> str | None:
            try:
                self._scan({part: 0}).write.format("noop").mode("append").save()
            except (Py4JJavaError, PySparkException) as error:
                return re.sub(
                    r"@[0-9a-f]+",
                    "",
                    str(error).rpartition("Caused by: ")[2].splitlines()[0],
                )
            return None

        first_error = get_scan_error()
        self.spark.read.text(literally(unquote(part.uri))).count()
        return first_error if first_error == get_scan_error() else None

    def _folder_columns(self, part: PartFile) -> tuple[str, ...]:
        """Return the declared columns that come from Hive-style ``column=value`` directories within the delivery."""
        stored_columns = {
            column.name.lower() for column in self._footers[part.uri].columns
        }
        partition_columns = re.findall(
            r"/(\w+)=[^/]*(?=/)", unquote(part.uri).rpartition(part.name)[2].lower()
        )
        return tuple(
            name
            for name in partition_columns
            if name in self._types and name not in stored_columns
        )

    def _kinds(self, part: PartFile) -> dict[str, str]:
        kinds = {
            column.name.lower(): column.kind
            for column in self._footers[part.uri].columns
        }
        return kinds | dict.fromkeys(self._folder_columns(part), "folder")

    def _column_faults(self, part: PartFile, required_columns: Sequence[str]) -> str:
        footer = self._footers[part.uri]
        kinds = self._kinds(part)
        name_counts = Counter(column.name.lower() for column in footer.columns)
        errors = [
            f"column {name} occurs twice"
            for name, count in name_counts.items()
            if count > 1
        ]
        for name in required_columns:
            if name not in kinds:
                errors.append(f"column {name} is missing")
            elif kinds[name] not in (
                "null",
                "folder",
                *_CONVERTIBLE_KINDS[self._types[name]],
            ):
                errors.append(
                    f"column {name} is {_get_scan_type(footer, name)}, not {self._types[name]}"
                )
        return "; ".join(errors)

    def _scan(
        self, part_offsets: Mapping[PartFile, int], storage_of: str | None = None
    ) -> DataFrame:
        """Read parts with the same schema in one scan. ``part_offsets`` maps each part to its first ``row_seq``."""
        first_part = next(iter(part_offsets))
        stored_columns = self._footers[first_part.uri].columns
        path = F.col(_PATH)
        schema = ", ".join(
            f"{_quote_identifier(name)} {scan_type}"
            for name, scan_type, _ in stored_columns
            if scan_type != "void"
        )
        df = self.spark.read.schema(schema or "_nothing int").parquet(
            *_to_glob_patterns(part_offsets)
        )

        columns = {
            column.name.lower(): _cast_column(
                column, self._types.get(column.name.lower())
            )
            for column in stored_columns
        }
        for name in self._folder_columns(first_part):
            value = F.replace(
                F.regexp_extract(path, f"(?i).*/{name}=([^/]*)/", 1),
                F.lit("+"),
                F.lit("%252B"),
            )
            columns[name] = F.nullif(
                F.url_decode(F.url_decode(value)), F.lit(_NULL_PARTITION)
            ).cast(self._types[name])
        if storage_of is not None:
            columns[STORED_AS] = F.lit(self._kinds(first_part).get(storage_of)).cast(
                "string"
            )

        missing_columns = [
            name
            for name in (ROW_SEQ, SOURCE_FILE)
            if name in self._types and name not in columns
        ]
        if not missing_columns:
            return df.select(alias_columns(columns))
        with_origin_df = self._with_origin(
            df.select(
                alias_columns(columns | {"_path": path, "_row": F.col(_ROW_INDEX)})
            ),
            part_offsets,
        )
        derived_columns = {
            ROW_SEQ: F.col("_start") + F.col("_row"),
            SOURCE_FILE: F.col("_name"),
        }
        return with_origin_df.select(
            *map(_quote_identifier, columns),
            *(derived_columns[name].alias(name) for name in missing_columns),
        )

    def _with_origin(
        self, df: DataFrame, part_offsets: Mapping[PartFile, int]
    ) -> DataFrame:
        """Add the delivery name (``_name``) and part offset (``_start``), looked up by each row's ``_path``."""
        lookup_rows = [
            (part.key, part.name, offset) for part, offset in part_offsets.items()
        ]
        if len(lookup_rows) == 1:
            [(_, name, offset)] = lookup_rows
            return df.withColumns({"_name": F.lit(name), "_start": F.lit(offset)})
        keyed_df = df.withColumn(
            "_key", F.ltrim(F.substring_index("_path", ":/", -1), F.lit("/"))
        )
        joined_df = keyed_df.join(
            create_small_table(
                self.spark, lookup_rows, "_key string, _name string, _start bigint"
            ),
            "_key",
            "left",
        )
        unlisted_file_error = F.raise_error(
            F.concat(F.lit("A file was scanned that was not listed: "), "_path")
        )
        return joined_df.withColumns(
            {
                name: F.coalesce(name, unlisted_file_error)
                for name in ("_name", "_start")
            }
        )


def _basename(path: str) -> str:
    return path.rstrip("/").rpartition("/")[2]


def _get_scan_type(footer: Footer, name: str) -> str:
    return next(
        column.scan_type for column in footer.columns if column.name.lower() == name
    )


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def _to_glob_patterns(parts: Iterable[PartFile]) -> list[str]:
    return [literally(unquote(part.uri)) for part in parts]


def _cast_column(column: StoredColumn, target_type: str | None) -> Column:
    """Cast a stored column to ``target_type``. Unparseable timestamps fail the scan with an error naming the file."""
    value = (
        F.lit(None).cast(target_type or "string")
        if column.scan_type == "void"
        else F.col(_quote_identifier(column.name))
    )
    if column.kind == "nanos":
        return from_epoch_nanos(value).cast(target_type or "timestamp_ntz")
    if target_type in (None, column.scan_type) or column.scan_type == "void":
        return value
    if target_type == "timestamp_ntz":
        return parse_timestamp(value.cast("string"), place=F.col(_PATH))
    return (
        value.try_cast(target_type)
        if column.kind == "number"
        else value.cast("string").try_cast(target_type)
    )
