"""Versioned snapshots (editions) of the published tables, and their atomic commit.

Each run writes immutable files to a new folder ``edicion-<number>-<id>``. ``manifest.json`` lists
the files of the current edition, including any reused from earlier editions. A commit replaces only
that file, so wherever a run fails, a reader that starts from the manifest sees a complete edition
and can keep reading it after the next commit. The outgoing manifest is first archived in
``historial``, which therefore contains only manifests that were published.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_extract, substring_index
from pyspark.sql.types import StructType

from wellbook.errors import NoDataError, WellbookError
from wellbook.storage.csv_table import read_csv_table
from wellbook.storage.files import HadoopFileSystem, is_hidden, join, literal

MANIFEST_FILE = "manifest.json"

# Name of the single part of a table that is not partitioned by year.
UNPARTITIONED_PART = "todo"

_FOLDER_PREFIX = "edicion-"
_HISTORY_FOLDER = "historial"

# Manifest keys that describe the fact rows rather than the tables.
_FACT_METADATA_KEYS = (
    *(
        "periodo_desde",
        "periodo_hasta",
        "registros",
        "pozos",
        "empresas",
        "yacimientos",
    ),
    *("resumen", "incidencias"),
)


class TablePart(NamedTuple):
    """A single file, or a folder of ``files``, at ``path``. Paths are relative to the manifest.

    Parts with the same ``digest`` and schema contain the same rows.
    """

    path: str
    files: list[str]
    rows: int
    digest: str | None = None

    @property
    def writer(self) -> str:
        """The number and id of the edition that wrote this part."""
        return self.path.partition("/")[0].removeprefix(_FOLDER_PREFIX)


class TableEntry(NamedTuple):
    """A published table's manifest entry: its DDL schema and its parts by name."""

    columns: str
    parts: Mapping[str, TablePart]

    @property
    def rows(self) -> int:
        """The total row count across all parts."""
        return sum(part.rows for part in self.parts.values())


@dataclass(frozen=True, eq=False)
class Edition:
    """A snapshot of the tables in an output ``folder``, as listed by one ``manifest``."""

    spark: SparkSession
    folder: str
    manifest: Mapping = field(default_factory=dict)

    @classmethod
    def standing(cls, spark: SparkSession, folder: str) -> Edition:
        """Load the current edition, or an empty edition 0 if nothing is published yet."""
        fs = HadoopFileSystem(spark)
        path = join(folder, MANIFEST_FILE)
        return cls(
            spark, folder, json.loads(fs.read_text(path)) if fs.exists(path) else {}
        )

    @classmethod
    def numbered(
        cls, spark: SparkSession, folder: str, number: int | None = None
    ) -> Edition:
        """Load a published edition by number, defaulting to the current one.

        Raises:
            NoDataError: If the folder has no manifest for that edition.
        """
        current = cls.standing(spark, folder)
        if not current.number:
            raise NoDataError(f"nothing is published in {folder}")
        if number in (None, current.number):
            return current
        if archived := current._archived(number):
            return archived
        raise NoDataError(f"{folder} has no edition {number}")

    def history(self, last_n: int | None = None) -> list[Edition]:
        """Return all editions up to this one, or the ``last_n``, skipping missing manifests."""
        first = 1 if last_n is None else max(self.number - last_n + 1, 1)
        return [*filter(None, map(self._archived, range(first, self.number))), self]

    @property
    def number(self) -> int:
        """The edition's sequence number within its folder, starting at 1."""
        return self.manifest.get("edicion", 0)

    @cached_property
    def tables(self) -> dict[str, TableEntry]:
        """The manifest entry of every table, by table name."""

        def parse_part(
            table: str, ruta: str, filas: int, huella: str | None
        ) -> TablePart:
            files = self.manifest["archivos"][table]
            return TablePart(
                ruta, [path for path in files if _is_subpath(path, ruta)], filas, huella
            )

        return {
            table: TableEntry(
                self.manifest["columnas"][table],
                {
                    name: parse_part(table, **metadata)
                    for name, metadata in parts.items()
                },
            )
            for table, parts in self.manifest.get("partes", {}).items()
        }

    @property
    def description(self) -> dict[str, object]:
        """The manifest metadata about the fact rows and their source."""
        return {key: self.manifest.get(key) for key in (*_FACT_METADATA_KEYS, "fuente")}

    @property
    def paths(self) -> set[str]:
        """The files and folders this edition references, relative to the manifest."""
        part_paths = {
            part.path for table in self.tables.values() for part in table.parts.values()
        }
        return part_paths | set(filter(None, [self.manifest.get("resumen")]))

    def listing(self, table: str) -> TableEntry:
        """Return a table's manifest entry, or raise ``NoDataError`` if it is not published."""
        if table not in self.tables:
            raise NoDataError(f"{table} is not published in {self.folder}")
        return self.tables[table]

    def read(
        self,
        table: str,
        parts: Collection[str] | None = None,
        empty_as_null: bool = False,
        strict: bool = True,
        along_with: Collection[Edition] = (),
    ) -> DataFrame:
        """Read a table, optionally only the given ``parts`` (years, for the detail table).

        ``along_with`` adds the files of other editions in which the table has the same schema. A
        file shared by several editions is read once.
        """
        part_paths = [
            join(edition.folder, part.path)
            for edition in (self, *along_with)
            for name, part in edition.listing(table).parts.items()
            if parts is None or name in parts
        ]
        paths = list(dict.fromkeys(part_paths))
        schema = StructType.fromDDL(self.listing(table).columns)
        return read_csv_table(self.spark, paths, schema, empty_as_null, strict)

    def part_name(self, table: str, df: DataFrame) -> Column:
        """Return a ``parte`` column with each row's part name. ``df`` must come from ``read``."""
        if UNPARTITIONED_PART in self.listing(table).parts:
            return lit(UNPARTITIONED_PART).alias("parte")
        file_path = df.metadataColumn("_metadata").file_path
        return regexp_extract(file_path, "=([^/=]+)/[^/]*$", 1).alias("parte")

    def has_files_of(self, part: TablePart) -> bool:
        """Return whether a part's files in storage exactly match those in the manifest."""
        fs = HadoopFileSystem(self.spark)
        path = join(self.folder, part.path)
        if part.files == [part.path]:
            return fs.exists(path)
        return {join(part.path, name) for name in fs.names(path)} == set(part.files)

    def summary(self) -> DataFrame:
        """Read the yearly summary that the totals are derived from; see ``operators.summaries``."""
        if not self.manifest.get("resumen"):
            raise NoDataError(f"no summary is published in {self.folder}")
        return self.spark.read.parquet(
            literal(join(self.folder, self.manifest["resumen"]))
        )

    def took_over(self, part: TablePart) -> bool:
        """Return whether a part's files are reused from an earlier edition."""
        return not _is_subpath(part.path, self.manifest["carpeta"])

    def superseded(self, keep: int = 1) -> list[str]:
        """List the unreferenced files and folders left by earlier editions and aborted runs.

        Publishing never deletes them. A retention job may, once all readers have finished. Files
        for the next edition are excluded, because that run may still be in progress. So are files
        referenced by the last ``keep`` editions, so that those can be compared and restored.
        """
        fs = HadoopFileSystem(self.spark)
        referenced = {path for edition in self.history(keep) for path in edition.paths}

        def find_unreferenced(path: str) -> Iterator[str]:
            if not any(
                _is_subpath(referenced_path, path) for referenced_path in referenced
            ):
                yield join(self.folder, path)
            elif path not in referenced:
                for name in fs.names(join(self.folder, path), hidden=True):
                    if "=" in name or not is_hidden(name):
                        yield from find_unreferenced(join(path, name))

        folders = [
            name for name in fs.names(self.folder) if name.startswith(_FOLDER_PREFIX)
        ]
        eligible_folders = [
            name for name in folders if name < _format_folder_name(self.number + 1)
        ]
        return [path for name in eligible_folders for path in find_unreferenced(name)]

    def _archived(self, number: int) -> Edition | None:
        fs = HadoopFileSystem(self.spark)
        path = get_archive_path(self.folder, number)
        if not fs.exists(path):
            return None
        return Edition(self.spark, self.folder, json.loads(fs.read_text(path)))


@dataclass
class EditionDraft:
    """The uncommitted edition after ``previous``, whose files are written under ``name``."""

    previous: Edition
    name: str
    may_be_published: bool = False

    def locate(self, path: str) -> str:
        """Resolve a manifest-relative path to a full path."""
        return join(self.previous.folder, path)

    def publish(
        self, tables: Mapping[str, TableEntry], metadata: Mapping[str, object]
    ) -> Edition:
        """Commit ``tables`` as the current edition by atomically replacing the manifest.

        ``metadata`` is added to the manifest. Fact metadata it omits keeps its previous value.

        Raises:
            WellbookError: If another run has published since this draft was created.
        """
        spark = self.previous.spark
        folder = self.previous.folder
        tables = dict(sorted(tables.items()))
        manifest = {
            "ejecutado_utc": datetime.now(UTC).replace(microsecond=0).isoformat(),
            **{key: self.previous.manifest.get(key) for key in _FACT_METADATA_KEYS},
            **metadata,
            "edicion": self.previous.number + 1,
            "carpeta": self.name,
            "tablas": {name: table.rows for name, table in tables.items()},
            "archivos": {
                name: [path for part in table.parts.values() for path in part.files]
                for name, table in tables.items()
            },
            "columnas": {name: table.columns for name, table in tables.items()},
            "partes": {
                name: _serialize_parts(table.parts) for name, table in tables.items()
            },
        }
        if self.previous.number:
            _write_manifest(
                self.previous, get_archive_path(folder, self.previous.number)
            )
        if Edition.standing(spark, folder).number != self.previous.number:
            raise WellbookError(
                f"another run has published to {folder} in the meantime"
            )
        self.may_be_published = True
        edition = Edition(spark, folder, manifest)
        _write_manifest(edition, join(folder, MANIFEST_FILE))
        return edition


@contextmanager
def next_edition(spark: SparkSession, folder: str) -> Iterator[EditionDraft]:
    """Yield an empty draft. Its files are deleted on exit unless the manifest swap has started."""
    previous = Edition.standing(spark, folder)
    draft_folder = HadoopFileSystem(spark).make_unique_folder(
        folder, _format_folder_name(previous.number + 1)
    )
    draft = EditionDraft(previous, draft_folder.path.rpartition("/")[2])
    try:
        yield draft
    finally:
        if not draft.may_be_published:
            draft_folder.remove()


def part_writer_column(df: DataFrame) -> Column:
    """Return a ``writer`` column identifying the edition that wrote each row's source file."""
    file_path = df.metadataColumn("_metadata").file_path
    after_prefix = substring_index(file_path, f"/{_FOLDER_PREFIX}", -1)
    return substring_index(after_prefix, "/", 1).alias("writer")


def get_archive_path(folder: str, number: int) -> str:
    """Return the path where an edition's manifest is archived once it is superseded."""
    return join(folder, _HISTORY_FOLDER, f"{number:06}.json")


def _write_manifest(edition: Edition, path: str) -> None:
    text = json.dumps(edition.manifest, ensure_ascii=False, indent=1)
    HadoopFileSystem(edition.spark).write_text(path, text)


def _format_folder_name(number: int) -> str:
    return f"{_FOLDER_PREFIX}{number:06}"


def _is_subpath(path: str, parent: str) -> bool:
    return f"{path}/".startswith(f"{parent}/")


def _serialize_parts(parts: Mapping[str, TablePart]) -> dict[str, dict]:
    return {
        name: {"ruta": part.path, "filas": part.rows, "huella": part.digest}
        for name, part in parts.items()
    }
