"""Schemas and readers for the twelve tables of the courier company's operational database."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from starmart.operators.cleaning import with_instant, with_text_time
from starmart.operators.lookups import estimated_bytes
from starmart.session import run_concurrently
from starmart.sources.database import Database
from starmart.sources.folder import Folder
from starmart.sources.store import Store, is_store

# The first column is the primary key, except in estado_servicio, which has none.
SCHEMAS = {
    "servicio": (
        "id bigint, fecha_solicitud date, hora_solicitud string, mensajero_id bigint, "
        "cliente_id bigint, usuario_id bigint, tipo_vehiculo_id bigint, es_prueba boolean, "
        "activo boolean"
    ),
    "estado_servicio": (
        "servicio_id bigint, estado_id bigint, fecha date, hora string, es_prueba boolean"
    ),
    "documento": "id bigint, servicio_id bigint",
    "novedad": (
        "id bigint, fecha_novedad timestamp, tipo_novedad_id bigint, servicio_id bigint, "
        "mensajero_id bigint, es_prueba boolean, descripcion string"
    ),
    "usuario": "id bigint, sede_id bigint",
    "sede": (
        "sede_id bigint, nombre string, direccion string, telefono string, cliente_id bigint, "
        "ciudad_id bigint"
    ),
    "cliente": (
        "cliente_id bigint, nombre string, nit_cliente string, sector string, tipo_cliente string"
    ),
    "mensajero": (
        "id bigint, user_id bigint, activo boolean, telefono string, ciudad_operacion_id bigint, "
        "username string, first_name string, last_name string"
    ),
    "ciudad": "ciudad_id bigint, nombre string, departamento_id bigint, departamento string",
    "estado": "id bigint, nombre string, descripcion string",
    "tipo_novedad": "id bigint, nombre string",
    "tipo_vehiculo": "id bigint, nombre string",
}

# (date, time) column pairs that together form one local timestamp.
_DATE_TIME_COLUMNS = {
    "servicio": ("fecha_solicitud", "hora_solicitud"),
    "estado_servicio": ("fecha", "hora"),
}

# (stored, declared) type pairs that can be cast losslessly.
_ALLOWED_UPCASTS = {("tinyint", "bigint"), ("smallint", "bigint"), ("int", "bigint")}

# Broadcast thresholds: bytes for file-based tables, rows for database tables.
_BROADCAST_THRESHOLD_BYTES = 1 << 20
_BROADCAST_ROWS = 10_000


class SourceError(ValueError):
    """An operational table is missing or does not match its declared schema."""


def get_declared_types(name: str) -> dict[str, str]:
    """Return the declared type of each column of an operational table, in schema order."""
    return dict(column.split() for column in SCHEMAS[name].split(", "))


def _validate_schema(name: str, df: DataFrame) -> None:
    actual_types = {column.lower(): dtype for column, dtype in df.dtypes}
    errors = []
    for column, dtype in get_declared_types(name).items():
        if column not in actual_types:
            errors.append(f"column {name}.{column} is missing")
        elif (
            actual_types[column] != dtype
            and (actual_types[column], dtype) not in _ALLOWED_UPCASTS
        ):
            errors.append(
                f"column {name}.{column} is {actual_types[column]}, not {dtype}"
            )
    if errors:
        raise SourceError("; ".join(errors))


class Source(ABC):
    """Base class for reading operational tables by name with their declared schemas."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self._verified: dict[str, DataFrame] = {}

    @abstractmethod
    def as_stored(self, name: str) -> DataFrame:
        """Read a table with its stored schema, without validation."""

    def is_small(self, name: str) -> bool:
        """Return whether a table is small enough to broadcast."""
        return estimated_bytes(self.table(name)) <= _BROADCAST_THRESHOLD_BYTES

    def table(self, name: str) -> DataFrame:
        """Return a table with its declared schema, validated on first use as in ``verify``."""
        if name not in self._verified:
            self._verified[name] = self._open(name)
        return self._verified[name]

    def version(self, name: str) -> str | None:
        """Return a version string that changes whenever the table does, or None if unknown."""
        return None

    def catalog(self, name: str) -> DataFrame:
        """Return a lookup table, such as the states, with a broadcast hint if it is small."""
        return broadcast(self.table(name)) if self.is_small(name) else self.table(name)

    def verify(self, names: Iterable[str] = tuple(SCHEMAS)) -> None:
        """Raise a ``SourceError`` listing any missing tables, missing columns and wrong types."""
        unverified = [name for name in names if name not in self._verified]
        if errors := list(
            filter(None, run_concurrently(self.spark, self._problem, unverified))
        ):
            raise SourceError("; ".join(errors))

    def replacing(self, **tables: DataFrame) -> "Source":
        """Return a view of this source with some tables overridden by the given DataFrames."""
        return _OverlaySource(self, tables)

    def _open(self, name: str) -> DataFrame:
        raw_df = self.as_stored(name)
        types = get_declared_types(name)
        _validate_schema(name, raw_df)
        return raw_df.select(
            *(col(column).cast(dtype) for column, dtype in types.items())
        )

    def _problem(self, name: str) -> str | None:
        try:
            self.table(name)
        except SourceError as error:
            return str(error)
        return None


class ParquetSource(Source):
    """A folder with one Parquet file or folder per table, named ``<table>.parquet``.

    A table's files are listed once, so all steps of a job see the same rows.
    """

    # Cache the last validated version of each path: reading a schema triggers a Spark job, and
    # streams reopen their source for every micro-batch.
    _sound_versions: ClassVar[dict[str, str]] = {}

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark)
        self.folder = folder
        self._files = Folder(spark, folder)

    def as_stored(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self._path(name))

    def version(self, name: str) -> str | None:
        file_name = f"{name}.parquet"
        return self._files.stamp(file_name) if self._files.has(file_name) else None

    def _open(self, name: str) -> DataFrame:
        path = self._path(name)
        version = self.version(name)
        if self._sound_versions.get(path) != version:
            _validate_schema(name, self.as_stored(name))
            self._sound_versions[path] = version
        return self.spark.read.schema(SCHEMAS[name]).parquet(path)

    def _path(self, name: str) -> str:
        if not self._files.has(f"{name}.parquet"):
            raise SourceError(f"table {name} is missing from {self.folder}")
        return f"{self.folder}/{name}.parquet"


class DatabaseSource(Source):
    """The live operational database, with parallel reads range-partitioned on each table's key.

    The state history is partitioned by date instead, since it may be skewed toward one service.

    ``relations`` maps a table to its name in the database or to a parenthesized subquery, such as
    one that joins couriers to their login accounts.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: Database,
        relations: Mapping[str, str] | None = None,
    ) -> None:
        super().__init__(spark)
        self.database = database
        self.relations = {name: name for name in SCHEMAS} | dict(relations or {})

    def as_stored(self, name: str) -> DataFrame:
        relation = self.relations[name]
        key = next(iter(get_declared_types(name)))
        if name == "estado_servicio":
            df = self.database.read_by_date(self.spark, relation, "fecha")
        else:
            df = self.database.read_table(self.spark, relation, split_on=key)
        if name == "novedad":
            return with_instant(df, "fecha_novedad")
        return (
            with_text_time(df, *_DATE_TIME_COLUMNS[name])
            if name in _DATE_TIME_COLUMNS
            else df
        )

    def is_small(self, name: str) -> bool:
        return self.database.count(self.spark, self.relations[name]) <= _BROADCAST_ROWS


class _OverlaySource(Source):
    def __init__(self, base: Source, tables: Mapping[str, DataFrame]) -> None:
        super().__init__(base.spark)
        self._base = base
        self._tables = tables

    def as_stored(self, name: str) -> DataFrame:
        return (
            self._tables[name] if name in self._tables else self._base.as_stored(name)
        )

    def is_small(self, name: str) -> bool:
        return name not in self._tables and self._base.is_small(name)

    def table(self, name: str) -> DataFrame:
        return super().table(name) if name in self._tables else self._base.table(name)

    def version(self, name: str) -> str | None:
        return None if name in self._tables else self._base.version(name)


class StagedSource(Source):
    """The copy of the operational tables that ``extract_sources`` landed in a staging folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark)
        self._store = Store(spark, folder)

    def as_stored(self, name: str) -> DataFrame:
        if name not in self._store:
            raise SourceError(f"table {name} is missing from {self._store.root}")
        return self._store.read(name)

    def version(self, name: str) -> str | None:
        return " ".join(self._store.folders(name)) if name in self._store else None


SourceLike = str | Source


def open_source(spark: SparkSession, source: SourceLike) -> Source:
    """Open a staging folder or a folder of Parquet tables. A ``Source`` is returned unchanged."""
    if isinstance(source, Source):
        return source
    return (
        StagedSource(spark, source)
        if is_store(spark, source)
        else ParquetSource(spark, source)
    )
