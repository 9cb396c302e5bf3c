"""Fact and dimension access for reports, backed by a warehouse or the operational tables."""

from abc import ABC, abstractmethod
from collections.abc import Set

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit

from starmart.functions.dates import date_attributes
from starmart.operators.lookups import lookup
from starmart.plans import incidents, services, star
from starmart.plans.dimensions import DIMENSION_INPUTS, build_dimension
from starmart.plans.lifecycle import nullify_outliers
from starmart.rules import DEFAULT_RULES, DURATIONS, INCIDENT, UNKNOWN_ID, LoadRules
from starmart.sources.operational import Source, SourceLike, open_source
from starmart.sources.scratch import materialize_to_parquet
from starmart.sources.store import is_store
from starmart.warehouse.tables import Warehouse


class Mart(ABC):
    """Provides fact rows with dimension attributes, joining only the dimensions a report needs.

    Attributes:
        rules: Load rules whose ``first_day`` and ``last_day`` define the calendar range.
    """

    def __init__(self, spark: SparkSession, rules: LoadRules) -> None:
        self.spark = spark
        self.rules = rules

    @abstractmethod
    def dimension(self, dimension: star.Table, *attributes: str) -> DataFrame:
        """Return the given dimension attributes (all by default), including the unknown member."""

    @abstractmethod
    def _fact(self, fact: star.Table, requested_cols: Set[str]) -> DataFrame:
        """Return the fact rows with at least the requested measures and attributes."""

    def services(self, *columns: str) -> DataFrame:
        """Return the given measures and dimension attributes for every service fact row."""
        return self._fact(star.FACT_SERVICES, set(columns)).select(*columns)

    def incidents(self, *columns: str) -> DataFrame:
        """Return the given measures and dimension attributes for every incident fact row."""
        return self._fact(star.FACT_INCIDENTS, set(columns)).select(*columns)


class StoredMart(Mart):
    """Reads from a loaded warehouse. This is the cheaper option when running many reports."""

    def __init__(self, warehouse: Warehouse) -> None:
        date_range = (
            warehouse.rows(star.DIM_DATE).agg(F.min("date"), F.max("date")).first()
        )
        super().__init__(
            warehouse.spark,
            LoadRules(*date_range) if all(date_range) else DEFAULT_RULES,
        )
        self._warehouse = warehouse

    def dimension(self, dimension: star.Table, *attributes: str) -> DataFrame:
        return self._warehouse.rows(dimension).select(
            *(attributes or dimension.attributes)
        )

    def _fact(self, fact: star.Table, requested_cols: Set[str]) -> DataFrame:
        df = self._warehouse.rows(fact)
        return self._warehouse.with_attributes(
            df, _group_attributes_by_dimension(fact, requested_cols)
        )


class LiveMart(Mart):
    """Derives facts and dimensions on demand, reading only the required operational tables."""

    def __init__(self, source: Source, rules: LoadRules = DEFAULT_RULES) -> None:
        super().__init__(source.spark, rules)
        self._source = source

    def dimension(self, dimension: star.Table, *attributes: str) -> DataFrame:
        return build_dimension(self._source, dimension, self.rules, only=attributes)

    def _fact(self, fact: star.Table, requested_cols: Set[str]) -> DataFrame:
        attributes = _group_attributes_by_dimension(fact, requested_cols)
        required_cols = requested_cols | {
            dimension.natural_id for dimension in attributes
        }
        if fact is star.FACT_SERVICES:
            df = services.get_loadable_requests(self._source, self.rules)
        else:
            df = self._incidents(required_cols)
        df = key_usage = self._with_members(df, required_cols)
        if any(
            dim.grows and set(names) - set(df.columns)
            for dim, names in attributes.items()
        ):
            df = key_usage = self._ready_for_lookups(df, required_cols)
        if fact is star.FACT_SERVICES:
            df = self._with_measures(df, required_cols)
        for dimension, names in attributes.items():
            if missing_cols := [name for name in names if name not in df.columns]:
                join_key = dimension.natural_id
                dim_df = self.dimension(dimension, join_key, *missing_cols)
                if dimension.grows:
                    df = lookup(
                        df,
                        materialize_to_parquet(dim_df),
                        join_key,
                        fact.natural_id,
                        usage=key_usage,
                    )
                else:
                    can_broadcast = all(
                        map(self._source.is_small, DIMENSION_INPUTS[dimension])
                    )
                    df = df.join(
                        broadcast(dim_df) if can_broadcast else dim_df, join_key, "left"
                    )
        return df

    def _ready_for_lookups(self, df: DataFrame, required_cols: Set[str]) -> DataFrame:
        retained_cols = {
            *required_cols,
            star.get_fact_id_column(df.columns),
            "id_usuario",
            "ts_solicitud",
        }
        return services.materialize_for_lookups(
            df.drop(*set(df.columns) - retained_cols), self._source
        )

    def _with_members(self, df: DataFrame, required_cols: Set[str]) -> DataFrame:
        """Add the attributes derived directly from each row's date, requester and courier."""
        resolved = df
        if "date" in required_cols:
            resolved = resolved.withColumns(date_attributes(col("date")))
        if "id_sede" in required_cols:
            resolved = services.with_site(resolved, self._source)
        if "id_mensajero" in required_cols:
            resolved = services.with_resolved_courier(resolved, self._source, usage=df)
        return resolved

    def _with_measures(self, df: DataFrame, required_cols: Set[str]) -> DataFrame:
        if required_cols & {"id_estado", *DURATIONS.values()}:
            df = nullify_outliers(
                services.with_milestones(df, self._source), self.rules
            )
        if "cantidad_paquetes" in required_cols:
            df = services.with_package_count(df, self._source)
        return df

    def _incidents(self, required_cols: Set[str]) -> DataFrame:
        df = incidents.get_loadable_incidents(self._source, self.rules)
        if "id_sede" in required_cols:
            df = incidents.with_requester(df, self._source)
        if "id_tipo_novedad" in required_cols:
            df = incidents.with_resolved_incident_type(df, self._source)
        if "id_estado" in required_cols:
            incident_state = (
                self._source.table("estado").filter(col("id") == INCIDENT).select("id")
            )
            df = df.withColumn(
                "id_estado", coalesce(incident_state.scalar(), lit(UNKNOWN_ID))
            )
        if required_cols & {"id_sede", "id_mensajero"}:
            df = self._ready_for_lookups(df, required_cols)
        return df


def _group_attributes_by_dimension(
    fact: star.Table, requested_cols: Set[str]
) -> dict[star.Table, list[str]]:
    """Group the requested columns by dimension, skipping any that are not dimension attributes."""
    attributes_by_dim: dict[star.Table, list[str]] = {}
    for name in sorted(requested_cols):
        matching_dims = [
            dimension for dimension in fact.dimensions if name in dimension.attributes
        ]
        if len(matching_dims) > 1:
            raise ValueError(
                f"{name} is an attribute of several dimensions of {fact.name}"
            )
        if matching_dims:
            attributes_by_dim.setdefault(matching_dims[0], []).append(name)
    return attributes_by_dim


MartLike = SourceLike | Mart


def open_mart(spark: SparkSession, data: MartLike) -> Mart:
    """Open a mart over a warehouse folder or operational tables. A ``Mart`` is returned as is."""
    if isinstance(data, Mart):
        return data
    if not isinstance(data, Source) and is_store(spark, data):
        warehouse = Warehouse(spark, data)
        if star.FACT_SERVICES.name in warehouse:
            return StoredMart(warehouse)
    return LiveMart(open_source(spark, data))
