"""The settings file of a deployment. ``starmart.example.toml`` shows every entry."""

import os
import tomllib
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession

from starmart.functions.clock import SIX_HOUR_BANDS, TWO_HOUR_BANDS
from starmart.plans.dimensions import DimensionStyle
from starmart.rules import LoadRules
from starmart.sources.database import Database
from starmart.sources.operational import DatabaseSource, Source, open_source

_BANDS_BY_HOURS = {2: TWO_HOUR_BANDS, 6: SIX_HOUR_BANDS}


@dataclass(frozen=True)
class Settings:
    """Data locations and load options.

    Attributes:
        source: The folder or database containing the operational tables.
        warehouse: The folder containing the star schema.
        relations: Maps operational tables to their names in the source database.
        dashboard: The database that the warehouse is published to.
    """

    source: str | Database
    warehouse: str
    rules: LoadRules
    style: DimensionStyle
    force_reload: bool = False
    load_dimensions: bool = True
    relations: dict[str, str] | None = None
    dashboard: Database | None = None

    def open_source(self, spark: SparkSession) -> Source:
        """Open the configured source of operational tables."""
        if isinstance(self.source, Database):
            return DatabaseSource(spark, self.source, self.relations)
        return open_source(spark, self.source)


def read_settings(path: Path) -> Settings:
    """Read a TOML settings file, raising a ``ValueError`` that names any missing or unknown key."""
    config = tomllib.loads(path.read_text(encoding="utf-8"))
    try:
        for key in ("source", "dashboard"):
            if isinstance(config.get(key), dict):
                config[key] = _parse_database(**config[key])
        rules = LoadRules(**config.pop("rules", {}))
        style = _parse_style(**config.pop("style", {}))
        return Settings(rules=rules, style=style, **config)
    except TypeError as error:
        raise ValueError(f"{path}: {error}") from error


def _parse_database(
    password_variable: str = "", options: dict | None = None, **kwargs
) -> Database:
    options = dict(options or {})
    if password_variable:
        if password_variable not in os.environ:
            raise ValueError(f"the environment variable {password_variable} is not set")
        options["password"] = os.environ[password_variable]
    return Database(options=options, **kwargs)


def _parse_style(band_hours: int = 2, **kwargs) -> DimensionStyle:
    if band_hours not in _BANDS_BY_HOURS:
        raise ValueError(f"band_hours must be one of {sorted(_BANDS_BY_HOURS)}")
    return DimensionStyle(hour_bands=_BANDS_BY_HOURS[band_hours], **kwargs)
