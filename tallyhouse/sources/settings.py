"""Configuration for source locations and sync column names.

A job's `source_dir` argument accepts any of:

- a directory containing `<name>.parquet` (a file or a directory of files) for each source;
- `catalog:<database>`, for tables or views named after the sources;
- a `Settings` instance, or the path to a `.json` file with the same fields.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import SparkSession

from tallyhouse.files import Folder
from tallyhouse.sources.schemas import SOURCES, Source

CATALOG_PREFIX = "catalog:"


@dataclass(frozen=True)
class SourceSettings:
    """A source's Parquet path or `catalog:<table>`, and its names for `_synced` and `_deleted`."""

    location: str | None = None
    loaded_at_column: str = "_synced"
    deleted_column: str = "_deleted"

    @property
    def table(self) -> str | None:
        """The catalog table name, or None for a path-based source."""
        in_catalog = self.location.startswith(CATALOG_PREFIX)
        return self.location.removeprefix(CATALOG_PREFIX) if in_catalog else None

    def own_name(self, declared_name: str) -> str:
        """Map a declared column name to its physical name in this source."""
        column_mapping = {
            "_synced": self.loaded_at_column,
            "_deleted": self.deleted_column,
        }
        return column_mapping.get(declared_name, declared_name)


@dataclass(frozen=True)
class Settings:
    """Per-source overrides, a default directory or database, and the mart's median mode."""

    default: str | None = None
    sources: Mapping[str, SourceSettings] = field(default_factory=dict)
    approximate_median: bool = False

    def __post_init__(self) -> None:
        if unknown := self.sources.keys() - SOURCES.keys():
            raise ValueError(f"unknown sources: {', '.join(sorted(unknown))}")

    @classmethod
    def of(cls, spark: SparkSession, source_dir: "str | Settings") -> "Settings":
        """Resolve any supported form of `source_dir` to a `Settings` instance."""
        if isinstance(source_dir, cls):
            return source_dir
        if not str(source_dir).endswith(".json"):
            return cls(str(source_dir))
        config = json.loads(Folder(spark, source_dir).read_text(""))
        source_configs = config.pop("sources", {})
        try:
            sources = {
                name: SourceSettings(**options)
                for name, options in source_configs.items()
            }
            return cls(sources=sources, **config)
        except TypeError as error:
            raise ValueError(f"{source_dir}: {error}") from error

    def locate(self, source: Source) -> SourceSettings:
        """Return the settings for a source with its location resolved."""
        source_settings = self.sources.get(source.name, SourceSettings())
        if source_settings.location:
            return replace(source_settings, location=str(source_settings.location))
        if not self.default:
            raise ValueError(f"the settings give no location for {source.name}")
        if str(self.default).startswith(CATALOG_PREFIX):
            return replace(source_settings, location=f"{self.default}.{source.name}")
        return replace(
            source_settings, location=f"{self.default}/{source_name(source)}"
        )


def source_name(source: Source) -> str:
    """Return a source's file or directory name within the source directory."""
    return f"{source.name}.parquet"
