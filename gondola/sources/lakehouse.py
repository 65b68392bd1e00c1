"""Table names and storage locations for a deployment."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from gondola.session import configure, new_scratch_dir
from gondola.sources import tables
from gondola.sources.tables import sql_literal, quoted

BRONZE = "offers_bronze"
SILVER = "products_silver"
CLASSIFIED = "products_classified"
MODEL_CALLS = "model_calls"
REJECTS = "classification_rejects"
ABANDONED = "classification_abandoned"
FEATURES = "product_features"
LOAD_CONTROL = "load_control"


def _require_non_empty(**settings: str | None) -> None:
    for setting, value in settings.items():
        if not value or not value.strip():
            raise ValueError(f"The {setting} must not be empty.")


@dataclass(frozen=True)
class Layer:
    """A table namespace, identified by catalog and schema."""

    catalog: str
    schema: str

    def __post_init__(self) -> None:
        _require_non_empty(catalog=self.catalog, schema=self.schema)

    def __str__(self) -> str:
        return f"{quoted(self.catalog)}.{quoted(self.schema)}"

    def create(self, spark: SparkSession, location: str) -> None:
        """Create the schema at ``location`` if it does not exist."""
        configure(spark)
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self} LOCATION {sql_literal(location)}"
        )

    def table(self, name: str) -> str:
        """Return the fully qualified name of a table."""
        return f"{self}.{quoted(name)}"


@dataclass(frozen=True)
class Lakehouse:
    """A catalog and schema for the tables, and a shared ``root`` directory for checkpoints, schemas and models.

    ``placed`` overrides the layer and name of individual tables, such as ``BRONZE``.
    """

    catalog: str
    schema: str
    root: str
    placed: Mapping[str, tuple[Layer, str]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        _require_non_empty(catalog=self.catalog, schema=self.schema, root=self.root)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lakehouse":
        """Create an empty lakehouse under the cluster's shared directory, for use within this session."""
        lakehouse = cls(
            "spark_catalog",
            f"gondola_{uuid.uuid4().hex}",
            new_scratch_dir(spark, "lakehouse"),
        )
        lakehouse._home.create(spark, lakehouse.folder("tables"))
        return lakehouse

    def create(self, spark: SparkSession) -> None:
        """Create any missing schemas under ``root``. Without a metastore, table definitions are stored there too."""
        locations = {
            layer: self.folder(f"tables.{layer.catalog}.{layer.schema}")
            for layer, _ in self.placed.values()
        }
        for layer, location in {**locations, self._home: self.folder("tables")}.items():
            layer.create(spark, location)
            if (
                layer.catalog == "spark_catalog"
                and spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
            ):
                tables.sync_definitions(spark, str(layer), f"{location}/_definitions")

    def table(self, name: str) -> str:
        """Return the fully qualified name of a table, applying any override in ``placed``."""
        layer, name = self.placed.get(name, (self._home, name))
        return layer.table(name)

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Read the current contents of a table."""
        return tables.read(spark, self.table(name))

    def folder(self, *parts: str) -> str:
        """Build a path under ``root``."""
        return "/".join((self.root.rstrip("/"), *parts))

    def checkpoint(self, name: str) -> str:
        """Return the checkpoint location of the stream that writes to a table."""
        return self.folder("checkpoints", name)

    @property
    def schema_store(self) -> str:
        """The directory that stores the schema of the landing files."""
        return self.folder("schemas")

    @property
    def _home(self) -> Layer:
        return Layer(self.catalog, self.schema)
