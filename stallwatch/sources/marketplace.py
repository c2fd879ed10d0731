"""The seven marketplace input tables, loaded from Parquet, CSV or existing DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from functools import cache, cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from stallwatch.cluster import filesystem
from stallwatch.cluster.concurrency import run_concurrently
from stallwatch.cluster.workspace import HIGH_COMPRESSION_CODEC, materialize
from stallwatch.operators.joins import KeySkewProbe
from stallwatch.sources.files import NULL_TOKENS, cast_fields, scan_csv
from stallwatch.sources.schemas import OPTIONAL_COLUMNS, TABLE_SCHEMAS, to_ddl

TableLoader = Callable[[str], DataFrame]


class Marketplace:
    """The input tables. Each is loaded lazily, so a job only requires the tables it reads.

    Orders, accounts, sellers, products and translations have a unique, non-null primary key. Order
    items and reviews may contain duplicates. All other columns are nullable, and foreign keys may
    have no match.

    Attributes:
        table: Returns a table by name, with its declared schema.
        as_exported: Returns a table by name, with the actual schema of its source files.
    """

    def __init__(
        self, load_table: TableLoader, load_raw_table: TableLoader | None = None
    ) -> None:
        self.table = cache(load_table)
        self.as_exported = load_raw_table or self.table

    @classmethod
    def from_frames(cls, **tables: DataFrame) -> Marketplace:
        """Create a marketplace from existing DataFrames, keyed by table name."""
        return cls(tables.__getitem__)

    @classmethod
    def from_parquet(cls, spark: SparkSession, data_dir: str) -> Marketplace:
        """Read each table from ``<data_dir>/<table>.parquet``, a file or directory."""

        def get_path(name: str) -> str:
            return filesystem.join(data_dir, f"{name}.parquet")

        return cls(
            lambda name: spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
                get_path(name)
            ),
            lambda name: spark.read.parquet(get_path(name)),
        )

    @classmethod
    def from_csv(
        cls,
        spark: SparkSession,
        data_dir: str,
        *,
        tables: Collection[str] = tuple(TABLE_SCHEMAS),
        file_names: Mapping[str, str] | None = None,
        single_line: Collection[str] = (),
    ) -> Marketplace:
        """Read each table from ``<data_dir>/<table>.csv``, a CSV file or directory with headers.

        Args:
            tables: Required tables. If any is missing, this fails fast with an error naming it.
            file_names: File name overrides by table, for exports with non-default names.
            single_line: Tables with no line breaks inside fields, so their files are splittable.
        """
        names = {table: f"{table}.csv" for table in tables} | dict(file_names or {})
        paths = {table: filesystem.join(data_dir, names[table]) for table in tables}
        filesystem.require_paths(spark, paths.values())

        @cache
        def load_raw_table(name: str) -> DataFrame:
            return scan_csv(spark, paths[name], multiline=name not in single_line)

        def load_table(name: str) -> DataFrame:
            return cast_fields(
                load_raw_table(name),
                paths[name],
                TABLE_SCHEMAS[name],
                NULL_TOKENS,
                OPTIONAL_COLUMNS,
            )

        return cls(load_table, load_raw_table)

    def with_tables(self, **tables: DataFrame) -> Marketplace:
        """Return a copy of this marketplace with the given tables replaced."""
        return Marketplace(
            lambda name: tables[name] if name in tables else self.table(name),
            self.as_exported,
        )

    def staged(self, tables: Sequence[str]) -> Marketplace:
        """Return a copy with ``tables`` materialized as Parquet, so CSV input is parsed only once.

        Columns that no metric uses, such as review comments, are dropped.
        """

        def stage_table(name: str) -> DataFrame:
            return materialize(
                self.table(name).drop(*OPTIONAL_COLUMNS), HIGH_COMPRESSION_CODEC
            )

        spark = self.table(tables[0]).sparkSession
        staged_dfs = run_concurrently(
            spark, [partial(stage_table, name) for name in tables]
        )
        return self.with_tables(**dict(zip(tables, staged_dfs, strict=True)))

    @cached_property
    def item_keys(self) -> KeySkewProbe:
        """Skew probe that finds hot order, product and seller IDs in order items in one pass."""
        return KeySkewProbe(self.items, "order_id", "product_id", "seller_id")

    @cached_property
    def order_keys(self) -> KeySkewProbe:
        """Skew probe that finds hot customer IDs in orders."""
        return KeySkewProbe(self.orders, "customer_id")

    @property
    def orders(self) -> DataFrame:
        """One row per order."""
        return self.table("market_orders")

    @property
    def items(self) -> DataFrame:
        """One row per unit ordered."""
        return self.table("order_items")

    @property
    def reviews(self) -> DataFrame:
        """Zero or more rows per order."""
        return self.table("order_reviews")

    @property
    def accounts(self) -> DataFrame:
        """One row per account; a buyer may have multiple accounts."""
        return self.table("buyer_accounts")

    @property
    def sellers(self) -> DataFrame:
        """One row per seller."""
        return self.table("sellers")

    @property
    def products(self) -> DataFrame:
        """One row per product."""
        return self.table("products")

    @property
    def translations(self) -> DataFrame:
        """One row per source-language category name."""
        return self.table("category_translation")
