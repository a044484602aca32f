"""Build the warehouse from any number of sources, each described by a column mapping alone.

A ``SourceMapping`` names a source's folder, its candidate file names, and which of its headers holds which common column.
From that, the source's customers, employees, orders and lines are read, conformed and joined to those of all others.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, functions as F

from orderstar.plans.conform import conform_customers, conform_employees, conform_lines, conform_orders
from orderstar.plans.warehouse import Warehouse, write_table
from orderstar.sources.tables import MissingTable, SourceTables


@dataclass(frozen=True)
class Layout:
    """Columns of one entity: those a source must have, and the types of those it may lack.

    An absent text column reads as empty text, an absent column of another type as null.
    """
    required: Sequence[str]
    optional: Mapping[str, str]

    def complete(self, df: DataFrame, what: str) -> DataFrame:
        missing = [c for c in self.required if c not in df.columns]
        if missing:
            raise MissingColumn(f"{what} has no column for {missing}; its headers are {df.columns}")
        absent = {c: F.lit("" if kind == "string" else None).cast(kind) for c, kind in self.optional.items() if c not in df.columns}
        return df.withColumns(absent) if absent else df


class MissingColumn(LookupError):
    """A required column is not mapped, or its header is not in the export."""


_PLACE = {"country_region": "string", "city": "string", "state_province": "string"}
#: Common columns of exports that keep their types, and of exports where every column is text and ids and dates need cleaning.
TYPED = {
    "customers": Layout(["customer_id", "company_name"], {"country": "string", "city": "string", "region": "string"}),
    "employees": Layout(["employee_id", "first_name", "last_name"], {"title": "string", "country": "string"}),
    "orders": Layout(["order_id", "customer_id", "employee_id", "order_date", "shipped_date"],
                     {"required_date": "timestamp_ntz", "freight": "decimal(19,4)", "ship_country": "string", "last_modified": "timestamp_ntz"}),
    "lines": Layout(["order_id", "unit_price", "quantity"], {"product_id": "bigint", "discount": "float"}),
}
TEXT = {
    "customers": Layout(["id", "company"], _PLACE),
    "employees": Layout(["id", "first_name", "last_name"], {"job_title": "string", "country_region": "string"}),
    "orders": Layout(["order_id", "customer_id", "employee_id", "order_date", "shipped_date"],
                     {"ship_country_region": "string", "shipping_fee": "string", "status_id": "string"}),
    "lines": Layout(["order_id", "unit_price", "quantity"], {"product_id": "string", "discount": "string"}),
}


@dataclass(frozen=True)
class SourceMapping:
    """One source: ``files`` gives each entity's candidate file names, ``columns`` its ``{header: common column}``.

    File names and headers match with case ignored. ``text`` tells that all columns are text, as desktop databases export
    them. Only the order lines may be missing as a whole; orders then have no revenue. A header without a mapping keeps its
    own name, so exports that use the common names need none.
    """
    name: str
    folder: str
    files: Mapping[str, Sequence[str]]
    columns: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    text: bool = False


class MappedSource:
    """Conformed tables of one mapped source, tagged with its name."""

    def __init__(self, spark: SparkSession, mapping: SourceMapping):
        self.mapping = mapping
        self.tables = SourceTables(spark, mapping.folder, files=mapping.files, columns=mapping.columns)
        self.layouts = TEXT if mapping.text else TYPED

    def _conformed(self, entity: str, conform: Callable[..., DataFrame]) -> DataFrame:
        if not self.tables.has(entity):
            raise MissingTable(f"source {self.mapping.name!r}: none of {list(self.mapping.files.get(entity, [entity]))} is in {self.mapping.folder}")
        raw = self.layouts[entity].complete(self.tables.table(entity), f"{entity} of source {self.mapping.name!r}")
        found = conform(None, raw) if self.mapping.text else conform(raw, None)
        return found.withColumn("source", F.lit(self.mapping.name))

    def customers(self) -> DataFrame:
        return self._conformed("customers", conform_customers)

    def employees(self) -> DataFrame:
        return self._conformed("employees", conform_employees)

    def orders(self) -> DataFrame:
        return self._conformed("orders", conform_orders)

    def lines(self) -> DataFrame | None:
        return self._conformed("lines", conform_lines) if self.tables.has("lines") else None


class MappedWarehouse(Warehouse):
    """Star schema over mapped sources; of members with one name, the row of the source listed first survives."""

    def __init__(self, spark: SparkSession, mappings: Sequence[SourceMapping]):
        names = [m.name for m in mappings]
        if not names or len(set(names)) < len(names):
            raise ValueError(f"sources need names of their own: {names}")
        super().__init__(SourceTables(spark))
        self.priority = names
        self.sources = [MappedSource(spark, m) for m in mappings]

    def _all(self, entity: str) -> DataFrame | None:
        parts = [part for part in (getattr(source, entity)() for source in self.sources) if part is not None]
        found = parts[0] if parts else None
        for part in parts[1:]:
            found = found.unionByName(part)
        return found

    @cached_property
    def customers(self) -> DataFrame:
        return self._all("customers")

    @cached_property
    def employees(self) -> DataFrame:
        return self._all("employees")

    @cached_property
    def orders(self) -> DataFrame:
        return self._all("orders")

    @cached_property
    def lines(self) -> DataFrame:
        found = self._all("lines")
        return super().lines if found is None else found


def build_from_mappings(spark: SparkSession, mappings: Sequence[SourceMapping], root: str) -> DataFrame:
    """Write ``dim_customers``, ``dim_employees`` and ``fact_orders`` under ``root``; returns the fact read back.

    All exports and required columns are looked up before anything is written.
    """
    warehouse = MappedWarehouse(spark, mappings)
    warehouse.customers, warehouse.employees, warehouse.orders, warehouse.lines
    write_table(warehouse.dim_customers, f"{root}/dim_customers")
    write_table(warehouse.dim_employees, f"{root}/dim_employees")
    return write_table(warehouse.fact_orders, f"{root}/fact_orders")
