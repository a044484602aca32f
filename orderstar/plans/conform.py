"""Conform both sources to one schema per entity.

``sql`` rows come from the central order database (typed ``erp_*`` tables),
``access`` rows from the desktop database export (all-text ``acc_*`` tables).
A source is a column mapping plus its tag; the warehouse treats both alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.functions import (
    clean_id, decimal_or_zero, delivered_flag, full_name, id_text, money_text, normalize_text,
    number_or_zero, parse_date_lenient, trim_ws,
)
from orderstar.functions.numbers import MONEY, fraction_or_zero
from orderstar.operators.dedup import keep_first, latest_version

CUSTOMER_COLUMNS = ["source", "customerid", "companyname", "country", "city", "region", "company_norm"]
EMPLOYEE_COLUMNS = ["source", "employeeid", "name", "title", "country", "emp_norm"]
ORDER_COLUMNS = ["source", "orderid", "date", "shipped", "delivered", "c_ref", "e_ref",
                 "freight", "ship_country", "raw_order_date", "status_id", "raw_c_ref", "raw_e_ref",
                 "required"]
LINE_COLUMNS = ["source", "orderid", "productid", "product_id", "price", "quantity", "discount",
                "raw_price", "raw_quantity"]


def resolve_column(df: DataFrame, hint: str, fallback: str | None = None) -> str:
    """Leftmost column whose lowercased name contains ``hint`` (spaces and
    underscores ignored), else ``fallback``."""
    squash = hint.replace("_", "").replace(" ", "").lower()
    for name in df.columns:
        if squash in name.replace("_", "").replace(" ", "").lower():
            return name
    if fallback is not None and fallback in df.columns:
        return fallback
    raise KeyError(f"no column matching {hint!r} among {df.columns}")


def _opt(df: DataFrame, name: str, default: str | None = "") -> F.Column:
    """An optional column: the column when present, else a literal default."""
    if name in df.columns:
        return F.col(name)
    return F.lit(default).cast("string")


# --- desktop database staging -------------------------------------------------

def stage_access_customers(raw: DataFrame) -> DataFrame:
    """Raw desktop customers → staged customer schema, one row per raw row."""
    contact = (full_name(F.col("first_name"), F.col("last_name"))
               if {"first_name", "last_name"} <= set(raw.columns) else F.lit(""))
    return raw.select(
        clean_id("id").alias("customer_source_id"),
        F.col("company").alias("companyname"),
        contact.alias("contactname"),
        _opt(raw, "address").alias("address"),
        _opt(raw, "city").alias("city"),
        _opt(raw, "state_province").alias("region"),
        _opt(raw, "zip_postal_code").alias("postalcode"),
        _opt(raw, "country_region").alias("country"),
        _opt(raw, "business_phone").alias("phone"),
        _opt(raw, "fax_number").alias("fax"),
        normalize_text("company").alias("company_norm"),
    )


def stage_access_employees(raw: DataFrame) -> DataFrame:
    """Raw desktop employees → staged employee schema, one row per raw row."""
    return raw.select(
        clean_id("id").alias("employee_source_id"),
        F.col("first_name").alias("firstname"),
        F.col("last_name").alias("lastname"),
        _opt(raw, "job_title").alias("title"),
        _opt(raw, "address").alias("address"),
        _opt(raw, "city").alias("city"),
        _opt(raw, "state_province").alias("region"),
        _opt(raw, "zip_postal_code").alias("postalcode"),
        _opt(raw, "country_region").alias("country"),
        _opt(raw, "notes").alias("notes"),
        normalize_text(full_name("first_name", "last_name")).alias("emp_norm"),
    )


def stage_access_orders(raw: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Raw desktop orders → staged orders: clean ids, lenient dates, freight, flag.

    With ``keep_raw`` the raw order id, order date and status text ride along
    (prefixed ``_raw_``) for survivor choice and validation.
    """
    fee = F.col("shipping_fee") if "shipping_fee" in raw.columns else F.lit(None).cast("string")
    shipped = parse_date_lenient("shipped_date")
    return raw.select(
        clean_id("order_id").alias("order_source_id"),
        clean_id("customer_id").alias("customer_id_ref"),
        clean_id("employee_id").alias("employee_id_ref"),
        parse_date_lenient("order_date").alias("orderdate"),
        shipped.alias("shippeddate"),
        _opt(raw, "ship_country_region", None).alias("shipcountry"),
        number_or_zero(fee).alias("freight"),
        delivered_flag(shipped).alias("delivered"),
        *(acc_orders_raw_columns(raw) if keep_raw else []),
    )


# --- conformed entities -----------------------------------------------------------

def conform_customers(erp_customers: DataFrame | None, acc_customers: DataFrame | None) -> DataFrame:
    """Customers of both sources: source, customerid, names, place, match key."""
    parts = []
    if erp_customers is not None:
        parts.append(erp_customers.select(
            F.lit("sql").alias("source"), F.col("customer_id").cast("string").alias("customerid"),
            F.col("company_name").alias("companyname"),
            *[_opt(erp_customers, c).alias(c) for c in ("country", "city", "region")],
            normalize_text("company_name").alias("company_norm")))
    if acc_customers is not None:
        parts.append(acc_customers.select(
            F.lit("access").alias("source"), clean_id("id").alias("customerid"),
            F.col("company").alias("companyname"), _opt(acc_customers, "country_region").alias("country"),
            _opt(acc_customers, "city").alias("city"),
            _opt(acc_customers, "state_province").alias("region"),
            normalize_text("company").alias("company_norm")))
    return _union(parts)


def conform_employees(erp_employees: DataFrame | None, acc_employees: DataFrame | None) -> DataFrame:
    """Employees of both sources: source, employeeid, full name, title, country, match key."""
    parts = []
    if erp_employees is not None:
        name = full_name("first_name", "last_name")
        parts.append(erp_employees.select(
            F.lit("sql").alias("source"), id_text("employee_id").alias("employeeid"),
            name.alias("name"), *[_opt(erp_employees, c).alias(c) for c in ("title", "country")],
            normalize_text(name).alias("emp_norm")))
    if acc_employees is not None:
        name = full_name("first_name", "last_name")
        parts.append(acc_employees.select(
            F.lit("access").alias("source"), clean_id("id").alias("employeeid"),
            name.alias("name"), _opt(acc_employees, "job_title").alias("title"),
            _opt(acc_employees, "country_region").alias("country"),
            normalize_text(name).alias("emp_norm")))
    return _union(parts)


def erp_current_orders(erp_orders: DataFrame) -> DataFrame:
    """Each ERP order in its latest exported version (largest ``last_modified``)."""
    return latest_version(erp_orders, ["order_id"], "last_modified")


def conform_orders(erp_orders: DataFrame | None, acc_orders: DataFrame | None) -> DataFrame:
    """One row per (source, orderid) with dates, flag, references and freight.

    ERP orders keep their latest version. Desktop orders are staged and keep,
    per cleaned order id, the row with the smallest raw order id text.
    """
    parts = []
    if erp_orders is not None:
        cur = erp_current_orders(erp_orders)
        parts.append(cur.select(
            F.lit("sql").alias("source"), id_text("order_id").alias("orderid"),
            F.col("order_date").alias("date"), F.col("shipped_date").alias("shipped"),
            delivered_flag("shipped_date").alias("delivered"),
            F.col("customer_id").cast("string").alias("c_ref"), id_text("employee_id").alias("e_ref"),
            decimal_or_zero("freight").alias("freight"), F.col("ship_country").alias("ship_country"),
            F.col("order_date").cast("string").alias("raw_order_date"),
            F.lit(None).cast("string").alias("status_id"),
            F.col("customer_id").cast("string").alias("raw_c_ref"), id_text("employee_id").alias("raw_e_ref"),
            F.col("required_date").alias("required")))
    if acc_orders is not None:
        staged = stage_access_orders(acc_orders, keep_raw=True)
        first = keep_first(staged, ["order_source_id"], [F.col("_raw_order_id").asc_nulls_last()])
        parts.append(first.select(
            F.lit("access").alias("source"), F.col("order_source_id").alias("orderid"),
            F.col("orderdate").alias("date"), F.col("shippeddate").alias("shipped"),
            F.col("delivered"), F.col("customer_id_ref").alias("c_ref"),
            F.col("employee_id_ref").alias("e_ref"), F.col("freight"),
            F.col("shipcountry").alias("ship_country"),
            F.col("_raw_order_date").alias("raw_order_date"),
            trim_ws("_raw_status_id").alias("status_id"),
            F.col("_raw_customer_id").alias("raw_c_ref"), F.col("_raw_employee_id").alias("raw_e_ref"),
            F.lit(None).cast("timestamp_ntz").alias("required")))
    return _union(parts)


def acc_orders_raw_columns(acc_orders: DataFrame) -> list[F.Column]:
    """Raw desktop columns carried beside the staged ones."""
    return [F.col("order_id").alias("_raw_order_id"), F.col("order_date").alias("_raw_order_date"),
            _opt(acc_orders, "status_id", None).alias("_raw_status_id"),
            F.col("customer_id").alias("_raw_customer_id"), _opt(acc_orders, "employee_id", None).alias("_raw_employee_id")]


def conform_lines(erp_lines: DataFrame | None, acc_lines: DataFrame | None) -> DataFrame:
    """Order lines of both sources, every row kept (repeats included).

    Order id, price and quantity are bound by name: the leftmost column whose
    name contains the hint wins. Price and quantity read as ``decimal(19,4)``,
    unusable text and nulls as 0; the raw values are kept for validation.
    """
    parts = []
    if erp_lines is not None:
        oid = resolve_column(erp_lines, "order_id", "orderid")
        price = resolve_column(erp_lines, "price", "unitprice")
        qty = resolve_column(erp_lines, "quantity", "quantity")
        parts.append(erp_lines.select(
            F.lit("sql").alias("source"), id_text(oid).alias("orderid"),
            F.col("product_id").cast("string").alias("productid"),
            F.col("product_id").cast("bigint").alias("product_id"),
            decimal_or_zero(price).alias("price"), decimal_or_zero(qty).alias("quantity"),
            F.coalesce(F.col("discount").cast("double"), F.lit(0.0)).alias("discount"),
            F.col(price).cast(MONEY).alias("raw_price"), F.col(qty).cast(MONEY).alias("raw_quantity")))
    if acc_lines is not None:
        oid = resolve_column(acc_lines, "order_id", "orderid")
        price = resolve_column(acc_lines, "price", "unitprice")
        qty = resolve_column(acc_lines, "quantity", "quantity")
        product = clean_id("product_id")
        discount = fraction_or_zero("discount") if "discount" in acc_lines.columns else F.lit(0.0)
        parts.append(acc_lines.select(
            F.lit("access").alias("source"), clean_id(oid).alias("orderid"),
            product.alias("productid"),
            F.when(product.rlike(r"^-?[0-9]+$"), product.try_cast("bigint")).alias("product_id"),
            number_or_zero(price).alias("price"), number_or_zero(qty).alias("quantity"),
            discount.alias("discount"),
            money_text(price).alias("raw_price"), money_text(qty).alias("raw_quantity")))
    return _union(parts)


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    if not parts:
        raise ValueError("no source tables to conform")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
