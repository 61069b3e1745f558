"""Table definitions for the sales star schema.

These definitions drive the warehouse DDL, raw field parsing, constraint audits and CSV headers,
so no schema is ever inferred from data.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
FLAG = BooleanType()
MONEY = DecimalType(10, 2)
FRACTION = DecimalType(5, 2)
PERCENT = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(20, 2)
INSTANT = TimestampNTZType()

ROW_NO = "row_no"


@dataclass(frozen=True)
class Field:
    """A column definition, including its Spanish CSV header and its constraints."""

    name: str
    header: str
    dtype: DataType
    limit: int | None = None
    required: bool = False
    refers_to: str | None = None


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table definition. Its first field is the primary key."""

    name: str
    raw_name: str
    spanish_file: str
    spanish_table: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def attributes(self) -> list[str]:
        return self.columns[1:]

    @property
    def struct(self) -> StructType:
        return to_struct_type(self.fields)

    @property
    def raw_struct(self) -> StructType:
        """The raw schema: the row number in the source file, then every column as a string."""
        string_fields = (StructField(name, TEXT) for name in self.columns)
        return StructType([StructField(ROW_NO, ID), *string_fields])

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]


def to_struct_type(fields: Iterable[Field]) -> StructType:
    return StructType([StructField(field.name, field.dtype) for field in fields])


CUSTOMERS = TableSpec(
    name="dim_customer",
    raw_name="raw_customers",
    spanish_file="clientes",
    spanish_table="DimClientes",
    fields=(
        Field("customer_id", "ClienteID", ID, required=True),
        Field("customer_name", "Nombre", TEXT, limit=100, required=True),
        Field("email", "Email", TEXT, limit=100),
        Field("phone", "Telefono", TEXT, limit=20),
        Field("city", "Ciudad", TEXT, limit=50),
        Field("customer_region", "Region", TEXT, limit=50),
        Field("customer_segment", "Segmento", TEXT, limit=30),
        Field("registered_on", "FechaRegistro", DATE),
    ),
)

PRODUCTS = TableSpec(
    name="dim_product",
    raw_name="raw_products",
    spanish_file="productos",
    spanish_table="DimProductos",
    fields=(
        Field("product_id", "ProductoID", ID, required=True),
        Field("product_name", "Nombre", TEXT, limit=100, required=True),
        Field("category", "Categoria", TEXT, limit=50),
        Field("subcategory", "SubCategoria", TEXT, limit=50),
        Field("brand", "Marca", TEXT, limit=50),
        Field("unit_cost", "CostoUnitario", MONEY),
        Field("list_price", "PrecioVenta", MONEY),
    ),
)

SELLERS = TableSpec(
    name="dim_seller",
    raw_name="raw_sellers",
    spanish_file="vendedores",
    spanish_table="DimVendedores",
    fields=(
        Field("seller_id", "VendedorID", ID, required=True),
        Field("seller_name", "Nombre", TEXT, limit=100, required=True),
        Field("email", "Email", TEXT, limit=100),
        Field("seller_region", "Region", TEXT, limit=50),
        Field("seller_zone", "Zona", TEXT, limit=50),
        Field("hired_on", "FechaIngreso", DATE),
    ),
)

DATES = TableSpec(
    name="dim_date",
    raw_name="raw_calendar",
    spanish_file="tiempo",
    spanish_table="DimTiempo",
    fields=(
        Field("date_id", "TiempoID", ID, required=True),
        Field("cal_date", "Fecha", DATE, required=True),
        Field("cal_year", "Anio", INT),
        Field("cal_quarter", "Trimestre", INT),
        Field("cal_month", "Mes", INT),
        Field("month_name", "NombreMes", TEXT, limit=20),
        Field("iso_week", "Semana", INT),
        Field("day_name", "DiaSemana", TEXT, limit=20),
        Field("is_weekend", "EsFinDeSemana", FLAG),
    ),
)

SALES = TableSpec(
    name="fact_sales",
    raw_name="raw_sales",
    spanish_file="ventas",
    spanish_table="FactVentas",
    fields=(
        Field("sale_id", "VentaID", ID, required=True),
        Field("date_id", "TiempoID", ID, refers_to=DATES.name),
        Field("customer_id", "ClienteID", ID, refers_to=CUSTOMERS.name),
        Field("product_id", "ProductoID", ID, refers_to=PRODUCTS.name),
        Field("seller_id", "VendedorID", ID, refers_to=SELLERS.name),
        Field("quantity", "Cantidad", INT),
        Field("unit_price", "PrecioUnitario", MONEY),
        Field("discount", "Descuento", FRACTION),
        Field("cost", "CostoTotal", MONEY),
        Field("revenue", "IngresoTotal", MONEY),
        Field("profit", "Ganancia", MONEY),
    ),
)

# Load order: sales come last because they reference every dimension.
DIMENSIONS = (CUSTOMERS, PRODUCTS, SELLERS, DATES)
TABLES = (*DIMENSIONS, SALES)
MEMBER_DIMENSIONS = (CUSTOMERS, PRODUCTS, SELLERS)

# Attributes each dimension adds to the wide table. Headers shared across dimensions are qualified.
WIDE_ATTRIBUTES = {
    CUSTOMERS: (
        replace(CUSTOMERS.field("customer_name"), header="NombreCliente"),
        replace(CUSTOMERS.field("customer_region"), header="RegionCliente"),
        replace(CUSTOMERS.field("customer_segment"), header="SegmentoCliente"),
    ),
    PRODUCTS: (
        replace(PRODUCTS.field("product_name"), header="NombreProducto"),
        PRODUCTS.field("category"),
        PRODUCTS.field("subcategory"),
        PRODUCTS.field("brand"),
    ),
    SELLERS: (
        replace(SELLERS.field("seller_name"), header="NombreVendedor"),
        replace(SELLERS.field("seller_region"), header="RegionVendedor"),
        replace(SELLERS.field("seller_zone"), header="ZonaVendedor"),
    ),
    DATES: tuple(field for field in DATES.fields[1:] if field.name != "iso_week"),
}

WIDE_FIELDS = (
    *SALES.fields,
    *(field for fields in WIDE_ATTRIBUTES.values() for field in fields),
    Field("margin_pct", "MargenPorcentaje", PERCENT),
    Field("had_discount", "TuvoDescuento", FLAG),
    Field("year_month", "AnioMes", TEXT),
)
WIDE_COLUMNS = [field.name for field in WIDE_FIELDS]

_EVENT_FIELDS = [
    StructField("event_id", ID),
    StructField("changed_at", INSTANT),
    StructField("received_at", INSTANT),
]
SALE_FEED = StructType([*_EVENT_FIELDS, StructField("event_kind", TEXT), *SALES.struct])
CUSTOMER_FEED = StructType([*_EVENT_FIELDS, *CUSTOMERS.struct])

# Values of event_kind that get special handling. Any other kind replaces the sale.
NEW = "new"
VOID = "void"
