"""Small synthetic test tables whose expected results can be computed by hand."""

from __future__ import annotations

import csv
import textwrap
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesmart.frames import create_small_df
from salesmart.operators.calendar import build_calendar
from salesmart.schema import CUSTOMERS, DATES, PRODUCTS, SALES, SELLERS
from salesmart.sources.tables import StarSchema

SALES_HEADER = ",".join(field.header for field in SALES.fields)


def table(spark: SparkSession, schema: StructType, csv_text: str) -> DataFrame:
    """Create a DataFrame from CSV text with a header. Empty fields and missing columns are null."""
    records = csv.DictReader(textwrap.dedent(csv_text).strip().splitlines())
    rows = [[record.get(name) or None for name in schema.names] for record in records]
    raw_df = create_small_df(
        spark, rows, ", ".join(f"{name} string" for name in schema.names)
    )
    return raw_df.select(*(F.col(field.name).cast(field.dataType) for field in schema))


def format_rows(df: DataFrame) -> list[str]:
    """Collect the rows as comma-separated strings, preserving their order."""
    string_rows = (
        ["" if value is None else str(value) for value in row] for row in df.collect()
    )
    return [",".join(row) for row in string_rows]


def build_example_star(spark: SparkSession) -> StarSchema:
    """Build a small star schema that covers common edge cases.

    It includes a sale at a loss, a half-cent rounding tie, a sale with a null customer ID,
    tied products and two customers with the same name.
    """
    csv_by_table = {
        CUSTOMERS: """
            customer_id,customer_name,customer_region,customer_segment
            1,Ana Núñez,Norte,Corporativo
            2,Luis Peña,Sur,PYME
            3,Ana Núñez,,Personal
            4,Sol Vega,Este,Personal
        """,
        PRODUCTS: """
            product_id,product_name,category,unit_cost,list_price
            1,Laptop A,Electrónica,100.00,150.00
            2,Silla B,Oficina,50.00,60.00
            3,Café C,Alimentos,10.00,12.50
        """,
        SELLERS: """
            seller_id,seller_name,seller_region
            1,Eva Ríos,Norte
            2,Iván Soto,Centro
        """,
        SALES: f"""
            {",".join(SALES.columns)}
            1,20230101,1,1,1,2,150.00,0.10,200.00,270.00,70.00
            2,20230131,1,2,2,5,60.00,0.20,250.00,240.00,-10.00
            3,20231231,2,3,1,1,12.50,0.03,10.00,12.12,2.12
            4,20240229,3,1,2,1,150.00,0.00,100.00,150.00,50.00
            5,20241230,3,2,1,3,60.00,0.00,150.00,180.00,30.00
            6,20241230,,3,2,4,12.50,0.00,40.00,50.00,10.00
        """,
    }
    tables = {
        spec: table(spark, spec.struct, csv_text)
        for spec, csv_text in csv_by_table.items()
    }
    tables[DATES] = build_calendar(spark, date(2023, 1, 1), date(2024, 12, 31))
    return StarSchema.of(tables)


def write_spanish_delivery(output_dir: Path, **extra_lines: list[str] | None) -> str:
    """Write valid CSV files with Spanish headers, as an upstream system would export them.

    Each keyword argument appends lines to the file of that name. Pass ``None`` to omit the file.
    """
    files = {
        "clientes": [
            "Nombre,ClienteID,Extra,Email,Telefono,Ciudad,Region,Segmento,FechaRegistro",
            '"Núñez, ""Ana""",1,ignored,,0012,,NA,PYME,2020-01-05',
            "Luis,2,,,,,Sur,,",
        ],
        "productos": [
            "ProductoID,Nombre,Categoria,SubCategoria,Marca,CostoUnitario,PrecioVenta",
            "1,Café AB-123,Alimentos,Bebidas,Acme,10.0,12.5",
        ],
        "vendedores": [
            "VendedorID,Nombre,Email,Region,Zona,FechaIngreso",
            "1,Eva,,Norte,Zona A,",
        ],
        "tiempo": [
            "TiempoID,Fecha,Anio,Trimestre,Mes,NombreMes,Semana,DiaSemana,EsFinDeSemana",
            "20230101,2023-01-01,2023,1,1,Enero,52,Domingo,True",
        ],
        "ventas": [
            SALES_HEADER,
            "1,20230101,1,1,1,1,12.5,0.03,10.0,12.12,2.12",
            "2,20230101,,1,1,4,12.5,0.0,40.0,50.0,10.0",
        ],
    }
    output_dir.mkdir(exist_ok=True)
    for name, lines in files.items():
        extra = extra_lines.get(name, [])
        if extra is not None:
            (output_dir / f"{name}.csv").write_bytes(
                "\r\n".join([*lines, *extra, ""]).encode()
            )
    return str(output_dir)
