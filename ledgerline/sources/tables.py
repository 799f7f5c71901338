"""Typed readers for the raw business tables.

Every table is read with an explicit schema so that a drifting file fails
fast instead of silently changing types downstream. ``root`` is a folder that
holds one ``<name>.parquet`` per table (a file or a directory of parts).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "drink_sales": (
        "venta_id bigint, fecha date, cliente_id bigint, producto_id bigint, cantidad int, "
        "canal_id int, region_id int, promocion_id int, loaded_at timestamp_ntz"),
    "drink_customers": (
        "cliente_id bigint, nombre string, email string, edad int, genero string, ciudad string, "
        "fecha_alta date, file_name string, row_in_file int"),
    "drink_products": (
        "producto_id bigint, nombre_producto string, categoria string, marca string, "
        "volumen_ml_base int, unidades_caja_base int"),
    "price_history": (
        "historico_precio_id bigint, producto_id bigint, fecha_actualizacion date, "
        "precio_base double, costo_variable double"),
    "promotions": (
        "promocion_id int, nombre_promocion string, descuento_porcentaje int, "
        "fecha_inicio date, fecha_fin date"),
    "stock_snapshots": (
        "inventario_id bigint, producto_id bigint, region_id int, stock int, fecha_actualizacion date"),
    "support_cases": (
        "case_id string, date date, channel string, classification string, issue_classification string, "
        "group_name_history string, resolution_time_min double, resolved_in_sla int, "
        "first_touch_resolution int, aht double, talk_time double, hold_time double, "
        "wrap_up_time double, sentiment_rate int, csat_rating_received int, "
        "translated_comments string, sentiment string"),
    "credit_applications": (
        "id_cliente string, edad int, ingresos_anuales double, puntaje_crediticio int, "
        "historial_pagos string, deuda_actual double, antiguedad_laboral int, estado_civil string, "
        "numero_dependientes int, tipo_empleo string, fecha_solicitud date, solicitud_credito double"),
    "employees": (
        "employee_id bigint, first_name string, last_name string, gender string, department string, "
        "job_role string, shift_type string, location string, status string, age int, hire_date date, "
        "termination_date date, onleave_date date, salary decimal(10,2), performance_score int"),
    "time_entries": (
        "entry_id bigint, employee_id bigint, work_date date, hours_worked decimal(5,2), "
        "shift_type string, overtime_hours decimal(5,2)"),
    "staff_surveys": (
        "survey_id bigint, employee_id bigint, survey_date date, response string, "
        "satisfaction_score int"),
    "waste_records": (
        "ID bigint, Codigo string, FechaRegistro date, CiudadID int, EstablecimientoID int, "
        "ProcesoGeneradorID int, ResiduoID int, PresentacionID int, GestorID int, MecanismoID int, "
        "Descripcion string, Cantidad double, Certificado string, CreatedAt timestamp_ntz, "
        "UpdatedAt timestamp_ntz"),
}

# The key column of each table, used for de-duplication and load reconciliation.
KEYS: dict[str, str] = {
    "drink_sales": "venta_id",
    "drink_customers": "cliente_id",
    "drink_products": "producto_id",
    "price_history": "historico_precio_id",
    "promotions": "promocion_id",
    "stock_snapshots": "inventario_id",
    "support_cases": "case_id",
    "credit_applications": "id_cliente",
    "employees": "employee_id",
    "time_entries": "entry_id",
    "staff_surveys": "survey_id",
    "waste_records": "ID",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: str | None = None) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared (or the given) schema."""
    ddl = schema or SCHEMAS.get(name)
    reader = spark.read
    if ddl:
        reader = reader.schema(ddl)
    return reader.parquet(table_path(root, name))


class Tables:
    """Lazy accessor: ``Tables(spark, root).drink_sales`` reads on first use."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]
