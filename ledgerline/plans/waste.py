"""Waste register: apply the change log, headline figures, tonnage breakdowns, maintenance.

``current_register`` turns the change log into one current row per record:
the version with the greatest effective stamp (UpdatedAt, else CreatedAt).
Edits may only touch the allow-listed columns; a version that changes any
other column is reported by ``rejected_edits`` and not applied.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.arith import safe_ratio
from ledgerline.operators import windows
from ledgerline.operators.clean import trim_all
from ledgerline.sources.tables import Tables, read_table

EDITABLE = ["Cantidad", "Certificado", "Descripcion", "UpdatedAt"]
IDENTITY = ["Codigo", "FechaRegistro", "CiudadID", "EstablecimientoID", "ProcesoGeneradorID", "ResiduoID",
            "PresentacionID", "GestorID", "MecanismoID", "CreatedAt"]
REGISTER_COLUMNS = ["ID"] + IDENTITY[:-1] + ["Descripcion", "Cantidad", "Certificado", "CreatedAt", "UpdatedAt"]

# Breakdown dimensions: (name, key_1 column, key_2 column or None).
BREAKDOWNS = [("residuo", "ResiduoID", None), ("ciudad", "CiudadID", None), ("gestor", "GestorID", None),
              ("establecimiento_residuo", "EstablecimientoID", "ResiduoID"), ("mecanismo", "MecanismoID", None),
              ("presentacion", "PresentacionID", None), ("proceso", "ProcesoGeneradorID", None)]


def _stamped(log: DataFrame) -> DataFrame:
    return log.withColumn("_eff", F.coalesce("UpdatedAt", "CreatedAt"))


def _first_versions(log: DataFrame) -> DataFrame:
    """Each record's original version (smallest effective stamp): fixes its identity columns."""
    s = _stamped(log)
    picked = s.groupBy("ID").agg(F.min_by(F.struct(*IDENTITY), F.struct("_eff", *IDENTITY)).alias("_first"))
    return picked.select("ID", *[F.col("_first." + c).alias("_orig_" + c) for c in IDENTITY])


def _valid_versions(log: DataFrame) -> DataFrame:
    """Versions whose identity columns equal the record's first version (NULL-safe)."""
    s = _stamped(log).join(_first_versions(log), "ID")
    same = None
    for c in IDENTITY:
        cond = F.col(c).eqNullSafe(F.col("_orig_" + c))
        same = cond if same is None else same & cond
    return s.withColumn("_valid", same)


def current_register_of(log: DataFrame) -> DataFrame:
    """One row per ID: the valid version with the greatest effective stamp."""
    v = _valid_versions(log).filter("_valid")
    others = [c for c in REGISTER_COLUMNS if c != "ID"]
    # latest effective stamp; equal stamps should be copies, otherwise the greatest row wins
    picked = v.groupBy("ID").agg(F.max_by(F.struct(*others), F.struct("_eff", *others)).alias("_cur"))
    return picked.select("ID", *[F.col("_cur." + c).alias(c) for c in others])


def rejected_edits(log: DataFrame) -> DataFrame:
    """Versions that change a column outside the edit allow-list (reported, not applied)."""
    return _valid_versions(log).filter(~F.col("_valid")).select(*REGISTER_COLUMNS)


def waste_register_current(spark: SparkSession, root: str) -> DataFrame:
    return current_register_of(Tables(spark, root).waste_records)


def _register(spark, root):
    return current_register_of(Tables(spark, root).waste_records)


def _tons(c: str = "Cantidad") -> F.Column:
    """Exact sum, so that equal tonnages are equal whatever the order of summing."""
    return F.sum(F.col(c).cast("decimal(28,9)")).cast("double") / F.lit(1000.0)


def waste_register_kpis(spark: SparkSession, root: str) -> DataFrame:
    reg = _register(spark, root)
    cert = F.lower(trim_all("Certificado"))
    agg = reg.withColumn("_y", F.year("FechaRegistro")).rollup("_y").agg(
        F.grouping("_y").alias("_all"), F.count(F.lit(1)).alias("registros"),
        F.count_if(cert == "recibido").alias("certificados_recibidos"),
        F.count_if(cert == "pendiente").alias("certificados_pendientes"),
        _tons().alias("toneladas"))
    return agg.select(F.when(F.col("_all") == 1, "ALL").otherwise(F.col("_y").cast("string")).alias("period"),
                      "registros", "certificados_recibidos", "certificados_pendientes", "toneladas")


def waste_tonnage_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Tonnes per dimension in one pass: a single grouping-sets aggregate.

    Each output row's dimension and keys are read off ``grouping_id()``, so the
    aggregate is computed once and never re-scanned per dimension.
    """
    reg = _register(spark, root).filter(F.col("Cantidad").isNotNull())
    cols = sorted({k for _, k1, k2 in BREAKDOWNS for k in (k1, k2) if k})
    sets = [[k for k in (k1, k2) if k] for _, k1, k2 in BREAKDOWNS]
    agg = reg.groupingSets(sets, *cols).agg(F.grouping_id(*cols).alias("_gid"), _tons().alias("toneladas"))

    def gid(keys):  # grouping_id bit i (from the left) is 1 when column i is aggregated away
        return sum(1 << (len(cols) - 1 - i) for i, c in enumerate(cols) if c not in keys)

    dim = key1 = key2 = None
    for name, k1, k2 in BREAKDOWNS:
        hit = F.col("_gid") == gid([k for k in (k1, k2) if k])
        dim = F.when(hit, F.lit(name)) if dim is None else dim.when(hit, F.lit(name))
        key1 = F.when(hit, F.col(k1)) if key1 is None else key1.when(hit, F.col(k1))
        if k2:
            key2 = F.when(hit, F.col(k2)) if key2 is None else key2.when(hit, F.col(k2))
    out = agg.select(dim.alias("dimension"), key1.cast("int").alias("key_1"), key2.cast("int").alias("key_2"),
                     "toneladas")
    pair = F.col("dimension") == "establecimiento_residuo"
    out = out.filter(F.col("key_1").isNotNull() & (~pair | F.col("key_2").isNotNull()))
    w = Window.partitionBy("dimension").orderBy(F.col("toneladas").desc(), "key_1", "key_2")
    return out.withColumn("rank", F.row_number().over(w).cast("int"))


def waste_pareto(spark: SparkSession, root: str) -> DataFrame:
    reg = _register(spark, root).filter(F.col("Cantidad").isNotNull())
    agg = reg.groupBy("ResiduoID").agg(_tons().alias("toneladas"))
    return windows.pareto(agg, "ResiduoID", "toneladas").select("ResiduoID", "toneladas", "rank", "pct_acumulado")


def waste_monthly_change(spark: SparkSession, root: str) -> DataFrame:
    reg = _register(spark, root).filter(F.col("Cantidad").isNotNull())
    agg = reg.groupBy(F.trunc("FechaRegistro", "month").alias("mes")).agg(_tons().alias("toneladas"))
    return windows.period_change(agg, None, "mes", "toneladas", 1, "diff_pct")


def waste_site_mechanism_crosstab(spark: SparkSession, root: str) -> DataFrame:
    reg = _register(spark, root)
    agg = reg.cube("EstablecimientoID", "MecanismoID").agg(
        F.grouping("EstablecimientoID").alias("_ge"), F.grouping("MecanismoID").alias("_gm"),
        F.count(F.lit(1)).alias("registros"), _tons().alias("toneladas"))
    agg = agg.filter(((F.col("_ge") == 1) | F.col("EstablecimientoID").isNotNull())
                     & ((F.col("_gm") == 1) | F.col("MecanismoID").isNotNull()))
    return agg.select(F.when(F.col("_ge") == 1, 0).otherwise(F.col("EstablecimientoID")).cast("int").alias("EstablecimientoID"),
                      F.when(F.col("_gm") == 1, 0).otherwise(F.col("MecanismoID")).cast("int").alias("MecanismoID"),
                      "registros", "toneladas")


def delete_keys_default(reg: DataFrame) -> DataFrame:
    """Default deletion selection: records whose quantity is NULL or 0."""
    return reg.filter(F.col("Cantidad").isNull() | (F.col("Cantidad") == 0)).select("ID")


def archive_rows(reg: DataFrame, keys: DataFrame, deleted_at: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """(archived rows with DeletedAt, kept register) for the given keys."""
    k = keys.select("ID").distinct()
    gone = reg.join(k, "ID", "left_semi").select("ID", "Codigo", "Cantidad",
                                                  F.lit(deleted_at).cast("timestamp_ntz").alias("DeletedAt"))
    kept = reg.join(k, "ID", "left_anti")
    return gone, kept


def waste_delete_archive(spark: SparkSession, root: str, keys: DataFrame | None = None,
                         deleted_at=dt.datetime(2025, 1, 1)) -> DataFrame:
    reg = _register(spark, root)
    gone, _ = archive_rows(reg, keys if keys is not None else delete_keys_default(reg), deleted_at)
    return gone


def assign_codes(reg: DataFrame) -> DataFrame:
    """Records with an empty or blank code get 'GR-' + ID left-padded to 8 digits."""
    missing = reg.filter(F.col("Codigo").isNull() | (trim_all("Codigo") == ""))
    digits = F.col("ID").cast("string")
    padded = F.when(F.length(digits) >= 8, digits).otherwise(F.lpad(digits, 8, "0"))
    return missing.select("ID", F.concat(F.lit("GR-"), padded).alias("Codigo"))


def waste_code_assignment(spark: SparkSession, root: str) -> DataFrame:
    return assign_codes(_register(spark, root))


def filter_register(reg: DataFrame, date_range=None, ciudad="all", gestor="all", residuos=None,
                    text: str | None = None) -> DataFrame:
    """AND of optional filters: inclusive date range, equality with an 'all' choice, membership, substring."""
    out = reg
    if date_range:
        out = out.filter(F.col("FechaRegistro").between(F.lit(date_range[0]).cast("date"),
                                                        F.lit(date_range[1]).cast("date")))
    if ciudad != "all" and ciudad is not None:
        out = out.filter(F.col("CiudadID") == ciudad)
    if gestor != "all" and gestor is not None:
        out = out.filter(F.col("GestorID") == gestor)
    if residuos:
        out = out.filter(F.col("ResiduoID").isin(list(residuos)))
    if text:
        out = out.filter(F.lower("Descripcion").contains(text.lower()))
    return out


def register_page(reg: DataFrame, page: int = 1, size: int = 500) -> DataFrame:
    """Rows 500(p-1)+1 .. 500p of the register ordered by date then ID, both descending."""
    ordered = reg.orderBy(F.col("FechaRegistro").desc(), F.col("ID").desc())
    first = size * (page - 1)
    rows = ordered.offset(first).limit(size) if first else ordered.limit(size)
    w = Window.orderBy(F.col("FechaRegistro").desc(), F.col("ID").desc())
    return rows.withColumn("row_number", (F.row_number().over(w) + F.lit(first)).cast("int")).select(
        "row_number", "ID", "Codigo", "FechaRegistro", "CiudadID", "ResiduoID", "GestorID", "Cantidad", "Certificado")


def waste_register_export(spark: SparkSession, root: str, page: int = 1, size: int = 500, **filters) -> DataFrame:
    return register_page(filter_register(_register(spark, root), **filters), page, size)


def export_page_csv(page_df: DataFrame, path: str) -> None:
    """Write one page as a single UTF-8 CSV file with a header row."""
    page_df.coalesce(1).write.mode("overwrite").option("header", True).option("encoding", "UTF-8").csv(path)


def waste_facets(spark: SparkSession, root: str) -> DataFrame:
    reg = _register(spark, root)
    keys = ["CiudadID", "EstablecimientoID", "ProcesoGeneradorID", "ResiduoID", "PresentacionID", "GestorID",
            "MecanismoID"]
    structs = [F.struct(F.lit(k).alias("facet"), F.col(k).cast("string").alias("value")) for k in keys]
    structs.append(F.struct(F.lit("Certificado").alias("facet"), trim_all("Certificado").alias("value")))
    values = reg.select(F.inline(F.array(*structs))).filter(F.col("value").isNotNull()).distinct()
    bounds = reg.agg(F.date_format(F.min("FechaRegistro"), "yyyy-MM-dd").alias("lo"),
                     F.date_format(F.max("FechaRegistro"), "yyyy-MM-dd").alias("hi"))
    dates = bounds.select(F.inline(F.array(F.struct(F.lit("fecha_min").alias("facet"), F.col("lo").alias("value")),
                                           F.struct(F.lit("fecha_max").alias("facet"), F.col("hi").alias("value")))))
    return values.unionByName(dates)


def resolve_keys(batch: DataFrame, dims: dict[str, tuple[DataFrame, str]]) -> tuple[DataFrame, DataFrame]:
    """Natural names -> dimension ids before insert.

    ``dims`` maps a batch name column to (dimension table with ID and Nombre, id column to fill).
    Names match trimmed and case-blind, the smallest ID where several rows share a name; a NULL name gives a NULL id. Returns (resolved rows with
    ids, rows with a name that matches no dimension row, listing the failing columns).
    """
    out = batch.withColumn("_missing", F.array().cast("array<string>"))
    for name_col, (dim, id_col) in dims.items():
        d = dim.groupBy(F.lower(trim_all("Nombre")).alias("_k_" + name_col)).agg(F.min("ID").alias(id_col))
        out = out.withColumn("_n_" + name_col, F.lower(trim_all(name_col))).join(
            d, F.col("_n_" + name_col) == F.col("_k_" + name_col), "left")
        out = out.withColumn("_missing", F.when(F.col(id_col).isNull() & F.col(name_col).isNotNull(),
                                                F.array_union("_missing", F.array(F.lit(name_col))))
                             .otherwise(F.col("_missing"))).drop("_n_" + name_col, "_k_" + name_col)
    ok = out.filter(F.size("_missing") == 0).drop("_missing")
    bad = out.filter(F.size("_missing") > 0).withColumn("unresolved", F.array_join("_missing", ","))
    return ok, bad.drop("_missing")


def hazard_share(reg: DataFrame, types: DataFrame) -> DataFrame:
    """% of register mass per hazard class of the waste type (case-blind substring match)."""
    t = types.select(F.col("ID").alias("ResiduoID"), F.lower("GradoPeligrosidad").alias("_g"))
    joined = reg.filter(F.col("Cantidad").isNotNull()).join(t, "ResiduoID", "left")
    cls = F.when(F.col("_g").contains("no peligroso"), "no peligroso").when(
        F.col("_g").contains("peligroso"), "peligroso").otherwise("sin clasificar")
    agg = joined.groupBy(cls.alias("clase")).agg(_tons().alias("toneladas"))
    total = F.sum("toneladas").over(Window.partitionBy())
    return agg.withColumn("pct_masa", F.lit(100.0) * F.col("toneladas") / total)


def waste_rejected_edits(spark: SparkSession, root: str) -> DataFrame:
    """Change-log versions that alter a non-editable column (reported, not applied)."""
    return rejected_edits(Tables(spark, root).waste_records)


#: The register's dimensions; each has its key in the column of that name plus ``ID``.
DIMENSIONS = ("Ciudad", "Establecimiento", "ProcesoGenerador", "Residuo", "Presentacion", "Gestor", "Mecanismo")


def named_register(register: DataFrame, dimensions: DataFrame) -> DataFrame:
    """The register with every dimension key replaced by its name; unknown and missing keys give NULL names."""
    out = register
    for name in DIMENSIONS:
        extra = {"Nombre": name} | ({c: c for c in ("TipoResiduo", "GradoPeligrosidad")} if name == "Residuo" else {})
        names = dimensions.filter(F.col("Dimension") == name).groupBy(F.col("Clave").alias("_key")).agg(
            F.min_by(F.struct(*extra), "dimension_id").alias("_row"))
        out = (out.join(names, F.col(f"{name}ID") == F.col("_key"), "left")
               .select(*out.columns, *[F.col("_row")[c].alias(to) for c, to in extra.items()]))
    return out.select("ID", "Codigo", "FechaRegistro", "Ciudad", "Establecimiento", "ProcesoGenerador", "Residuo",
                      "TipoResiduo", "GradoPeligrosidad", "Presentacion", "Gestor", "Mecanismo", "Descripcion", "Cantidad",
                      "Certificado")


def waste_register_named(spark: SparkSession, root: str) -> DataFrame:
    """The current register with names in place of keys, the table that register reports read."""
    return named_register(waste_register_current(spark, root), read_table(spark, root, "waste_dimensions"))


def waste_hazard_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of the register's mass per hazard class (``TipoResiduo``) of its waste type."""
    types = (read_table(spark, root, "waste_dimensions").filter(F.col("Dimension") == "Residuo")
             .select(F.col("Clave").alias("ID"), F.col("TipoResiduo").alias("GradoPeligrosidad")))
    return hazard_share(waste_register_current(spark, root), types)


def waste_resolve_keys(spark: SparkSession, root: str) -> DataFrame:
    """New register entries with the keys of all their dimensions; ``unresolved`` lists names that no dimension has.

    Entries with such a name are to be mended before the register takes them.
    """
    names = read_table(spark, root, "waste_dimensions")
    dims = {d: (names.filter(F.col("Dimension") == d).select(F.col("Clave").cast("int").alias("ID"), "Nombre"), f"{d}ID")
            for d in DIMENSIONS}
    ok, bad = resolve_keys(read_table(spark, root, "waste_entries"), dims)
    return ok.withColumn("unresolved", F.lit(None).cast("string")).unionByName(bad)
