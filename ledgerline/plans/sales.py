"""Beverage sales star: line pricing, monthly report and sales-side analyses.

Every sale line is first reduced to one row per ``venta_id`` (deliveries can be
re-sent), priced by the ``price_history`` row in force on its date (an as-of
join over validity intervals) and discounted by its promotion. Reports are
then single aggregates over those lines; windows only ever run over
aggregated tables, never over raw lines, so a hot customer or product does
not end up in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.arith import ratio_if_positive, safe_ratio
from ledgerline.functions.calendar import month_diff, month_start
from ledgerline.operators.clean import earliest_copy, latest_by_order, trim_all
from ledgerline.operators.joins import asof_join, interval_days
from ledgerline.sources.tables import KEYS, Tables

DEFAULT_BRAND = "Norvale"
DEFAULT_AS_OF = "2024-12-20"
FILE_DATE_PATTERN = r"(\d{4}-\d{2}-\d{2})"


def _date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


# --------------------------------------------------------------------------- lines

def sale_lines(sales: DataFrame) -> DataFrame:
    """One row per sale (``venta_id``): its first delivery (smallest ``loaded_at``).

    Re-sent copies collapse; when deliveries of one sale disagree, the first
    one is authoritative, and rows of one delivery are copies. One ``min_by``
    per column keeps the aggregate hash-based and lets the scan skip columns
    that a report does not use.
    """
    if "loaded_at" not in sales.columns:
        return sales.dropDuplicates(["venta_id"])
    others = [c for c in sales.columns if c != "venta_id"]
    return sales.groupBy("venta_id").agg(*[F.min_by(c, "loaded_at").alias(c) for c in others])


def brand_products(products: DataFrame, brand: str | None) -> DataFrame:
    return products if brand is None else products.filter(F.col("marca") == F.lit(brand))


def product_lines(t: Tables, brand: str | None = None) -> DataFrame:
    """Distinct lines of known products (of one brand), with product attributes.

    The product filter runs before de-duplication so the shuffle only carries
    the brand's lines.
    """
    prods = brand_products(t.drink_products, brand)
    lines = t.drink_sales.join(prods.select("producto_id"), "producto_id", "left_semi")
    return sale_lines(lines).join(prods, "producto_id", "inner")


def priced(lines: DataFrame, prices: DataFrame, promotions: DataFrame | None = None,
           how: str = "left") -> DataFrame:
    """Attach ``precio_base``/``costo_variable`` in force on ``fecha`` and the promotion discount."""
    out = asof_join(lines, prices.select("historico_precio_id", "producto_id", "fecha_actualizacion",
                                         "precio_base", "costo_variable"),
                    "producto_id", "fecha", "fecha_actualizacion", "historico_precio_id", how=how)
    if promotions is not None:
        promo = promotions.select("promocion_id", "descuento_porcentaje")
        out = out.join(promo, "promocion_id", "left")
    return out


def line_amounts(df: DataFrame) -> DataFrame:
    """Gross, net and cost of a priced line (NULL price gives NULL amounts)."""
    price, qty = F.col("precio_base"), F.col("cantidad")
    net = price * qty
    if "descuento_porcentaje" in df.columns:
        net = F.when(F.col("promocion_id").isNotNull(),
                     price * qty * (F.lit(100) - F.col("descuento_porcentaje")) / F.lit(100.0)) \
            .otherwise(price * qty)
    return df.select("*", (price * qty).alias("bruto"), net.alias("neto"),
                     (F.col("costo_variable") * qty).alias("costo"))


def _last_complete_month_filter(t: Tables, as_of) -> F.Column:
    """Drop the latest sale month (over all sales) when it is the month of ``as_of``.

    The latest month is a scalar subquery, so the plan stays lazy.
    """
    as_of = _date(as_of)
    last_month = t.drink_sales.agg(F.trunc(F.max("fecha"), "month")).scalar()
    return (F.col("mes") != last_month) | (last_month != F.lit(dt.date(as_of.year, as_of.month, 1)))


# --------------------------------------------------------------------------- reports

def monthly_sales(spark: SparkSession, root: str, brand: str = DEFAULT_BRAND,
                  as_of=DEFAULT_AS_OF) -> DataFrame:
    """Monthly volume, tickets, gross/net sales, discounts, cost, profit, margin.

    One row per region, product and complete month of the brand.
    """
    t = Tables(spark, root)
    lines = line_amounts(priced(product_lines(t, brand), t.price_history, t.promotions))
    lines = lines.withColumn("mes", month_start("fecha")).filter(_last_complete_month_filter(t, as_of))
    m3 = F.col("cantidad").cast("long") * F.col("volumen_ml_base") * F.col("unidades_caja_base")
    agg = (lines.groupBy("region_id", "categoria", "nombre_producto", "marca", "mes")
           .agg((F.sum(m3) / F.lit(1e6)).alias("m3_vendidos"),
                F.count(F.lit(1)).alias("tickets"),
                F.sum("cantidad").cast("long").alias("cantidad"),
                F.avg("precio_base").alias("precio_promedio"),
                F.sum("bruto").alias("ventas_brutas"),
                F.sum("neto").alias("ventas_totales"),
                F.sum("costo").alias("costos")))
    brutas, totales = F.col("ventas_brutas"), F.col("ventas_totales")
    descuentos = brutas - totales
    ganancia = totales - F.col("costos")
    return agg.select(
        "region_id", "categoria", "nombre_producto", "marca", "mes",
        F.concat_ws("-", F.col("region_id").cast("string"), "categoria", "nombre_producto").alias("serie"),
        F.col("m3_vendidos").cast("double"), "tickets", "cantidad", "precio_promedio",
        "ventas_brutas", "ventas_totales", descuentos.alias("descuentos"),
        (F.lit(100.0) * ratio_if_positive(descuentos, brutas)).alias("desc_porcentaje"),
        "costos", ganancia.alias("ganancia_neta"),
        (F.lit(100.0) * ratio_if_positive(ganancia, totales)).alias("margen_ganancia_neta_porcentaje"))


def file_dates(customers: DataFrame) -> DataFrame:
    """Add ``file_date``: the yyyy-mm-dd in the file name, NULL when absent or invalid."""
    raw = F.regexp_extract("file_name", FILE_DATE_PATTERN, 1)
    return customers.withColumn(
        "file_date", F.when(raw != "", F.try_to_date(raw, "yyyy-MM-dd")))


def customer_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Current customer table: each customer's last accepted feed row.

    Accepted rows come from files with a date in their name, ordered by file
    date, file name and row. ``ciudad`` is trimmed and upper-cased.
    """
    t = Tables(spark, root)
    return upsert_customers(t.drink_customers)


def upsert_customers(feed: DataFrame) -> DataFrame:
    acc = file_dates(feed).filter(F.col("file_date").isNotNull())
    order = F.struct("file_date", "file_name", "row_in_file")
    cols = ["nombre", "email", "edad", "genero", "ciudad", "fecha_alta", "file_name", "file_date"]
    picked = acc.groupBy("cliente_id").agg(
        F.max_by(F.struct(*cols), order).alias("_last"),
        F.min("file_date").alias("first_file_date"))
    return picked.select(
        "cliente_id", "_last.nombre", "_last.email", "_last.edad", "_last.genero",
        F.upper(trim_all("_last.ciudad")).alias("ciudad"), "_last.fecha_alta", "_last.file_name",
        "first_file_date", F.col("_last.file_date").alias("last_file_date"))


def channel_conversion(spark: SparkSession, root: str, brand: str = DEFAULT_BRAND) -> DataFrame:
    """Distinct buyers of the brand per channel and city, over all customers in the feed."""
    t = Tables(spark, root)
    all_customers = t.drink_customers.agg(F.count_distinct("cliente_id")).scalar()
    cities = upsert_customers(t.drink_customers).select("cliente_id", "ciudad")
    lines = product_lines(t, brand).select("cliente_id", "canal_id", "marca")
    buyers = lines.select("canal_id", "cliente_id").distinct()
    out = (buyers.join(cities, "cliente_id", "left")
           .groupBy("canal_id", "ciudad").agg(F.count(F.lit(1)).alias("clientes_facturados")))
    return out.select("canal_id", F.lit(brand).alias("marca"), "ciudad", "clientes_facturados",
                      safe_ratio(F.col("clientes_facturados"), all_customers).alias("tasa_conversion"))


def average_ticket(spark: SparkSession, root: str, brand: str = DEFAULT_BRAND) -> DataFrame:
    """Gross sales of the brand over distinct tickets, per region and channel."""
    t = Tables(spark, root)
    lines = line_amounts(priced(product_lines(t, brand), t.price_history))
    agg = lines.groupBy("region_id", "canal_id").agg(F.sum("bruto").alias("_gross"),
                                                    F.count(F.lit(1)).alias("_tickets"))
    return agg.select("region_id", "canal_id",
                      safe_ratio(F.col("_gross"), F.col("_tickets")).alias("ticket_promedio"))


def purchase_frequency(spark: SparkSession, root: str, brand: str = DEFAULT_BRAND) -> DataFrame:
    """Brand purchases per customer of the feed who bought it."""
    t = Tables(spark, root)
    known = t.drink_customers.select("cliente_id").distinct()
    lines = product_lines(t, brand).select("cliente_id", "venta_id")
    return (lines.join(known, "cliente_id", "left_semi")
            .groupBy("cliente_id").agg(F.count(F.lit(1)).alias("frecuencia_compra")))


def market_share(spark: SparkSession, root: str) -> DataFrame:
    """Each brand's share of gross sales within its category."""
    t = Tables(spark, root)
    lines = line_amounts(priced(product_lines(t), t.price_history))
    agg = lines.groupBy("categoria", "marca").agg(F.sum("bruto").alias("ventas_por_marca_categoria"))
    total = F.sum("ventas_por_marca_categoria").over(Window.partitionBy("categoria"))
    return agg.select("categoria", "marca", "ventas_por_marca_categoria",
                      total.alias("ventas_totales_categoria")) \
        .withColumn("market_share", safe_ratio(F.col("ventas_por_marca_categoria"),
                                               F.col("ventas_totales_categoria")))


def price_elasticity(spark: SparkSession, root: str, brand: str = DEFAULT_BRAND) -> DataFrame:
    """Arc elasticity between each product's successive months with sales."""
    t = Tables(spark, root)
    lines = priced(product_lines(t, brand), t.price_history)
    monthly = (lines.withColumn("periodo_fecha", month_start("fecha"))
               .groupBy("producto_id", "nombre_producto", "periodo_fecha")
               .agg(F.avg("precio_base").alias("p2"), F.sum("cantidad").cast("long").alias("q2")))
    w = Window.partitionBy("producto_id").orderBy("periodo_fecha")
    paired = monthly.select("*", F.lag("p2").over(w).alias("p1"), F.lag("q2").over(w).alias("q1"))
    paired = paired.dropna(subset=["p1", "q1", "p2", "q2"])
    mid_q = (F.col("q1") + F.col("q2")) / F.lit(2.0)
    mid_p = (F.col("p1") + F.col("p2")) / F.lit(2.0)
    rel_q = safe_ratio(F.col("q2") - F.col("q1"), mid_q)
    rel_p = safe_ratio(F.col("p2") - F.col("p1"), mid_p)
    elasticity = F.when((mid_q == 0) | (mid_p == 0) | (F.abs(rel_p) < 0.0001), F.lit(None)) \
        .otherwise(F.try_divide(rel_q, rel_p)).cast("double")
    return paired.select("producto_id", "nombre_producto", "periodo_fecha", "p1", "q1", "p2", "q2",
                         (F.lit(100.0) * rel_q).alias("porcentaje_cambio_cantidad"),
                         (F.lit(100.0) * rel_p).alias("porcentaje_cambio_precio"),
                         elasticity.alias("elasticidad_precio_demanda"))


def inventory_turnover(spark: SparkSession, root: str, brand: str = DEFAULT_BRAND) -> DataFrame:
    """Units sold in each stock count's month over the stock counted."""
    t = Tables(spark, root)
    prods = brand_products(t.drink_products, brand).select("producto_id", "categoria", "nombre_producto")
    sold = (product_lines(t, brand).withColumn("mes", month_start("fecha"))
            .groupBy("producto_id", "region_id", "mes").agg(F.sum("cantidad").alias("ventas")))
    stock = (t.stock_snapshots.filter(F.col("stock").isNotNull())
             .join(prods, "producto_id", "inner").withColumn("mes", month_start("fecha_actualizacion")))
    out = stock.join(sold, ["producto_id", "region_id", "mes"], "left")
    ventas = F.coalesce(F.col("ventas"), F.lit(0)).cast("long")
    return out.select("inventario_id", "region_id", "producto_id", "categoria", "nombre_producto", "mes",
                      "stock", ventas.alias("ventas"),
                      safe_ratio(ventas, F.col("stock")).alias("rotacion"))


def inventory_features(spark: SparkSession, root: str) -> DataFrame:
    """Turnover features per product, region, stock level and month number.

    Both sides are aggregated before they meet: stock counts per
    (product, region, stock) and lines per (product, region, month number), so
    the join multiplies aggregates, never raw rows.
    """
    t = Tables(spark, root)
    counts = (t.stock_snapshots.groupBy("producto_id", "region_id", "stock")
              .agg(F.count(F.lit(1)).alias("k")))
    lines = (sale_lines(t.drink_sales).withColumn("mes", F.month("fecha"))
             .groupBy("producto_id", "region_id", "mes")
             .agg(F.sum("cantidad").alias("S"), F.avg("cantidad").alias("ventas_historicas")))
    out = counts.join(lines, ["producto_id", "region_id"], "left")
    rot = F.when((F.col("stock").isNull()) | (F.col("stock") == 0), F.lit(None)) \
        .otherwise(F.try_divide(F.col("k") * F.col("S"), F.col("stock"))).cast("double")
    return out.select("producto_id", "region_id", "stock", F.col("mes").cast("int").alias("mes"),
                      rot.alias("rotacion"), F.col("ventas_historicas").cast("double"))


def price_features(spark: SparkSession, root: str) -> DataFrame:
    """One training row per known-product sale line: price, category, brand, bought flag, month."""
    t = Tables(spark, root)
    lines = priced(product_lines(t), t.price_history)
    return lines.select("venta_id", "producto_id", F.col("precio_base").alias("precio"), "categoria",
                        "marca", F.when(F.col("cantidad") > 0, 1).otherwise(0).alias("compra"),
                        F.month("fecha").alias("mes"))


def sales_price_asof(spark: SparkSession, root: str) -> DataFrame:
    """Each priced sale line with the price row in force on its date."""
    t = Tables(spark, root)
    lines = sale_lines(t.drink_sales.select("venta_id", "fecha", "producto_id", "loaded_at"))
    out = priced(lines, t.price_history, how="inner")
    return out.select("venta_id", "fecha", "producto_id", "historico_precio_id",
                      "fecha_actualizacion", "precio_base", "costo_variable")


def customer_lifecycle(spark: SparkSession, root: str, as_of="2025-01-01") -> DataFrame:
    """First/last purchase, tenure in months and recency in days for every feed customer."""
    t = Tables(spark, root)
    as_of = F.lit(_date(as_of))
    customers = t.drink_customers.select("cliente_id").distinct()
    span = t.drink_sales.groupBy("cliente_id").agg(F.min("fecha").alias("primera_compra"),
                                                   F.max("fecha").alias("ultima_compra"))
    out = customers.join(span, "cliente_id", "left")
    return out.select("cliente_id", "primera_compra", "ultima_compra",
                      month_diff(as_of, F.col("primera_compra")).alias("tiempo_cliente_meses"),
                      F.datediff(as_of, F.col("ultima_compra")).alias("dias_ultima_compra"))


def customer_profile(spark: SparkSession, root: str, brand: str = DEFAULT_BRAND) -> DataFrame:
    """Per-customer purchase profile of one brand (input of customer segmentation)."""
    t = Tables(spark, root)
    lines = priced(product_lines(t, brand), t.price_history, t.promotions)
    disc = F.when(F.col("promocion_id").isNotNull(), F.col("descuento_porcentaje")).otherwise(F.lit(0))
    lines = lines.withColumn("disc", disc)
    r = F.round(F.col("precio_base") * F.col("cantidad") * (F.lit(100) - F.col("disc")) / F.lit(100.0), 2)
    lines = lines.withColumn("r", r)
    margin = F.when((F.col("r") == 0) | F.col("r").isNull(), F.lit(None)).otherwise(
        F.round(F.try_divide(F.lit(100.0) * (F.col("r") - F.col("costo_variable") * F.col("cantidad")),
                             F.col("r")), 1))
    lines = lines.withColumn("margin", margin).withColumn("mes", month_start("fecha"))
    # Distinct counts of bounded-cardinality attributes (channels, the brand's products and
    # categories, months) as set sizes: one partially aggregated pass, no row expansion.
    agg = lines.groupBy("cliente_id").agg(
        F.count(F.lit(1)).alias("tickets_totales"),
        F.size(F.collect_set("mes")).alias("_months"),
        F.sum("cantidad").cast("long").alias("total_cantidades"),
        F.avg("disc").alias("promedio_descuentos_totales"),
        F.sum("r").alias("total_facturado"),
        F.avg("margin").alias("promedio_margen_total"),
        F.mode("canal_id", True).alias("canal_mas_frecuente"),
        F.mode("producto_id", True).alias("producto_mas_frecuente"),
        F.mode("categoria", True).alias("categoria_mas_frecuente"),
        F.size(F.collect_set("canal_id")).cast("long").alias("numero_canales_distintos"),
        F.size(F.collect_set("producto_id")).cast("long").alias("numero_productos_distintos"),
        F.size(F.collect_set("categoria")).cast("long").alias("numero_categorias_distintas"),
        F.min("fecha").alias("_first"), F.max("fecha").alias("_last"),
        F.count_if(F.col("disc") > 0).alias("_discounted"))
    months = F.col("_months")
    tickets = F.col("tickets_totales")
    return agg.select(
        "cliente_id", "tickets_totales", safe_ratio(tickets, months).alias("promedio_tickets_por_mes"),
        "total_cantidades", safe_ratio(F.col("total_cantidades"), months).alias("promedio_cantidades_por_mes"),
        F.col("promedio_descuentos_totales").cast("double"), "total_facturado",
        safe_ratio(F.col("total_facturado"), months).alias("total_facturado_promedio_por_mes"),
        F.col("promedio_margen_total").cast("double"),
        "canal_mas_frecuente", "producto_mas_frecuente", "categoria_mas_frecuente",
        "numero_canales_distintos", "numero_productos_distintos", "numero_categorias_distintas",
        F.when(tickets > 1, F.datediff("_last", "_first") / (tickets - 1)).cast("double")
        .alias("frecuencia_compra_dias"),
        safe_ratio(F.lit(100.0) * F.col("_discounted"), tickets).alias("porcentaje_transacciones_con_descuento"))


def promotion_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Promotions active per day and their mean discount."""
    t = Tables(spark, root)
    days = interval_days(t.promotions, "fecha_inicio", "fecha_fin", "dia")
    return days.groupBy("dia").agg(F.count(F.lit(1)).alias("promociones_activas"),
                                   F.avg("descuento_porcentaje").cast("double").alias("descuento_promedio"))


def sales_series_trend(spark: SparkSession, root: str, origin="2021-01-01") -> DataFrame:
    """Least-squares line of monthly m3 per series (x = months since ``origin``)."""
    hist = monthly_sales(spark, root)
    x = month_diff(F.col("mes"), F.lit(_date(origin))).cast("double")
    return (hist.withColumn("x", x)
            .groupBy("serie")
            .agg(F.count(F.lit(1)).alias("n_meses"),
                 F.regr_slope("m3_vendidos", "x").alias("pendiente"),
                 F.regr_intercept("m3_vendidos", "x").alias("intercepto")))


def top_products_by_region(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` products with the highest net sales in each region."""
    t = Tables(spark, root)
    lines = line_amounts(priced(product_lines(t), t.price_history, t.promotions))
    agg = (lines.groupBy("region_id", "producto_id").agg(F.sum("neto").alias("ventas_totales"))
           .filter(F.col("ventas_totales").isNotNull()))
    w = Window.partitionBy("region_id").orderBy(F.col("ventas_totales").desc(), F.col("producto_id"))
    ranked = agg.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("region_id", "rank", "producto_id", "ventas_totales")


def customer_sample(spark: SparkSession, root: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """All lines of a seeded ~``fraction`` of customers, chosen by a hash of (seed, customer).

    The choice depends only on the seed and the customer id, so it is stable
    under any partitioning and never splits a customer. All copies of a sale
    name the same customer, so the choice comes before de-duplication.
    """
    sales = Tables(spark, root).drink_sales
    return sale_lines(sales.filter(hash_fraction(F.col("cliente_id"), seed) < F.lit(fraction)))


def hash_fraction(key: F.Column, seed: int) -> F.Column:
    """Deterministic uniform value in [0, 1) from (seed, key)."""
    h = F.xxhash64(F.lit(seed), key)
    return (F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53)))


def sales_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Sale lines whose customer or product is missing from its dimension."""
    t = Tables(spark, root)
    lines = sale_lines(t.drink_sales.select("venta_id", "cliente_id", "producto_id", "loaded_at"))
    cust = t.drink_customers.select("cliente_id").distinct().withColumn("_c", F.lit(True))
    prod = t.drink_products.select("producto_id").distinct().withColumn("_p", F.lit(True))
    flagged = lines.join(cust, "cliente_id", "left").join(prod, "producto_id", "left")
    no_c, no_p = F.col("_c").isNull(), F.col("_p").isNull()
    reason = F.when(no_c & no_p, "both").when(no_c, "customer").when(no_p, "product")
    return flagged.filter(no_c | no_p).select("venta_id", "cliente_id", "producto_id", reason.alias("reason"))


def customer_latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the customer drop file(s) with the greatest date in the name."""
    t = Tables(spark, root)
    dated = file_dates(t.drink_customers)
    return dated.filter(F.col("file_date") == dated.agg(F.max("file_date")).scalar())


def load_reconcile(spark: SparkSession, root: str, tables=None) -> DataFrame:
    """Rows, distinct keys and repeats per loaded table, plus an 'ALL' row."""
    t = Tables(spark, root)
    names = tables or ["drink_sales", "drink_customers", "support_cases", "credit_applications",
                       "employees", "time_entries", "staff_surveys", "waste_records"]
    parts = [getattr(t, n).agg(F.lit(n).alias("table_name"), F.count(F.lit(1)).alias("rows"),
                               F.count_distinct(KEYS[n]).alias("distinct_keys"))
             for n in names]
    per = parts[0]
    for p in parts[1:]:
        per = per.unionByName(p)
    per = per.withColumn("repeated", F.col("rows") - F.col("distinct_keys"))
    total = per.agg(F.lit("ALL").alias("table_name"), F.sum("rows").alias("rows"),
                    F.sum("distinct_keys").alias("distinct_keys"), F.sum("repeated").alias("repeated"))
    return per.unionByName(total)


def date_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Every day between the earliest and latest sale or stock date, with calendar columns."""
    from ledgerline.functions.calendar import calendar_columns
    t = Tables(spark, root)
    bounds = (t.drink_sales.select(F.col("fecha").alias("d"))
              .unionByName(t.stock_snapshots.select(F.col("fecha_actualizacion").alias("d")))
              .agg(F.min("d").alias("lo"), F.max("d").alias("hi")))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    cal = calendar_columns(days, "day")
    return cal.select("day", "month_start", "week_start_sunday", "week_start_monday", "year_month",
                      "quarter", "weekday", "day_name", "is_workday")


# --------------------------------------------------------------------------- scenarios and forecasts

def scenario_inputs_of(hist: DataFrame, start="2025-01-01", h: int = 12, uplift: float = 1.05) -> DataFrame:
    """Future price and discount per series and month under two scenarios.

    'Forecast 1': mean price (rounded up to the next 100) and mean discount (0 dp)
    over the series' months in [m-12, m-1], else over all its history.
    'Forecast 2': max price x ``uplift`` rounded up to 100 and the overall mean
    discount, the same for every month. The look-back is an equi-join on the
    series plus a month-range condition, so each future month meets at most
    12 history rows.
    """
    start = _date(start)
    p = hist.select("serie", "mes", F.col("precio_promedio").alias("P"), F.col("desc_porcentaje").alias("D"))
    overall = p.groupBy("serie").agg(F.avg("P").alias("_allP"), F.avg("D").alias("_allD"), F.max("P").alias("_maxP"))
    future = overall.select("serie", F.explode(F.sequence(F.lit(start), F.add_months(F.lit(start), h - 1),
                                                          F.expr("interval 1 month"))).alias("m"))
    look = (future.join(p.withColumnRenamed("serie", "_s"),
                        (F.col("serie") == F.col("_s")) & (F.col("mes") >= F.add_months("m", -12))
                        & (F.col("mes") <= F.add_months("m", -1)), "left")
            .groupBy("serie", "m").agg(F.count("mes").alias("_n"), F.avg("P").alias("_wP"), F.avg("D").alias("_wD")))
    x = look.join(overall, "serie")
    use_all = F.col("_n") == 0
    f1 = x.select("serie", F.col("m").alias("mes"), F.lit("Forecast 1").alias("origen"),
                  (F.ceil(F.when(use_all, F.col("_allP")).otherwise(F.col("_wP")) / 100) * 100).cast("double")
                  .alias("avg_precio_lista"),
                  F.round(F.when(use_all, F.col("_allD")).otherwise(F.col("_wD")), 0).cast("double")
                  .alias("avg_desc_porcentaje"))
    f2 = x.select("serie", F.col("m").alias("mes"), F.lit("Forecast 2").alias("origen"),
                  (F.ceil(F.col("_maxP") * F.lit(uplift) / 100) * 100).cast("double").alias("avg_precio_lista"),
                  F.round(F.col("_allD"), 0).cast("double").alias("avg_desc_porcentaje"))
    return f1.unionByName(f2)


def sales_scenario_inputs(spark: SparkSession, root: str, start="2025-01-01") -> DataFrame:
    return scenario_inputs_of(monthly_sales(spark, root), start)


def volume_forecast_of(hist: DataFrame, scenarios: DataFrame, min_months: int = 12) -> DataFrame:
    """Per series: trend + yearly seasonality + price/discount regressors, one fit per scenario.

    Groups are one series' monthly history cogrouped with its 24 future input
    rows, so every Python task sees a single short series.
    """
    import numpy as np
    import pandas as pd

    from ledgerline.operators import timeseries as ts

    h_in = hist.select("serie", "mes", F.col("m3_vendidos").alias("y"), F.col("precio_promedio").alias("price"),
                       F.col("desc_porcentaje").alias("disc"))
    schema = ("serie string, mes date, origen string, m3 double, lower double, upper double, "
              "status string")

    def fit(hpdf: pd.DataFrame, fpdf: pd.DataFrame) -> pd.DataFrame:
        if hpdf.empty:
            return pd.DataFrame(columns=schema_cols)
        hpdf = hpdf.sort_values("mes")
        serie = hpdf["serie"].iloc[0]
        y = hpdf["y"].to_numpy(dtype=float)
        regs = hpdf[["price", "disc"]].to_numpy(dtype=float)
        regs = np.where(np.isnan(regs), np.nanmean(regs, axis=0) if np.isfinite(np.nanmean(regs)) else 0.0, regs)
        regs = np.nan_to_num(regs)
        number = lambda dates: (pd.to_datetime(dates).dt.year * 12 + pd.to_datetime(dates).dt.month).to_numpy()
        months = pd.to_datetime(hpdf["mes"]).dt.month.to_numpy()
        if len(y) < min_months or fpdf.empty:
            return pd.DataFrame({"serie": [serie], "mes": [None], "origen": [None], "m3": [None], "lower": [None],
                                 "upper": [None], "status": ["insufficient"]})
        out = []
        for origen, part in fpdf.sort_values("mes").groupby("origen"):
            fm = pd.to_datetime(part["mes"]).dt.month.to_numpy()
            fr = np.nan_to_num(part[["avg_precio_lista", "avg_desc_porcentaje"]].to_numpy(dtype=float))
            try:
                res = ts.fit_trend_seasonal(y, months, regs, fm, fr, at=number(hpdf["mes"]), future_at=number(part["mes"]))
                fc = np.maximum(res["forecast"], 0.0)
                lo = np.minimum(np.maximum(res["lower"], 0.0), fc)
                hi = np.maximum(res["upper"], fc)
                status = "ok"
            except Exception:
                fc = lo = hi = np.full(len(part), np.nan)
                status = "failed"
            out.append(pd.DataFrame({"serie": serie, "mes": part["mes"].to_numpy(), "origen": origen, "m3": fc,
                                     "lower": lo, "upper": hi, "status": status}))
        return pd.concat(out, ignore_index=True)

    schema_cols = [c.split()[0] for c in schema.split(", ")]
    fut = scenarios.select(F.col("serie").alias("_fserie"), "mes", "origen", "avg_precio_lista",
                           "avg_desc_porcentaje")
    fc = h_in.groupBy("serie").cogroup(fut.groupBy("_fserie")).applyInPandas(fit, schema)
    insufficient = fc.filter(F.col("status") == "insufficient")
    fc = fc.filter(F.col("mes").isNotNull())
    history = h_in.select("serie", "mes", F.lit("Historico").alias("origen"), F.col("y").alias("m3"),
                          F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper"),
                          F.lit("history").alias("status"))
    stacked = history.unionByName(fc)
    # pct_change within serie and origin; the first forecast compares with the last actual
    last_actual = history.groupBy("serie").agg(F.max_by("m3", "mes").alias("_last"))
    w = Window.partitionBy("serie", "origen").orderBy("mes")
    prev = F.coalesce(F.lag("m3").over(w), F.when(F.col("origen") != "Historico", F.col("_last")))
    out = stacked.join(last_actual, "serie", "left").withColumn(
        "pct_change", safe_ratio(F.lit(100.0) * (F.col("m3") - prev), prev)).drop("_last")
    return out.select("serie", "mes", "origen", "m3", "lower", "upper", "pct_change", "status").unionByName(
        insufficient.select("serie", "mes", "origen", "m3", "lower", "upper",
                            F.lit(None).cast("double").alias("pct_change"), "status"))


def sales_volume_forecast(spark: SparkSession, root: str, start="2025-01-01") -> DataFrame:
    hist = monthly_sales(spark, root).cache()
    return volume_forecast_of(hist, scenario_inputs_of(hist, start))


PROFILE_FEATURES = ["tickets_totales", "promedio_tickets_por_mes", "total_cantidades", "total_facturado",
                    "promedio_descuentos_totales", "promedio_margen_total", "numero_productos_distintos",
                    "frecuencia_compra_dias", "porcentaje_transacciones_con_descuento"]


def customer_segments(spark: SparkSession, root: str, ks=range(2, 9), seed: int = 42) -> DataFrame:
    """k-means on the standardised purchase profile; k by the smallest cost ratio."""
    from ledgerline.operators import ml
    prof = customer_profile(spark, root)
    # kept, as means, scaling and clustering would each price all sales anew
    feats = prof.select("cliente_id", *[F.col(c).cast("double").alias(c) for c in PROFILE_FEATURES]).cache()
    means = feats.agg(*[F.avg(c).alias(c) for c in PROFILE_FEATURES]).first()
    feats = feats.fillna({c: means[c] for c in PROFILE_FEATURES if means[c] is not None})
    scaled, _ = ml.standardize(feats, PROFILE_FEATURES, "_z")
    zcols = [c + "_z" for c in PROFILE_FEATURES]
    scaled = scaled.select("cliente_id", *zcols).withColumn("_rid", F.col("cliente_id")).cache()
    k, assigned, _, _ = ml.choose_k_by_cost_ratio(scaled, zcols, ks, seed)
    return assigned.select("cliente_id", F.col("cluster").cast("int"), F.lit(k).alias("k"),
                           F.sqrt("sq_distance").alias("distance"))
