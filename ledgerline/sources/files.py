"""File and database sources and sinks.

* ``read_delimited``: header CSV with a chosen separator and several NULL tokens.
* ``bulk_load``: permissive read that keeps going past bad rows and returns them apart.
* ``read_workbooks``: a folder of ``.xlsx`` sheets as one table, decoded on executors
  (``binaryFile`` + ``mapInPandas`` with the standard ``zipfile``/``xml`` modules).
* ``route_files``: list a folder and route files to tables by name, keeping the file name per row.
* ``read_latest_snapshot``: only the file whose name carries the greatest date.
* ``read_sql`` / ``write_sql``: JDBC tables or queries, partitioned reads, batched writes.
* ``export_rows``: CSV with a header or JSON records.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_NULL_TOKENS = ("nan", "NaN", "NULL", "null", "")
DATE_IN_NAME = r"(\d{4}-\d{2}-\d{2})"


def read_delimited(spark: SparkSession, path: str, schema: str | T.StructType | None = None, sep: str = ",",
                   null_tokens=DEFAULT_NULL_TOKENS, encoding: str = "UTF-8") -> DataFrame:
    """Header CSV; every token in ``null_tokens`` becomes NULL before typing.

    Columns are read as text first so that several NULL spellings can be mapped, then cast to the
    schema (or inferred when no schema is given).
    """
    raw = (spark.read.option("header", True).option("sep", sep).option("quote", '"').option("escape", '"')
           .option("encoding", encoding).option("multiLine", False).csv(path))
    cleaned = raw.select(*[F.when(F.trim(F.col(f"`{c}`")).isin(*null_tokens), F.lit(None))
                           .otherwise(F.col(f"`{c}`")).alias(c) for c in raw.columns])
    if schema is None:
        return cleaned
    st = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
    return cleaned.select(*[F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in st.fields])


def bulk_load(spark: SparkSession, path: str, schema: str | T.StructType, sep: str = ",",
              trim: bool = True) -> tuple[DataFrame, DataFrame]:
    """(good rows, rejected raw lines): a permissive typed read that skips bad rows and goes on."""
    st = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
    with_bad = T.StructType(st.fields + [T.StructField("_corrupt_record", T.StringType())])
    df = (spark.read.option("header", True).option("sep", sep).option("mode", "PERMISSIVE")
          .option("ignoreLeadingWhiteSpace", trim).option("ignoreTrailingWhiteSpace", trim)
          .option("columnNameOfCorruptRecord", "_corrupt_record").schema(with_bad).csv(path)).cache()
    good = df.filter(F.col("_corrupt_record").isNull()).drop("_corrupt_record")
    bad = df.filter(F.col("_corrupt_record").isNotNull()).select("_corrupt_record")
    return good, bad


def _sheet_rows(content: bytes, sheet: int = 1) -> list[list[str]]:
    """Cell text of one worksheet of an .xlsx file (shared strings resolved), row by row."""
    import io
    import zipfile
    from xml.etree import ElementTree as ET

    ns = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            root = ET.fromstring(z.read("xl/sharedStrings.xml"))
            for si in root.findall("m:si", ns):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{ns['m']}}}t")))
        root = ET.fromstring(z.read(f"xl/worksheets/sheet{sheet}.xml"))
        rows = []
        for r in root.iter(f"{{{ns['m']}}}row"):
            cells = {}
            for c in r.findall("m:c", ns):
                ref = re.match(r"([A-Z]+)", c.get("r", "A")).group(1)
                col = 0
                for ch in ref:
                    col = col * 26 + (ord(ch) - 64)
                v = c.find("m:v", ns)
                text = None
                if c.get("t") == "s" and v is not None:
                    text = shared[int(v.text)]
                elif c.get("t") == "inlineStr":
                    text = "".join(t.text or "" for t in c.iter(f"{{{ns['m']}}}t"))
                elif v is not None:
                    text = v.text
                cells[col - 1] = text
            if cells:
                width = max(cells) + 1
                rows.append([cells.get(i) for i in range(width)])
        return rows


def read_workbooks(spark: SparkSession, path_glob: str, columns: list[str], sheet: int = 1) -> DataFrame:
    """All workbooks matching ``path_glob`` as one text table with ``file_name`` and ``row_in_file``.

    Files are listed by Spark and decoded where they are read (one task per file
    batch); the first sheet row is the header and selects ``columns`` by name.
    """
    files = spark.read.format("binaryFile").load(path_glob).select("path", "content")
    out_schema = T.StructType([T.StructField(c, T.StringType()) for c in columns]
                              + [T.StructField("file_name", T.StringType()), T.StructField("row_in_file", T.IntegerType())])

    def decode(batches):
        import pandas as pd
        for pdf in batches:
            out = []
            for path, content in zip(pdf["path"], pdf["content"]):
                rows = _sheet_rows(bytes(content), sheet)
                if not rows:
                    continue
                header = [h.strip() if h else "" for h in rows[0]]
                idx = {h: i for i, h in enumerate(header)}
                for n, r in enumerate(rows[1:], 1):
                    rec = {c: (r[idx[c]] if c in idx and idx[c] < len(r) else None) for c in columns}
                    rec["file_name"] = path.rsplit("/", 1)[-1]
                    rec["row_in_file"] = n
                    out.append(rec)
            yield pd.DataFrame(out, columns=columns + ["file_name", "row_in_file"])

    return files.mapInPandas(decode, out_schema)


def route_files(spark: SparkSession, folder: str, routes: dict[str, str], fmt: str = "csv",
                **options) -> dict[str, DataFrame]:
    """Read the files of ``folder`` whose name matches each route's glob, keeping the file name.

    ``routes`` maps a table name to a file-name glob (e.g. ``{"employees": "workday_*.csv"}``).
    """
    out = {}
    for table, pattern in routes.items():
        reader = spark.read.format(fmt).option("pathGlobFilter", pattern)
        for k, v in options.items():
            reader = reader.option(k, v)
        df = reader.load(folder)
        out[table] = df.withColumn("file_name", F.col("_metadata.file_name"))
    return out


def file_date(name_col: str = "file_name") -> F.Column:
    raw = F.regexp_extract(F.col(name_col), DATE_IN_NAME, 1)
    return F.when(raw != "", F.try_to_date(raw, "yyyy-MM-dd"))


def read_latest_snapshot(spark: SparkSession, folder: str, pattern: str = "*", fmt: str = "parquet",
                         **options) -> DataFrame:
    """Only the files whose name holds the greatest date (names without a valid date are skipped).

    The choice is made on the file listing (``binaryFile`` metadata only), then only the
    chosen files are read.
    """
    listing = (spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
               .select("path", F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name")))
    dated = listing.withColumn("file_date", file_date())
    latest = dated.agg(F.max("file_date")).first()[0]
    if latest is None:
        return spark.createDataFrame([], "file_name string, file_date date")
    paths = [r.path for r in dated.filter(F.col("file_date") == F.lit(latest)).select("path").collect()]
    reader = spark.read.format(fmt)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(paths).withColumn("file_name", F.col("_metadata.file_name")).withColumn(
        "file_date", F.lit(latest))


def read_sql(spark: SparkSession, url: str, table: str | None = None, query: str | None = None,
             properties: dict | None = None, partition_column: str | None = None, lower=None, upper=None,
             partitions: int = 8) -> DataFrame:
    """A table or a query from a relational database over JDBC, range-partitioned when asked."""
    reader = spark.read.format("jdbc").option("url", url)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    reader = reader.option("query", query) if query else reader.option("dbtable", table)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions))
    return reader.load()


def write_sql(df: DataFrame, url: str, table: str, mode: str = "append", properties: dict | None = None,
              batch_size: int = 10_000, truncate: bool = True) -> None:
    """Append to, or truncate and reload, a database table over JDBC in batches."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    if mode == "overwrite":
        writer = writer.option("truncate", truncate)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.mode(mode).save()


def export_rows(df: DataFrame, path: str, fmt: str = "csv", single_file: bool = False) -> None:
    """Query result as CSV with a header (UTF-8) or as JSON records."""
    out = df.coalesce(1) if single_file else df
    if fmt == "csv":
        out.write.mode("overwrite").option("header", True).option("encoding", "UTF-8").csv(path)
    elif fmt == "json":
        out.write.mode("overwrite").json(path)
    else:
        raise ValueError(f"unknown export format {fmt}")
