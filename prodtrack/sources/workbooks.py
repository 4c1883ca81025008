"""Excel workbooks as tables: the rows of each file's first sheet.

A small helper only unzips the files.  Spark parses their XML parts, looks up
shared strings and finds columns by header, one workbook per row, before the
sheet's rows are exploded.  A file that is no complete workbook gives one row
with an ``error`` and does not stop the others.
"""

import io
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prodtrack.functions.cells import blank_to_null, is_daily_workbook, parse_due_raw, parse_qty_raw, stem_date, workbook_stem
from prodtrack.schemas import QTY

# Columns of the workbooks and the headers that name them.
SCHEDULE_HEADERS = {"code": ["Cod Item"], "doc_no": ["Nro Documento"], "qty": ["Cantidad Planificada"],
                    "due": ["Fecha de Vencimiento"], "remarks": ["Observaciones"]}
MASTER_HEADERS = {"code": ["CODIGO", "CÓDIGO"], "product": ["PRODUCTO"], "line": ["LINEA", "LÍNEA"]}

# Parts of a workbook file.
BOOK, LINKS, STRINGS, SHEETS = "xl/workbook.xml", "xl/_rels/workbook.xml.rels", "xl/sharedStrings.xml", "xl/worksheets/"
XML = {"ignoreNamespace": "true", "ignoreSurroundingSpaces": "false", "mode": "PERMISSIVE"}
TEXT = "t: string, r: array<struct<t: string>>"

# Day 0 of the sheet's calendar, and the day after its last one.
FIRST_DAY, END_OF_DAYS = "1899-12-30", 2958466


def unzip(files: DataFrame) -> DataFrame:
    """path, ``parts`` (name to XML text) and ``error`` of every file.  files: path, content."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for path, content in zip(b["path"], b["content"]):
                parts, error = None, None
                try:
                    with zipfile.ZipFile(io.BytesIO(content)) as z:
                        names = [n for n in z.namelist() if n in (BOOK, LINKS, STRINGS) or n.startswith(SHEETS) and n.endswith(".xml")]
                        parts = {n: z.read(n).decode() for n in names}
                except Exception as e:  # whatever is wrong with one file, it is reported and the others load
                    error = f"{type(e).__name__}: {e}"
                yield pd.DataFrame({"path": [path], "parts": [parts], "error": [error]})

    return files.select("path", "content").mapInPandas(run, "path string, parts map<string,string>, error string")


def _whole_text(x: Column) -> Column:
    return F.when(x["r"].isNull(), x["t"]).otherwise(F.concat(F.coalesce(x["t"], F.lit("")), F.array_join(x["r"]["t"], "")))


def _once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``value`` as a column that is computed once per row, however often later expressions use it."""
    # A generated row is a boundary that the optimizer does not merge projections across.
    return df.select("*", F.explode(F.array(value)).alias(name))


def _first_where(items: Column, test) -> Column:
    return F.get(F.filter(items, test), 0)


def read_sheets(files: DataFrame, headers: dict[str, list[str]]) -> DataFrame:
    """Rows below the header of each file's first sheet.

    files: path, content.  Columns: path, sheet_row (the header is row 1), one
    struct (text, number) for each of ``headers``, and error.  ``number`` tells
    cells that hold a number from text.  Rows without any value are left out; a
    column that a sheet lacks is null.
    """
    parts = unzip(files)
    sheet_id = F.from_xml(F.col("parts")[BOOK], "sheets struct<sheet: array<struct<_id: string>>>", XML)["sheets"]["sheet"][0]["_id"]
    links = F.from_xml(F.col("parts")[LINKS], "Relationship array<struct<_Id: string, _Target: string>>", XML)["Relationship"]
    target = F.ltrim(_first_where(links, lambda x: x["_Id"] == F.col("sheet_id"))["_Target"], F.lit("/"))
    sheet = F.col("parts")[F.when(target.startswith("xl/"), target).otherwise(F.concat(F.lit("xl/"), target))]
    rows = F.from_xml("sheet", f"sheetData struct<row: array<struct<_r: int, c: array<struct<_r: string, _t: string, v: string, `is`: struct<{TEXT}>>>>>>", XML)
    strings = F.transform(F.from_xml(F.col("parts")[STRINGS], f"si array<struct<{TEXT}>>", XML)["si"], _whole_text)
    parts = _once(parts.withColumn("sheet_id", sheet_id), "sheet", sheet)
    missing = F.when(F.col("sheet").isNull(), "the first sheet is missing")
    books = _once(parts, "parsed", F.struct(rows["sheetData"]["row"].alias("rows"), strings.alias("strings"))).select(
        "path", F.coalesce("error", missing).alias("error"), "parsed.*")

    def cell(c: Column) -> Column:
        text = (F.when(c["_t"] == "s", F.get("strings", c["v"].try_cast("int"))).when(c["_t"] == "inlineStr", _whole_text(c["is"]))
                .otherwise(c["v"]))
        return F.struct(F.regexp_extract(c["_r"], "^[A-Z]+", 0).alias("at"), text.alias("text"),
                        F.coalesce(c["_t"], F.lit("n")).isin("n").alias("number"))

    read = F.transform("rows", lambda r: F.struct(r["_r"].alias("sheet_row"), F.filter(F.transform(r["c"], cell), lambda c: c["text"] != "").alias("cells")))
    header = _first_where(F.col("rows"), lambda r: r["sheet_row"] == 1)["cells"]

    def place(name: str) -> Column:
        return _first_where(header, lambda c: F.regexp_replace(c["text"], r"(?U)^\s+|\s+$", "").isin(headers[name]))["at"].alias(name)

    def value(name: str) -> Column:
        found = _first_where(F.col("row.cells"), lambda c: c["at"] == F.col(f"places.{name}"))
        return F.when(found.isNotNull(), F.struct(found["text"].alias("text"), found["number"].alias("number"))).alias(name)

    books = _once(books, "read", read).select("path", "error", F.col("read").alias("rows")).select("path", "error", "rows", F.struct(*map(place, headers)).alias("places"))
    below = F.filter("rows", lambda r: (r["sheet_row"] > 1) & (F.size(r["cells"]) > 0))
    return (books.select("path", "error", "places", F.explode_outer(F.when(F.col("error").isNull(), below)).alias("row"))
            .where("row is not null or error is not null")
            .select("path", F.col("row.sheet_row").cast("long").alias("sheet_row"), *map(value, headers), "error"))


def cell_text(c: str) -> Column:
    """A cell as text: whole numbers as their digits, blank tokens as null."""
    text, number = F.col(f"{c}.text"), F.col(f"{c}.text").try_cast("decimal(38,10)")
    whole = F.col(f"{c}.number") & (number == F.floor(number))
    return F.when(whole, F.floor(number).cast("string")).otherwise(blank_to_null(text))


def cell_quantity(c: str) -> Column:
    """A number, or text that is a plain number; anything else is 0."""
    return F.when(F.col(f"{c}.number"), F.coalesce(F.col(f"{c}.text").try_cast("double").try_cast(QTY), F.lit(0).cast(QTY))).otherwise(
        parse_qty_raw(f"{c}.text"))


def cell_date(c: str) -> Column:
    """A number of days without its fraction, or a date as text; null if it is neither."""
    days = F.floor(F.col(f"{c}.text").try_cast("double"))
    shown = F.when(days.between(1, END_OF_DAYS - 1), F.date_add(F.lit(FIRST_DAY).cast("date"), days.cast("int")))
    return F.when(F.col(f"{c}.number"), shown).otherwise(parse_due_raw(f"{c}.text"))


def read_schedule_workbooks(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The clean schedule of daily workbook files, and the files that cannot be read.

    files: path, content.  The schedule has path, stem, sheet_row, code, doc_no,
    qty and due_date, one row per planned batch; a workbook in which no row has a
    valid date takes the one in its name.  The second table has path, stem, error.
    """
    cells = read_sheets(files.where(is_daily_workbook("path")), SCHEDULE_HEADERS).withColumn("stem", workbook_stem("path"))
    rows = cells.where("error is null").select(
        "path", "stem", "sheet_row", cell_text("code").alias("code"), cell_text("doc_no").alias("doc_no"),
        cell_quantity("qty").alias("qty"), cell_date("due").alias("own_date"))
    dated = rows.groupBy("path").agg(F.count("own_date").alias("dates"))
    due = F.when(F.col("dates") > 0, F.col("own_date")).otherwise(stem_date("stem"))
    return (rows.join(dated, "path").select("path", "stem", "sheet_row", "code", "doc_no", "qty", due.alias("due_date")),
            cells.where("error is not null").select("path", "stem", "error"))


def read_product_workbook(spark: SparkSession, path: str) -> DataFrame:
    """The master workbook as rows of ``product_master``; a file that cannot be read raises."""
    cells = read_sheets(spark.read.format("binaryFile").load(path).select("path", "content"), MASTER_HEADERS)
    whole = F.when(F.col("error").isNotNull(), F.raise_error(F.concat_ws(": ", "path", "error"))).otherwise(F.col("sheet_row") - 1)
    return cells.select(whole.cast("long").alias("row_no"), *[cell_text(c).alias(c) for c in MASTER_HEADERS])
