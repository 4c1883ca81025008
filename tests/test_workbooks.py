"""Decoding schedule and master workbooks written by the test itself.

The workbooks are minimal spreadsheet files made up for the test: shared and
inline strings, a padded header, sparse cells, a date serial with a date
format, a workbook without a date column, a corrupt file and a lock file.
"""

import zipfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from prodtrack.sources.products import ingest_products
from prodtrack.sources.workbooks import read_product_workbook, read_schedule_workbooks

WORKBOOK = """<?xml version="1.0"?><workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"
 xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">
<sheets><sheet name="Hoja1" sheetId="1" r:id="rId7"/></sheets></workbook>"""
RELS = """<?xml version="1.0"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">
<Relationship Id="rId7" Type="worksheet" Target="worksheets/hoja.xml"/></Relationships>"""
STYLES = """<?xml version="1.0"?><styleSheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">
<cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>"""


def cell(ref, value):
    if value is None:
        return ""
    kind, v = value
    if kind == "s":
        return f'<c r="{ref}" t="s"><v>{v}</v></c>'
    if kind == "inline":
        return f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>'
    if kind == "date":
        return f'<c r="{ref}" s="1"><v>{v}</v></c>'
    return f'<c r="{ref}"><v>{v}</v></c>'


def write_xlsx(path: Path, shared: list[str], rows: list[list]):
    body = []
    for i, row in enumerate(rows, start=1):
        cells = "".join(cell(f"{chr(65 + j)}{i}", v) for j, v in enumerate(row))
        body.append(f'<row r="{i}">{cells}</row>')
    sheet = ('<?xml version="1.0"?><worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
             f'<sheetData>{"".join(body)}</sheetData></worksheet>')
    sst = ('<?xml version="1.0"?><sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
           + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>")
    path.parent.mkdir(parents=True, exist_ok=True)
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", WORKBOOK)
        z.writestr("xl/_rels/workbook.xml.rels", RELS)
        z.writestr("xl/styles.xml", STYLES)
        z.writestr("xl/sharedStrings.xml", sst)
        z.writestr("xl/worksheets/hoja.xml", sheet)


@pytest.fixture()
def folder(tmp_path):
    root = tmp_path / "plantas"
    shared = [" Cod Item ", "Nro Documento", "Cantidad Planificada", "Fecha de Vencimiento", "00000007", "OP-1"]
    # No date column: the file name gives the date.
    write_xlsx(root / "p1/20240101.xlsx", shared, [
        [("s", 0), ("s", 1), ("s", 2)],
        [("s", 4), ("s", 5), ("n", "10")],
        [("inline", "00000008"), ("inline", "OP-2"), ("inline", "12,5")],
        [("s", 4), None, ("n", "3.5")],
    ])
    # A date serial shown as a date and a text date.
    write_xlsx(root / "p1/20240102.xlsx", shared, [
        [("s", 0), ("s", 1), ("s", 2), ("s", 3)],
        [("s", 4), ("inline", "OP-3"), ("n", "4"), ("date", "45293.5")],
        [("s", 4), ("inline", "OP-4"), ("n", "5"), ("inline", "2024-01-03")],
    ])
    (root / "p1/20240104.xlsx").write_bytes(b"ERROR 40 not a workbook")
    (root / "p1/~$20240101.xlsx").write_bytes(b"\x0cusuario")
    write_xlsx(tmp_path / "maestro.xlsx", ["CÓDIGO", "PRODUCTO", "LÍNEA", "00000007", "Galletón", "Repostería"], [
        [("s", 0), ("s", 1), ("s", 2)],
        [("s", 3), ("s", 4), ("s", 5)],
        [("inline", "00000008"), ("inline", "Pan"), None],
        [("s", 3), ("inline", "Repetido"), ("inline", "Otra")],
    ])
    return tmp_path


def files(spark, folder):
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(str(folder))
    return found.select(F.regexp_extract("path", "plantas/(.*)", 1).alias("path"), "content")


def test_schedule_workbooks_to_clean_schedule(spark, folder):
    clean, bad = read_schedule_workbooks(files(spark, folder / "plantas"))
    assert [r["path"] for r in bad.collect()] == ["p1/20240104.xlsx"]
    rows = clean.select("path", "sheet_row", "code", "doc_no", F.col("qty").cast("double"), F.col("due_date").cast("string"))
    assert sorted(map(tuple, rows.collect())) == [
        ("p1/20240101.xlsx", 2, "00000007", "OP-1", 10.0, "2024-01-01"),
        ("p1/20240101.xlsx", 3, "00000008", "OP-2", 0.0, "2024-01-01"),
        ("p1/20240101.xlsx", 4, "00000007", None, 3.5, "2024-01-01"),
        ("p1/20240102.xlsx", 2, "00000007", "OP-3", 4.0, "2024-01-02"),
        ("p1/20240102.xlsx", 3, "00000007", "OP-4", 5.0, "2024-01-03")]


def test_cells_of_every_kind(spark, tmp_path):
    write_xlsx(tmp_path / "plantas/20240110.xlsx", ["\u00a0Cod Item\n", " con espacio ", "NA"], [
        [("inline", "Fecha de Vencimiento"), ("s", 0), ("inline", "Nro Documento"), ("inline", "Cantidad Planificada"), ("inline", "Otra")],
        [("n", "45292.75"), ("n", "37.0"), ("n", "1200000"), ("n", "1.25E2"), None],
        [("inline", "2024-02-30"), ("s", 1), ("s", 2), ("inline", "12.5"), None],
        [None, None, None, None, None],
        [("inline", "2024-02-03 10:00:00"), ("inline", "a&amp;b"), None, ("inline", "12,5"), None],
        [("n", "99999999"), None, None, None, ("inline", "x")]])
    clean, bad = read_schedule_workbooks(files(spark, tmp_path / "plantas"))
    rows = clean.select("sheet_row", "code", "doc_no", F.col("qty").cast("double"), F.col("due_date").cast("string"))
    assert sorted(map(tuple, rows.collect())) == [
        (2, "37", "1200000", 125.0, "2024-01-01"), (3, " con espacio ", None, 12.5, None),
        (5, "a&b", None, 0.0, "2024-02-03"), (6, None, None, 0.0, None)]
    assert bad.count() == 0


def test_no_workbooks(spark):
    clean, bad = read_schedule_workbooks(spark.createDataFrame([], "path string, content binary"))
    assert clean.count() == bad.count() == 0


def test_stored_workbook_schedule(spark, sf001, scratch):
    from prodtrack import jobs

    rows = jobs.ingest_workbook_files(spark, sf001, scratch)
    assert rows.count() == rows.select("path", "sheet_row").distinct().count() > 1000
    assert spark.read.parquet(f"{scratch}/quarantine").count() == 2


def test_product_workbook(spark, folder):
    raw = read_product_workbook(spark, str(folder / "maestro.xlsx"))
    master = sorted(tuple(r) for r in ingest_products(raw).collect())
    assert master == [(1, "00000007", "Galletón", "Repostería"), (2, "00000008", "Pan", None)]


def test_unreadable_master_raises(spark, folder):
    with pytest.raises(Exception, match="20240104"):
        read_product_workbook(spark, str(folder / "plantas/p1/20240104.xlsx")).collect()
