"""Scan landed workbooks (.xlsx) into cell rows.

Files are read with Spark's ``binaryFile`` source or from a table of files, and
decoded in Python workers.  A workbook cannot be split, so the parallelism is
across files, and the sheet's XML is read as a stream: memory holds one sheet row
and the workbook's shared texts, however long the sheet is.  Only values are read
(no styles, formulas or number formats); dates appear as spreadsheet serial
numbers, as stored.  Every data row up to the last filled one yields one row per
header column, empty cells included.
"""

from __future__ import annotations

import io
import re
import xml.etree.ElementTree as ET
import zipfile
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biotables.session import read_table, reliable_checkpoint, ship_package

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
RELATION_ID = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
CHUNK_ROWS = 50_000
CELLS = pa.schema(
    [
        ("workbook", pa.string()),
        ("sheet_row", pa.int64()),
        ("sheet_col", pa.int32()),
        ("header", pa.string()),
        ("cell", pa.string()),
        ("problem", pa.string()),
    ]
)
CELL_SCHEMA = "workbook string, sheet_row bigint, sheet_col int, header string, cell string, problem string"
CELL_COLUMNS = ["workbook", "sheet_row", "sheet_col", "header", "cell"]


def column_index(ref: str) -> int:
    """1-based column of a cell reference such as ``AB12``."""
    n = 0
    for letter in re.match(r"[A-Z]+", ref).group(0):
        n = n * 26 + (ord(letter) - 64)
    return n


def _elements(z: zipfile.ZipFile, path: str, tag: str) -> Iterator[ET.Element]:
    """Each element ``tag`` of a document as it ends; what was read before is let go."""
    with z.open(path) as stream:
        parents: list[ET.Element] = []
        for event, element in ET.iterparse(stream, events=("start", "end")):
            if event == "start":
                parents.append(element)
                continue
            parents.pop()
            if element.tag == MAIN + tag:
                yield element
                parents[-1].clear()


def _text(element: ET.Element) -> str:
    """Text of a cell or shared item: plain, or in formatted runs (no reading aids)."""
    return "".join(t.text or "" for part in (element, *element.findall(MAIN + "r")) for t in part.findall(MAIN + "t"))


def _first_sheet(z: zipfile.ZipFile) -> str:
    """Path of the first tab's document."""
    tab = ET.fromstring(z.read("xl/workbook.xml")).find(f"{MAIN}sheets/{MAIN}sheet")
    if tab is None:
        raise ValueError("no sheet")
    for relation in ET.fromstring(z.read("xl/_rels/workbook.xml.rels")):
        if relation.get("Id") == tab.get(RELATION_ID):
            target = relation.get("Target")
            return target[1:] if target.startswith("/") else "xl/" + target
    raise ValueError("the first sheet is missing")


def _value(c: ET.Element, shared: list[str]) -> str | None:
    """A cell as text, or null if it is empty."""
    kind = c.get("t")
    if kind == "inlineStr":
        inline = c.find(MAIN + "is")
        return None if inline is None else _text(inline) or None
    stored = c.findtext(MAIN + "v")
    if not stored:
        return None
    if kind == "s":
        return shared[int(stored)] or None
    return {"0": "FALSE", "1": "TRUE"}.get(stored, stored) if kind == "b" else stored


def sheet_rows(content: bytes) -> Iterator[tuple[int, dict[int, str]]]:
    """(row, {column: value}) of each filled row of the first tab, from 1.

    Rows and cells without a stored position follow the one before.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        has_shared = "xl/sharedStrings.xml" in z.namelist()
        shared = [_text(item) for item in _elements(z, "xl/sharedStrings.xml", "si")] if has_shared else []
        at = 0
        for row in _elements(z, _first_sheet(z), "row"):
            at = int(row.get("r") or at + 1)
            column, values = 0, {}
            for c in row.findall(MAIN + "c"):
                column = column_index(c.get("r")) if c.get("r") else column + 1
                value = _value(c, shared)
                if value is not None:
                    values[column] = value
            if values:
                yield at, values


def workbook_cells(name: str, content: bytes) -> Iterator[tuple]:
    """CELLS rows of a workbook: its first row holds the headers, data rows count from 1."""
    rows = sheet_rows(content)
    first, headers = next(rows, (1, {}))
    if first != 1:
        raise ValueError("no header row")
    width = range(1, max(headers, default=0) + 1)
    expected = 2
    for at, values in rows:
        if at < expected:
            raise ValueError(f"row {at} follows a later row")
        for number in range(expected, at + 1):  # rows left empty in between are data rows too
            found = values if number == at else {}
            for column in width:
                yield name, number - 1, column, headers.get(column), found.get(column), None
        expected = at + 1


def workbook_table_cells(files: DataFrame) -> DataFrame:
    """Cell rows of workbooks given as (path, content) rows, named by their path.

    A file that cannot be read, whatever is wrong with it, ends in a row with only
    ``workbook`` and ``problem``; rows read before the damage may stand beside it, and
    ``readable_cells`` drops them.
    """
    ship_package(files.sparkSession)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                name = path.as_py()
                try:
                    rows = workbook_cells(name, content.as_py() or b"")
                    while chunk := list(islice(rows, CHUNK_ROWS)):
                        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*chunk), CELLS)], schema=CELLS)
                except Exception as error:  # landed files may hold anything, and one must not stop the others
                    problem = (name, None, None, None, None, f"{type(error).__name__}: {error}"[:200])
                    yield pa.record_batch([pa.array([v], f.type) for v, f in zip(problem, CELLS)], schema=CELLS)

    return files.select("path", "content").mapInArrow(decode, CELL_SCHEMA)


def readable_cells(scanned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a scan into the cells of whole files and the (workbook, problem) of others."""
    problems = scanned.filter(F.col("problem").isNotNull()).select("workbook", "problem")
    good = scanned.filter(F.col("problem").isNull()).join(problems.select("workbook"), "workbook", "left_anti")
    return good.select(*CELL_COLUMNS), problems


def scan_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Cell rows of every ``.xlsx`` file under ``folder``; one row without cell for a bad file."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    return _with_bad_files(workbook_table_cells(files))


def _with_bad_files(scanned: DataFrame) -> DataFrame:
    good, problems = readable_cells(reliable_checkpoint(scanned))
    return good.unionByName(problems.select("workbook"), allowMissingColumns=True)


def landed_workbook_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cell rows of every workbook in the table of landed files."""
    files = read_table(spark, base_dir, "workbook_files")
    return _with_bad_files(workbook_table_cells(files.withColumnRenamed("file_path", "path")))
