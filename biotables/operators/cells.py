"""Operators over landed workbook cells (one row per sheet cell).

Cells landed twice are exact copies of each other, so every operator that
counts cells removes copies by their address (workbook, sheet_row, sheet_col).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from biotables.functions.values import is_plain_number, parse_plain_number, serial_to_date
from biotables.operators.joins import small_side
from biotables.operators.manifest import BY_DATE, BY_SAMPLE, count_files
from biotables.session import stored_once

ADDRESS = ["workbook", "sheet_row", "sheet_col"]
# First value column of each layout; columns before it describe the row.
FIRST_VALUE_COL = {BY_DATE: 11, BY_SAMPLE: 3}
# Positions of the taxon text and the life stage in each layout.
TAXA_COL = {BY_DATE: 6, BY_SAMPLE: 1}
STAGE_COL = {BY_DATE: 9, BY_SAMPLE: 2}
# Cleaned names of the ten descriptor columns of the date-keyed layout.
DESCRIPTOR_NAMES = [
    "phylum_o_subphylum",
    "class",
    "order",
    "family",
    "genus_subgenus",
    "taxa",
    "group",
    "size_class",
    "stage",
    "notes",
]


def layout_cells(cells: DataFrame, workbooks: DataFrame, layout: str) -> DataFrame:
    """Cells of the workbooks of one layout (copies still present)."""
    files = count_files(workbooks, layout).select("workbook")
    return cells.join(F.broadcast(files), "workbook", "left_semi")


def packed_parts(
    cells: DataFrame, workbooks: DataFrame, layout: str, equal_in: Sequence[str], with_col: bool = True, **fields: Column
) -> DataFrame:
    """(workbook, sheet_row, taxa, stage, ...): the cells of a sheet row that landed together.

    Each part holds arrays of the value cells' ``sheet_col`` (if ``with_col``) and
    ``fields``.  Within a part, cells equal in ``equal_in`` (whole numbers, or doubles that may be null) are
    given once, as the first of them; several parts may still repeat a cell.  A label
    that landed in another part is null.

    Cells are packed batch by batch where they are read, so no task ever holds or sorts
    its cells one by one, and a shuffle moves little more than the values.
    """
    col = F.col("sheet_col")
    labels = {"taxa": TAXA_COL[layout], "stage": STAGE_COL[layout]}
    first_value = FIRST_VALUE_COL[layout]
    used = (
        layout_cells(cells, workbooks, layout)
        .filter((col >= first_value) | col.isin(*labels.values()))
        .select(*ADDRESS, F.when(col < first_value, F.col("cell")).alias("label"), *[c.alias(n) for n, c in fields.items()])
    )
    lists = ["sheet_col", *fields] if with_col else list(fields)
    schema = StructType(
        [used.schema["workbook"], used.schema["sheet_row"]]
        + [StructField(name, StringType()) for name in labels]
        + [StructField(name, ArrayType(used.schema[name].dataType)) for name in lists]
    )

    def pack(batches):
        import numpy as np
        import pyarrow as pa

        def numbers(column):
            found = column.to_numpy(zero_copy_only=False)
            return found.view("int64") if found.dtype == "float64" else found

        for batch in batches:
            if batch.num_rows == 0:
                continue
            book = batch.column("workbook").dictionary_encode().indices.to_numpy()
            row, at = batch.column("sheet_row").to_numpy(), batch.column("sheet_col").to_numpy()
            keys = [numbers(batch.column(name)) for name in equal_in]
            order = np.lexsort((at, *keys[::-1], at >= first_value, row, book))
            book, row, at = book[order], row[order], at[order]

            def changes(values):
                return np.concatenate(([True], values[1:] != values[:-1]))

            starts = changes(book) | changes(row)
            number = np.cumsum(starts) - 1
            new = starts | changes(at >= first_value)
            for key in keys:
                new |= changes(key[order])
            kept = new & (at >= first_value)
            sizes = np.bincount(number[kept], minlength=number[-1] + 1)
            offsets = pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32())
            out = [batch.column(name).take(pa.array(order[starts])) for name in ("workbook", "sheet_row")]
            for label_col in labels.values():
                place = np.full(len(sizes), -1)
                place[number[at == label_col]] = order[at == label_col]
                out.append(batch.column("label").take(pa.array(place, mask=place < 0)))
            values = pa.array(order[kept])
            out += [pa.ListArray.from_arrays(offsets, batch.column(name).take(values)) for name in lists]
            yield pa.RecordBatch.from_arrays(out, names=schema.names)

    return used.mapInArrow(pack, schema)


def packed_rows(
    cells: DataFrame, workbooks: DataFrame, layout: str, equal_in: Sequence[str], **fields: Column
) -> DataFrame:
    """(workbook, sheet_row, taxa, stage, parts): one row per sheet row, with all of its parts."""
    return (
        packed_parts(cells, workbooks, layout, equal_in, **fields)
        .repartition("workbook", "sheet_row")
        .groupBy("workbook", "sheet_row")
        .agg(F.max("taxa").alias("taxa"), F.max("stage").alias("stage"), F.collect_list(F.struct("sheet_col", *fields)).alias("parts"))
    )


def first_of_equals(values: Column, *fields: str) -> Column:
    """The sorted array ``values`` without elements that equal the one before in ``fields``."""

    def is_new(value: Column, i: Column) -> Column:
        before = F.get(values, i - 1)
        same = [value[f].eqNullSafe(before[f]) for f in fields]
        return (i == 0) | ~reduce(Column.__and__, same)

    return F.filter(values, is_new)


def distinct_values(rows: DataFrame, parts: Column, *fields: str) -> DataFrame:
    """``rows`` with the ``values`` of all ``parts``, those equal in ``fields`` once.

    A single part holds none twice, so only the values of several are sorted.  Unfold
    them with ``inline_outer``: ``inline`` makes all values anew to find empty lists.
    """
    alone, values = F.size("parts") == 1, F.col("values")
    # Each step is a column of its own: comparing neighbours must not sort anew.
    return (
        rows.withColumn("parts", parts)
        .withColumn("values", F.when(alone, F.get("parts", F.lit(0))).otherwise(F.sort_array(F.flatten("parts"))))
        .withColumn("values", F.when(alone, values).otherwise(first_of_equals(values, *fields)))
        .drop("parts")
    )


def value_cells(cells: DataFrame, workbooks: DataFrame, layout: str) -> DataFrame:
    """Distinct value cells (past the descriptor columns) of one layout.

    Copies of a cell are identical rows, so a plain ``distinct`` removes them
    with a hash aggregate keyed on every column.
    """
    return (
        layout_cells(cells, workbooks, layout)
        .filter(F.col("sheet_col") >= FIRST_VALUE_COL[layout])
        .select(*ADDRESS, "header", "cell")
        .distinct()
    )


def row_labels(cells: DataFrame, workbooks: DataFrame, layout: str) -> DataFrame:
    """(workbook, sheet_row, taxa, stage): the taxon and stage text of each row.

    An address holds one text (copies are equal), so one conditional aggregate
    per row, combined map-side, reads both columns in a single scan.
    """
    taxa_col, stage_col = TAXA_COL[layout], STAGE_COL[layout]
    col = F.col("sheet_col")
    return (
        layout_cells(cells, workbooks, layout)
        .filter(col.isin(taxa_col, stage_col))
        .groupBy("workbook", "sheet_row")
        .agg(
            F.max(F.when(col == taxa_col, F.col("cell"))).alias("taxa"),
            F.max(F.when(col == stage_col, F.col("cell"))).alias("stage"),
        )
    )


def repeated_rows(cells: DataFrame, workbooks: DataFrame, layout: str) -> DataFrame:
    """(workbook, sheet_row, first_alike): rows with the taxon and stage text of an earlier row.

    A row without label cells is like one whose labels are empty.
    """
    taxa_col, stage_col = TAXA_COL[layout], STAGE_COL[layout]
    is_label = F.col("sheet_col").isin(taxa_col, stage_col)
    # Distinct first: few rows are left then for the maximum of texts, which sorts them.
    labels = (
        layout_cells(cells, workbooks, layout)
        .select("workbook", "sheet_row", F.when(is_label, F.col("sheet_col")).alias("col"), F.when(is_label, F.col("cell")).alias("cell"))
        .distinct()
        .groupBy("workbook", "sheet_row")
        .agg(*[F.max(F.when(F.col("col") == c, F.col("cell"))).alias(n) for n, c in (("taxa", taxa_col), ("stage", stage_col))])
    )
    alike = Window.partitionBy("workbook", "taxa", "stage")
    return labels.select("workbook", "sheet_row", F.min("sheet_row").over(alike).alias("first_alike")).filter("first_alike < sheet_row")


def label_texts(cells: DataFrame, workbooks: DataFrame, layout: str) -> DataFrame:
    """The distinct taxon texts (``original_name``) that label the rows of one layout."""
    labels = layout_cells(cells, workbooks, layout).filter(F.col("sheet_col") == TAXA_COL[layout])
    return labels.select(F.col("cell").alias("original_name")).distinct()


def melt_date_matrix(cells: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Every value cell of the date-keyed workbooks as (date, density) rows.

    The header is a spreadsheet serial day; a header or a cell that is not a
    plain number gives a null date or density.  Zeros and empty cells stay.
    """
    density = parse_plain_number(F.col("cell"))
    rows = packed_rows(cells, workbooks, BY_DATE, ["sheet_col"], header=F.col("header"), density=density)
    parts = F.transform("parts", lambda p: F.arrays_zip(p.sheet_col, p.header, p.density))
    return distinct_values(rows, parts, "sheet_col").select(
        "workbook", "sheet_row", F.inline_outer("values")
    ).filter("sheet_col IS NOT NULL").select(
        "workbook",
        "sheet_row",
        "sheet_col",
        "header",
        serial_to_date(F.col("header")).alias("sample_date"),
        "density",
    )


def matrix_descriptors(cells: DataFrame, workbooks: DataFrame) -> DataFrame:
    """The ten descriptor columns of each date-keyed workbook row, by position."""
    desc = layout_cells(cells, workbooks, BY_DATE).filter(F.col("sheet_col") <= 10)
    aggs = [
        F.max(F.when(F.col("sheet_col") == i + 1, F.col("cell"))).alias(name)
        for i, name in enumerate(DESCRIPTOR_NAMES)
    ]
    return desc.groupBy("workbook", "sheet_row").agg(*aggs)


def matrix_cell_validation(cells: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Value cells that are not usable numbers, and date columns without a date.

    Reasons: ``not_a_number`` (text that is not a plain number), ``negative``
    (a plain number below zero), and ``header_not_a_date`` (one row per
    date-layout column with a header that is not a plain number, at sheet_row
    0). Dates are read from each cell's own header, so a column whose cells
    carry a null or text header is reported even if other cells carry a date;
    of several such headers the row shows the last in text order.
    """
    cell = F.col("cell")
    reason = F.when(~is_plain_number(cell), "not_a_number").when(cell.try_cast("double") < 0, "negative")
    # Copies share their reason, so only bad cells are compared with each other.
    bad_cells, sampled = [
        layout_cells(cells, workbooks, layout)
        .filter((F.col("sheet_col") >= FIRST_VALUE_COL[layout]) & cell.isNotNull())
        .select(*ADDRESS, "header", "cell", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
        .distinct()
        for layout in (BY_DATE, BY_SAMPLE)
    ]
    headers = (
        layout_cells(cells, workbooks, BY_DATE)
        .filter(F.col("sheet_col") >= FIRST_VALUE_COL[BY_DATE])
        .filter(~F.coalesce(is_plain_number(F.col("header")), F.lit(False)))
        .groupBy("workbook", "sheet_col")
        .agg(F.max("header").alias("header"))
        .select(
            "workbook",
            F.lit(0).cast("bigint").alias("sheet_row"),
            "sheet_col",
            "header",
            F.lit(None).cast("string").alias("cell"),
            F.lit("header_not_a_date").alias("reason"),
        )
    )
    return bad_cells.unionByName(sampled).unionByName(headers)


def duplicate_matrix_rows(cells: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Rows repeating a (workbook, taxon text, stage text), and whether they agree.

    conflicting is true when some value column holds different texts within the
    group (null equal to null).
    """
    parts = []
    for layout in (BY_DATE, BY_SAMPLE):
        labels = row_labels(cells, workbooks, layout)
        groups = labels.groupBy("workbook", "taxa", "stage").agg(
            F.min("sheet_row").alias("first_row"), F.count("*").alias("n_rows")
        ).filter(F.col("n_rows") >= 2)
        members = labels.join(
            groups,
            (labels.workbook == groups.workbook)
            & labels.taxa.eqNullSafe(groups.taxa)
            & labels.stage.eqNullSafe(groups.stage),
            "left_semi",
        )
        # Only the cells of rows that repeat are moved; copies don't change a count of distinct texts.
        per_column = (
            packed_parts(cells, workbooks, layout, ["sheet_col"], cell=F.col("cell"))
            .select("workbook", "sheet_row", F.arrays_zip("sheet_col", "cell").alias("values"))
            .join(small_side(stored_once(members)), ["workbook", "sheet_row"])
            .select("workbook", "taxa", "stage", F.inline("values"))
            .groupBy("workbook", "taxa", "stage", "sheet_col")
            .agg(F.count_distinct(F.struct("cell")).alias("n_texts"))
            .groupBy("workbook", "taxa", "stage")
            .agg((F.max("n_texts") > 1).alias("conflicting"))
        )
        parts.append(
            groups.join(
                per_column,
                (groups.workbook == per_column.workbook)
                & groups.taxa.eqNullSafe(per_column.taxa)
                & groups.stage.eqNullSafe(per_column.stage),
                "left",
            ).select(
                groups.workbook,
                groups.taxa,
                groups.stage,
                "first_row",
                "n_rows",
                F.coalesce(per_column.conflicting, F.lit(False)).alias("conflicting"),
            )
        )
    return parts[0].unionByName(parts[1])
