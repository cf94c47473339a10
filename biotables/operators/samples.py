"""Sample-id sheets: dates and identifiers of the sampling events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from biotables.functions.identifiers import clean_identifier, suffix_repeats
from biotables.functions.values import sample_date, serial_to_date
from biotables.operators import cells as C
from biotables.operators.manifest import BY_DATE, BY_SAMPLE, count_files


def clean_sample_ids(sample_ids: DataFrame, keep_base: bool = False) -> DataFrame:
    """Parse each id row's date and clean its identifier, unique per sheet.

    Within one ids workbook the k-th row (k >= 2, by id_row) carrying an already
    seen cleaned id gets the suffix ``_k``.
    """
    base = clean_identifier(F.col("sample_id"))
    seen = Window.partitionBy("ids_workbook", "base_id").orderBy("id_row")
    out = (
        sample_ids.withColumn("base_id", base)
        .withColumn("sample_date", sample_date(F.col("date_cell")))
        .withColumn("event_id", suffix_repeats(F.col("base_id"), F.row_number().over(seen)))
    )
    cols = ["ids_workbook", "id_row", "sample_date", "event_id", "net", "fixative"]
    if keep_base:
        cols += ["base_id", "date_cell"]
    return out.select(*cols)


def sample_id_conflicts(
    sample_ids: DataFrame, workbooks: DataFrame, cells: DataFrame
) -> DataFrame:
    """Problems in sample-id sheets that change how counts become events.

    Issues: date_unparsed, date_repeated, id_repeated, id_without_column and
    column_without_id; n counts the rows or columns concerned.  An unknown date
    names no column, so its row counts as without column, and a column headed by
    no date as without id.
    """
    ids = clean_sample_ids(sample_ids, keep_base=True)
    out_cols = ["ids_workbook", "issue", "detail", "n"]
    unparsed = (
        ids.filter(F.col("sample_date").isNull())
        .groupBy("ids_workbook", F.col("date_cell").alias("detail"))
        .agg(F.count("*").alias("n"))
        .withColumn("issue", F.lit("date_unparsed"))
        .select(*out_cols)
    )
    date_rep = (
        ids.filter(F.col("sample_date").isNotNull())
        .groupBy("ids_workbook", F.date_format("sample_date", "yyyy-MM-dd").alias("detail"))
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= 2)
        .withColumn("issue", F.lit("date_repeated"))
        .select(*out_cols)
    )
    id_rep = (
        ids.groupBy("ids_workbook", F.col("base_id").alias("detail"))
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= 2)
        .withColumn("issue", F.lit("id_repeated"))
        .select(*out_cols)
    )
    # Value columns of each counts workbook, keyed the way ids match them:
    # by date in the date-keyed layout, by cleaned id in the sample-keyed one.
    by_date = count_files(workbooks, BY_DATE).select("workbook", "ids_workbook")
    by_sample = count_files(workbooks, BY_SAMPLE).select("workbook", "ids_workbook")
    date_cols = (
        C.layout_cells(cells, workbooks, BY_DATE)
        .filter(F.col("sheet_col") >= C.FIRST_VALUE_COL[BY_DATE])
        .select("workbook", "sheet_col", "header")
        .distinct()
        .join(by_date, "workbook")
        .select(
            "ids_workbook",
            "header",
            F.lit(True).alias("by_date"),
            F.date_format(serial_to_date(F.col("header")), "yyyy-MM-dd").alias("match_key"),
        )
    )
    sample_cols = sample_columns(cells, workbooks).join(by_sample, "workbook").select(
        "ids_workbook",
        "header",
        F.lit(False).alias("by_date"),
        F.col("sample_id").alias("match_key"),
    )
    columns = date_cols.unionByName(sample_cols).filter(F.col("ids_workbook").isNotNull())
    modes = (
        by_date.select("ids_workbook", F.lit(True).alias("by_date"))
        .unionByName(by_sample.select("ids_workbook", F.lit(False).alias("by_date")))
        .distinct()
    )
    id_keys = ids.join(modes, "ids_workbook").withColumn(
        "match_key",
        F.when(F.col("by_date"), F.date_format("sample_date", "yyyy-MM-dd")).otherwise(
            F.col("event_id")
        ),
    )
    keys = ["ids_workbook", "by_date", "match_key"]
    no_column = (
        id_keys.join(columns.select(*keys), keys, "left_anti")
        .groupBy("ids_workbook", F.col("event_id").alias("detail"))
        .agg(F.count("*").alias("n"))
        .withColumn("issue", F.lit("id_without_column"))
        .select(*out_cols)
    )
    no_id = (
        columns.join(id_keys.select(*keys), keys, "left_anti")
        .groupBy("ids_workbook", F.col("header").alias("detail"))
        .agg(F.count("*").alias("n"))
        .withColumn("issue", F.lit("column_without_id"))
        .select(*out_cols)
    )
    return (
        unparsed.unionByName(date_rep)
        .unionByName(id_rep)
        .unionByName(no_column)
        .unionByName(no_id)
        .groupBy("ids_workbook", "issue", "detail")
        .agg(F.sum("n").alias("n"))
    )


def sample_columns(cells: DataFrame, workbooks: DataFrame) -> DataFrame:
    """(workbook, sheet_col, header, sample_id) of sample-keyed value columns.

    Each cell's own header is cleaned, so a column whose cells disagree on the
    header gives one row per header text.  A cleaned id repeated over several
    columns of a workbook takes the suffix _2, _3 in column order.
    """
    cols = (
        C.layout_cells(cells, workbooks, BY_SAMPLE)
        .filter(F.col("sheet_col") >= C.FIRST_VALUE_COL[BY_SAMPLE])
        .select("workbook", "sheet_col", "header")
        .distinct()
        .withColumn("base_id", clean_identifier(F.col("header")))
    )
    w = Window.partitionBy("workbook", "base_id").orderBy("sheet_col")
    return cols.withColumn(
        "sample_id", suffix_repeats(F.col("base_id"), F.dense_rank().over(w))
    ).drop("base_id")


def sample_id_components(sample_ids: DataFrame) -> DataFrame:
    """Id rows linked through shared dates or shared base ids, per ids workbook.

    Rows and the values they carry form a bipartite graph (row - date, row -
    id), so a date shared by many rows adds one edge per row rather than one
    per pair of rows.  Components come from label propagation.
    """
    from biotables.operators.graph import connected_components

    ids = clean_sample_ids(sample_ids, keep_base=True)
    row_node = F.concat_ws("|", F.lit("r"), "ids_workbook", F.lpad(F.col("id_row").cast("string"), 12, "0"))
    date_node = F.concat_ws("|", F.lit("d"), "ids_workbook", F.col("sample_date").cast("string"))
    id_node = F.concat_ws("|", F.lit("i"), "ids_workbook", "base_id")
    rows = ids.withColumn("node", row_node)
    values = F.array(
        F.when(F.col("sample_date").isNotNull(), date_node),
        F.when(F.col("base_id") != "na", id_node),
    )
    edges = (
        rows.select(F.col("node").alias("src"), F.explode(values).alias("dst"))
        .filter(F.col("dst").isNotNull())
    )
    nodes = (
        rows.select(F.explode(F.array_insert(values, 1, F.col("node"))).alias("node"))
        .filter(F.col("node").isNotNull())
        .distinct()
    )
    labels = connected_components(nodes, edges)
    members = rows.join(labels.hint("merge"), "node")
    comp = members.groupBy("component").agg(
        F.min("id_row").cast("int").alias("first_row"),
        F.count("*").alias("size"),
        F.count_distinct("sample_date").alias("n_dates"),
        F.count_distinct("base_id").alias("n_ids"),
    )
    return members.join(comp.hint("merge"), "component").select(
        "ids_workbook",
        F.col("id_row").cast("int").alias("id_row"),
        F.col("first_row").alias("component"),
        "size",
        "n_dates",
        "n_ids",
    )
