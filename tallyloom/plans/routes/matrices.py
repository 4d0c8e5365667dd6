"""Parse labelled distance matrices into a table of directed edges."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.delimited import split_plain
from tallyloom.functions.parsing import parse_digits
from tallyloom.operators.joins import join_lookup

# Towns that cannot be reached by road.
ISLAND_TOWNS = ("Illa Brumera", "Illa Corvena")
MAX_KM_DIGITS = 6


def parse_edges(lines: DataFrame, excluded: Sequence[str] = ISLAND_TOWNS) -> DataFrame:
    """Return one edge per valid matrix cell: ``file_name, src, dst, km, dst_order``.

    Each file is a matrix of any width. Its header lists the destinations, and each subsequent line starts with its
    source town. ``dst_order`` is the column index. Duplicate pairs keep the first valid cell.
    """
    split_lines = lines.select(
        "file_name", "line_no", split_plain(F.col("line_text"), ";").alias("fields")
    )
    headers = split_lines.filter(F.col("line_no") == 1).select(
        "file_name", F.col("fields").alias("labels")
    )
    rows = join_lookup(
        split_lines.filter(F.col("line_no") != 1), headers, ["file_name"], "inner"
    )
    cells = rows.select(
        "file_name",
        "line_no",
        F.get("fields", 0).alias("src"),
        F.posexplode(F.arrays_zip("labels", "fields")).alias("dst_order", "cell"),
    ).withColumns(
        {
            "dst": F.col("cell.labels"),
            "km": parse_digits(F.col("cell.fields"), MAX_KM_DIGITS),
        }
    )
    excluded_labels = ["", *excluded]
    valid_cells = cells.filter(
        (F.col("dst_order") > 0)
        & F.col("km").isNotNull()
        & (F.col("src") != F.col("dst"))
        & ~F.col("src").isin(excluded_labels)
        & ~F.col("dst").isin(excluded_labels)
    ).select("file_name", "src", "dst", "km", "dst_order", "line_no")
    # Pack the cell position into one integer so Spark can use hash aggregation instead of sorting all cells.
    cell_position = F.shiftleft("line_no", 31) + F.col("dst_order")
    first_cell_aggs = [
        F.min_by(name, cell_position).alias(name) for name in ("km", "dst_order")
    ]
    return valid_cells.groupBy("file_name", "src", "dst").agg(*first_cell_aggs)
