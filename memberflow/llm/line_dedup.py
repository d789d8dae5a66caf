"""Line-level deduplication of site boilerplate, such as menus and footers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_except,
    array_join,
    btrim,
    col,
    collect_set,
    explode,
    expr,
    isnull,
    lit,
    posexplode,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from memberflow.llm.documents import (
    ROW_KEY,
    join_on_row_key,
    restore_passthrough_columns,
    with_row_key,
    prepare_documents,
)
from memberflow.llm.expressions import indices, let
from memberflow.operators.joins import join_lookup
from memberflow.workspace import WorkingTable

# Leading and trailing whitespace ignored when comparing lines.
_PADDING = " \t\x0b\x0c\r"


def drop_site_boilerplate(
    docs: DataFrame, host: str, max_ratio: float = 0.05, min_pages: int = 5
) -> DataFrame:
    """Drop lines that appear on more than `max_ratio` of a host's pages and on at least `min_pages` of them.

    The ratio scales the threshold with site size: a small site's footer is removed, while a sentence
    quoted a few hundred times on a large site is kept. Lines are split on line feeds, trimmed and
    compared by 64-bit hash. Blank lines are always kept.

    Returns every row with its cleaned `text`, `n_lines` and `n_lines_dropped`; these replace input
    columns of the same names. Null text is treated as one empty line. Pages with a null `host` belong
    to no site and are left unchanged. Ids may be null or duplicated; each row counts as one page.
    Lines at exactly `max_ratio` are kept. Empty input returns no rows.
    """
    pages = with_row_key(prepare_documents(docs, host=host), "host")
    pages_with_site = pages.filter("host IS NOT NULL").withColumn(
        "site", xxhash64("host")
    )
    line_hashes = transform(
        transform(split("text", "\n"), lambda line: btrim(line, lit(_PADDING))),
        lambda line: when(line != "", xxhash64(line)),
    )

    site_table, boilerplate_table = (
        WorkingTable(docs.sparkSession, label) for label in ("sites", "boilerplate")
    )
    site_counts = site_table.write(
        pages_with_site.groupBy("site").agg(expr("count(*) AS site_pages"))
    )
    frequent_lines = (
        pages_with_site.select(
            "site", explode(array_distinct(array_compact(line_hashes))).alias("line")
        )
        .groupBy("site", "line")
        .agg(expr("count(*) AS line_pages"))
        .filter(col("line_pages") >= min_pages)
    )
    above_threshold = join_lookup(
        frequent_lines, site_counts, ["site"], "inner"
    ).filter(expr("line_pages / site_pages") > max_ratio)
    boilerplate = boilerplate_table.write(above_threshold.select("site", "line"))
    site_table.remove()

    page_lines = pages_with_site.select(
        *ROW_KEY, "site", posexplode(line_hashes).alias("number", "line")
    )
    matches = join_lookup(page_lines, boilerplate, ["site", "line"], "left_semi")
    dropped_lines = boilerplate_table.write(
        matches.groupBy(*ROW_KEY).agg(collect_set("number").alias("dropped"))
    )

    remaining_lines = let(
        split("text", "\n"),
        lambda lines: transform(
            array_except(indices(size(lines)), "dropped"), lambda i: lines[i]
        ),
    )
    cleaned = join_on_row_key(pages, dropped_lines).withColumns(
        {
            "n_lines": expr(
                "1L + octet_length(text) - octet_length(replace(text, char(10)))"
            ),
            "n_lines_dropped": expr("coalesce(array_size(dropped), 0L)"),
            "text": when(isnull("dropped"), col("text")).otherwise(
                array_join(remaining_lines, "\n")
            ),
        }
    )
    return restore_passthrough_columns(cleaned, docs, "n_lines", "n_lines_dropped")
