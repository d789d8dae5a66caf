import pytest

from memberflow.llm.line_dedup import drop_site_boilerplate
from tests.llm.corpus import sort_rows
from tests.support import NO_BROADCAST_CONF, changed_settings, make_df, collect_sorted


def run_boilerplate_removal(spark, rows, **options):
    pages_df = make_df(spark, rows, doc_id="bigint", site="string", text="string")
    return collect_sorted(
        drop_site_boilerplate(pages_df, "site", **options).select(
            "doc_id", "site", "text", "n_lines_dropped"
        )
    )


@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCAST_CONF], ids=["broadcast", "shuffled"]
)
def test_applies_boilerplate_thresholds_per_site(spark, settings):
    def make_pages(site, n_pages, n_with_footer):
        return [
            (n, site, f"body {n}\n\n footer\r" if n < n_with_footer else f"body {n}")
            for n in range(n_pages)
        ]

    at_max_ratio = make_pages("large", 12, 3)
    below_min_pages = make_pages("tiny", 2, 2)
    null_site = make_pages(None, 4, 4)
    unchanged_rows = at_max_ratio + below_min_pages + null_site
    with changed_settings(spark, settings):
        result = run_boilerplate_removal(
            spark,
            unchanged_rows + make_pages("small", 11, 3),
            max_ratio=0.25,
            min_pages=3,
        )
    cleaned_rows = [
        (n, "small", f"body {n}\n" if n < 3 else f"body {n}", int(n < 3))
        for n in range(11)
    ]
    assert result == sort_rows([(*row, 0) for row in unchanged_rows] + cleaned_rows)


def test_counts_repeated_line_once_per_page(spark):
    rows = [(1, "s", "echo\n" * 50_000 + "end"), (2, "s", "other"), (3, "s", None)]
    assert run_boilerplate_removal(spark, rows, min_pages=2) == [
        (1, "s", rows[0][2], 0),
        (2, "s", "other", 0),
        (3, "s", "", 0),
    ]
    assert run_boilerplate_removal(spark, [rows[0], (2, "s", "echo")], min_pages=2) == [
        (1, "s", "end", 50_000),
        (2, "s", "", 1),
    ]


def test_counts_rows_with_null_or_duplicate_ids_as_separate_pages(spark):
    rows = [
        (None, "s", "menu\na"),
        (1, "s", "b\nmenu"),
        (1, "s", "menu\nc"),
        (1, "s", "menu\nc"),
    ]
    expected = [
        (None, "s", "a", 1),
        (1, "s", "b", 1),
        (1, "s", "c", 1),
        (1, "s", "c", 1),
    ]
    assert run_boilerplate_removal(spark, rows, min_pages=4) == expected
