import pytest

from aqueduct.plans import books
from tests.conftest import data_path
from tests.oracle import assert_same_rows

CASES = [
    (books.run_abc_classes, books.ABC_CLASSES_SQL),
    (books.run_normalized_books, books.NORMALIZED_BOOKS_SQL),
    (books.run_normalized_authors, books.NORMALIZED_AUTHORS_SQL),
    (books.run_normalized_sales, books.NORMALIZED_SALES_SQL),
    (books.run_sales_by_title, books.SALES_BY_TITLE_SQL),
    (books.run_sales_by_author, books.SALES_BY_AUTHOR_SQL),
    (books.run_sales_by_month, books.SALES_BY_MONTH_SQL),
    (books.run_top_titles_by_revenue, books.TOP_TITLES_BY_REVENUE_SQL),
    (books.run_author_id_totals, books.AUTHOR_ID_TOTALS_SQL),
    (books.run_author_raw_vs_distinct, books.AUTHOR_RAW_VS_DISTINCT_SQL),
    (books.run_author_id_name_totals, books.AUTHOR_ID_NAME_TOTALS_SQL),
    (books.run_conflicting_attributes, books.CONFLICTING_ATTRIBUTES_SQL),
    (books.run_reused_sale_ids, books.REUSED_SALE_IDS_SQL),
    (books.run_monthly_running_totals, books.MONTHLY_RUNNING_TOTALS_SQL),
    (books.run_genre_year_cube, books.GENRE_YEAR_CUBE_SQL),
    (books.run_genre_quarter_pivot, books.GENRE_QUARTER_PIVOT_SQL),
    (books.run_top_authors_per_month, books.TOP_AUTHORS_PER_MONTH_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    root = data_path(folder)
    assert_same_rows(job(spark, root), sql, root, ["book_wide"])
