"""Book sales: normalize one wide sales table and report sales by title, author and month.

The wide table repeats each book and author on every sale line, and holds exact repeated rows,
reused sale ids and books with conflicting attributes. Normalization keeps the distinct rows of
three projections (books, authors, sales), comparing whole rows with nulls equal. The title and
month reports run over the distinct sales; the author report runs over the raw rows, repeats
included, so the two disagree where the source repeats rows.

Revenue is ``quantity * price`` in exact decimal arithmetic; sums skip nulls and are null when no
row contributes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aqueduct import tables
from aqueduct.functions.columns import line_revenue, sale_month
from aqueduct.operators.aggregate import distinct_projection, sales_totals, versions_per_key
from aqueduct.operators.caching import kept_on_disk
from aqueduct.operators.ranking import top_n
from aqueduct.operators.running import running_totals
from aqueduct.schemas import AUTHOR_COLUMNS, BOOK_COLUMNS, SALE_COLUMNS
from aqueduct.session import job_folder
from aqueduct.sinks.files import write_parquet
from aqueduct.sinks.jdbc import write_jdbc
from aqueduct.sources.jdbc import read_jdbc


def load_books(spark: SparkSession, root: str) -> DataFrame:
    return tables.load(spark, root, tables.BOOK_WIDE)


# ---- normalized tables ----------------------------------------------------------------------

def normalized_books(book: DataFrame) -> DataFrame:
    """Distinct (book_id, title, genre, publish_date); a book with two genres gives two rows."""
    return distinct_projection(book, BOOK_COLUMNS)


def normalized_authors(book: DataFrame) -> DataFrame:
    """Distinct (author_id, author_name); two ids sharing a name give two rows."""
    return distinct_projection(book, AUTHOR_COLUMNS)


def normalized_sales(book: DataFrame) -> DataFrame:
    """Distinct (sale_id, book_id, sale_date, quantity, price)."""
    return distinct_projection(book, SALE_COLUMNS)


# ---- reports ----------------------------------------------------------------------------------

def join_sales_books(sales: DataFrame, books: DataFrame) -> DataFrame:
    """Each row of ``sales`` paired with every book row of equal book_id; null ids match nothing.
    The key appears once. Spark chooses a broadcast or a shuffle join from measured sizes."""
    return sales.join(books, "book_id", "inner")


def _sales_per_book(sales: DataFrame) -> DataFrame:
    """Totals per book_id over distinct sales, before the join to books.

    Aggregating first means the join sees one row per book instead of one per sale, so a
    best-selling book cannot skew it, and the join input shrinks by the sales-per-book factor.
    """
    return (sales.where(F.col("book_id").isNotNull())
            .groupBy("book_id").agg(*sales_totals()))


def sales_by_title(book: DataFrame) -> DataFrame:
    """Totals per title over distinct sales inner-joined to distinct books on book_id.

    Each sale pairs with every book row of its book_id, so a book_id with two book rows counts
    its sales twice; books sharing a title merge; null book ids match nothing.
    """
    per_book = _sales_per_book(normalized_sales(book))
    books = normalized_books(book).select("book_id", "title")
    joined = join_sales_books(per_book, books)
    return joined.groupBy("title").agg(
        F.sum("total_quantity").alias("total_quantity"),
        F.sum("total_sales").cast("decimal(31,2)").alias("total_sales"))


def sales_by_author_name(book: DataFrame) -> DataFrame:
    """Totals per author_name over the raw rows, repeats included; names compare exactly."""
    return book.groupBy("author_name").agg(*sales_totals())


def sales_by_month(book: DataFrame) -> DataFrame:
    """Totals per 'yyyy-MM' sale month over distinct sales; a null date forms its own month."""
    return (normalized_sales(book).withColumn("sale_month", sale_month("sale_date"))
            .groupBy("sale_month").agg(*sales_totals()))


def top_titles_by_revenue(book: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` titles with the highest revenue, ties by title; titles without revenue left out."""
    totals = sales_by_title(book).where(F.col("total_sales").isNotNull())
    return top_n(totals, [F.col("total_sales").desc(), F.col("title").asc()], n).select(
        "rank", "title", "total_sales")


def author_id_totals(book: DataFrame) -> DataFrame:
    """Totals per author_id over distinct (author_id, sale line) rows: the author link that the
    normalized tables drop."""
    lines = distinct_projection(book, ["author_id", *SALE_COLUMNS])
    return lines.groupBy("author_id").agg(F.count(F.lit(1)).alias("sales"), *sales_totals())


def author_id_name_totals(book: DataFrame) -> DataFrame:
    """Totals per (author_id, author_name) over distinct (author, sale line) rows, with the
    number of ids sharing the name: where the name report merges different authors."""
    lines = distinct_projection(book, ["author_id", "author_name", *SALE_COLUMNS])
    totals = lines.groupBy("author_id", "author_name").agg(
        F.count(F.lit(1)).alias("sales"), *sales_totals())
    ids_per_name = (distinct_projection(book, ["author_id", "author_name"])
                    .groupBy("author_name").agg(F.count(F.lit(1)).alias("ids_sharing_name")))
    return totals.join(ids_per_name, totals.author_name.eqNullSafe(ids_per_name.author_name)) \
        .select(totals.author_id, totals.author_name, "sales", "total_quantity", "total_sales",
                "ids_sharing_name")


def author_raw_vs_distinct(book: DataFrame) -> DataFrame:
    """Per author_name, totals over raw rows next to totals over distinct whole rows.

    One aggregation collapses exact repeats into distinct rows with their multiplicity ``_n``;
    raw totals weight each distinct row by ``_n``. Sums with no contributing row are 0.
    """
    distinct_rows = book.groupBy(*book.columns).agg(F.count(F.lit(1)).alias("_n"))
    revenue = line_revenue()
    zero_money = F.lit(0).cast("decimal(31,2)")
    per_author = distinct_rows.groupBy("author_name").agg(
        F.sum(F.col("quantity") * F.col("_n")).alias("raw_quantity"),
        F.sum("quantity").alias("distinct_quantity"),
        F.sum(revenue * F.col("_n")).alias("raw_sales"),
        F.sum(revenue).alias("distinct_sales"),
        (F.sum("_n") - F.count(F.lit(1))).alias("extra_rows"),
    )
    return per_author.select(
        "author_name",
        F.coalesce("raw_quantity", F.lit(0)).cast("bigint").alias("raw_quantity"),
        F.coalesce("distinct_quantity", F.lit(0)).cast("bigint").alias("distinct_quantity"),
        F.coalesce(F.col("raw_sales").cast("decimal(31,2)"), zero_money).alias("raw_sales"),
        F.coalesce(F.col("distinct_sales").cast("decimal(31,2)"), zero_money).alias(
            "distinct_sales"),
        "extra_rows",
    )


def conflicting_attributes(book: DataFrame) -> DataFrame:
    """Book ids with more than one distinct (title, genre, publish_date), nulls equal."""
    keyed = book.where(F.col("book_id").isNotNull())
    return (versions_per_key(keyed, ["book_id"], ["title", "genre", "publish_date"])
            .where(F.col("versions") > 1))


def reused_sale_ids(book: DataFrame) -> DataFrame:
    """Sale ids carrying more than one distinct (book_id, sale_date, quantity, price)."""
    keyed = book.where(F.col("sale_id").isNotNull())
    return (versions_per_key(keyed, ["sale_id"], ["book_id", "sale_date", "quantity", "price"])
            .where(F.col("versions") > 1))


def monthly_running_totals(book: DataFrame) -> DataFrame:
    """Monthly totals over distinct dated sales, with the running revenue and the change from
    the previous month with sales.

    The window runs over the monthly totals, one row per month, so its single partition is
    bounded by the calendar, not by the data.
    """
    sales = normalized_sales(book).where(F.col("sale_date").isNotNull())
    months = (sales.withColumn("sale_month", sale_month("sale_date"))
              .groupBy("sale_month").agg(*sales_totals()))
    order = Window.orderBy("sale_month")
    return months.select(
        "sale_month", "total_quantity", "total_sales",
        F.sum("total_sales").over(order.rowsBetween(Window.unboundedPreceding, 0))
        .cast("decimal(38,2)").alias("running_sales"),
        (F.col("total_sales") - F.lag("total_sales").over(order)).alias("change_sales"),
    )


def genre_year_cube(book: DataFrame) -> DataFrame:
    """Totals for every (genre, sale year), each genre and each year alone, and all rows.

    A cube over the raw rows: one shuffle of partial aggregates, four grouping sets.
    """
    cube = (book.withColumn("year", F.year("sale_date"))
            .cube("genre", "year")
            .agg(F.grouping("genre").alias("_g"), F.grouping("year").alias("_y"), *sales_totals()))
    return cube.select("genre", "year", (F.col("_g") == 1).alias("genre_all"),
                       (F.col("_y") == 1).alias("year_all"), "total_quantity", "total_sales")


def genre_quarter_pivot(book: DataFrame) -> DataFrame:
    """Revenue per genre, one column per calendar quarter of the sale date.

    Distinct sales are summed per (book_id, quarter) before the join to distinct (book_id, genre)
    pairs, so the join never sees individual sales; a book with two genres counts in both.
    """
    per_book_quarter = (normalized_sales(book).where(F.col("book_id").isNotNull())
                        .groupBy("book_id", F.quarter("sale_date").alias("quarter"))
                        .agg(F.sum(line_revenue()).alias("revenue")))
    genres = distinct_projection(book.where(F.col("book_id").isNotNull()), ["book_id", "genre"])
    joined = per_book_quarter.join(genres, "book_id", "inner")
    return joined.groupBy("genre").agg(*[
        F.sum(F.when(F.col("quarter") == q, F.col("revenue"))).cast("decimal(31,2)")
        .alias(f"q{q}_sales") for q in range(1, 5)])


def top_authors_per_month(book: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` authors with the highest revenue in each sale month, over raw rows.

    Ranking per month filters on ``row_number() <= n``; Spark applies that limit inside each
    task before the shuffle, so each task sends at most ``n`` rows per month.
    """
    revenue = (book.where(F.col("sale_date").isNotNull() & F.col("author_name").isNotNull())
               .withColumn("sale_month", sale_month("sale_date"))
               .groupBy("sale_month", "author_name")
               .agg(F.sum(line_revenue()).alias("total_sales"))
               .where(F.col("total_sales").isNotNull()))
    order = Window.partitionBy("sale_month").orderBy(F.col("total_sales").desc(),
                                                     F.col("author_name").asc())
    ranked = revenue.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return ranked.select("sale_month", "rank", "author_name", "total_sales")


def quantity_quantiles_approx(book: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of quantity per genre over distinct whole rows with a quantity.

    ``percentile_approx`` keeps a mergeable sketch per group (rank error about 1/accuracy), so
    no group is gathered or sorted in one task.
    """
    rows = book.distinct().where(F.col("quantity").isNotNull())
    q = F.percentile_approx("quantity", [0.25, 0.5, 0.75], accuracy)
    return (rows.groupBy("genre").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("genre", "n", *[F.col("_q")[i].cast("int").alias(name)
                                    for i, name in enumerate(["q25", "q50", "q75"])]))


def monthly_sales_forecast(book: DataFrame, horizon: int = 3) -> DataFrame:
    """Forecast each genre's revenue for the ``horizon`` months after its last month with sales.

    Monthly revenue per genre (distinct sales joined to distinct (book_id, genre)) is fitted with
    a least-squares line over the month index, by the ``regr_slope`` and ``regr_intercept``
    aggregates; a genre with one month forecasts that month's revenue.
    """
    per_book_month = (normalized_sales(book)
                      .where(F.col("book_id").isNotNull() & F.col("sale_date").isNotNull())
                      .groupBy("book_id", F.trunc("sale_date", "month").alias("month"))
                      .agg(F.sum(line_revenue()).alias("revenue")))
    genres = distinct_projection(book.where(F.col("book_id").isNotNull()), ["book_id", "genre"])
    monthly = (per_book_month.join(genres, "book_id")
               .groupBy("genre", "month").agg(F.sum("revenue").cast("double").alias("revenue"))
               .withColumn("t", F.months_between("month", F.lit("2000-01-01")).cast("double")))
    fit = monthly.groupBy("genre").agg(
        F.regr_slope("revenue", "t").alias("slope"),
        F.regr_intercept("revenue", "t").alias("intercept"),
        F.avg("revenue").alias("mean_revenue"),
        F.max("month").alias("last_month"), F.count(F.lit(1)).alias("months"))
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon)))
    ahead = fit.select("*", steps.alias("step"))
    month = F.add_months("last_month", F.col("step"))
    t = F.months_between(month, F.lit("2000-01-01")).cast("double")
    forecast = F.when(F.col("slope").isNull(), F.col("mean_revenue")).otherwise(
        F.col("intercept") + F.col("slope") * t)
    return ahead.select("genre", F.date_format(month, "yyyy-MM").alias("sale_month"),
                        "step", F.greatest(forecast, F.lit(0.0)).alias("forecast_sales"),
                        "months")


# ---- the normalization job ------------------------------------------------------------------

NORMALIZED_TABLES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "normalized_books": normalized_books,
    "normalized_authors": normalized_authors,
    "normalized_sales": normalized_sales,
    "sales_by_book_title": sales_by_title,
    "sales_by_author_name": sales_by_author_name,
    "sales_by_month": sales_by_month,
}

#: The tables that reports start from. While they are held, Spark finds them wherever a report asks for them.
HELD_TABLES = ["normalized_books", "normalized_sales"]


def normalize_and_report(book: DataFrame,
                         write_table: Callable[[DataFrame, str], None]) -> list[str]:
    """Write the three normalized tables and the three reports, each replacing the earlier
    table, through ``write_table(df, name)`` (for example :func:`aqueduct.sinks.jdbc.write_jdbc`
    bound to a database, or a Parquet writer).

    The source is read once into a cache shared by all six writes, instead of once per write. The
    distinct books and sales are kept on disk as they are written, so that the reports don't shuffle
    all rows again to find them. Returns the names of the written tables.
    """
    cached = [book.persist()]
    try:
        for name, build in NORMALIZED_TABLES.items():
            table = build(book)
            if name in HELD_TABLES:
                cached.append(kept_on_disk(table))
            write_table(table, name)
    finally:
        for table in reversed(cached):
            table.unpersist()
    return list(NORMALIZED_TABLES)


def normalize_database_table(spark: SparkSession, url: str, source_table: str,
                             properties: dict | None = None, **partitioning) -> list[str]:
    """The normalization job against a relational database: read ``source_table`` over JDBC
    (in parallel slices when ``partitioning`` names a partition column and bounds, or
    predicates) and replace the six normalized and report tables in the same database."""
    book = read_jdbc(spark, url, source_table, properties, **partitioning)
    return normalize_and_report(book, lambda df, name: write_jdbc(df, url, name, properties))


def abc_classes(book: DataFrame, a_below: str = "0.80", b_below: str = "0.95") -> DataFrame:
    """Books by revenue: position, book_id, revenue, cumulative_share and class.

    A book is in class A if those before it make up less than ``a_below`` of all revenue, else in B if
    less than ``b_below``, else in C. Distinct sale lines count; books without revenue are left out.
    """
    revenue = (normalized_sales(book).where(F.col("book_id").isNotNull()).groupBy("book_id")
               .agg(F.sum(line_revenue()).cast("decimal(31,2)").alias("revenue")).where("revenue > 0"))
    running = running_totals(revenue, [F.desc("revenue"), F.asc("book_id")], {"position": F.lit(1), "sum": F.col("revenue")})
    total = F.lit(revenue.agg(F.sum("revenue")).first()[0]).cast("decimal(38,2)")
    earlier = F.col("sum") - F.col("revenue")
    below = lambda share: earlier < total * F.lit(share).cast("decimal(3,2)")
    return running.select("position", "book_id", "revenue", (F.col("sum").cast("double") / total.cast("double")).alias("cumulative_share"),
                       F.when(below(a_below), "A").when(below(b_below), "B").otherwise("C").alias("class"))


# ---- jobs over a folder of tables -----------------------------------------------------------

def _published(spark: SparkSession, table: DataFrame, name: str, folder: str | None) -> DataFrame:
    """``table`` written as ``name`` in ``folder``, replacing an earlier one, and read back.

    Without a folder, the table goes to a new one in the session's shared folder.
    """
    path = f"{folder or job_folder(spark, 'book_tables')}/{name}"
    write_parquet(table, path)
    return spark.read.schema(table.schema).parquet(path)


def run_normalized_books(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    return _published(spark, normalized_books(load_books(spark, root)), "normalized_books", folder)


def run_normalized_authors(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    return _published(spark, normalized_authors(load_books(spark, root)), "normalized_authors", folder)


def run_normalized_sales(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    return _published(spark, normalized_sales(load_books(spark, root)), "normalized_sales", folder)


def run_sales_by_title(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    return _published(spark, sales_by_title(load_books(spark, root)), "sales_by_book_title", folder)


def run_sales_by_author(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Totals per author_name over the raw rows, repeats included."""
    return _published(spark, sales_by_author_name(load_books(spark, root)), "sales_by_author_name", folder)


def run_abc_classes(spark: SparkSession, root: str) -> DataFrame:
    return abc_classes(load_books(spark, root))


def run_sales_by_month(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    return _published(spark, sales_by_month(load_books(spark, root)), "sales_by_month", folder)


def run_top_titles_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    return top_titles_by_revenue(load_books(spark, root))


def run_author_id_totals(spark: SparkSession, root: str) -> DataFrame:
    return author_id_totals(load_books(spark, root))


def run_author_id_name_totals(spark: SparkSession, root: str) -> DataFrame:
    return author_id_name_totals(load_books(spark, root))


def run_author_raw_vs_distinct(spark: SparkSession, root: str) -> DataFrame:
    return author_raw_vs_distinct(load_books(spark, root))


def run_conflicting_attributes(spark: SparkSession, root: str) -> DataFrame:
    return conflicting_attributes(load_books(spark, root))


def run_reused_sale_ids(spark: SparkSession, root: str) -> DataFrame:
    return reused_sale_ids(load_books(spark, root))


def run_monthly_running_totals(spark: SparkSession, root: str) -> DataFrame:
    return monthly_running_totals(load_books(spark, root))


def run_genre_year_cube(spark: SparkSession, root: str) -> DataFrame:
    return genre_year_cube(load_books(spark, root))


def run_genre_quarter_pivot(spark: SparkSession, root: str) -> DataFrame:
    return genre_quarter_pivot(load_books(spark, root))


def run_top_authors_per_month(spark: SparkSession, root: str) -> DataFrame:
    return top_authors_per_month(load_books(spark, root))


def run_quantity_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return quantity_quantiles_approx(load_books(spark, root))


def run_monthly_sales_forecast(spark: SparkSession, root: str) -> DataFrame:
    return monthly_sales_forecast(load_books(spark, root))


def run_normalize_and_report(spark: SparkSession, root: str) -> DataFrame:
    """The normalization job with Parquet tables in a fresh folder as the database; returns each
    written table's name and row count, read back from what was written."""
    folder = job_folder(spark, "book_tables")
    names = normalize_and_report(load_books(spark, root),
                                 lambda df, name: write_parquet(df, f"{folder}/{name}"))
    counts = [spark.read.parquet(f"{folder}/{name}").groupBy().count()
              .select(F.lit(name).alias("table_name"), F.col("count").alias("row_count"))
              for name in names]
    result = counts[0]
    for other in counts[1:]:
        result = result.unionByName(other)
    return result


# ---- reference SQL (DuckDB) over a view named book_wide --------------------------------------

_DISTINCT_SALES = "(select distinct sale_id, book_id, sale_date, quantity, price from book_wide)"
_DISTINCT_BOOKS = "(select distinct book_id, title, genre, publish_date from book_wide)"

NORMALIZED_BOOKS_SQL = "select distinct book_id, title, genre, publish_date from book_wide"
NORMALIZED_AUTHORS_SQL = "select distinct author_id, author_name from book_wide"
NORMALIZED_SALES_SQL = (
    "select distinct sale_id, book_id, sale_date, quantity, price from book_wide")
SALES_BY_TITLE_SQL = f"""
select b.title, sum(s.quantity) as total_quantity, sum(s.quantity * s.price) as total_sales
from {_DISTINCT_SALES} s join {_DISTINCT_BOOKS} b on s.book_id = b.book_id
group by b.title"""
SALES_BY_AUTHOR_SQL = """
select author_name, sum(quantity) as total_quantity, sum(quantity * price) as total_sales
from book_wide group by author_name"""
SALES_BY_MONTH_SQL = f"""
select strftime(sale_date, '%Y-%m') as sale_month, sum(quantity) as total_quantity,
       sum(quantity * price) as total_sales
from {_DISTINCT_SALES} group by 1"""
TOP_TITLES_BY_REVENUE_SQL = f"""
select cast(row_number() over (order by total_sales desc, title) as int) as rank, title,
       total_sales
from ({SALES_BY_TITLE_SQL}) t where total_sales is not null
order by total_sales desc, title limit 20"""
AUTHOR_ID_TOTALS_SQL = """
select author_id, count(*) as sales, sum(quantity) as total_quantity,
       sum(quantity * price) as total_sales
from (select distinct author_id, sale_id, book_id, sale_date, quantity, price from book_wide)
group by author_id"""
AUTHOR_ID_NAME_TOTALS_SQL = """
with t as (
  select author_id, author_name, count(*) as sales, sum(quantity) as total_quantity,
         sum(quantity * price) as total_sales
  from (select distinct author_id, author_name, sale_id, book_id, sale_date, quantity, price
        from book_wide)
  group by 1, 2),
n as (select author_name, count(*) as ids_sharing_name
      from (select distinct author_id, author_name from book_wide) group by 1)
select t.*, n.ids_sharing_name
from t join n on t.author_name is not distinct from n.author_name"""
AUTHOR_RAW_VS_DISTINCT_SQL = """
with raw as (
  select author_name, coalesce(sum(quantity), 0) as raw_quantity,
         coalesce(sum(quantity * price), 0) as raw_sales, count(*) as n
  from book_wide group by author_name),
dist as (
  select author_name, coalesce(sum(quantity), 0) as distinct_quantity,
         coalesce(sum(quantity * price), 0) as distinct_sales, count(*) as n
  from (select distinct * from book_wide) group by author_name)
select r.author_name, r.raw_quantity, d.distinct_quantity, r.raw_sales, d.distinct_sales,
       r.n - d.n as extra_rows
from raw r join dist d on r.author_name is not distinct from d.author_name"""
CONFLICTING_ATTRIBUTES_SQL = """
select book_id, count(*) as versions, sum(n) as rows
from (select book_id, title, genre, publish_date, count(*) as n from book_wide
      where book_id is not null group by all)
group by book_id having count(*) > 1"""
REUSED_SALE_IDS_SQL = """
select sale_id, count(*) as versions, sum(n) as rows
from (select sale_id, book_id, sale_date, quantity, price, count(*) as n from book_wide
      where sale_id is not null group by all)
group by sale_id having count(*) > 1"""
MONTHLY_RUNNING_TOTALS_SQL = f"""
with m as (
  select strftime(sale_date, '%Y-%m') as sale_month, sum(quantity) as total_quantity,
         sum(quantity * price) as total_sales
  from {_DISTINCT_SALES} where sale_date is not null group by 1)
select sale_month, total_quantity, total_sales,
       sum(total_sales) over (order by sale_month rows between unbounded preceding and current row)
         as running_sales,
       total_sales - lag(total_sales) over (order by sale_month) as change_sales
from m"""
GENRE_YEAR_CUBE_SQL = """
select genre, cast(year(sale_date) as int) as year, grouping(genre) = 1 as genre_all,
       grouping(year(sale_date)) = 1 as year_all, sum(quantity) as total_quantity,
       sum(quantity * price) as total_sales
from book_wide group by cube (genre, year(sale_date))"""
GENRE_QUARTER_PIVOT_SQL = f"""
select g.genre,
       sum(case when quarter(s.sale_date) = 1 then s.quantity * s.price end) as q1_sales,
       sum(case when quarter(s.sale_date) = 2 then s.quantity * s.price end) as q2_sales,
       sum(case when quarter(s.sale_date) = 3 then s.quantity * s.price end) as q3_sales,
       sum(case when quarter(s.sale_date) = 4 then s.quantity * s.price end) as q4_sales
from {_DISTINCT_SALES} s
join (select distinct book_id, genre from book_wide where book_id is not null) g
  on s.book_id = g.book_id
group by g.genre"""
TOP_AUTHORS_PER_MONTH_SQL = """
select sale_month, cast(rank as int) as rank, author_name, total_sales from (
  select sale_month, author_name, total_sales,
         row_number() over (partition by sale_month order by total_sales desc, author_name)
           as rank
  from (select strftime(sale_date, '%Y-%m') as sale_month, author_name,
               sum(quantity * price) as total_sales
        from book_wide where sale_date is not null and author_name is not null group by 1, 2)
  where total_sales is not null)
where rank <= 3"""
NORMALIZE_AND_REPORT_SQL = " union all ".join(
    f"select '{name}' as table_name, count(*) as row_count from ({sql})"
    for name, sql in [("normalized_books", NORMALIZED_BOOKS_SQL),
                      ("normalized_authors", NORMALIZED_AUTHORS_SQL),
                      ("normalized_sales", NORMALIZED_SALES_SQL),
                      ("sales_by_book_title", SALES_BY_TITLE_SQL),
                      ("sales_by_author_name", SALES_BY_AUTHOR_SQL),
                      ("sales_by_month", SALES_BY_MONTH_SQL)])
ABC_CLASSES_SQL = f"""
with r as (select book_id, sum(quantity * price)::decimal(31,2) as revenue from {_DISTINCT_SALES}
           where book_id is not null group by 1 having revenue > 0),
c as (select *, row_number() over o as position, sum(revenue) over o as upto, sum(revenue) over () as total
      from r window o as (order by revenue desc, book_id rows between unbounded preceding and current row))
select position, book_id, revenue, upto::double / total::double as cumulative_share,
       case when 100 * (upto - revenue) < 80 * total then 'A' when 100 * (upto - revenue) < 95 * total then 'B' else 'C' end as class
from c"""
