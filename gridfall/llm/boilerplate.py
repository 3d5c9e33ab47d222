"""Per-site line deduplication: remove boilerplate lines that occur on many of a site's pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridfall.operators.joins import lookup_join
from gridfall.operators.lineage import save_table, with_columns_evaluated_once

PAGE_RATIO_THRESHOLD = 0.02
MIN_PAGES = 3


def extract_host(url: Column | str) -> Column:
    """Extract a URL's lowercase host for use as the site key, or null if it has none."""
    return F.lower(F.try_parse_url(url, F.lit("HOST")))


def find_boilerplate_lines(
    pages: DataFrame,
    site: Column | str = "source",
    ratio: float = PAGE_RATIO_THRESHOLD,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Return the (`site`, `line_hash`) pairs for which `pages / site_pages` exceeds `ratio`.

    A line must also occur on at least `min_pages` pages, or every line of a small site would match.
    """
    pages = pages.select(site, "text").toDF("site", "text")
    hashes = F.array_distinct(F.transform(F.split("text", "\n"), _line_hash))
    lines = pages.select("site", F.explode(hashes).alias("line_hash"))
    counts = (
        lines.where(F.col("line_hash") != _line_hash(F.lit("")))
        .groupBy("site", "line_hash")
        .agg(F.count("*").alias("pages"))
        .where(F.col("pages") >= min_pages)
    )
    totals = pages.groupBy("site").agg(F.count("*").alias("site_pages"))
    return lookup_join(counts, totals, ["site"]).where(
        F.col("pages") / F.col("site_pages") > ratio
    )


def drop_boilerplate(
    pages: DataFrame,
    site: Column | str = "source",
    ratio: float = PAGE_RATIO_THRESHOLD,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Remove `find_boilerplate_lines` matches from `text` and count them in `dropped_lines`.

    Text is split on line feeds, and lines are compared after trimming spaces, tabs and carriage
    returns. Blank lines and lines exactly at `ratio` are kept, and all remaining lines keep their
    order and content. Every row counts as a page and is returned, including duplicates. Null text
    stays null, and text that is all boilerplate becomes empty. Null sites are grouped together.
    Other columns are preserved, except an existing `dropped_lines`. Empty input returns no rows.

    Regardless of page count, a site has fewer boilerplate lines than its mean lines per page
    divided by `ratio`, so its list is small enough to join to every page. Texts are shuffled only
    if the lists of all sites are too large for Spark to broadcast.
    """
    boilerplate = find_boilerplate_lines(pages, site, ratio, min_pages)
    site_hashes = boilerplate.groupBy("site").agg(
        F.collect_list("line_hash").alias("site_lines")
    )
    # Alias input columns by position to avoid name collisions with the intermediate columns.
    pages = pages.drop("dropped_lines")
    aliases = [
        name if name == "text" else f"column_{i}"
        for i, name in enumerate(pages.columns)
    ]
    df = pages.select(site, "*").toDF("site", *aliases)
    df = lookup_join(df, save_table(site_hashes, "boilerplate"), ["site"], "left")

    df = with_columns_evaluated_once(df, lines=F.split("text", "\n"))
    matched_hashes = F.array_intersect(F.transform("lines", _line_hash), "site_lines")
    df = with_columns_evaluated_once(df, hits=F.coalesce(matched_hashes, F.array()))
    df = with_columns_evaluated_once(df, buckets=_bucket_hashes(F.col("hits")))
    df = with_columns_evaluated_once(
        df, kept=F.filter("lines", lambda line: ~_in_buckets(line))
    )

    num_dropped = F.coalesce(
        F.array_size("lines") - F.array_size("kept"), F.lit(0)
    ).cast("long")
    cleaned = df.withColumn("text", F.array_join("kept", "\n"))
    return cleaned.select(*aliases, num_dropped).toDF(*pages.columns, "dropped_lines")


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(" \t\r")))


def _bucket_hashes(hashes: Column) -> Column:
    """Bucket hashes to speed up lookups on very long pages, since Spark scans arrays linearly."""
    num_buckets = F.floor(F.sqrt(F.array_size(hashes))) + 1
    return F.transform(
        F.sequence(F.lit(0), num_buckets - 1),
        lambda bucket: F.filter(
            hashes, lambda value: F.pmod(value, num_buckets) == bucket
        ),
    )


def _in_buckets(line: Column) -> Column:
    bucket = F.pmod(_line_hash(line), F.array_size("buckets")).cast("int")
    return F.array_contains(F.get("buckets", bucket), _line_hash(line))
