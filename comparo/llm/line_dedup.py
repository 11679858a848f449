"""Boilerplate lines, found by how many of a site's pages carry them.

Every expression is Spark's own. Lines are counted by hash, so page texts are
never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comparo.functions.staging import stage

#: Boilerplate can be missing from most of a site's pages, but is on many more
#: than a line that recurs by chance.
RATIO = 0.05
#: Two pages that share a line can as well be versions of one page.
LEAST_PAGES = 3
#: Lines this short recur by chance, in program code for one: they are
#: boilerplate only on more than this share of the pages.
SHORT_LINE, SHORT_RATIO = 5, 0.5
#: One word with a mark that opens or goes on: ``else:``, ``return;``.
_CODE_WORD = r"^\s*\S*[:;{(\[,]\s*$"
_WHITE = " \t\n\r\f\v"


def _code(value: Column) -> Column:
    """128 bits that stand for a text."""
    return F.struct(F.xxhash64(value), F.xxhash64(value, F.lit(1)))


def _line_code(line: Column) -> Column:
    """White space around a line doesn't tell it from another."""
    return _code(F.btrim(line, F.lit(_WHITE)))


def boilerplate_lines(docs: DataFrame, site: Column, text: Column, ratio: float = RATIO, least_pages: int = LEAST_PAGES) -> DataFrame:
    """``(site, lines)``: the codes of each site's boilerplate lines.

    A line is boilerplate if it is on more than ``ratio`` of the site's pages
    and on ``least_pages`` at least. Pages with equal texts count as one, so
    that a much-copied page is not mistaken for boilerplate. At most
    ``1 / ratio`` times the lines of an average page can qualify on a site.
    Lines without letters structure a text and are never boilerplate: empty
    ones, rules, closing brackets. Nor are single words of program code.
    """
    pages = docs.select(F.coalesce(site, F.lit("")).alias("site"), _code(F.coalesce(text, F.lit(""))).alias("page"), text.alias("text"))
    # Copies of a page have the same lines, so `distinct` folds them as well.
    lines = pages.select("site", "page", F.explode(F.array_distinct(F.split("text", "\n"))).alias("line")).where(F.col("line").rlike(r"\p{L}") & ~F.col("line").rlike(_CODE_WORD))
    short = F.length(F.btrim("line", F.lit(_WHITE))) <= SHORT_LINE
    per_line = lines.select("site", "page", short.alias("short"), _line_code(F.col("line")).alias("line")).distinct()
    per_line = per_line.groupBy("site", "short", "line").agg(F.count(F.lit(1)).alias("with_line"))
    per_site = pages.select("site", "page").distinct().groupBy("site").agg(F.count(F.lit(1)).alias("all_pages"))
    often = per_line.where(F.col("with_line") >= least_pages).join(per_site, "site")
    often = often.where(F.col("with_line") > F.when(F.col("short"), max(ratio, SHORT_RATIO)).otherwise(ratio) * F.col("all_pages"))
    return often.groupBy("site").agg(F.collect_list("line").alias("lines"))


def drop_boilerplate(
    docs: DataFrame,
    site_column: str = "source",
    text_column: str = "text",
    ratio: float = RATIO,
    least_pages: int = LEAST_PAGES,
    dropped: str | None = None,
) -> DataFrame:
    """``docs`` with each text's boilerplate lines taken out; all rows and
    columns stay. With ``dropped``, a column of that name counts the lines
    taken out. Rows without a site form one site of their own; a null text
    stays null, and one of boilerplate only becomes empty.
    """
    # Column names of its own, so that those of `docs` can't clash.
    found = stage(boilerplate_lines(docs, F.col(site_column).cast("string"), F.col(text_column), ratio, least_pages), "boilerplate")
    found = found.select(F.col("site").alias("_boilerplate_site"), F.col("lines").alias("_boilerplate_lines"))
    joined = docs.join(found, F.coalesce(docs[site_column].cast("string"), F.lit("")) == F.col("_boilerplate_site"), "left")
    lines = F.split(joined[text_column], "\n")
    kept = F.filter(lines, lambda line: ~F.array_contains(F.col("_boilerplate_lines"), _line_code(line)))
    hit = F.col("_boilerplate_lines").isNotNull() & joined[text_column].isNotNull()
    columns = [
        F.when(hit, F.array_join(kept, "\n")).otherwise(F.col(c)).alias(c) if c == text_column else joined[c] for c in docs.columns
    ]
    if dropped:
        columns.append(F.when(hit, F.size(lines) - F.size(kept)).otherwise(0).alias(dropped))
    return joined.select(*columns)
