"""Column-expression helpers shared by the operators.

Rounding follows the half-even rule on the binary value of a double, the way
the reports were first produced: integers through ``bround`` and decimals
through a ``format_number`` pattern, which rounds the exact binary value.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN compares greater than any number in Spark; treat it as missing."""
    c = col(c)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def round_int(c: str | Column) -> Column:
    """Half-even rounding to a whole number, as a long."""
    return F.bround(col(c), 0).cast("long")


def round_dp(c: str | Column, digits: int) -> Column:
    """Half-even rounding of the binary value to ``digits`` decimals, as a double."""
    pattern = "0." + "0" * digits if digits > 0 else "0"
    return F.call_function("format_number", col(c), F.lit(pattern)).try_cast("double")


def signed_1dp(c: str | Column) -> Column:
    """Text such as ``+9.1`` or ``-0.5``."""
    return F.call_function("format_number", col(c), F.lit("+0.0;-0.0"))


def _quoted(word: str) -> str:
    """A regular expression that matches ``word`` literally."""
    return "\\Q" + word.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def contains_any(text: Column, words: Iterable[str]) -> Column:
    """True when ``text`` contains any of ``words``; false for null text.

    One regular expression of quoted alternatives scans the text once per
    call, so a long lexicon does not repeat the text expression per word.
    """
    words = list(words)
    if not words:
        return F.lit(False)
    return F.coalesce(text.rlike("|".join(_quoted(w) for w in words)), F.lit(False))


def labels_where(*pairs: tuple[Column, Column | str]) -> Column:
    """The labels whose condition holds, in the given order; empty when none
    does. A null condition or a null label adds nothing.

    Built as a ``concat`` of conditional one-element arrays rather than an
    array filter, so the expression stays inside generated code.
    """
    empty = F.array().cast("array<string>")
    parts = []
    for cond, label in pairs:
        if isinstance(label, str):
            parts.append(F.when(cond, F.array(F.lit(label))).otherwise(empty))
        else:
            parts.append(F.when(cond & label.isNotNull(), F.array(label)).otherwise(empty))
    return F.concat(*parts) if parts else empty


def lower_text(c: str | Column) -> Column:
    return F.lower(F.coalesce(col(c), F.lit("")))


def district_number(arr: str | Column) -> Column:
    """The integer of a district code's last two digits, or null."""
    tail = F.substring(col(arr), -2, 2)
    return F.when(tail.rlike("^[0-9]{2}$"), tail.cast("int"))


def district_name(arr: str | Column) -> Column:
    """English ordinal display name: ``Paris 1st`` .. ``Paris 20th``."""
    n = district_number(arr)
    suffix = (
        F.when((n % 100 >= 10) & (n % 100 <= 20), F.lit("th"))
        .when(n % 10 == 1, F.lit("st"))
        .when(n % 10 == 2, F.lit("nd"))
        .when(n % 10 == 3, F.lit("rd"))
        .otherwise(F.lit("th"))
    )
    return F.when(n.isNotNull(), F.concat(F.lit("Paris "), n.cast("string"), suffix))


def district_code_from_file(source_file: str | Column) -> Column:
    """The five-digit district code inside a registry file name, or null."""
    code = F.regexp_extract(col(source_file), r"(?<![0-9])([0-9]{5})(?![0-9])", 1)
    return F.when(code != "", code)


def year_from_file(source_file: str | Column) -> Column:
    year = F.regexp_extract(col(source_file), r"_([0-9]{4})\.csv$", 1)
    return F.when(year != "", year.cast("int"))


def scalar_struct(one_row):
    """A one-row DataFrame as a scalar struct column (a scalar subquery that
    runs once), so its values can be used on every row without a join."""
    return one_row.select(F.struct(*[F.col(c) for c in one_row.columns])).scalar()


def beside(one_row_a, one_row_b):
    """Two one-row DataFrames side by side as one row."""
    s = scalar_struct(one_row_b)
    return one_row_a.select("*", s.alias("_other")).select(
        *[F.col(c) for c in one_row_a.columns], *[F.col("_other")[c].alias(c) for c in one_row_b.columns]
    )
