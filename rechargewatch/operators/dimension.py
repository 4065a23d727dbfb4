"""The province dimension: code-to-name pairs loaded from a messy text file.

Each line is stripped of surrounding white space and split on runs of white
space; token 1 is the code and token 2 the name, later tokens are ignored and
shorter lines are skipped.  Codes and names are compared exactly (case,
accents and Unicode form all matter).  Two codes may share a name -- reports
group by name, so they merge -- but one code with two names is an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rechargewatch.functions.text import space_tokens

UNKNOWN = "UNKNOWN"


def dimension_tokens(lines: DataFrame) -> DataFrame:
    """``line_no, province_code, province`` per line; nulls for short lines."""
    tokens = space_tokens(F.col("line"))
    usable = F.size(tokens) >= 2
    return lines.select(
        "line_no",
        F.when(usable, F.get(tokens, 0)).alias("province_code"),
        F.when(usable, F.get(tokens, 1)).alias("province"),
    )


def province_dimension(lines: DataFrame) -> DataFrame:
    """One row per code with its name; the job fails on a code with two names.

    The conflict check is part of the plan (``raise_error``), so it runs
    wherever the dimension is evaluated and nothing is collected to the
    driver.
    """
    pairs = dimension_tokens(lines).where(F.col("province_code").isNotNull())
    by_code = pairs.groupBy("province_code").agg(
        F.min("province").alias("first_name"), F.max("province").alias("last_name")
    )
    conflict = F.col("first_name") != F.col("last_name")
    message = F.concat(
        F.lit("province code "),
        F.col("province_code"),
        F.lit(" has two names: "),
        F.col("first_name"),
        F.lit(" and "),
        F.col("last_name"),
    )
    return by_code.select(
        "province_code",
        F.when(conflict, F.raise_error(message)).otherwise(F.col("first_name")).alias("province"),
    )


def province_dimension_audit(lines: DataFrame) -> DataFrame:
    """How each line was loaded: loaded, skipped_short, repeated or conflict.

    A line repeats an earlier line with the same code and name; it conflicts
    with an earlier line giving the same code another name.  Conflicts are
    reported here instead of failing.
    """
    tok = dimension_tokens(lines)
    same_pair = Window.partitionBy("province_code", "province")
    same_code = Window.partitionBy("province_code")
    first_pair = F.min("line_no").over(same_pair)
    first_code = F.min("line_no").over(same_code)
    status = (
        F.when(F.col("province_code").isNull(), F.lit("skipped_short"))
        .when(first_pair < F.col("line_no"), F.lit("repeated"))
        .when(first_code < F.col("line_no"), F.lit("conflict"))
        .otherwise(F.lit("loaded"))
    )
    return tok.select("line_no", "province_code", "province", status.alias("status"))


def province_name_collisions(dimension: DataFrame) -> DataFrame:
    """Names given to two or more codes, with the codes sorted as text."""
    return (
        dimension.groupBy("province")
        .agg(
            F.count(F.lit(1)).alias("code_count"),
            F.array_sort(F.collect_list("province_code")).alias("codes"),
        )
        .where(F.col("code_count") >= 2)
    )
