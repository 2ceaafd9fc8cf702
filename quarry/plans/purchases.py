"""Purchase lines (``customer_id,product_id,amount``, headerless CSV)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.parse import SIGNED_INT, int_or_null, piece, split_trimmed
from quarry.session import read_table

#: Money is summed exactly as a decimal with twelve fraction digits; what an amount has beyond it is summed apart.
AMOUNT_TYPE = "decimal(38,12)"
AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"


def purchase_fields(lines: DataFrame) -> DataFrame:
    """``lines`` with typed ids, the amount's ``text`` and whether the line is ``usable``.

    Usable lines have exactly three comma pieces, trimmed; integer ids
    (leading zeros allowed) and a decimal amount with an optional minus sign.
    """
    pieces = split_trimmed(F.col("line"), ",")
    amount = piece(pieces, 3)
    parsed = lines.select(
        "*", F.size(pieces).alias("n"),
        int_or_null(piece(pieces, 1), SIGNED_INT, "bigint").alias("customer_id"),
        int_or_null(piece(pieces, 2), SIGNED_INT, "bigint").alias("product_id"),
        F.when(amount.rlike(AMOUNT_PATTERN), amount).alias("text"))
    return parsed.withColumn("usable", (F.col("n") == 3) & F.col("customer_id").isNotNull() & F.col("product_id").isNotNull()
                             & F.col("text").isNotNull())


def purchases(lines: DataFrame) -> DataFrame:
    """Usable purchase lines as ``(customer_id, product_id, amount, beyond)``.

    An amount is the exact ``amount`` plus what is ``beyond`` its type.
    """
    usable = purchase_fields(lines.select("line")).where("usable")
    fits = F.length(F.regexp_extract("text", r"^-?0*([0-9]*)", 1)) <= 26
    main = F.when(fits, F.regexp_extract("text", r"^(-?[0-9]+(\.[0-9]{1,12})?)", 1).try_cast(AMOUNT_TYPE))
    # Digits after the twelfth fraction digit, or all of an amount too large for the type.
    fine = F.regexp_extract("text", r"\.[0-9]{12}([0-9]+)", 1)
    sign = F.when(F.col("text").startswith("-"), "-").otherwise("")
    rest = F.when(~fits, F.col("text")).when(fine != "", F.concat(sign, F.lit("0.000000000000"), fine))
    return usable.select("customer_id", "product_id", F.coalesce(main, F.lit(0)).cast(AMOUNT_TYPE).alias("amount"),
                         F.coalesce(rest.try_cast("double"), F.lit(0.0)).alias("beyond"))


def spend_per_customer(lines: DataFrame) -> DataFrame:
    """Exact total per customer; the sum is partial per partition, so a customer
    holding a large share of lines does not create a hot task.

    Billions and what is below them are summed apart, so that no number of
    large amounts exceeds the type of a sum.
    """
    parts = purchases(lines).select("customer_id", "beyond", F.expr("amount div 1000000000").cast("decimal(20,0)").alias("billions"),
                                    F.expr("amount % 1000000000").cast("decimal(21,12)").alias("rest"))
    total = F.sum("billions").cast("double") * 1e9 + F.sum("rest").cast("double") + F.sum("beyond")
    return parts.groupBy("customer_id").agg(total.alias("total"))


def customer_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total spent per customer, smallest total first (ties by customer id)."""
    return spend_per_customer(read_table(spark, base_dir, "purchase_lines")).orderBy("total", "customer_id")


CUSTOMER_SPEND_SQL = r"""
WITH p AS (SELECT list_transform(string_split(line, ','), lambda x: trim(x)) AS s FROM purchase_lines)
SELECT CAST(s[1] AS BIGINT) AS customer_id, CAST(sum(CAST(s[3] AS DECIMAL(38,12))) AS DOUBLE) AS total
FROM p
WHERE len(s) = 3 AND regexp_matches(s[1], '^-?[0-9]+$') AND regexp_matches(s[2], '^-?[0-9]+$')
  AND regexp_matches(s[3], '^-?[0-9]+(\.[0-9]+)?$')
GROUP BY 1 ORDER BY total, customer_id
"""
