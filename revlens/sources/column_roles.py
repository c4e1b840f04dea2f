"""Which column of an upload holds revenue, units, dates and products, told by its values alone.

Headers such as ``F7`` or ``Wert`` say nothing, but the values do:

* *date*: most values are dates. Of several such columns, the earliest on average is the time of
  sale; others (created, updated) come later.
* *quantity*: nearly always whole numbers, and the smallest ones.
* *revenue*: the numbers that are left. Amounts are price times units and so come again and again;
  other figures about a customer or an order hardly do.
* *product*: names of a few words with more different ones than a region or a channel has. Codes
  (one word with digits) and notes (many words) are no names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.text import parse_revenue_date
from revlens.sources.csv_tables import money_value, null_token
from revlens.sources.staging import materialize

#: The most different values that a column of regions or channels has, other spellings included.
BREAKDOWN_VALUES = 30
NAME_WORDS = 6
TYPICAL_UNITS = 100


def profile(long: DataFrame) -> DataFrame:
    """One row per file and column about its non-null values: shares of each kind, typical size and number of different ones.

    All figures come from one aggregation that is combined before the shuffle; distinct values are counted by sketches.
    """
    text = null_token(F.col("value"))
    values = long.where(text.isNotNull()).select("file_id", "position", "value", parse_revenue_date(F.col("value")).alias("date"), money_value(F.col("value")).alias("number"))
    number, one_word = F.col("number"), ~F.trim("value").rlike(r"\s")

    def share(condition):
        return F.avg(F.coalesce(condition, F.lit(False)).cast("int"))

    return values.groupBy("file_id", "position").agg(
        F.count(F.lit(1)).alias("filled"),
        F.approx_count_distinct(F.lower(F.trim("value")), 0.02).alias("different"),
        share(F.col("date").isNotNull()).alias("dates"),
        F.avg(F.unix_seconds(F.col("date").cast("timestamp"))).alias("mean_date"),
        share(number.isNotNull()).alias("numbers"),
        F.try_divide(F.count(F.when(number == F.floor(number), 1)), F.count(number)).alias("whole"),
        F.avg(F.ln(F.nullif(F.abs(number), F.lit(0.0)))).alias("log_size"),
        share(one_word & F.col("value").rlike(r"\d")).alias("codes"),
        F.percentile_approx(F.size(F.split(F.trim("value"), r"\s+")), 0.5).alias("words"))


def match_roles(names: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every column in ``names`` (``file_id``, ``position``, ``column_name``) with its ``role``: each goes to one column of a file at most.

    A role that no column's values fit goes to none; such columns, and those without values, have null.
    """
    known = materialize(profiles, "column_profiles")  # one small row for each column of a file
    file = Window.partitionBy("file_id")

    def first(condition, *order):
        """Whether this column comes first by ``order`` among its file's columns that meet ``condition``."""
        best = F.min(F.when(condition, F.struct(*order, F.col("position")))).over(file)
        return F.coalesce(condition & (best["position"] == F.col("position")), F.lit(False))

    dated = F.col("dates") > 0.5
    number = ~dated & (F.col("numbers") > 0.5)
    units = number & (F.col("whole") >= 0.8) & (F.col("log_size") < F.ln(F.lit(TYPICAL_UNITS)))
    several = F.least(2 * F.sqrt("filled"), F.lit(BREAKDOWN_VALUES))
    name = ~dated & ~number & (F.col("codes") < 0.5) & (F.col("words") <= NAME_WORDS) & (F.col("different") > several)
    found = known.withColumns({"_date": first(dated, F.col("mean_date")), "_quantity": first(units, F.col("log_size")),
                               "_product": first(name, -F.col("different"))})
    found = found.withColumn("_revenue", first(number & ~F.col("_quantity"), F.try_divide("different", "filled")))
    role = F.coalesce(*(F.when(F.col(f"_{r}"), F.lit(r)) for r in ("date", "quantity", "revenue", "product")))
    return names.join(found.select("file_id", "position", role.alias("role")), ["file_id", "position"], "left") \
        .select("file_id", "position", "column_name", "role")
