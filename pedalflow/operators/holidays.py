"""Generate England's public holiday calendar from rules and flag holiday dates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.functions.dates import format_date, easter_sunday, is_weekend
from pedalflow.runtime import broadcast_if_small

# Official exceptions to the rules since 1995: moved holidays (usual date -> observed date), then one-off holidays.
MOVED_HOLIDAYS = {
    "1995-05-01": "1995-05-08",
    "2002-05-27": "2002-06-04",
    "2012-05-28": "2012-06-04",
    "2020-05-04": "2020-05-08",
    "2022-05-30": "2022-06-02",
}
EXTRA_HOLIDAYS = [
    "1999-12-31",
    "2002-06-03",
    "2011-04-29",
    "2012-06-05",
    "2022-06-03",
    "2022-09-19",
    "2023-05-08",
]


def generate_rule_based_holidays(years: DataFrame) -> DataFrame:
    """Generate ``holiday_date``, ``holiday`` and ``is_substitute`` rows for each value of the ``year`` column.

    A fixed-date holiday on a weekend is kept, and the next non-holiday weekday is added as a substitute.
    Christmas Day and Boxing Day are consecutive, so their substitutes always fall two days later.
    """

    def make_date_in_year(month: int, day_of_month: int) -> Column:
        return F.make_date("year", F.lit(month), F.lit(day_of_month))

    new_year = make_date_in_year(1, 1)
    christmas = make_date_in_year(12, 25)
    boxing_day = make_date_in_year(12, 26)
    regular_holidays = [
        new_year,
        F.date_sub("easter", 2),
        F.date_add("easter", 1),
        F.next_day(make_date_in_year(4, 30), "Monday"),
        F.next_day(make_date_in_year(5, 24), "Monday"),
        F.next_day(make_date_in_year(8, 24), "Monday"),
        christmas,
        boxing_day,
    ]
    substitute_days = [
        F.when(is_weekend(new_year), F.next_day(new_year, "Monday")),
        F.when(is_weekend(christmas), F.date_add(christmas, 2)),
        F.when(is_weekend(boxing_day), F.date_add(boxing_day, 2)),
    ]
    is_substitute = F.col("rule") >= len(regular_holidays)
    return (
        years.withColumn("easter", easter_sunday("year"))
        .select(
            F.posexplode(F.array(*regular_holidays, *substitute_days)).alias(
                "rule", "holiday_date"
            )
        )
        .filter("holiday_date IS NOT NULL")
        .select(
            "holiday_date",
            F.lit(1).alias("holiday"),
            is_substitute.alias("is_substitute"),
        )
    )


def generate_official_holidays(years: DataFrame) -> DataFrame:
    """Generate each ``holiday_date`` in the given years from the rules, applying moved and one-off holidays."""
    adjusted_holidays = (
        generate_rule_based_holidays(years)
        .select(format_date("holiday_date").alias("day"))
        .replace(MOVED_HOLIDAYS)
    )
    extra_days = F.filter(
        F.lit(EXTRA_HOLIDAYS), lambda day: F.year(day) == F.col("year")
    )
    return adjusted_holidays.union(years.select(F.explode(extra_days))).select(
        F.to_date("day").alias("holiday_date")
    )


def england_holidays(
    spark: SparkSession, first_year: int = 1995, last_year: int = 2100
) -> DataFrame:
    """Return the holiday calendar for an inclusive range of years, for callers that do not supply their own."""
    years = spark.range(first_year, last_year + 1, numPartitions=1).selectExpr(
        "int(id) AS year"
    )
    return generate_official_holidays(years)


def extend_calendar(holidays: DataFrame, years: int = 10) -> DataFrame:
    """Generate rule-based holidays for the given number of years after the last year in ``holidays``."""
    last_year = F.year(F.max("holiday_date"))
    next_years = holidays.agg(
        F.sequence(last_year + 1, last_year + years, F.lit(1)).alias("years")
    )
    return generate_rule_based_holidays(
        next_years.select(F.explode("years").alias("year"))
    )


def holiday_flags(holidays: DataFrame) -> DataFrame:
    """Return one row per holiday date ``ds`` with ``holiday`` = 1."""
    return holidays.selectExpr("holiday_date AS ds", "1 AS holiday").distinct()


def flag_holidays(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Set ``holiday`` to 1 on rows whose ``ds`` is in the calendar and to 0 on all others."""
    flagged = df.drop("holiday").join(
        broadcast_if_small(holiday_flags(holidays)), "ds", "left"
    )
    return flagged.fillna(0, ["holiday"])
