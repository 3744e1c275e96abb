"""Words and emoji in rider feedback, ranked per month.

Spark has no functions for user-perceived characters or Unicode case folding, so a
small Arrow-fed function counts the terms of each text.  Everything after that is
plain aggregation.
"""

from __future__ import annotations

from collections import Counter

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from dockyard.jobs.common import read_feed
from dockyard.operators.latest import latest_versions

# An emoji with all that joins it (skin tone, joined figures, flag pairs), or a run of
# letters, combining marks and digits.  Some letters, such as the information sign, are emoji.
TERM = regex.compile(
    r"(?=[\p{Extended_Pictographic}\p{Regional_Indicator}])\X|[[\p{L}\p{M}\p{Nd}]--\p{Extended_Pictographic}]+",
    regex.VERSION1,
)


def terms(text: str) -> list[str]:
    """The words and emoji of a text in order, case-folded."""
    return [term.casefold() for term in TERM.findall(text)]


@F.pandas_udf(ArrayType(StructType().add("term", StringType()).add("uses", LongType())))
def term_uses(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: [{"term": t, "uses": n} for t, n in Counter(terms(text)).items()])


def feedback_terms_of(trips: DataFrame) -> DataFrame:
    """(month, term, n_uses, n_trips, term_rank) over trip records, each trip in its latest version.

    The rank is 1 plus the number of the month's terms used more often.  It comes from the
    number of terms per use count, so a month's vocabulary is never sorted in one task.
    """
    latest = latest_versions(trips.select("trip_id", "recorded_at", "start_time", "feedback"), "trip_id", "recorded_at")
    month = F.trunc(F.to_date("start_time"), "month").alias("month")
    counted = (
        latest.where(F.col("feedback").isNotNull())
        .select(month, F.inline(term_uses("feedback")))
        .groupBy("month", "term").agg(F.sum("uses").alias("n_uses"), F.count(F.lit(1)).alias("n_trips"))
    )
    more = Window.partitionBy("month").orderBy(F.desc("n_uses")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counted.groupBy("month", "n_uses").agg(F.count(F.lit(1)).alias("n_terms")).select(
        "month", "n_uses", (F.lit(1) + F.coalesce(F.sum("n_terms").over(more), F.lit(0))).cast("bigint").alias("term_rank")
    )
    return counted.join(ranks, ["month", "n_uses"]).select("month", "term", "n_uses", "n_trips", "term_rank")


def trip_feedback_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month, every word and emoji of rider feedback with its uses, trips and rank."""
    return feedback_terms_of(read_feed(spark, source_dir, "trips"))
