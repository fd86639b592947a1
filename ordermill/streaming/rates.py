"""Look up each missing exchange rate for streamed orders in the rate feed, once per date and currency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from ordermill.operators.rates import (
    RATE_KEYS,
    normalize_rate_feed,
    select_foreign_currency_headers,
)
from ordermill.streaming.journal import append_available

# Most incoming orders share today's date and one currency, so deduplicate on a salted key first to reduce skew.
NUM_SALTS = 64


def request_missing_rates(
    stream: DataFrame, stored_rates: DataFrame, feed: DataFrame, root: str
) -> DataFrame:
    """Append each new date and currency lacking a rate, joined to the feed, to the table in `root`; return that table.

    Keys already seen are kept in Spark's state store and survive a restart. There is no watermark, since late
    orders also need rates; the state is bounded by the number of dates and currencies.
    """
    salt = pmod(xxhash64("file_name", "row_no"), lit(NUM_SALTS))
    new_keys = (
        select_foreign_currency_headers(stream)
        .select(*RATE_KEYS, salt.alias("salt"))
        .dropDuplicates([*RATE_KEYS, "salt"])
        .drop("salt")
        .dropDuplicates(RATE_KEYS)
    )
    missing_keys = new_keys.join(
        stored_rates.filter(col("currency_rate").isNotNull()), RATE_KEYS, "left_anti"
    )
    requests_df = missing_keys.join(normalize_rate_feed(feed), RATE_KEYS, "left")
    return append_available(requests_df, f"{root}/requests", f"{root}/progress")


def create_small_state_session(spark: SparkSession) -> SparkSession:
    """Clone the session for a stream with little state, capping shuffle partitions at one per core.

    A new stream keeps one state store per shuffle partition and commits each in every micro-batch, however small.
    """
    session = spark.newSession()
    partitions_key = "spark.sql.shuffle.partitions"
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set(
        partitions_key,
        min(int(spark.conf.get(partitions_key)), spark.sparkContext.defaultParallelism),
    )
    return session
