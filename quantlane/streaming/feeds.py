"""Structured Streaming jobs over day-by-day feeds.

Sources are file streams (one or more files per day) with a declared schema. Every query keeps
its progress in a checkpoint folder, so a stopped job resumes without losing or repeating
input. Sinks are written from ``foreachBatch`` and replace whole days or batches, which makes a
replayed micro-batch harmless.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantlane.functions.columns import SECONDS_PER_DAY, day_key, epoch_day, utc_date
from quantlane.operators.market import SENTIMENT_COLUMNS, bar_features
from quantlane.operators.ranking import global_rank
from quantlane.sources.stored import days_of, path_exists, read_days, read_stored, replace_days, stored_days
from quantlane.sources.tables import SCHEMAS, schema_of


def read_feed(spark: SparkSession, path: str, table: str, files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of one declared table; ``path`` is a folder or glob of Parquet files."""
    reader = spark.readStream.schema(schema_of(table))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def run_available(query_builder: Callable[[], object]) -> None:
    """Start a query that processes everything available now, and wait for it."""
    q = query_builder()
    q.awaitTermination()
    err = q.exception()
    if err is not None:
        raise RuntimeError(str(err))


# -- daily sentiment ---------------------------------------------------------------------------

def day_sentiment(rows: DataFrame) -> DataFrame:
    """Relevance-weighted sentiment per UTC day (keyed at 22:00) and asset name, repeats counted once."""
    aggs = [F.count(F.lit(1)).alias("n_items")]
    for c in SENTIMENT_COLUMNS:
        ok = F.col("relevance").isNotNull() & F.col(c).isNotNull()
        aggs.append(F.sum(F.when(ok, F.col("relevance") * F.col(c))).alias(f"wx_{c}"))
        aggs.append(F.sum(F.when(ok, F.col("relevance"))).alias(f"w_{c}"))
    g = rows.dropDuplicates().withColumn("day_key", day_key("time")).groupBy("day_key", "assetName").agg(*aggs)
    return g.select(
        "day_key",
        "assetName",
        F.col("n_items").cast("bigint"),
        *[F.when(F.col(f"w_{c}") != 0, F.col(f"wx_{c}") / F.col(f"w_{c}")).cast("double").alias(c) for c in SENTIMENT_COLUMNS],
    )


def stream_daily_sentiment(
    spark: SparkSession, news_path: str, target: str, checkpoint: str,
    files_per_trigger: int | None = None, ended: bool = False,
) -> None:
    """Run the daily sentiment stream over what is available, into the table ``target``.

    A day is written once it is complete: when news of a later day has arrived, or at the end of the
    run if the feed has ``ended``. News that comes later still, by any time, reopens its day, which is
    then written anew. (A watermark would close days too, but drop such news.)

    Arrived rows are kept beside the checkpoint, and so is, for each batch, how far the feed has come and
    which days wait to be complete. Days go to the table under a number that grows with the batches;
    readers take each day from its highest one. So a batch that is run again after a stop changes nothing.
    """
    news = read_feed(spark, news_path, "news_items", files_per_trigger)
    arrived, waiting = f"{checkpoint}/arrived", f"{checkpoint}/waiting"

    def put(rows: DataFrame, path: str, number: int) -> None:
        writer = rows.withColumn("_batch", F.lit(number)).write.mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").partitionBy("_batch").parquet(path)

    def state(batch_id: int) -> tuple[int | None, set[int]]:
        """Newest second of the feed after a batch, and the days that wait: one for each calendar day at most."""
        path = f"{waiting}/_batch={batch_id}"
        rows = spark.read.parquet(path).collect() if path_exists(spark, path) else []
        return max((r.newest for r in rows), default=None), {r.day for r in rows if r.day is not None}

    def publish(days: set[int], number: int) -> None:
        if days:
            # The span reaches the files, whose rows are sorted; the set picks the days in it.
            span = [F.timestamp_seconds(F.lit(d * SECONDS_PER_DAY)) for d in (min(days), max(days) + 1)]
            rows = spark.read.parquet(arrived).drop("_batch").filter((F.col("time") >= span[0]) & (F.col("time") < span[1]))
            put(day_sentiment(rows.filter(epoch_day("time").isin(days))), target, number)

    def write(batch: DataFrame, batch_id: int) -> None:
        put(batch.repartitionByRange("time").sortWithinPartitions("time"), arrived, batch_id)
        touched = batch.filter("time IS NOT NULL").groupBy(epoch_day("time").alias("day")).agg(F.max(F.unix_seconds("time")).alias("newest")).collect()
        before, open_days = state(batch_id - 1)
        newest = max([r.newest for r in touched] + [before or 0])
        open_days |= {r.day for r in touched}
        complete = {d for d in open_days if newest >= (d + 1) * SECONDS_PER_DAY}
        publish(complete, 2 * batch_id)
        left = [(newest, d) for d in open_days - complete] or [(newest, None)]
        put(spark.createDataFrame(left, "newest bigint, day bigint"), waiting, batch_id)

    run_available(
        lambda: news.writeStream.foreachBatch(write)
        .option("checkpointLocation", f"{checkpoint}/state").trigger(availableNow=True).start()
    )
    if ended and path_exists(spark, waiting):
        last = spark.read.parquet(waiting).agg(F.max("_batch")).first()[0]
        publish(state(last)[1], 2 * last + 1)


def read_daily_sentiment(spark: SparkSession, target: str) -> DataFrame:
    """The latest state of every day that was complete."""
    schema = "day_key timestamp, assetName string, n_items bigint, " + ", ".join(f"{c} double" for c in SENTIMENT_COLUMNS)
    if not path_exists(spark, target):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(f"{schema}, _batch int").parquet(target)
    latest = rows.groupBy("day_key").agg(F.max("_batch").alias("_batch"))
    return rows.join(latest, ["day_key", "_batch"]).select("day_key", "assetName", "n_items", *SENTIMENT_COLUMNS)


# -- append-only asset dictionary --------------------------------------------------------------

def extend_dictionary(batch: DataFrame, dictionary: str, batch_id: int) -> None:
    """Give codes unseen before this batch the next free numbers, ordered by first day and
    code; the batch's rows are written under its own id, so a replay rewrites the same rows."""
    spark = batch.sparkSession
    if batch.isEmpty():
        return
    seen = batch.filter(F.col("assetCode").isNotNull()).groupBy("assetCode").agg(F.min("time").alias("first_seen"))
    start = 0
    if path_exists(spark, dictionary):
        known = spark.read.parquet(dictionary).filter(F.col("batch") < batch_id)
        seen = seen.join(known.select("assetCode"), "assetCode", "left_anti")
        top = known.agg(F.max("code_index")).first()[0]
        start = 0 if top is None else top + 1
    day = F.floor(F.unix_seconds("first_seen") / SECONDS_PER_DAY)
    ranked = global_rank(seen.withColumn("_d", day), ["_d", "assetCode"], out="_r").drop("_d")
    new = ranked.select("assetCode", (F.col("_r") - 1 + F.lit(start)).alias("code_index"), "first_seen")
    new.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("batch").parquet(dictionary)


def stream_asset_dictionary(spark: SparkSession, paths: dict[str, str], dictionary: str, checkpoint: str) -> None:
    """Number codes as days of market bars and template rows arrive."""
    feeds = [read_feed(spark, p, table).select("time", "assetCode") for table, p in paths.items()]
    stream = feeds[0]
    for f in feeds[1:]:
        stream = stream.unionByName(f)
    run_available(
        lambda: stream.writeStream.foreachBatch(lambda b, i: extend_dictionary(b, dictionary, i))
        .option("checkpointLocation", f"{checkpoint}/dictionary").trigger(availableNow=True).start()
    )


def read_dictionary(spark: SparkSession, dictionary: str) -> DataFrame:
    return spark.read.parquet(dictionary).select("assetCode", F.col("code_index").cast("bigint"), "first_seen")


# -- daily scoring -----------------------------------------------------------------------------

SCORING_FEEDS = ["prediction_template", "market_bars", "news_items"]


def score_days(
    template: DataFrame,
    market: DataFrame,
    news: DataFrame,
    dictionary: DataFrame,
    score: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """A confidence for each requested asset-day: the model's prediction from the day's bar and news,
    with the dictionary's asset numbers, or null for an asset without a bar."""
    requested = template.select("time", "assetCode").distinct()
    found = bar_features(market, news, dictionary.select("assetCode", F.col("code_index").alias("asset_index")))
    scored = score(found).select("time", "assetCode", F.col("prediction").alias("confidenceValue"))
    return requested.join(scored, ["time", "assetCode"], "left")


def stream_scoring(
    spark: SparkSession,
    paths: dict[str, str],
    since: str,
    dictionary_path: str,
    score: Callable[[DataFrame], DataFrame],
    predictions: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
) -> None:
    """Score template days as the feeds of templates, bars and news arrive, from ``since`` (UTC) on.

    ``paths`` has the folder or glob of each of ``SCORING_FEEDS``. What arrives is kept by day, beside the
    checkpoint. A batch may bring rows of any days and feeds: the days that it touches are scored, or
    scored again, as soon as their template is in, from these days' rows alone. So a late bar or story
    corrects its day, and the predictions end up the same however the feeds are cut into batches.

    New codes join the append-only dictionary before their day is scored. Predictions are stored by
    day, and a day scored again replaces only itself.
    """
    feeds = []
    for table in SCORING_FEEDS:
        rows = read_feed(spark, paths[table], table, files_per_trigger).filter(F.col("time") >= F.lit(f"{since} UTC").cast("timestamp"))
        feeds.append(rows.select(F.lit(table).alias("feed"), F.struct("*").alias(table)))
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), feeds)

    def handle(batch: DataFrame, batch_id: int) -> None:
        arrived = {t: batch.filter(F.col("feed") == t).select(f"{t}.*").withColumn("day", utc_date("time")) for t in SCORING_FEEDS}
        for table, rows in arrived.items():
            replace_days(rows.withColumn("_batch", F.lit(batch_id)), f"{checkpoint}/{table}", within=["_batch"])
        codes = arrived["market_bars"].select("time", "assetCode").unionByName(arrived["prediction_template"].select("time", "assetCode"))
        extend_dictionary(codes, dictionary_path, batch_id + 1)
        days = days_of(reduce(DataFrame.unionByName, [rows.select("day") for rows in arrived.values()]))
        # Days without a template yet are scored when it comes.
        days = stored_days(spark, f"{checkpoint}/prediction_template", days)
        if days:
            held = [read_days(spark, f"{checkpoint}/{t}", days, SCHEMAS[t]).drop("day", "_batch") for t in SCORING_FEEDS]
            scored = score_days(*held, read_dictionary(spark, dictionary_path), score)
            replace_days(scored.withColumn("day", utc_date("time")), predictions)

    run_available(
        lambda: together.writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{checkpoint}/scoring").trigger(availableNow=True).start()
    )


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    return read_stored(spark, path, "time timestamp, assetCode string, confidenceValue double")
