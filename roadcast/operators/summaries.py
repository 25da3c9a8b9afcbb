"""Small stored summaries of the speed log, and forecasts from days of the same kind."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast.functions.timefmt import DAY_SECONDS, from_epoch

#: Size parameter of the sketches; quantiles are off by about 0.4% of the rows.
SKETCH_SIZE = 800
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
_SKETCHES = "road_id string, hour int, sketch binary, day date"


def write_speed_sketches(minutes: DataFrame, path: str) -> None:
    """Store one quantile sketch of ``avg_speed`` per road, day and hour of ``minutes`` (``road_id``, ``ts``, ``avg_speed``).

    Days are partitions: those of ``minutes`` are replaced, all others stay untouched.
    """
    rows = minutes.filter("avg_speed is not null").groupBy("road_id", F.to_date("ts").alias("day"), F.hour("ts").alias("hour"))
    (rows.agg(F.kll_sketch_agg_double("avg_speed", F.lit(SKETCH_SIZE)).alias("sketch")).hint("rebalance", "day")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))


def speed_quantiles(spark: SparkSession, path: str, first_day: str | None = None, last_day: str | None = None) -> DataFrame:
    """Number of minutes and approximate speed quantiles per road and hour of day, from the stored sketches of any span of days."""
    stored = spark.read.schema(_SKETCHES).parquet(path)
    for bound, inside in ((first_day, F.col("day") >= first_day), (last_day, F.col("day") <= last_day)):
        stored = stored if bound is None else stored.filter(inside)
    joined = stored.groupBy("road_id", "hour").agg(F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("s"))
    return joined.select("road_id", "hour", F.kll_sketch_get_n_double("s").alias("observations"),
                         *[F.kll_sketch_get_quantile_double("s", F.lit(q)).alias(name) for name, q in QUANTILES.items()])


def day_kind(day, calendar: dict[str, str]):
    """'workday' or 'rest': what ``calendar`` says of the date, else Monday to Friday are workdays."""
    kind = F.when(F.weekday(day) < 5, "workday").otherwise("rest")
    for date, other in calendar.items():
        kind = F.when(day == F.to_date(F.lit(date)), other).otherwise(kind)
    return kind


def calendar_forecast(speeds: DataFrame, now, calendar: dict[str, str], steps: int = 96, step: int = 900) -> DataFrame:
    """Forecast each road's next ``steps`` slots from its speeds at that time of day on days of the same kind.

    ``speeds`` has ``road_id``, ``slot`` and ``speed`` up to ``now`` (epoch seconds).  A time
    without such speeds takes those of any day, else all of the road's.  Each
    level's quantiles are computed once and found by equality joins.
    """
    time_of_day = (F.col("slot") % DAY_SECONDS).alias("time")
    known = speeds.select("road_id", "speed", time_of_day, day_kind(F.to_date(from_epoch(F.col("slot"))), calendar).alias("day_kind"))

    def stats(name: str, *keys: str) -> DataFrame:
        return known.groupBy("road_id", *keys).agg(F.struct(
            F.count("*").alias("samples"), F.percentile("speed", F.array(*map(F.lit, (0.1, 0.5, 0.9)))).alias("q")).alias(name))

    last = F.floor(now / step) * step
    slots = F.explode(F.sequence(last + step, last + steps * step, F.lit(step).cast("bigint")))
    ahead = known.select("road_id").distinct().select("road_id", slots.alias("slot")).select(
        "road_id", "slot", time_of_day, day_kind(F.to_date(from_epoch(F.col("slot"))), calendar).alias("day_kind"))
    found = (ahead.join(stats("same", "time", "day_kind"), ["road_id", "time", "day_kind"], "left")
             .join(stats("any", "time"), ["road_id", "time"], "left").join(stats("every"), "road_id")
             .withColumn("s", F.coalesce("same", "any", "every")))
    return found.select("road_id", from_epoch(F.col("slot").cast("long")).alias("predict_time"), "day_kind", "s.samples",
                        F.col("s.q")[1].alias("pred_speed"), F.col("s.q")[0].alias("lower_ci"), F.col("s.q")[2].alias("upper_ci"))

