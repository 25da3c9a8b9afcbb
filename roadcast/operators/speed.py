"""Validation, speed imputation and the per-road, per-minute speed aggregate.

The aggregate is a plain ``groupBy`` so Spark runs a partial (map-side)
aggregation before the shuffle; its key includes the minute, so even a road
holding a third of all records spreads over many reducers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadcast.functions.imputation import ESTIMATE_RULES, SPEED_MAX, SPEED_MIN, final_speed_and_source, raw_speed
from roadcast.functions.numeric import congestion_index
from roadcast.functions.schemas import MINUTE_KEYS
from roadcast.functions.timefmt import MINUTE_FORMAT, parse_exact

ESTIMATE_LABELS = [r[0] for r in ESTIMATE_RULES]

# Record fields read by validation, imputation and the minute aggregate.
SPEED_FIELDS = ["road_id", "road_name", "dt", "collect_time", "speed", "section_status", "overall_status",
                "overall_status_desc", "free_flow_speed", "city", "district"]


def speed_validate(records: DataFrame, lo: float = SPEED_MIN, hi: float = SPEED_MAX,
                   keep_record: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Records with road, name, day and an exactly parseable collection time.

    ``collect_ts`` is the parsed time; ``raw_speed`` is the speed when it lies
    within [lo, hi], else null.  With ``keep_record`` the decoded fields needed
    downstream travel along, so imputation needs no join back; ``keep`` names more.
    """
    ts = parse_exact(F.col("collect_time"))
    ok = (F.col("road_id").isNotNull() & F.col("road_name").isNotNull() & F.col("dt").isNotNull()
          & ts.isNotNull())
    base = [F.col("msg_id"), F.col("road_id"), F.col("road_name"), ts.alias("collect_ts"),
            raw_speed(F.col("speed"), lo, hi).alias("raw_speed")]
    extra = ([F.col(c) for c in ("dt", "city", "district", "section_status", "overall_status",
                                 "overall_status_desc", "free_flow_speed")] if keep_record else [])
    return records.filter(ok).select(*base, *extra, *keep)


def with_final_speed(validated: DataFrame, lo: float = SPEED_MIN, hi: float = SPEED_MAX) -> DataFrame:
    """Add ``final_speed`` and ``speed_source``; both null where no rule holds or the result is out of range."""
    speed, source = final_speed_and_source(
        F.col("raw_speed"), F.col("section_status"), F.col("overall_status"),
        F.col("overall_status_desc"), F.col("free_flow_speed"))
    in_range = speed.between(lo, hi)
    return (validated.withColumn("final_speed", F.when(in_range, speed))
            .withColumn("speed_source", F.when(in_range, source)))


def speed_impute(records: DataFrame, lo: float = SPEED_MIN, hi: float = SPEED_MAX) -> DataFrame:
    """Final speed and the rule that produced it, for every validated record that keeps one."""
    rated = with_final_speed(speed_validate(records, lo, hi, keep_record=True), lo, hi)
    return rated.filter(F.col("final_speed").isNotNull()).select("msg_id", "final_speed", "speed_source")


def imputed_records(records: DataFrame, lo: float = SPEED_MIN, hi: float = SPEED_MAX, keep: tuple[str, ...] = ()) -> DataFrame:
    """Validated records with their final speed, minute bucket, grouping keys and ``keep``; dropped rows removed."""
    rated = with_final_speed(speed_validate(records, lo, hi, keep_record=True, keep=keep), lo, hi)
    return (rated.filter(F.col("final_speed").isNotNull())
            .withColumn("minute_bucket", F.date_format(F.date_trunc("minute", F.col("collect_ts")), MINUTE_FORMAT)))


def aggregate_minutes(imputed: DataFrame) -> DataFrame:
    """Mean final speed and record counts per road and minute; null keys group together."""
    return imputed.groupBy(*MINUTE_KEYS).agg(
        F.avg("final_speed").alias("avg_speed"),
        F.count(F.lit(1)).alias("record_count"),
        F.count_if(F.col("speed_source") == "api").alias("api_count"),
        F.count_if(F.col("speed_source") != "api").alias("estimated_count"),
    )


def minute_speed(records: DataFrame, lo: float = SPEED_MIN, hi: float = SPEED_MAX) -> DataFrame:
    """Per-road, per-minute average speed with counts of measured and estimated records."""
    return aggregate_minutes(imputed_records(records, lo, hi))


def imputation_mix(records: DataFrame, lo: float = SPEED_MIN, hi: float = SPEED_MAX) -> DataFrame:
    """Per road and day: validated records measured, estimated by each rule, or dropped."""
    rated = with_final_speed(speed_validate(records, lo, hi, keep_record=True), lo, hi)
    counts = [F.count_if(F.col("speed_source") == lbl).alias(lbl) for lbl in ["api", *ESTIMATE_LABELS]]
    return rated.groupBy("road_id", "dt").agg(*counts, F.count_if(F.col("speed_source").isNull()).alias("dropped"))


def traffic_rejects(messages: DataFrame, lo: float = SPEED_MIN, hi: float = SPEED_MAX) -> DataFrame:
    """Every traffic message with the first validation step it fails, or 'ok'.

    A message is 'malformed' exactly when its text is not a complete JSON
    object, which the record parse already tells, so the text is parsed once.
    """
    from pyspark.sql.types import StructType

    from roadcast.functions.json import with_parsed
    from roadcast.functions.schemas import TRAFFIC_RECORD

    schema = StructType([f for f in TRAFFIC_RECORD.fields if f.name in SPEED_FIELDS])
    rec = with_parsed(messages.select("msg_id", "value"), F.col("value").cast("string"), schema, "_m")

    def m(name: str):
        return F.col(f"_m.{name}")

    ts = parse_exact(m("collect_time"))
    speed, _ = final_speed_and_source(
        raw_speed(m("speed"), lo, hi), m("section_status"), m("overall_status"), m("overall_status_desc"),
        m("free_flow_speed"))
    reason = (F.when(F.col("_m").isNull(), "malformed")
              .when(m("road_id").isNull() | m("road_name").isNull() | m("dt").isNull(), "missing_field")
              .when(ts.isNull(), "bad_time")
              .when(~F.coalesce(speed.between(lo, hi), F.lit(False)), "no_speed")
              .otherwise("ok"))
    return rec.select("msg_id", reason.alias("reason"))


def traffic_reject_report(messages: DataFrame, lo: float = SPEED_MIN, hi: float = SPEED_MAX) -> DataFrame:
    """Message counts by the first validation step they fail."""
    return traffic_rejects(messages, lo, hi).groupBy("reason").agg(F.count(F.lit(1)).alias("messages"))


def current_congestion(history: DataFrame, catalog_ff: DataFrame) -> DataFrame:
    """Each road's latest observed minute speed and its congestion index against catalog free flow.

    ``history`` is speed history (road_id, ts, avg_speed); ``catalog_ff`` has
    one ``catalog_free_flow`` per road.  Per-(road, ts) means are computed
    first, so the per-road step sees at most one row per minute.
    """
    per_ts = (history.filter(F.col("avg_speed").isNotNull() & F.col("road_id").isNotNull())
              .groupBy("road_id", "ts").agg(F.avg("avg_speed").alias("speed")))
    latest = per_ts.groupBy("road_id").agg(F.max_by(F.struct("ts", "speed"), "ts").alias("_l"))
    out = latest.select("road_id", "_l.ts", "_l.speed").join(catalog_ff, "road_id", "left")
    return out.select("road_id", "ts", "speed", F.col("catalog_free_flow").alias("free_flow_speed"),
                      congestion_index(F.col("speed"), F.col("catalog_free_flow")).alias("congestion_index"))
