"""Radio network analytics: hub-to-device connectivity, signal strength and delivery latency."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.execution import materialize
from millrace.functions import nodes
from millrace.functions.layouts import NODE
from millrace.functions.times import DAY, HOUR, micros_between, period_start, utc_date
from millrace.operators.components import find_connected_components
from millrace.operators.devices import HUB_IP_MEMBER, sightings, with_sensor_columns
from millrace.operators.hot_keys import with_group_aggregates
from millrace.operators.messages import LOG_ORDER, parse_messages
from millrace.operators.sequences import find_runs_by_order
from millrace.operators.series import QUANTILE_ACCURACY

# 2^14 registers give a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14


def _filter_known_hubs(hub_messages: DataFrame) -> DataFrame:
    return hub_messages.filter("msg_key IS NOT NULL")


def build_ip_history(hub_messages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each hub's IP address. The current version has a null ``valid_to``."""
    ip = F.col("data")[HUB_IP_MEMBER]
    reports_df = (
        parse_messages(_filter_known_hubs(hub_messages), data={HUB_IP_MEMBER: NODE})
        .filter(nodes.is_string(ip))
        .select("sender", *LOG_ORDER, nodes.content(ip).alias("ip"))
        .distinct()
        .withColumn("messages", F.lit(1))
    )
    return find_runs_by_order(
        reports_df, ["sender"], LOG_ORDER, "ip", {"messages": F.sum}
    ).selectExpr(
        "sender",
        "run_no AS version_no",
        "ip",
        "start.msg_timestamp AS valid_from",
        "next_start.msg_timestamp AS valid_to",
        "messages",
    )


def find_strongest_hubs(hub_messages: DataFrame) -> DataFrame:
    """Find the hub with the highest mean RSSI per device and day, and its margin over the runner-up."""
    device_day_key = ["address", "msg_day"]
    sightings_df = (
        with_sensor_columns(sightings(_filter_known_hubs(hub_messages)), "rssi")
        .filter("rssi IS NOT NULL")
        .select(*LOG_ORDER, "member_name", "address", "sender", "rssi")
        .distinct()
    )
    link_stats_df = materialize(
        sightings_df.groupBy(
            "address", utc_date(F.col("msg_timestamp")).alias("msg_day"), "sender"
        ).agg(
            F.count("*").alias("sightings"),
            F.expr("sum(rssi) / count(*)").alias("mean_rssi"),
        )
    )
    # Spark applies the row number limit before the shuffle, so each task emits at most two hubs per device and day.
    rank = F.row_number().over(
        Window.partitionBy(device_day_key).orderBy(F.desc("mean_rssi"), "sender")
    )
    best_hubs_df = (
        link_stats_df.withColumn("rank", rank)
        .filter("rank <= 2")
        .groupBy(device_day_key)
        .agg(
            F.min_by("sender", "rank").alias("best_hub"),
            F.max("mean_rssi").alias("best_rssi"),
            F.expr("max(mean_rssi) - max(mean_rssi) FILTER (WHERE rank = 2)").alias(
                "margin"
            ),
        )
    )
    totals_df = link_stats_df.groupBy(device_day_key).agg(
        F.sum("sightings").alias("sightings"), F.count("*").alias("hubs")
    )
    return totals_df.join(best_hubs_df, device_day_key)


def estimate_active_devices(hub_messages: DataFrame) -> DataFrame:
    """Count sightings and estimate distinct devices per hour, per day and overall, using hourly HLL sketches."""
    sightings_df = (
        sightings(hub_messages).select(*LOG_ORDER, "member_name", "address").distinct()
    )
    hourly_df = sightings_df.groupBy(
        period_start(F.col("msg_timestamp"), HOUR).alias("hour")
    ).agg(
        F.count("*").alias("sightings"),
        F.hll_sketch_agg("address", _HLL_LG_CONFIG_K).alias("sketch"),
    )
    periods_df = hourly_df.withColumn(
        "day", period_start(F.col("hour"), DAY)
    ).selectExpr(
        "*", "stack(3, 'hour', hour, 'day', day, 'all', NULL) AS (grain, period)"
    )
    rollup_df = periods_df.groupBy("grain", "period").agg(
        F.coalesce("period", F.min("day")).alias("period_start"),
        F.sum("sightings").alias("sightings"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("devices"),
    )
    return rollup_df.drop("period")


def estimate_delivery_delays(hub_messages: DataFrame) -> DataFrame:
    """Compute hourly approximate percentiles and the exact maximum of the delay from reading to message time."""
    samples_df = (
        with_sensor_columns(sightings(hub_messages), "reading_time")
        .filter("reading_time IS NOT NULL")
        .select(*LOG_ORDER, "member_no", "reading_time")
        .distinct()
    )
    delay = micros_between("reading_time", "msg_timestamp")
    estimates = F.percentile_approx(delay, [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    # Clamp the estimates: the sketch stores doubles, which can round centuries-long delays past the true min or max.
    quantiles = [
        F.least(F.greatest(estimates[i], F.min(delay)), F.max(delay)) for i in range(3)
    ]
    return samples_df.groupBy(
        period_start(F.col("msg_timestamp"), HOUR).alias("hour_start")
    ).agg(
        F.count("*").alias("samples"),
        F.max(delay).alias("max_us"),
        *[
            quantile.alias(name)
            for quantile, name in zip(quantiles, ["p50_us", "p95_us", "p99_us"])
        ],
    )


def assign_hub_zones(hub_messages: DataFrame) -> DataFrame:
    """Group hubs into zones, the connected components formed by shared devices. The lowest hub ID is the zone ID."""
    device_hubs_df = materialize(
        sightings(_filter_known_hubs(hub_messages))
        .select("address", "sender")
        .distinct()
    )
    # Linking each hub to a device's lowest hub ID yields the same components as linking all pairs.
    edges_df = materialize(
        with_group_aggregates(
            device_hubs_df, ["address"], F.col("sender"), first_hub=F.min("sender")
        )
        .groupBy("sender", "first_hub")
        .agg(F.count_if(F.col("sender") == F.col("first_hub")).alias("devices"))
    )
    components_df = find_connected_components(
        edges_df.select("sender", "first_hub")
    ).withColumnRenamed("node", "sender")
    hubs_df = (
        edges_df.groupBy("sender")
        .agg(F.sum("devices").alias("devices"))
        .join(components_df, "sender", "left")
        .withColumn("zone_id", F.coalesce("root", "sender"))
    )
    hub_zones_df = with_group_aggregates(
        hubs_df,
        ["zone_id"],
        F.col("sender"),
        zone_hubs=F.count("*"),
        zone_devices=F.sum("devices"),
    )
    return hub_zones_df.select("sender", "zone_id", "zone_hubs", "zone_devices")
