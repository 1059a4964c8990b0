"""Parsing of driver-ping and ride-request messages.

Messages arrive as Kafka records (``topic, kafka_partition, kafka_offset,
kafka_ts, msg_key, value``). A ping value is ``driver_id,lon,lat,ts_ms`` and
a request value ``request_id,lon,lat``; further fields are ignored. Parsing
never fails a batch: each field is checked on its own, and a record's status
says what it can be used for.

* ping ``ok``: all four fields valid; usable for supply and the flow index;
* ping ``coords_only``: a valid position only; usable for supply;
* request ``ok``: a valid position;
* otherwise ``malformed``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpulse.functions.parse import field, int32, int64, plain_double, strip_space

KAFKA_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "kafka_ts"]


def floor_div(x: Column, n: int) -> Column:
    """Floor of the long ``x`` over ``n``, exact over its whole range."""
    return F.call_function("div", x, F.lit(n)) - F.when(x % F.lit(n) < 0, 1).otherwise(0)


def parsed_pings(messages: DataFrame) -> DataFrame:
    """Every driver record with each field parsed on its own and a status.

    ``split`` is limited to five parts, so a value of several kilobytes is
    not split into thousands of fields only to read the first four.
    """
    parts = F.split(F.col("value"), ",", 5)
    staged = messages.select(
        *KAFKA_COLUMNS,
        "value",
        int32(field(parts, 0)).alias("driver_id"),
        plain_double(field(parts, 1)).alias("lon"),
        plain_double(field(parts, 2)).alias("lat"),
        int64(field(parts, 3)).alias("ts_ms"),
    )
    supply = F.col("lon").isNotNull() & F.col("lat").isNotNull()
    flow = supply & F.col("driver_id").isNotNull() & F.col("ts_ms").isNotNull()
    status = F.when(flow, F.lit("ok")).when(supply, F.lit("coords_only")).otherwise(F.lit("malformed"))
    return staged.withColumn("status", status)


def ping_message_parse(messages: DataFrame) -> DataFrame:
    """Driver messages valid for supply; id and device time only when valid for flow."""
    # Not malformed means a valid position; testing that directly keeps the
    # filter Catalyst pushes below the parse down to two fields.
    p = parsed_pings(messages).filter(F.col("lon").isNotNull() & F.col("lat").isNotNull())
    # Among pings with a position, "ok" means a valid id and device time;
    # null checks keep the pushed-down filter of flow queries small.
    for_flow = F.col("driver_id").isNotNull() & F.col("ts_ms").isNotNull()
    return p.select(
        *KAFKA_COLUMNS,
        F.when(for_flow, F.col("driver_id")).alias("driver_id"),
        "lon",
        "lat",
        F.when(for_flow, F.col("ts_ms")).alias("ts_ms"),
        for_flow.alias("for_flow"),
    )


def parsed_requests(messages: DataFrame) -> DataFrame:
    """Every request record with its fields parsed and a status."""
    parts = F.split(F.col("value"), ",", 4)
    rid = strip_space(field(parts, 0))
    staged = messages.select(
        *KAFKA_COLUMNS,
        "value",
        F.when(rid != "", rid).alias("request_id"),
        plain_double(field(parts, 1)).alias("lon"),
        plain_double(field(parts, 2)).alias("lat"),
    )
    ok = F.col("lon").isNotNull() & F.col("lat").isNotNull()
    return staged.withColumn("status", F.when(ok, F.lit("ok")).otherwise(F.lit("malformed")))


def request_message_parse(messages: DataFrame) -> DataFrame:
    """Valid ride requests: id, position and arrival time."""
    p = parsed_requests(messages).filter(F.col("lon").isNotNull() & F.col("lat").isNotNull())
    return p.select(*KAFKA_COLUMNS, "request_id", "lon", "lat")
