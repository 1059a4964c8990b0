"""Landing of topic records into append-only tables with their parsed fields.

Every record is kept, valid or not, identified by topic, partition and
offset, with the raw value verbatim and a status. The file sink commits each
micro-batch through its metadata log together with the checkpointed source
offsets, so a restart neither loses nor repeats a record. Tables are
partitioned by arrival date, so a reader of recent days prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridpulse.operators.messages import KAFKA_COLUMNS, parsed_pings, parsed_requests

DRIVER_LANDING_COLUMNS = KAFKA_COLUMNS + ["driver_id", "lon", "lat", "ts_ms", "status", "value"]
REQUEST_LANDING_COLUMNS = KAFKA_COLUMNS + ["request_id", "lon", "lat", "status", "value"]


def _arrival_date() -> F.Column:
    """UTC calendar date of arrival, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds("kafka_ts") / F.lit(86400)).cast("int"))


def driver_landing_rows(messages: DataFrame) -> DataFrame:
    return parsed_pings(messages).select(*DRIVER_LANDING_COLUMNS, _arrival_date().alias("arrival_date"))


def request_landing_rows(messages: DataFrame) -> DataFrame:
    return parsed_requests(messages).select(*REQUEST_LANDING_COLUMNS, _arrival_date().alias("arrival_date"))


def start_landing(rows: DataFrame, table: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    return (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("arrival_date")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )
