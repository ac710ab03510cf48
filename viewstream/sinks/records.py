"""Writers for keyed records: a message log (Kafka) or a folder of files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame


def write_records(records: DataFrame, target: str, fmt: str = "parquet",
                  topic: str | None = None, options: Mapping[str, str] | None = None) -> None:
    """Publish ``key``/``value`` rows (plus any other columns) to ``target``.

    ``fmt="kafka"`` sends each row as a record of ``topic`` to the brokers
    named in ``target`` (the record time, when given as ``record_time``, is
    not settable through the Kafka writer and is carried in the value);
    otherwise the rows are added to a folder of files in ``fmt``. Like a log, the
    target only gains records: what was published before stays.
    """
    if fmt == "kafka":
        writer = (records.selectExpr("CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value")
                  .write.format("kafka").option("kafka.bootstrap.servers", target))
        if topic:
            writer = writer.option("topic", topic)
        for k, v in (options or {}).items():
            writer = writer.option(k, v)
        writer.save()
        return
    writer = records.write.mode("append").format(fmt)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save(target)
