"""How a stream of stop files is dealt to tasks."""

from pyspark.sql import functions as F

from sightline.streaming.stops import LANDED_SCHEMA, read_stop_file_stream


def test_stream_reads_a_large_batch_in_small_parts(spark, tmp_path):
    landing, parts = str(tmp_path / "landing"), []
    # Random text made up for the test: it can't be compressed, so that one part of the default size would hold it all.
    rows = spark.range(0, 60_000, numPartitions=1).select(
        F.concat(*(F.sha2(F.concat(F.lit(k), F.col("id").cast("string")), 512) for k in range(8))).alias("type"))
    empty = [F.lit(None).cast(f.dataType).alias(f.name) for f in LANDED_SCHEMA.fields if f.name != "type"]
    rows.select("type", *empty).write.option("maxRecordsPerFile", 5_000).parquet(landing)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    query = (read_stop_file_stream(spark, landing).writeStream.trigger(availableNow=True)
             .option("checkpointLocation", str(tmp_path / "checkpoint"))
             .foreachBatch(lambda batch, _: parts.append([r[1] for r in batch.groupBy(F.spark_partition_id()).count().collect()])).start())
    query.awaitTermination()
    assert sum(parts[0]) == 60_000 and max(parts[0]) <= 20_000
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before
