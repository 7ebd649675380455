"""Schemas and wire-format constants shared by every job."""

from pyspark.sql.types import (
    BinaryType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The five fields of a reading payload, all nullable; applied on read, never inferred.
READING_SCHEMA = StructType(
    [
        StructField("sensor_id", StringType(), True),
        StructField("temperature", DoubleType(), True),
        StructField("humidity", DoubleType(), True),
        StructField("air_quality_index", IntegerType(), True),
        StructField("timestamp", StringType(), True),
    ]
)
READING_FIELDS = tuple(f.name for f in READING_SCHEMA.fields)

# Columns of a broker record as Spark's Kafka source delivers it.
ENVELOPE_SCHEMA = StructType(
    [
        StructField("key", BinaryType(), True),
        StructField("value", BinaryType(), True),
        StructField("topic", StringType(), True),
        StructField("partition", IntegerType(), True),
        StructField("offset", LongType(), True),
        StructField("timestamp", TimestampType(), True),
        StructField("timestampType", IntegerType(), True),
    ]
)
ENVELOPE_COLUMNS = tuple(f.name for f in ENVELOPE_SCHEMA.fields)

# A landed record is an envelope plus the UTC date it arrived on.
LANDED_SCHEMA = StructType(ENVELOPE_SCHEMA.fields + [StructField("ingest_date", DateType(), True)])
LANDED_COLUMNS = tuple(f.name for f in LANDED_SCHEMA.fields)

# (topic, partition, offset) names one broker record.
RECORD_ID = ("topic", "partition", "offset")

# Wall-clock text carried in the payload: day first, 24-hour clock, no zone.
WIRE_TIME_PATTERN = "dd-MM-yyyy HH:mm:ss"
# Zone of the producers' wall clock.
SOURCE_ZONE = "America/Montevideo"

# Broker defaults: the readings topic and the bootstrap servers.
DEFAULT_TOPIC = "urban_sensors"
DEFAULT_SERVERS = "localhost:9092"
# Partitions of a new topic on the default broker configuration.
DEFAULT_TOPIC_PARTITIONS = 3

# Producer design ranges, inclusive: temperature, humidity, air-quality index.
DESIGN_RANGES = (
    ("temperature", 15.0, 38.0),
    ("humidity", 30.0, 90.0),
    ("air_quality_index", 20, 150),
)

# Names of the windowed result columns.
METRIC_COLUMNS = ("window_start", "window_end", "sensor_id", "avg_temperature", "avg_air_quality")
