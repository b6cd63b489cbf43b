"""Record shapes shared by the producer, the stream jobs and the archivers."""

from pyspark.sql import types as T

# A gas sensor's reading is a one-field struct.
LEVEL = T.StructType([T.StructField("pollution_level", T.DoubleType(), True)])

# The JSON reading published on the topic.  Field names are the wire names.
READING = T.StructType([
    T.StructField("location", T.ArrayType(T.DoubleType()), True),
    T.StructField("MQ-7", LEVEL, True),
    T.StructField("MQ-135", LEVEL, True),
    T.StructField("nearest_city", T.StringType(), True),
    T.StructField("distance_to_city_km", T.DoubleType(), True),
])

# A reading as the only element of a list in an object, plus the parser's corrupt-record
# column, set when the text is not one JSON object or a field has the wrong type.
READING_CHECKED = T.StructType([T.StructField("v", T.ArrayType(READING), True), T.StructField("_corrupt", T.StringType(), True)])

# Any object as a field of another, whatever its own fields hold.
JSON_OBJECT_CHECK = T.StructType([T.StructField("v", T.StructType([T.StructField("\0", T.StringType(), True)]), True),
                                  T.StructField("_corrupt", T.StringType(), True)])

# The reading's values as they stand in the text, to tell texts from numbers.
LEVEL_KIND = T.StructType([T.StructField("pollution_level", T.VariantType(), True)])
READING_KINDS = T.StructType([
    T.StructField("location", T.ArrayType(T.VariantType()), True),
    T.StructField("MQ-7", LEVEL_KIND, True),
    T.StructField("MQ-135", LEVEL_KIND, True),
    T.StructField("nearest_city", T.VariantType(), True),
    T.StructField("distance_to_city_km", T.VariantType(), True),
])

# The topic envelope, as a Kafka source delivers it.
ENVELOPE = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestampType", T.IntegerType(), True),
])

GAZETTEER = T.StructType([
    T.StructField("city_ord", T.IntegerType(), False),
    T.StructField("city", T.StringType(), True),
    T.StructField("city_lat", T.DoubleType(), True),
    T.StructField("city_lon", T.DoubleType(), True),
])

SAMPLE = T.StructType([
    T.StructField("sample_id", T.LongType(), False),
    T.StructField("lat", T.DoubleType(), True),
    T.StructField("lon", T.DoubleType(), True),
    T.StructField("mq7", T.DoubleType(), True),
    T.StructField("mq135", T.DoubleType(), True),
])

STORED_DOCUMENT = T.StructType([
    T.StructField("doc_id", T.StringType(), True),
    T.StructField("mensaje", T.StringType(), True),
    T.StructField("timestamp", T.DoubleType(), True),
])

OFFSET_LISTING = T.StructType([
    T.StructField("snapshot_id", T.LongType(), False),
    T.StructField("listed_at", T.TimestampType(), False),
    T.StructField("line_no", T.IntegerType(), False),
    T.StructField("line", T.StringType(), False),
])

# Default topic names of the deployment.
TOPIC_READINGS = "air_quality"
TOPIC_DANGEROUS = "filtered_air_quality"
TOPIC_ALERTS = "Air_Danger"
