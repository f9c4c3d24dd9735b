"""Spark session configuration that exercises the large-scale code paths on small tables."""

from scorelake.operators.ordered import BLOCK_ROWS_SETTING
from scorelake.sources.scratch import BROADCAST_LIMIT_CONF_KEY

# Disable broadcast joins, split ordered groups into blocks, and keep multiple shuffle partitions.
LARGE_SCALE_CONF = {
    BROADCAST_LIMIT_CONF_KEY: "-1",
    BLOCK_ROWS_SETTING: "4",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}
