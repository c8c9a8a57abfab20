"""DuckDB SQL equivalents of the `transports` results for recorded input and file-backed topics."""

from tagtide.plans.shared_sql import TOPIC_TEXTS
from tagtide.streaming.fan_out_sql import STREAM_FAN_OUT

LIVE_SOCKET_INGEST = STREAM_FAN_OUT

LIVE_TOPIC_RELAY = f"FROM {TOPIC_TEXTS}"
