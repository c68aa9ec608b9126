"""Stream enrichment and table replication on Spark Structured Streaming."""

from millrace.errors import KeyColumnError, SchemaError, SettingsError
from millrace.jobs import start_enrichment, start_ingestion, start_replication
from millrace.operators.enrich import enrich
from millrace.session import build_session
from millrace.sinks.append_table import AppendTable
from millrace.sinks.base import BatchId, FanOut, Sink, Transformed
from millrace.sinks.documents import ConnectorSink, DocumentFolder
from millrace.sinks.keyed_table import KeyedTable
from millrace.sources.dimension import StoredDimension
from millrace.sources.json_files import JsonFields
from millrace.sources.tables import read_table, stream_table
from millrace.streaming.cache import (
    Adaptive,
    DimensionCache,
    Expiring,
    OnChange,
    Pinned,
    memory_budget,
)
from millrace.streaming.enrichment import Enricher
from millrace.streaming.metrics import RunRecorder
from millrace.streaming.replication import NewestWins, Replicator, SoftDeletes
from millrace.streaming.runner import (
    AVAILABLE_NOW,
    drain,
    running,
    start_append,
    start_stream,
)

__all__ = [
    "AVAILABLE_NOW",
    "Adaptive",
    "AppendTable",
    "BatchId",
    "ConnectorSink",
    "DimensionCache",
    "DocumentFolder",
    "Enricher",
    "Expiring",
    "FanOut",
    "JsonFields",
    "KeyColumnError",
    "KeyedTable",
    "NewestWins",
    "OnChange",
    "Pinned",
    "Replicator",
    "RunRecorder",
    "SchemaError",
    "SettingsError",
    "Sink",
    "SoftDeletes",
    "StoredDimension",
    "Transformed",
    "build_session",
    "drain",
    "enrich",
    "memory_budget",
    "read_table",
    "running",
    "start_append",
    "start_enrichment",
    "start_ingestion",
    "start_replication",
    "start_stream",
    "stream_table",
]
