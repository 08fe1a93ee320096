"""tagtide: sensor-tag telemetry ingest on Spark.

Validate and unnest JSON message envelopes, enrich readings from a tag
dimension, route them to fact, lookup-error and dead-letter tables (batch or
Structured Streaming), and publish readings back as messages.
"""

__version__ = "0.1.0"
