"""Clean, store and analyse voice-agent call logs with Apache Spark."""

__version__ = "0.1.0"
