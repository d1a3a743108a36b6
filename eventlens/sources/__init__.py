"""Typed readers, the message-log codec and sinks."""
