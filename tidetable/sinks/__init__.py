"""Output sinks: file exports, tables updated by micro-batches, and topics."""
