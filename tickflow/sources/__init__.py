"""Reading and writing tables, logs and topics."""
