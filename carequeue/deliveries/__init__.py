"""Tables that persist across deliveries: history tables, change sets and upserts."""
